"""Replay recorded tables through a streaming job for testing or backfills."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetpulse.session import create_scratch_dir
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.store import PARQUET_OPTIONS, Store
from fleetpulse.streaming.runner import Step, start_stream, read_inbox

DEFAULT_NUM_BATCHES = 3

# Raw polls have no arrival time, so simulate late data: one poll in 50 is delayed by a week, as
# are half the rows of another one in 50.
LATE_ARRIVAL_EXPR = """
    CASE pmod(xxhash64(source, ts), 50)
        WHEN 0 THEN ts + INTERVAL 168 HOURS
        WHEN 1 THEN ts + INTERVAL 168 HOURS * pmod(xxhash64(*), 2)
        ELSE ts END
"""


def replay(
    df: DataFrame,
    arrival_expr: str,
    store: Store,
    step: Step,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Store:
    """Stream `df` in batches of roughly equal size, ordered by the SQL timestamp `arrival_expr`.

    The stream stops after each batch and restarts from its checkpoint for the next.
    Returns the updated store.
    """

    def read_stream(inbox: str) -> DataFrame:
        return read_inbox(df.sparkSession, inbox, df.schema)

    return replay_tables(
        {"rows": df}, read_stream, arrival_expr, store, step, num_batches
    )


def replay_tables(
    tables: Mapping[str, DataFrame],
    read_stream: Callable[[str], DataFrame],
    arrival_expr: str,
    store: Store,
    step: Step,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Store:
    """Like `replay`, but with one inbox folder per table. `read_stream` opens the inbox as a stream.

    Batch boundaries are quantiles of the first table's arrival times.
    """
    fs = FileSystem(store.spark, create_scratch_dir(store.spark, "replay"))
    arrival_seconds = f"unix_seconds({arrival_expr}) AS _moment"
    probabilities = [batch_id / num_batches for batch_id in range(1, num_batches)]
    boundaries = (
        next(iter(tables.values()))
        .selectExpr(arrival_seconds)
        .approxQuantile("_moment", probabilities, 0.01)
    )
    batch_id_col = sum(
        ((col("_moment") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for name, df in tables.items():
        batched_df = (
            df.selectExpr("*", arrival_seconds)
            .withColumn("_delivery", batch_id_col)
            .drop("_moment")
        )
        writer = batched_df.write.options(**PARQUET_OPTIONS).partitionBy("_delivery")
        writer.parquet(f"{fs.root}/waiting/{name}")

    for batch_id in range(num_batches):
        batch_tables = [
            name for name in tables if fs.names(f"waiting/{name}/_delivery={batch_id}")
        ]
        for name in batch_tables:
            fs.move(f"waiting/{name}/_delivery={batch_id}", f"inbox/{name}/{batch_id}")
        if batch_tables:
            stream_df = read_stream(f"{fs.root}/inbox")
            start_stream(
                stream_df, store, f"{fs.root}/checkpoint", step
            ).awaitTermination()
    return store.reopened()
