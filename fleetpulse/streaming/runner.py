"""Run a step on every micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetpulse.jobs.compaction import compact
from fleetpulse.sources.store import Store

Step = Callable[[Store, DataFrame], object]


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `inbox` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint: str,
    step: Step,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply `step` to each micro-batch and commit the store.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it
    processes all available data and terminates. Reopen the store to see the result.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        current_store = store.reopened()
        step(current_store, batch_df)
        compact(current_store)
        current_store.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()
