"""Completeness and freshness checks for monitoring data: missing or late polls and stale metrics.

Rules never fire on missing data, so these failures must be detected separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from fleetpulse.functions.text import quoted, string_array_literal
from fleetpulse.functions.times import DAY, HOUR, period_start, seconds_between
from fleetpulse.operators.samples import ID_STEP, ID_STEP_SETTING
from fleetpulse.operators.timeline import with_previous


def compute_collection_health(
    snapshots: DataFrame, max_delay_seconds: int = HOUR
) -> DataFrame:
    """Summarize polling gaps and ingestion latency for each source and day with samples.

    An id break is a sample whose id is out of sequence with the previous snapshot, e.g. after a
    lost write. A load is late if it arrives more than `max_delay_seconds` after its poll.
    """
    poll_metadata = snapshots.select("source", "ts", "id", "loaded_at", ID_STEP_SETTING)
    load_delay = expr(seconds_between("ts", "loaded_at"))
    return (
        with_previous(poll_metadata, ["id"])
        .groupBy("source", "_day")
        .agg(
            count("*").alias("samples"),
            F.max(expr(seconds_between("prev_ts", "ts"))).alias("longest_gap_seconds"),
            count_if(expr(f"try_subtract(id, prev_id) <> {ID_STEP}")).alias(
                "id_breaks"
            ),
            count_if(load_delay > max_delay_seconds).alias("late_loads"),
            F.max(load_delay).alias("longest_delay_seconds"),
        )
        .selectExpr(
            "source", f"{period_start('_day', DAY)} AS ts", "* EXCEPT (source, _day)"
        )
    )


def find_stale_metrics(
    snapshots: DataFrame, metrics: Sequence[str], patience: int = HOUR
) -> DataFrame:
    """Find metrics last reported more than `patience` seconds before their source's latest poll."""
    last_seen_sql = ", ".join(
        f"max(if({quoted(name)} IS NULL, NULL, ts))" for name in metrics
    )
    return (
        snapshots.groupBy("source")
        .agg(F.max("ts").alias("ts_latest"), expr(f"array({last_seen_sql}) AS seen"))
        .selectExpr(
            "*",
            f"inline(arrays_zip({string_array_literal(metrics)}, seen)) AS (metric, last_seen)",
        )
        .selectExpr(
            *("source", "metric", "last_seen"),
            f"{seconds_between('last_seen', 'ts_latest')} AS missing_seconds",
        )
        .filter(col("missing_seconds") > patience)
    )
