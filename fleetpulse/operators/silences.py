"""Detect gaps in a server's snapshots, which rules evaluated on samples cannot catch."""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lead

from fleetpulse.functions.times import timestamp_literal, period_of, seconds_between


def _window_by_start() -> WindowSpec:
    return Window.partitionBy("source").orderBy("first_ts", "last_ts")


def _gap_exceeds(start_ts: str, end_ts: str, seconds: int) -> str:
    return f"unix_micros({end_ts}) - unix_micros({start_ts}) > {seconds * 1_000_000}L"


def sessionize_snapshots(
    snapshots: DataFrame, patience: int, existing: DataFrame | None = None
) -> DataFrame:
    """Group snapshots into sessions (`first_ts` to `last_ts`) with no gap over `patience` seconds.

    New sessions are merged with the `existing` ones regardless of arrival order. A time bucket of
    `patience` seconds cannot contain such a gap, so each bucket is pre-aggregated to its first and
    last timestamps.
    """
    intervals = (
        snapshots.groupBy("source", expr(period_of("ts", patience)))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("source", "first_ts", "last_ts")
    )
    if existing is not None:
        intervals = intervals.unionByName(existing)
    prev_max_ts = F.max("last_ts").over(
        _window_by_start().rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if(expr(_gap_exceeds("reach", "first_ts", patience)))
    return (
        intervals.withColumn("reach", prev_max_ts)
        .withColumn("spell", gap_count.over(_window_by_start()))
        .groupBy("source", "spell")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .drop("spell")
    )


def with_session_gaps(sessions: DataFrame, patience: int, now: datetime) -> DataFrame:
    """Add `back_at`, the start of the next session, and `silent_seconds`, the gap until then.

    For a source's latest session, the gap is measured up to `now` and is null unless it exceeds
    `patience` seconds.
    """
    gap_end = f"coalesce(back_at, {timestamp_literal(now)})"
    is_gap = _gap_exceeds("last_ts", gap_end, patience)
    return sessions.withColumn(
        "back_at", lead("first_ts").over(_window_by_start())
    ).selectExpr(
        "*",
        f"if({is_gap}, {seconds_between('last_ts', gap_end)}, NULL) AS silent_seconds",
    )
