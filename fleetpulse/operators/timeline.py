"""Skew-resistant window operations over each server's history.

One server may account for a large share of all rows, so row-level windows are never partitioned by
source alone. They are partitioned by source and UTC day, which holds at most one row per second.
Calculations that cross day boundaries use a summary with one row per source and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import DAY, day_of, floor_to


def _window_by_period() -> WindowSpec:
    """Return a time-ordered window per source. Use only on period summaries, never on raw rows."""
    return Window.partitionBy("source").orderBy("ts")


def previous(column: str) -> str:
    """Return the SQL identifier of the lag column for `column`."""
    return f"prev_{column}" if column in ("ts", "id") else quoted(f"_prev_{column}")


def with_day(df: DataFrame) -> DataFrame:
    """Add `_day`, the UTC day number of `ts`, if it is not already present."""
    return df if "_day" in df.columns else df.selectExpr("*", f"{day_of('ts')} AS _day")


def with_lag_columns(
    df: DataFrame, columns: Sequence[str], partition_by: str
) -> DataFrame:
    """Add lag columns and drop each partition's first row. Partitions must be bounded in size."""
    over_clause = f"OVER (PARTITION BY {partition_by} ORDER BY ts)"
    lags = [
        f"lag({quoted(name)}) {over_clause} AS {previous(name)}"
        for name in ("ts", *columns)
    ]
    return df.selectExpr("*", *lags).filter("prev_ts IS NOT NULL")


def with_previous(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add values from the same source's previous row, dropping rows that have no predecessor.

    Adds `_day`, `prev_ts` and the lag columns named by `previous`. Each day's last row is copied
    into the source's next non-empty day, regardless of the gap, and used only as a predecessor. The
    table is thus shuffled once and stays partitioned by source and day for later aggregations.
    """
    dated = with_day(df)
    newest_first = Window.partitionBy("_day", "source").orderBy(desc("ts"))
    boundary_rows = (
        dated.withColumn("_rank", row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
        .withColumn("_day", lead("_day").over(_window_by_period()))
        .filter("_day IS NOT NULL")
    )
    return with_lag_columns(dated.union(boundary_rows), columns, "_day, source")


def build_period_index(df: DataFrame, period_seconds: int = DAY) -> DataFrame:
    """Aggregate to one row per source and non-empty period, with `ts` as the period start."""
    return (
        df.groupBy("source", expr(f"{floor_to('ts', period_seconds)} AS period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count("*").alias("snapshots"),
        )
        .withColumnRenamed("period", "ts")
    )


def merge_period_indexes(index: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two `build_period_index` results into one index covering both tables."""
    agg_funcs = dict(
        first_ts=F.min, last_ts=F.max, min_id=F.min, max_id=F.max, snapshots=F.sum
    )
    aggregates = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return index.unionByName(other).groupBy("source", "ts").agg(*aggregates)


def link_periods(index: DataFrame) -> DataFrame:
    """Add `prev_ts`, the previous period's last timestamp, and `ts_latest`, the source's latest."""
    return index.withColumns(
        {
            "prev_ts": lag("last_ts").over(_window_by_period()),
            "ts_latest": F.max("last_ts").over(Window.partitionBy("source")),
        }
    )


def with_source_latest(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add `ts_latest` from a day index. The join key includes the day to reduce skew."""
    latest = with_day(link_periods(index)).select("source", "_day", "ts_latest")
    joined = with_day(df).join(latest, ["source", "_day"])
    return joined if "_day" in df.columns else joined.drop("_day")


def with_row_number(
    df: DataFrame, output_column: str, base_offsets: DataFrame
) -> DataFrame:
    """Number each source's rows in time order, offset by its `base` in `base_offsets` (default 0)."""
    dated = with_day(df)
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("_day"))
    offset = coalesce("base", lit(0)) + running_count - col("count")
    offsets = (
        dated.groupBy("source", "_day")
        .count()
        .join(base_offsets, "source", "left")
        .select("source", "_day", offset.alias("_offset"))
    )
    daily_row_number = row_number().over(
        Window.partitionBy("source", "_day").orderBy("ts")
    )
    return (
        dated.join(offsets, ["source", "_day"])
        .withColumn(output_column, col("_offset") + daily_row_number)
        .drop("_day", "_offset")
    )
