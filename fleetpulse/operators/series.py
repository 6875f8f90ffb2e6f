"""Build chart time series from KPI reports: lookback filtering, downsampling and gap filling.

A series has a fixed horizon and step, so each source and grain has at most 367 points regardless
of polling frequency. This bound makes the per-source windows here and in `charts` safe.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, format_string, lead, when

from fleetpulse.functions.numeric import exact_mean
from fleetpulse.functions.text import quoted, string_array_literal
from fleetpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    hour_of_day,
    timestamp_literal,
    plus_seconds,
    seconds_between,
    format_utc,
    weekday_of,
    year_before,
)
from fleetpulse.operators.kpis import Kpi
from fleetpulse.operators.timeline import with_day

POINT_SECONDS = 10 * MINUTE


def _case_by_grain(sample: int | str, hour: int | str, day: int | str) -> str:
    return (
        f"CASE grain WHEN 'sample' THEN {sample} WHEN 'hour' THEN {hour} ELSE {day} END"
    )


STEP_SECONDS = _case_by_grain(POINT_SECONDS, HOUR, DAY)

# Horizons are relative to each source's latest snapshot, so an inactive server keeps its charts.
HORIZONS = {
    "sample": plus_seconds(floor_to("ts_latest", POINT_SECONDS), -DAY),
    "hour": plus_seconds("ts_latest", -10 * DAY),
    "day": year_before("ts_latest"),
}

_STALE_AFTER_SECONDS = _case_by_grain(HOUR, 2 * HOUR, DAY)

# Decimal places needed to distinguish the values in a series.
ROUND_DIGITS = "int(greatest(1, ceil(-ln(max_value - min_value))))"


def filter_to_horizon(df: DataFrame) -> DataFrame:
    """Keep 24 hours of samples, 10 days of hourly and a year of daily rows before `ts_latest`."""
    return df.filter(f"ts >= {_case_by_grain(**HORIZONS)}").drop("ts_latest")


def _mean_aggregates(kpis: Sequence[Kpi]) -> list[Column]:
    return [
        expr(f"{exact_mean(quoted(k.name), k.unit)} AS {quoted(k.name)}") for k in kpis
    ]


def downsample(
    report: DataFrame, kpis: Sequence[Kpi], weights: bool = False
) -> DataFrame:
    """Downsample KPIs to ten-minute means. Hourly and daily values are only converted to doubles.

    If `weights` is set, add a `weights` array with the value count behind each mean, from which
    the exact fraction can be recovered. Grouping by `_day` avoids reshuffling newly paired samples.
    """
    counts = ", ".join(f"int(count({quoted(kpi.name)}))" for kpi in kpis)
    return (
        with_day(report)
        .groupBy(
            "_day", "source", "grain", expr(f"{floor_to('ts', POINT_SECONDS)} AS ts")
        )
        .agg(
            F.max("id").alias("id"),
            count("*").alias("samples"),
            *_mean_aggregates(kpis),
            *(
                [expr(f"CAST(array({counts}) AS ARRAY<INT>) AS weights")]
                if weights
                else []
            ),
        )
        .drop("_day")
    )


def compute_weekly_profile(report: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Average sample-grain KPIs per source, weekday `wd` (Monday is 0) and hour `hr`."""
    group_cols = [expr(f"{weekday_of('ts')} AS wd"), expr(f"{hour_of_day('ts')} AS hr")]
    return report.groupBy("source", *group_cols).agg(
        count("*").alias("samples"), *_mean_aggregates(kpis)
    )


def gap_fill(series: DataFrame) -> DataFrame:
    """Fill missing time steps between each series' first and last points with null values.

    Each row also generates the missing rows after it, which avoids joining to a time spine.
    """
    window = Window.partitionBy("source", "grain").orderBy("ts")
    value_cols = [
        quoted(name) for name in series.columns if name not in ("source", "grain", "ts")
    ]
    steps = f"{seconds_between('ts', '_next_ts')} div {STEP_SECONDS}"
    return (
        series.withColumns(
            {"_first_ts": first("ts").over(window), "_next_ts": lead("ts").over(window)}
        )
        .selectExpr("*", f"explode(sequence(0L, coalesce({steps}, 1L) - 1)) AS _after")
        .selectExpr(
            "source",
            "grain",
            f"int({seconds_between('_first_ts', 'ts')} div {STEP_SECONDS} + _after)"
            " AS timeseries_key",
            f"{plus_seconds('ts', f'_after * {STEP_SECONDS}')} AS timeseries_ts",
            *(f"if(_after = 0, {column}, NULL) AS {column}" for column in value_cols),
        )
    )


def compute_extents(metrics: Sequence[str], *series: DataFrame) -> DataFrame:
    """Return the time span, value range and display precision per source, grain and metric."""
    unpivot_expr = (
        f"posexplode(array({', '.join(map(quoted, metrics))})) AS (position, value)"
    )
    return (
        reduce(
            DataFrame.union,
            (df.selectExpr("source", "grain", "ts", unpivot_expr) for df in series),
        )
        .groupBy("source", "grain", "position")
        .agg(
            count("*").alias("count_rows"),
            F.min("ts").alias("ts_min"),
            F.max("ts").alias("ts_max"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            *(
                "source",
                "grain",
                f"{string_array_literal(metrics)}[position] AS metric",
                "count_rows",
            ),
            *(
                "ts_min",
                "ts_max",
                f"{seconds_between('ts_min', 'ts_max')} AS span_seconds",
            ),
            *("min_value", "max_value", f"{ROUND_DIGITS} AS round_digits"),
        )
    )


def is_stale(now: datetime) -> Column:
    """Return whether `ts_max` is older than the grain's staleness threshold as of `now`."""
    return expr(
        f"{plus_seconds('ts_max', _STALE_AFTER_SECONDS)} < {timestamp_literal(now)}"
    )


def compute_freshness(series: DataFrame, now: datetime) -> DataFrame:
    """Return the charted time range, staleness flag and caption per source and grain."""
    unit_seconds = _case_by_grain(HOUR, DAY, DAY)
    caption = format_string(
        "%s%d %s, from %s to %s UTC",
        when(col("stale"), "STALE: ").otherwise(""),
        "coverage",
        "coverage_unit",
        expr(format_utc("ts_min")),
        expr(format_utc("ts_max")),
    )
    return (
        series.groupBy("source", "grain")
        .agg(F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))
        .withColumn("stale", is_stale(now))
        .selectExpr(
            "*",
            f"int(({seconds_between('ts_min', 'ts_max')} + {unit_seconds} div 2) div {unit_seconds}) AS coverage",
            "if(grain = 'sample', 'hours', 'days') AS coverage_unit",
        )
        .withColumn("caption", caption)
    )
