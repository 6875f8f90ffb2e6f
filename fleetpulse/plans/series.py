"""Queries for chart series: recent windows, averages, time grids, bounds and encodings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import pages
from fleetpulse.operators import charts, series
from fleetpulse.operators.kpis import REPORT_KEY
from fleetpulse.plans.columns import HEADLINE_KPIS
from fleetpulse.plans.common import select_output_columns, read_reported_history
from fleetpulse.plans.defaults import NOW
from fleetpulse.sources.inputs import Inputs


def recent(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Return recent KPIs: 24 hours of samples, 10 days of hourly rows and a year of daily rows."""
    history = read_reported_history(spark, data_dir)
    return select_output_columns(
        history.recent(history.kpis).drop("_day"), [*REPORT_KEY, *HEADLINE_KPIS], full
    )


def downsample(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Downsample each server's last 24 hours of KPIs to ten-minute averages."""
    history = read_reported_history(spark, data_dir)
    downsampled_df = series.downsample(
        history.recent(history.kpis, ["sample"]), history.kpis
    )
    return select_output_columns(
        downsampled_df, ["source", "ts", "id", "samples", *HEADLINE_KPIS], full
    )


def weekly_profile(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Average each KPI by server, weekday and hour."""
    history = read_reported_history(spark, data_dir)
    profile_df = series.compute_weekly_profile(
        history.report(history.kpis, ["sample"]), history.kpis
    )
    return select_output_columns(
        profile_df, ["source", "wd", "hr", "samples", *HEADLINE_KPIS], full
    )


def gap_fill(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Align the recent series to a regular time grid so that outages appear as nulls."""
    history = read_reported_history(spark, data_dir)
    filled_df = series.gap_fill(history.series(history.kpis).drop("samples", "weights"))
    point_columns = ["source", "grain", "timeseries_key", "timeseries_ts", "id"]
    return select_output_columns(filled_df, [*point_columns, *HEADLINE_KPIS], full)


def series_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span, value range and display precision of each series and weekly profile."""
    history = read_reported_history(spark, data_dir)
    points, weekly = history.series_and_week(history.kpis)
    weekly = weekly.selectExpr(
        "*", "'weekly' AS grain", "CAST(NULL AS TIMESTAMP) AS ts"
    )
    return series.compute_extents([kpi.name for kpi in history.kpis], points, weekly)


def freshness(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report whether each server's charts are stale and the time range they cover."""
    return series.compute_freshness(
        read_reported_history(spark, data_dir).series([]), now
    )


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each recent series into one row of time-ordered values at display precision."""
    history = read_reported_history(spark, data_dir)
    return charts.with_packed_values(
        charts.build_traces(history.series(history.kpis), history.kpis)
    ).select(
        "source",
        "grain",
        "metric",
        "ts_start",
        "step_seconds",
        "points",
        "round_digits",
        "packed",
    )


def _all_chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    line_charts = pages.filter_line_charts(Inputs(spark, data_dir).charts())
    return pages.lines(read_reported_history(spark, data_dir), line_charts)


def chart_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the y-axis bounds shared by all series of a line chart, per server and grain."""
    first_lines = _all_chart_lines(spark, data_dir).filter(
        "coalesce(series_pos, 0) = 0"
    )
    return first_lines.select("source", "grain", "chart", "lo", "hi")


def quantize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each chart series into a 62-level sparkline."""
    lines = charts.with_sparkline(
        _all_chart_lines(spark, data_dir).filter("series_pos IS NOT NULL")
    )
    return lines.select("source", "grain", "chart", "series_pos", "series", "sparkline")


def custom_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points and display position of each custom metric."""
    queries = Inputs(spark, data_dir).custom_queries()
    return pages.build_custom_points(read_reported_history(spark, data_dir), queries)
