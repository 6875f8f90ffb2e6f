"""Build report page data from a history and the chart configuration.

Only the metrics that a page shows are read and computed.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, isnotnull, struct, when

from fleetpulse.config import Chart, CustomQuery, create_lookup_table
from fleetpulse.functions.text import collect_ordered_list, quoted
from fleetpulse.history import History
from fleetpulse.operators import charts as plots
from fleetpulse.operators.rollups import GRAINS
from fleetpulse.operators.series import gap_fill, is_stale, compute_weekly_profile


def filter_line_charts(charts: Iterable[Chart]) -> list[Chart]:
    return [chart for chart in charts if chart.chart_kind == "line"]


def lines(
    history: History, charts: Sequence[Chart], grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return one row per source, grain, chart and series; see `charts.build_chart_traces`."""
    names = (name for chart in charts for name in chart.series or [None])
    kpis = plots.resolve_chart_kpis(history.kpis, names)
    return plots.build_chart_traces(
        plots.build_traces(history.series(kpis, grains), kpis), kpis, charts
    )


def build_brief_page(
    history: History, charts: Iterable[Chart], now: datetime
) -> DataFrame:
    """Return the last 24 hours of each series for the charts on the brief page."""
    page_charts = [
        c for c in filter_line_charts(charts) if c.brief_slot is not None and c.series
    ]
    return plots.with_packed_values(lines(history, page_charts, ["sample"])).select(
        *(
            "source",
            "chart",
            "series_pos",
            "series",
            "brief_slot",
            "brief_section",
            "lo",
            "hi",
        ),
        is_stale(now).alias("stale"),
        *("ts_start", "points", "packed"),
    )


def build_dashboard(
    history: History, charts: Iterable[Chart], now: datetime, zoom: str
) -> DataFrame:
    """Build the 'full' and single-chart 'zoom' pages, one row per source, page, chart and grain."""
    page_charts = [
        c
        for c in filter_line_charts(charts)
        if c.full_slot is not None or c.chart == zoom
    ]
    layout_rows = [
        {"page": page, "chart": chart.chart, "slot": slot}
        for chart in page_charts
        for page, slot in (
            ("full", chart.full_slot),
            ("zoom", 1 if chart.chart == zoom else None),
        )
        if slot is not None
    ]
    layout = create_lookup_table(
        history.snapshots.sparkSession,
        layout_rows,
        "page string, chart string, slot int",
    )
    shared_columns = ("lo", "hi", "stale", "ts_start", "step_seconds", "points")
    line = when(isnotnull("series_pos"), struct("series", "sparkline", "packed"))
    return (
        plots.with_sparkline(plots.with_packed_values(lines(history, page_charts)))
        .withColumn("stale", is_stale(now))
        .groupBy("source", "grain", "chart", *shared_columns)
        .agg(collect_ordered_list(line, "series_pos").alias("lines"))
        .join(layout, "chart")
        .select(
            *("source", "page", "chart", "grain", "slot", *shared_columns),
            array_join("lines.series", "|").alias("legend"),
            array_join("lines.sparkline", ",").alias("sparklines"),
            array_join("lines.packed", "|").alias("packed"),
        )
    )


def build_weekly_heatmaps(history: History, charts: Iterable[Chart]) -> DataFrame:
    """Return the weekly heatmap cells for every KPI referenced by a heatmap chart."""
    names = {
        name
        for chart in charts
        if chart.chart_kind == "heatmap"
        for name in chart.series
    }
    kpis = plots.resolve_chart_kpis(
        history.kpis, (kpi.name for kpi in history.kpis if kpi.name in names)
    )
    profile = compute_weekly_profile(history.report(kpis, ["sample"]), kpis)
    cells = plots.build_heatmap(profile, [kpi.name for kpi in kpis])
    return cells.limit(0) if kpis == [plots.BLANK_KPI] else cells


def get_charted_queries(queries: Iterable[CustomQuery]) -> list[CustomQuery]:
    """Return the custom queries that have a chart, in display order."""
    charted = (query for query in queries if query.series)
    return sorted(charted, key=lambda query: (query.chart_order, query.custom_id))


def _build_custom_slots(
    history: History, queries: Sequence[CustomQuery], kpi_names: list[str]
) -> DataFrame:
    """Map each query to its slot, label and `metric` (the blank KPI if not in `kpi_names`)."""
    entries = (
        {
            "custom_id": query.custom_id,
            "slot": slot,
            "series": query.series,
            "label": query.label,
            "metric": (
                query.series if query.series in kpi_names else plots.BLANK_KPI.name
            ),
        }
        for slot, query in enumerate(queries, start=1)
    )
    schema = "custom_id bigint, slot int, series string, label string, metric string"
    return create_lookup_table(history.snapshots.sparkSession, entries, schema)


def build_custom_points(history: History, queries: Iterable[CustomQuery]) -> DataFrame:
    """Return the gap-filled time series points of every custom chart, including disabled ones."""
    queries = get_charted_queries(queries)
    kpis = plots.resolve_chart_kpis(history.kpis, (query.series for query in queries))
    names = [kpi.name for kpi in kpis]
    id_columns = ["source", "grain", "timeseries_key", "timeseries_ts"]
    return (
        gap_fill(history.series(kpis))
        .unpivot(id_columns, [quoted(name) for name in names], "metric", "point_value")
        .join(_build_custom_slots(history, queries, names), "metric")
        .select(
            *id_columns[:2],
            "custom_id",
            *id_columns[2:],
            "slot",
            "series",
            "point_value",
        )
    )


def build_custom_charts(history: History, queries: Iterable[CustomQuery]) -> DataFrame:
    """Build one labelled chart per source, grain and custom query. Disabled queries have no data."""
    queries = get_charted_queries(queries)
    kpis = plots.resolve_chart_kpis(
        history.kpis, (q.series if q.enabled else None for q in queries)
    )
    return (
        plots.with_packed_values(plots.build_traces(history.series(kpis), kpis))
        .join(
            _build_custom_slots(history, queries, [kpi.name for kpi in kpis]), "metric"
        )
        .selectExpr(
            *("source", "grain", "custom_id", "slot", "series", "label"),
            "if(min_value > 0, 0D, min_value) AS lo",
            "max_value AS hi",
            "if(metric = series, packed, NULL) AS packed",
        )
    )
