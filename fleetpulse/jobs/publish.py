"""Jobs that publish reports to an output store. Each run overwrites the previous output.

Pages are hash-partitioned by source, so `Store.read_source` can read one server's page without a
full scan, and a large fleet does not need a directory per server.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    format_string,
    lit,
    struct,
    to_json,
)

from fleetpulse import pages
from fleetpulse.config import Chart, CustomQuery, Rule
from fleetpulse.functions.text import collect_ordered_list
from fleetpulse.history import History
from fleetpulse.operators.alerts import build_alert_board
from fleetpulse.operators.rollups import GRAINS
from fleetpulse.operators.text_report import REPORTED_KPIS, render_text_report
from fleetpulse.session import materialized, staged
from fleetpulse.sources import tables
from fleetpulse.sources.store import Store


def _publish_documents(
    output: Store,
    table: tables.Table,
    outbox: tables.Table,
    documents: DataFrame,
    subject: Column,
) -> None:
    """Write one document per source, plus an outbox row with the document as a JSON attachment."""
    output.replace(table, documents)
    attachment = to_json(struct("*"), {"timeZone": "UTC"})
    output.replace(
        outbox,
        documents.select(
            "source", subject.alias("subject"), attachment.alias("attachment")
        ),
    )


def publish_brief(
    output: Store, history: History, charts: Sequence[Chart], now: datetime
) -> DataFrame:
    """Publish each source's last 24 hours as one document and return the series as rows."""
    brief = materialized(pages.build_brief_page(history, charts, now))
    series_struct = struct(col("series").alias("name"), "packed")
    chart_struct = struct("brief_slot", "brief_section", "chart", "lo", "hi", "series")
    documents = (
        brief.groupBy(brief.drop("series_pos", "series", "packed").columns)
        .agg(collect_ordered_list(series_struct, "series_pos").alias("series"))
        .groupBy("source", "stale", "ts_start", "points")
        .agg(collect_ordered_list(chart_struct, "brief_slot").alias("charts"))
    )
    subject = format_string("Last 24 hours of %s", "source")
    _publish_documents(
        output, tables.BRIEF_DOCUMENTS, tables.BRIEF_OUTBOX, documents, subject
    )
    return brief


def publish_alert_boards(
    output: Store, pending: DataFrame, rules: Sequence[Rule], sources: DataFrame
) -> DataFrame:
    """Publish each source's board of open alerts as one document and return the entries as rows."""
    entries = materialized(build_alert_board(pending, rules, sources))
    entry_struct = struct(*entries.drop("source").columns)
    documents = entries.groupBy("source").agg(
        count("rule_id").alias("open_alerts"),
        collect_ordered_list(entry_struct, "board_pos").alias("entries"),
    )
    subject = format_string("Open alerts of %s: %d", "source", "open_alerts")
    _publish_documents(
        output, tables.BOARD_DOCUMENTS, tables.BOARD_OUTBOX, documents, subject
    )
    return entries


def publish_dashboard(
    output: Store,
    history: History,
    charts: Sequence[Chart],
    now: datetime,
    zoom_chart: str,
) -> DataFrame:
    """Write each source's full dashboard page and a single-chart page for `zoom_chart`."""
    return output.replace(
        tables.DASHBOARD, pages.build_dashboard(history, charts, now, zoom_chart)
    ).rows


def read_dashboard(output: Store, source: str, page: str = "full") -> DataFrame:
    """Read one source's published page in display order."""
    page_df = output.read_source(tables.DASHBOARD, source).filter(col("page") == page)
    return page_df.orderBy("slot", "chart", "step_seconds")


def publish_custom_charts(
    output: Store, history: History, queries: Sequence[CustomQuery]
) -> DataFrame:
    """Write full and brief custom chart pages per source, plus a table pivoted by series."""
    custom_charts = materialized(pages.build_custom_charts(history, queries))
    chart_struct = struct(*custom_charts.drop("source").columns)
    pages_sql = (
        "explode(if(grain = 'sample', array('full', 'brief'), array('full'))) AS page"
    )
    grain_order = array_position(lit(list(GRAINS)), col("grain"))
    documents = (
        custom_charts.selectExpr("*", pages_sql)
        .groupBy("source", "page")
        .agg(collect_ordered_list(chart_struct, "slot", grain_order).alias("charts"))
    )
    output.replace(tables.CUSTOM_PAGES, documents)
    series_names = [query.series for query in pages.get_charted_queries(queries)]
    if series_names:
        pivot_agg = F.max(struct("label", "lo", "hi", "packed"))
        pivoted = (
            custom_charts.groupBy("source", "grain")
            .pivot("series", series_names)
            .agg(pivot_agg)
        )
        output.replace(tables.CUSTOM_SIDE_BY_SIDE, pivoted)
    else:
        output.drop(tables.CUSTOM_SIDE_BY_SIDE)
    return custom_charts


def publish_weekly_heatmaps(
    output: Store, history: History, charts: Sequence[Chart]
) -> DataFrame:
    """Write the weekly profile heatmaps for each source."""
    return output.replace(
        tables.WEEKLY_PAGES, pages.build_weekly_heatmaps(history, charts)
    ).rows


def publish_text_reports(
    output: Store, history: History, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Write a plain-text report per source and period, in that order, each ending in a form feed.

    KPI rows are sorted before rendering, so the text itself is never shuffled. Most of the text
    repeats across reports, so the files are gzipped; read them with `zless` or `zgrep`.
    """
    kpi_report = staged(history.report(REPORTED_KPIS, grains))
    output.replace(
        tables.TEXT_REPORTS,
        render_text_report(kpi_report.orderBy("source", "grain", "ts")),
    )
    return render_text_report(kpi_report)
