"""Queries that publish a report and return its data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs import publish
from fleetpulse.plans.common import read_reported_history, writing
from fleetpulse.plans.defaults import NOW, ZOOM_CHART
from fleetpulse.sources.inputs import Inputs


def brief_report(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Publish the brief page charts for each server's last 24 hours."""
    inputs = Inputs(spark, data_dir)
    with writing(inputs, output) as store:
        return publish.publish_brief(
            store, read_reported_history(spark, data_dir), inputs.charts(), now
        )


def dashboard_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = NOW,
    zoom: str = ZOOM_CHART,
) -> DataFrame:
    """Publish each server's full and zoom pages at sample, hour and day grain."""
    inputs = Inputs(spark, data_dir)
    history = read_reported_history(spark, data_dir)
    with writing(inputs, output) as store:
        return publish.publish_dashboard(store, history, inputs.charts(), now, zoom)


def custom_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one labelled chart per custom query, server and grain."""
    inputs = Inputs(spark, data_dir)
    history = read_reported_history(spark, data_dir)
    with writing(inputs, output) as store:
        return publish.publish_custom_charts(store, history, inputs.custom_queries())


def weekly_heatmap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a heatmap of mean values by weekday and hour for each server and metric."""
    inputs = Inputs(spark, data_dir)
    with writing(inputs, output) as store:
        return publish.publish_weekly_heatmaps(
            store, read_reported_history(spark, data_dir), inputs.charts()
        )


def text_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a twelve-section text report per server for every sample, hour and day."""
    with writing(Inputs(spark, data_dir), output) as store:
        return publish.publish_text_reports(
            store, read_reported_history(spark, data_dir)
        )
