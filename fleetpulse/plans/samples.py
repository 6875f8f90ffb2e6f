"""Queries for deltas, rates and rollups."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import reshape
from fleetpulse.operators.rollups import mean_rates
from fleetpulse.operators.samples import paired_by_id_step, with_diffs, with_rates
from fleetpulse.plans import columns
from fleetpulse.plans.common import (
    select_output_columns,
    read_history,
    add_suffixes,
    writing,
)
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.tables import ROLLUPS

SAMPLE_COLUMNS = ["source", "ts", "id", "ts_diff_seconds"]


def latest_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ID and latest timestamp for each monitored server."""
    return read_history(spark, data_dir).latest_marks()


def counter_deltas(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Return counter deltas between polls, adjusted for restarts, along with the settings."""
    history = read_history(spark, data_dir)
    counters = history.catalog.counters
    settings = history.catalog.settings
    samples_df = history.only([*counters, *settings]).samples()
    df = samples_df.select(*SAMPLE_COLUMNS, *add_suffixes(counters, "_diff"), *settings)
    output_columns = [
        *SAMPLE_COLUMNS,
        *add_suffixes(columns.DELTA_COUNTERS, "_diff"),
        *columns.DELTA_SETTINGS,
    ]
    return select_output_columns(df, output_columns, full)


def gauge_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's value and signed delta between polls."""
    history = read_history(spark, data_dir)
    gauges = history.catalog.gauges
    return (
        history.only(gauges)
        .samples()
        .select(*SAMPLE_COLUMNS, *add_suffixes(gauges, "", "_diff"))
    )


def rates(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Return the per-second rate of change of every counter and gauge between polls."""
    history = read_history(spark, data_dir)
    df = history.rates().select(
        *SAMPLE_COLUMNS, *add_suffixes(history.catalog.differenced, "_psec")
    )
    return select_output_columns(
        df, [*SAMPLE_COLUMNS, *add_suffixes(columns.RATED_METRICS, "_psec")], full
    )


def pair_by_id_step(
    spark: SparkSession, data_dir: str, full: bool = False
) -> DataFrame:
    """Return deltas between snapshots one ID step apart, so no delta spans a missing snapshot."""
    history = read_history(spark, data_dir)
    default_metrics = ["questions", "threads_connected"]
    catalog = history.catalog if full else history.catalog.only(default_metrics)
    return with_diffs(
        paired_by_id_step(history.snapshots, catalog.differenced), catalog
    ).select(
        *("source", "ts", "prev_ts", "id", "prev_id", "step", "ts_diff_seconds"),
        *add_suffixes(catalog.differenced, "_diff"),
    )


def _materialize_rollup(
    spark: SparkSession, data_dir: str, grain: str, output: str | None, full: bool
) -> DataFrame:
    history = read_history(spark, data_dir)
    with writing(Inputs(spark, data_dir), output) as store:
        write_result = store.replace(
            ROLLUPS[grain], history.rollups([grain]).drop("grain")
        )
    output_columns = [
        "source",
        "ts",
        *columns.ROLLUP_COLUMNS,
        *add_suffixes(columns.ROLLUP_CHANGES, "_psec"),
    ]
    return select_output_columns(
        with_rates(write_result.rows, history.catalog.differenced), output_columns, full
    )


def rollup_hour(
    spark: SparkSession, data_dir: str, output: str | None = None, full: bool = False
) -> DataFrame:
    """Write hourly maximum values and summed deltas, and return them with time-weighted rates."""
    return _materialize_rollup(spark, data_dir, "hour", output, full)


def rollup_day(
    spark: SparkSession, data_dir: str, output: str | None = None, full: bool = False
) -> DataFrame:
    """Write daily maximum values and summed deltas, and return them with time-weighted rates."""
    return _materialize_rollup(spark, data_dir, "day", output, full)


def rollup_mean_rate(
    spark: SparkSession, data_dir: str, full: bool = False
) -> DataFrame:
    """Return hourly and daily rates as unweighted means of the sample rates."""
    history = read_history(spark, data_dir)
    bucket_columns = ["source", "grain", "ts", "id", "samples", "ts_diff_seconds"]
    df = mean_rates(history.rates(), history.catalog.differenced)
    return select_output_columns(
        df, [*bucket_columns, *add_suffixes(columns.RATED_METRICS, "_psec")], full
    )


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the hourly rollup into metric name and value pairs."""
    history = read_history(spark, data_dir)
    return reshape.to_long(history.rollups(["hour"]), history.catalog)


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly history as one row per server and metric."""
    history = read_history(spark, data_dir)
    return reshape.build_metric_history(history.rollups(["hour"]), history.catalog)
