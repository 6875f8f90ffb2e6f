"""Queries that transform raw polls into readings and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.collect import assemble_polls
from fleetpulse.operators import custom, hosts, readings
from fleetpulse.operators.replication import extract_replication_metrics
from fleetpulse.plans.columns import ASSEMBLED_METRICS
from fleetpulse.plans.common import select_output_columns, writing
from fleetpulse.session import staged
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.tables import REJECTED_READINGS, REJECTED_RESULTS


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each poll's status variables with normalized names, excluding those never stored."""
    return readings.extract_status_values(
        Inputs(spark, data_dir).table("variable_dumps")
    )


def ingest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each poll's catalogued settings and string-valued server attributes."""
    inputs = Inputs(spark, data_dir)
    return readings.extract_setting_values(
        inputs.table("variable_dumps"), inputs.catalog()
    )


def normalize_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse status and setting values as integers, also writing failures to a reject table."""
    inputs = Inputs(spark, data_dir)
    parsed_df = staged(
        readings.extract_readings(inputs.table("variable_dumps"), inputs.catalog())
    )
    with writing(inputs, output) as store:
        store.insert_new(REJECTED_READINGS, readings.get_rejected_readings(parsed_df))
    return parsed_df.filter("name IS NOT NULL").drop("raw_value")


def ingest_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine master and replica status into one row of metrics per poll."""
    return extract_replication_metrics(
        Inputs(spark, data_dir).table("replication_dumps")
    )


def ingest_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract CPU ticks and the core count for each poll."""
    return hosts.cpu_ticks(Inputs(spark, data_dir).table("os_captures"))


def ingest_loadavg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the one-minute load average for each poll, in thousandths."""
    return hosts.load_average(Inputs(spark, data_dir).table("os_captures"))


def ingest_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract memory and swap sizes for each poll."""
    return hosts.memory_sizes(Inputs(spark, data_dir).table("os_captures"))


def ingest_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract paging and swap counters for each poll."""
    return hosts.paging_counters(Inputs(spark, data_dir).table("os_captures"))


def ingest_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk usage of the root, datadir and tmpdir mount points for each poll."""
    inputs = Inputs(spark, data_dir)
    return hosts.compute_disk_usage(
        inputs.table("mount_stats"), inputs.table("variable_dumps")
    )


def custom_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse enabled custom query results as integers, writing invalid ones to a reject table."""
    inputs = Inputs(spark, data_dir)
    results_df = staged(
        custom.validate_results(inputs.table("custom_results"), inputs.custom_queries())
    )
    with writing(inputs, output) as store:
        store.insert_new(REJECTED_RESULTS, custom.get_rejected_results(results_df))
    return results_df


def assemble_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None, full: bool = False
) -> DataFrame:
    """Combine each poll's inputs into one row with a column per catalogued metric."""
    inputs = Inputs(spark, data_dir)
    with writing(inputs, output) as store:
        polls_df = assemble_polls(store, inputs, inputs.catalog(), with_custom=False)
    return select_output_columns(polls_df, ["source", "ts", *ASSEMBLED_METRICS], full)
