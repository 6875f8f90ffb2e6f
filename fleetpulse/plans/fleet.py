"""Fleet-wide queries: configuration, restarts, rankings, topology and capacity models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs.inventory import update_inventory
from fleetpulse.operators import (
    clusters,
    coverage,
    fleet,
    forecasts,
    processes,
    replication,
    settings,
    traffic,
)
from fleetpulse.operators.samples import with_rates
from fleetpulse.plans.columns import TRAFFIC_METRICS, CORRELATION_TARGET_KPIS
from fleetpulse.plans.common import read_history, read_reported_history, writing
from fleetpulse.plans.defaults import TRAIN_UNTIL
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.tables import ATTRIBUTE_PERIODS

PERCENTILE_KPIS = (
    "questions_psec",
    "threads_running",
    "os_cpu_utilization_percent",
    "seconds_behind_master",
)


def _read_statement_rates(
    spark: SparkSession, data_dir: str, grain: str = "sample"
) -> DataFrame:
    history = read_history(spark, data_dir).only(["questions"])
    deltas_df = history.samples() if grain == "sample" else history.rollups([grain])
    return with_rates(deltas_df, ["questions"])


def setting_changes(
    spark: SparkSession, data_dir: str, by_id: bool = False
) -> DataFrame:
    """Return each server's configuration changes with their old and new values."""
    history = replace(read_history(spark, data_dir), by_id=by_id)
    names = history.catalog.settings
    return settings.detect_setting_changes(
        history.only(names).pairs(names), history.catalog
    )


def server_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build validity periods for each server's version, hostname, directories and SQL mode."""
    inputs = Inputs(spark, data_dir)
    with writing(inputs, output) as store:
        update_inventory(store, inputs.table("variable_dumps"), inputs.catalog())
    return store.read(ATTRIBUTE_PERIODS)


def setting_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and slow query rates in the hour before and after each setting change."""
    history = read_history(spark, data_dir)
    return settings.compute_change_impact(history.snapshots, history.catalog)


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers whose current settings differ from the fleet's most common values."""
    history = read_history(spark, data_dir)
    return settings.detect_config_drift(history.snapshots, history.catalog)


def restart_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server restart with an upper bound on its downtime."""
    return fleet.detect_restarts(read_history(spark, data_dir).snapshots)


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per server and day: collection gaps, lost writes and late loads."""
    return coverage.compute_collection_health(read_history(spark, data_dir).snapshots)


def metric_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that a server has stopped reporting although it is still polled."""
    history = read_history(spark, data_dir)
    return coverage.find_stale_metrics(history.snapshots, history.catalog.metrics)


def fleet_top_servers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's top servers by statement rate, with their share of fleet statements."""
    return fleet.rank_busiest_servers(
        _read_statement_rates(spark, data_dir, "day"), places
    )


def fleet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide statement counts and network bytes into hourly buckets."""
    history = read_history(spark, data_dir).only(TRAFFIC_METRICS)
    return traffic.compute_hourly_traffic(history.samples(), history.catalog.metrics)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that correlate with each server's CPU usage, slow queries and replication lag."""
    history = read_reported_history(spark, data_dir)
    rate_names = [kpi.name for kpi in history.kpis if kpi.name.endswith("_psec")]
    kpis = [
        kpi
        for kpi in history.kpis
        if kpi.name in (*CORRELATION_TARGET_KPIS, *rate_names)
    ]
    return traffic.find_correlations(
        history.report(kpis, ["sample"]), CORRELATION_TARGET_KPIS, rate_names
    )


def fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily median and tail percentiles of load, CPU usage and replica lag."""
    history = read_history(spark, data_dir)
    kpis = [kpi for kpi in history.kpis if kpi.name in PERCENTILE_KPIS]
    return fleet.compute_daily_percentiles(
        history.report(kpis, ["sample"]), PERCENTILE_KPIS
    )


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose load is an outlier for that server, weekday and hour."""
    return fleet.detect_weekly_anomalies(_read_statement_rates(spark, data_dir))


def replication_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replica's root master and cumulative replication lag."""
    dumps_df = Inputs(spark, data_dir).table("replication_dumps")
    return replication.resolve_replication_chains(
        replication.get_current_masters(dumps_df)
    )


def failover_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change of a replica's master, with the lag before and after."""
    return replication.detect_failovers(
        Inputs(spark, data_dir).table("replica_history")
    )


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct client hosts for each server, per day and overall."""
    return processes.estimate_distinct_clients(
        Inputs(spark, data_dir).table("process_lists")
    )


def frequent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent normalized statements in the process lists."""
    return processes.find_frequent_statements(
        Inputs(spark, data_dir).table("process_lists")
    )


def workload_clusters(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Cluster servers by daily load profile for capacity and maintenance planning."""
    profiles_df = clusters.compute_daily_profiles(
        _read_statement_rates(spark, data_dir)
    )
    return clusters.cluster_workloads(profiles_df, groups)


def load_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return each server's predicted and actual hourly statement rates for the holdout period."""
    return forecasts.forecast_load(
        _read_statement_rates(spark, data_dir, "hour"), train_until
    )


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each server's data volume is full at its recent growth rate."""
    history = read_history(spark, data_dir)
    return forecasts.forecast_disk_full(history.snapshots, history.days())


def cpu_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CPU time per read, write and table scan for each machine size."""
    return forecasts.fit_cpu_cost_model(read_history(spark, data_dir).snapshots)
