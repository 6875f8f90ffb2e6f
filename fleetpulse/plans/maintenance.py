"""Queries that run a maintenance job on a scratch copy of the history and return the result."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from fleetpulse.catalog import SNAPSHOT_COLUMNS, Catalog
from fleetpulse.functions.times import timestamp_literal
from fleetpulse.history import History, StoredHistory, read_rollups
from fleetpulse.jobs import retention
from fleetpulse.jobs.collect import (
    CollectOptions,
    assemble_polls,
    collect,
    summarize_cycle,
)
from fleetpulse.jobs.deploy import build_column_report, deploy, build_target_catalog
from fleetpulse.jobs.rollups import BUCKET_KEY, backfill_rollups, refresh_rollups
from fleetpulse.jobs.snapshots import (
    append_polls,
    ensure_snapshot_table,
    import_history,
    import_shifted_history,
    get_stored_catalog,
)
from fleetpulse.operators import alerts, rollups
from fleetpulse.operators.custom import unpivot_custom_metrics
from fleetpulse.operators.kpis import build_custom_kpis
from fleetpulse.operators.snapshots import deduplicate_polls
from fleetpulse.plans import columns, defaults
from fleetpulse.plans.alerts import read_watch
from fleetpulse.plans.common import (
    filter_history,
    select_output_columns,
    read_history,
    writing,
)
from fleetpulse.session import materialized
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import ALERT_LOG, DAY_INDEX, SNAPSHOTS


@contextmanager
def _open_scratch_store(inputs: Inputs, with_rollups: bool = False) -> Iterator[Store]:
    """Yield a scratch store loaded with the input snapshots, committing changes on exit."""
    with writing(inputs) as store:
        import_history(store, read_history(inputs.spark, inputs.folder))
        if with_rollups:
            backfill_rollups(store, StoredHistory.open(store))
        store.commit()
        yield store


def read_snapshots(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = defaults.RANGE_START,
    end: datetime | None = defaults.RANGE_END,
    full: bool = False,
) -> DataFrame:
    """Store the history, then read the snapshots in a time range. Either bound may be None."""
    with _open_scratch_store(Inputs(spark, data_dir)) as store:
        df = store.read(SNAPSHOTS, start, end)
    return select_output_columns(df, [*SNAPSHOT_COLUMNS, *columns.STORED_METRICS], full)


def append_snapshots(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.COLLECT_TIME,
    full: bool = False,
) -> DataFrame:
    """Append the raw polls and return all snapshots, flagging appended rows with `is_new`."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    with _open_scratch_store(inputs) as store:
        ensure_snapshot_table(
            store, Catalog({**get_stored_catalog(store).kinds, **catalog.kinds})
        )
        existing_df = store.read(SNAPSHOTS)
        polls_df = deduplicate_polls(
            assemble_polls(store, inputs, catalog, with_custom=False)
        )
        append_result = append_polls(store, materialized(polls_df), now)
    df = existing_df.withColumn("is_new", lit(False)).union(
        append_result.rows.withColumn("is_new", lit(True))
    )
    return select_output_columns(
        df, ["source", "ts", "id", "is_new", *columns.APPENDED_METRICS], full
    )


def purge_snapshots(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    days: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention and count the purged and retained snapshots per server."""
    retention.get_retention_cutoff(now, days)
    with _open_scratch_store(Inputs(spark, data_dir)) as store:
        initial_counts_df = store.read(DAY_INDEX).select("source", "snapshots")
        retention.purge(store, now, days)
    retained_df = store.read(SNAPSHOTS).select("source", "ts", "id")
    return (
        initial_counts_df.unionByName(retained_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            (F.sum("snapshots") - count("ts")).alias("purged"),
            count("ts").alias("kept"),
            F.min("ts").alias("oldest_ts"),
            F.min("id").alias("smallest_id"),
        )
    )


def purge_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    days: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Purge the alert firings of expired snapshots and return the remaining alert log."""
    alert_context = read_watch(spark, data_dir)
    cutoff = retention.get_retention_cutoff(now, days)
    retained_history = filter_history(
        alert_context.history, f"ts >= {timestamp_literal(cutoff)}"
    )
    with writing(Inputs(spark, data_dir)) as store:
        store.append(
            ALERT_LOG,
            alerts.build_firing_log(alert_context.verdicts(), alert_context.rules),
        )
        store.commit()
        retention.purge_alerts(store, retained_history.days(), cutoff)
    return store.read(ALERT_LOG).drop("start_ts")


def _filter_loaded_before(history: History, last_run: datetime) -> History:
    return filter_history(history, f"loaded_at < {timestamp_literal(last_run)}")


def _flag_rollups(
    store: Store, buckets_df: DataFrame, flag_column: str, full: bool
) -> DataFrame:
    df = read_rollups(store).join(
        buckets_df.withColumn(flag_column, lit(True)), BUCKET_KEY, "left"
    )
    return select_output_columns(
        df.fillna({flag_column: False}),
        [*BUCKET_KEY, flag_column, *columns.ROLLUP_COLUMNS],
        full,
    )


def missing_buckets(
    spark: SparkSession, data_dir: str, last_run: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Return the hour and day buckets that have samples now but no rollup as of `last_run`."""
    history = read_history(spark, data_dir)
    existing_buckets_df = rollups.count_samples_per_bucket(
        _filter_loaded_before(history, last_run).snapshots
    )
    return rollups.find_missing_buckets(history.snapshots, existing_buckets_df)


def backfill_rollup(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = defaults.LAST_RUN,
    full: bool = False,
) -> DataFrame:
    """Build rollups as of `last_run`, then backfill missing buckets. Existing rows are unchanged."""
    history = read_history(spark, data_dir)
    with writing(Inputs(spark, data_dir)) as store:
        backfill_rollups(store, _filter_loaded_before(history, last_run))
        store.commit()
        backfilled_df = backfill_rollups(store, history)
    return _flag_rollups(store, backfilled_df, "backfilled", full)


def refresh_rollup(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = defaults.LAST_RUN,
    full: bool = False,
) -> DataFrame:
    """Build rollups as of `last_run`, then recompute the buckets affected by later loads."""
    history = read_history(spark, data_dir)
    new_snapshots_df = history.snapshots.filter(
        f"loaded_at >= {timestamp_literal(last_run)}"
    )
    with writing(Inputs(spark, data_dir)) as store:
        backfill_rollups(store, _filter_loaded_before(history, last_run))
        store.commit()
        refreshed_df = refresh_rollups(store, history, new_snapshots_df)
    return _flag_rollups(store, refreshed_df, "refreshed", full)


def rebuild_aggregation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    days: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention, rebuild the rollups and label each bucket `lost`, `changed` or `same`."""
    with _open_scratch_store(Inputs(spark, data_dir), with_rollups=True) as store:
        previous_df = read_rollups(store).selectExpr(
            *BUCKET_KEY, "ts_diff_seconds AS seconds_before"
        )
        retention.purge(store, now, days)
        deploy(store, get_stored_catalog(store), rebuild=True)
    outcome = (
        when(isnull("id"), "lost")
        .when(col("ts_diff_seconds") != col("seconds_before"), "changed")
        .otherwise("same")
    )
    return previous_df.join(read_rollups(store), BUCKET_KEY, "left").select(
        *BUCKET_KEY,
        outcome.alias("outcome"),
        "id",
        "ts_diff_seconds",
        "questions",
        "questions_diff",
    )


def deploy_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store to the target catalog and report the action taken for each metric."""
    inputs = Inputs(spark, data_dir)
    with _open_scratch_store(inputs) as store:
        previous_catalog = Catalog.of_columns(
            get_stored_catalog(store).metrics, inputs.catalog().kinds
        )
        ensure_snapshot_table(store, previous_catalog)
        deploy(store, build_target_catalog(store, inputs))
    return build_column_report(store, previous_catalog)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return migrated snapshots: new metrics are null and deleted custom metrics are dropped."""
    inputs = Inputs(spark, data_dir)
    with _open_scratch_store(inputs) as store:
        deploy(store, build_target_catalog(store, inputs), rollups=False)
    return store.read(SNAPSHOTS)


def collect_cycle(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.COLLECT_TIME,
    days: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Run a full collection cycle on the raw polls and summarize the store per server."""
    inputs = Inputs(spark, data_dir)
    with _open_scratch_store(inputs, with_rollups=True) as store:
        cycle = collect(store, inputs, now, CollectOptions(retention_days=days))
    return summarize_cycle(store, cycle, totals=("questions", "custom_2"))


def custom_query_rollout(
    spark: SparkSession, data_dir: str, now: datetime = defaults.COLLECT_TIME
) -> DataFrame:
    """Deploy and collect, then report every custom query at every grain.

    `is_new` flags queries that had no column before the deployment.
    """
    inputs = Inputs(spark, data_dir)
    with _open_scratch_store(inputs) as store:
        previous_metrics = get_stored_catalog(store).kinds
        deploy(store, build_target_catalog(store, inputs))
        collect(store, inputs, now, CollectOptions(None, inventory=False, alerts=False))
    custom_ids = [query.custom_id for query in inputs.custom_queries()]
    report_df = StoredHistory.open(store).report(build_custom_kpis(custom_ids))
    is_new = col("custom_id").isin(
        [
            custom_id
            for custom_id in custom_ids
            if f"custom_{custom_id}" not in previous_metrics
        ]
    )
    return unpivot_custom_metrics(report_df, custom_ids).select(
        *BUCKET_KEY,
        "custom_id",
        is_new.alias("is_new"),
        "custom_value",
        "custom_psec",
        "custom_time",
    )


def shift_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = defaults.REPLAY_TIME,
) -> DataFrame:
    """Write the history with timestamps shifted forward by whole weeks for replay."""
    with writing(Inputs(spark, data_dir), output) as store:
        return import_shifted_history(store, read_history(spark, data_dir), now)
