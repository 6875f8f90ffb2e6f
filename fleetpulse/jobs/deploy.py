"""Deployment: create a store or migrate its schema to the target metric catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.catalog import Catalog, reported_name
from fleetpulse.config import create_lookup_table
from fleetpulse.functions.text import quoted, text_literal
from fleetpulse.history import ROLLUPS_PAUSED, StoredHistory, has_active_rollups
from fleetpulse.jobs.rollups import backfill_rollups, refresh_rollups
from fleetpulse.jobs.snapshots import ensure_snapshot_table, get_stored_catalog
from fleetpulse.operators.schema import (
    MAX_METRICS,
    discover_reported_metrics,
    upgrade_catalog,
    wanted_metrics,
)
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import PURGE_BOUNDARY, ROLLUPS, SNAPSHOTS


def build_target_catalog(
    store: Store, inputs: Inputs, max_metrics: int = MAX_METRICS
) -> Catalog:
    """Combine configured and custom metrics, adding server-reported ones up to `max_metrics`."""
    configured = wanted_metrics(inputs.catalog(), (), inputs.custom_queries())
    columns = upgrade_catalog(get_stored_catalog(store), configured).metrics
    reported = discover_reported_metrics(
        inputs.table("variable_dumps"), columns, max_metrics
    )
    return wanted_metrics(configured, reported, ())


def is_deployed(store: Store, target_catalog: Catalog) -> bool:
    stored_catalog = get_stored_catalog(store)
    return (
        store.has(SNAPSHOTS)
        and upgrade_catalog(stored_catalog, target_catalog) == stored_catalog
    )


def deploy(
    store: Store, target_catalog: Catalog, rollups: bool = True, rebuild: bool = False
) -> None:
    """Add the target columns, drop those of deleted custom queries, and backfill the rollups.

    If `rollups` is False, rollup updates are paused: existing tables are left unchanged and reports
    aggregate on demand until a later deploy catches up. Only `rebuild` drops the tables, which
    loses buckets older than the retained snapshots. The new metric list is committed atomically
    with the tables, so an interrupted deploy is safe to retry.
    """
    ensure_snapshot_table(
        store, upgrade_catalog(get_stored_catalog(store), target_catalog)
    )
    if rebuild:
        for table in (*ROLLUPS.values(), PURGE_BOUNDARY):
            store.drop(table)
    history = StoredHistory.open(store)
    if not rollups:
        store.properties[ROLLUPS_PAUSED] = True
    elif store.properties.pop(ROLLUPS_PAUSED, False) and has_active_rollups(store):
        refresh_rollups(store, history, history.snapshots)
    else:
        backfill_rollups(store, history)


def build_column_report(store: Store, old_catalog: Catalog) -> DataFrame:
    """Report each metric's schema change since `old_catalog` and its current non-null counts."""
    new_catalog = get_stored_catalog(store)
    tables_by_column = {"stored_values": SNAPSHOTS}
    if has_active_rollups(store):
        tables_by_column |= {
            f"{grain}_values": table for grain, table in ROLLUPS.items()
        }

    def classify_change(metric: str) -> str:
        if metric not in new_catalog.kinds:
            return "dropped"
        return "kept" if metric in old_catalog.kinds else "added"

    report = create_lookup_table(
        store.spark,
        (
            {
                "metric": reported_name(metric),
                "kind": kind,
                "action": classify_change(metric),
            }
            for metric, kind in {**old_catalog.kinds, **new_catalog.kinds}.items()
        ),
        "metric string, kind string, action string",
    )
    counts_sql = ", ".join(
        f"{text_literal(reported_name(name))}, count({quoted(name)})"
        for name in new_catalog.metrics
    )
    for column, table in tables_by_column.items():
        counts = store.read(table).selectExpr(
            f"explode(map({counts_sql})) AS (metric, {column})"
        )
        report = report.unionByName(counts, allowMissingColumns=True)
    return report.groupBy("metric").agg(
        *(F.max(name).alias(name) for name in report.columns[1:])
    )
