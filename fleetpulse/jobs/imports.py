"""Migration of existing installations into the fleet's store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import timestamp_literal
from fleetpulse.history import (
    History,
    StoredHistory,
    has_active_rollups,
    rollups_enabled,
)
from fleetpulse.jobs.rollups import backfill_rollups, refresh_rollups
from fleetpulse.jobs.snapshots import import_history, get_stored_catalog
from fleetpulse.operators.schema import conform_to_schema
from fleetpulse.operators.snapshots import deduplicate_snapshots
from fleetpulse.sources.exports import read_exports
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import REJECTED_LINES, ROLLUPS, SNAPSHOTS


def import_exports(
    store: Store, export_dir: str, now: datetime, delimiter: str = "\t"
) -> None:
    """Import the snapshots in `export_dir` and update the rollups. The import is idempotent."""
    exports = read_exports(store.spark, export_dir, delimiter)
    store.insert_new(REJECTED_LINES, exports.rejected)
    snapshots = deduplicate_snapshots(
        exports.snapshots.withColumn("loaded_at", expr(timestamp_literal(now)))
    )
    inserted = import_history(store, History.of(snapshots))
    if has_active_rollups(store):
        refresh_rollups(store, StoredHistory.open(store), inserted.rows)
    elif rollups_enabled(store):
        backfill_rollups(store, StoredHistory.open(store))


def summarize_import(store: Store) -> DataFrame:
    """Return per-source statistics for reconciling the store with the installation it replaces."""
    metrics = get_stored_catalog(store).metrics
    counts_sql = f"CAST(array({', '.join(f'count({quoted(m)})' for m in metrics)}) AS ARRAY<BIGINT>)"
    max_join_size_sql = "max(max_join_size)" if "max_join_size" in metrics else "NULL"
    snapshot_agg_exprs = [
        *("count(*) AS imported", "min(ts) AS first_ts", "max(ts) AS last_ts"),
        "max(id) AS id_latest",
        f"bigint(size(array_remove({counts_sql}, 0L))) AS metrics",
        f"aggregate({counts_sql}, 0L, (total, more) -> total + more) AS stored_values",
        f"CAST({max_join_size_sql} AS DECIMAL(20, 0)) AS max_join_size",
    ]
    daily_rollups = conform_to_schema(
        store.read(ROLLUPS["day"]), "source string, questions_diff bigint"
    )
    aggregations = [
        (store.read(SNAPSHOTS), snapshot_agg_exprs),
        (store.read(ROLLUPS["hour"]), ["count(*) AS hour_rows"]),
        (
            daily_rollups,
            ["count(*) AS day_rows", "try_sum(questions_diff) AS questions_total"],
        ),
    ]
    summaries = (
        df.groupBy("source").agg(*map(expr, exprs)) for df, exprs in aggregations
    )
    joined = reduce(lambda left, right: left.join(right, "source", "left"), summaries)
    return joined.fillna(0, ["hour_rows", "day_rows"])
