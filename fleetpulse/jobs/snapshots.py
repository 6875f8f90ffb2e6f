"""Append snapshots to a store, deduplicating by source and second. The first write wins."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from fleetpulse.catalog import Catalog
from fleetpulse.functions.times import DAY, from_epoch_micros, timestamp_literal
from fleetpulse.history import METRIC_KINDS, History
from fleetpulse.operators.periods import last_period_predicate, align_time_ranges
from fleetpulse.operators.snapshots import latest_marks, with_shifted_ts, with_next_ids
from fleetpulse.operators.timeline import merge_period_indexes, build_period_index
from fleetpulse.sources.store import Store, WriteResult
from fleetpulse.sources.tables import (
    DAY_INDEX,
    PURGE_BOUNDARY,
    REJECTED_SNAPSHOTS,
    SNAPSHOTS,
)

# Store property holding the cutoff before which the retention job has deleted snapshots.
PURGED_BEFORE = "purged_before"


def get_stored_catalog(store: Store) -> Catalog:
    return Catalog(store.properties.get(METRIC_KINDS, {}))


def ensure_snapshot_table(store: Store, catalog: Catalog) -> None:
    """Create the snapshot table, or update its schema to exactly the metrics in `catalog`."""
    store.declare(SNAPSHOTS, catalog.snapshot_schema)
    store.properties[METRIC_KINDS] = dict(catalog.kinds)


def get_purge_cutoff(store: Store) -> datetime | None:
    micros = store.properties.get(PURGED_BEFORE)
    return None if micros is None else from_epoch_micros(micros)


def with_boundary_snapshots(store: Store, history: History) -> History:
    """Attach purge boundary snapshots to `history` so partly purged hours can be recomputed."""
    return (
        replace(history, earlier=store.read(PURGE_BOUNDARY))
        if store.has(PURGE_BOUNDARY)
        else history
    )


def quarantine_expired(
    store: Store, snapshots_df: DataFrame, reason: str = "after_purge"
) -> DataFrame:
    """Write snapshots older than the purge cutoff to the rejects table as JSON; return the rest.

    Their rollups can no longer be recomputed, and the snapshot table would not retain them.
    """
    cutoff = get_purge_cutoff(store)
    if cutoff is None:
        return snapshots_df
    content = to_json(struct("*"), {"timeZone": "UTC"}).alias("content")
    expired_df = snapshots_df.filter(f"ts < {timestamp_literal(cutoff)}").drop(
        "loaded_at"
    )
    if not expired_df.isEmpty():
        rejected_df = expired_df.select(
            "source", "ts", content, lit(reason).alias("reason")
        )
        store.insert_new(REJECTED_SNAPSHOTS, rejected_df)
    return snapshots_df.filter(f"ts >= {timestamp_literal(cutoff)}")


def import_history(store: Store, history: History) -> WriteResult:
    """Import snapshots that already have ids, adding any new metrics to the store's schema."""
    ensure_snapshot_table(
        store, Catalog({**history.catalog.kinds, **get_stored_catalog(store).kinds})
    )
    retained_df = quarantine_expired(store, history.snapshots)
    return _append_snapshots(
        store, store.unstored(SNAPSHOTS, retained_df, keys_first=True)
    )


def import_shifted_history(store: Store, history: History, now: datetime) -> DataFrame:
    """Import a history shifted forward by whole weeks and return the old and new timestamps."""
    shifted_df = with_shifted_ts(history.snapshots, history.days(), now)
    import_history(
        store, History(shifted_df.withColumn("ts", col("shifted_ts")), history.catalog)
    )
    return shifted_df.select("source", "ts", "id", "weeks", "shifted_ts")


def append_polls(store: Store, polls_df: DataFrame, now: datetime) -> WriteResult:
    """Assign ids to new polls and append them. This operation is idempotent.

    `polls_df` must have one row per source and second. It is read several times and should be
    materialized.
    """
    new_df = store.unstored(SNAPSHOTS, quarantine_expired(store, polls_df))
    numbered_df = with_next_ids(new_df, latest_marks(store.read(DAY_INDEX)))
    return _append_snapshots(
        store, numbered_df.withColumn("loaded_at", expr(timestamp_literal(now)))
    )


def _append_snapshots(store: Store, snapshots_df: DataFrame) -> WriteResult:
    """Append snapshots and update the day index without reading existing snapshots."""
    result = store.append(SNAPSHOTS, snapshots_df)
    if result:
        new_index_df = build_period_index(result.rows)
        stored_index_df = store.read_during(
            DAY_INDEX, align_time_ranges(result.spans, DAY)
        )
        merged_df = merge_period_indexes(
            stored_index_df.join(new_index_df, ["source", "ts"], "semi"), new_index_df
        )
        store.upsert(DAY_INDEX, merged_df, last_period_predicate(result.spans, DAY))
    return result
