"""Retention job: delete expired snapshots and dependent data. Rollups are kept indefinitely."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from fleetpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    timestamp_literal,
)
from fleetpulse.jobs.snapshots import PURGED_BEFORE
from fleetpulse.operators.periods import TimeRange, collect_time_ranges
from fleetpulse.operators.timeline import build_period_index
from fleetpulse.session import materialized
from fleetpulse.sources import tables
from fleetpulse.sources.store import Store

DEFAULT_RETENTION_DAYS = 182

_SNAPSHOT_RETENTION_TABLES = (
    tables.SAMPLES,
    tables.DUMP_LINES,
    tables.DUMPED_SNAPSHOTS,
    tables.POLL_FRAGMENTS,
    tables.STREAMED_SNAPSHOTS,
    tables.CLOSED_ACTIVITY_PERIODS,
)

# A state row can no longer be extended once the snapshot at this column's timestamp is purged.
_EXPIRY_COLUMN_BY_TABLE = {
    tables.PENDING_ALERTS: "end_ts",
    tables.OPEN_ACTIVITY_PERIODS: "last_ts",
}


def get_retention_cutoff(now: datetime, days: int) -> datetime:
    """Return the earliest timestamp to retain."""
    if days < 1:
        raise ValueError(f"retention must be at least 1 day, not {days}")
    return now - timedelta(days=days)


def purge(store: Store, now: datetime, days: int = DEFAULT_RETENTION_DAYS) -> None:
    """Delete snapshots more than `days` days older than `now`, along with their alerts."""
    cutoff = get_retention_cutoff(now, days)
    for table in _SNAPSHOT_RETENTION_TABLES:
        store.delete_before(table, cutoff)
    if not store.has(tables.SNAPSHOTS):
        return
    boundary_df = store.read_during(
        tables.SNAPSHOTS, _get_boundary_spans(store, cutoff)
    )
    if not store.delete_before(tables.SNAPSHOTS, cutoff):
        return
    store.properties[PURGED_BEFORE] = epoch_micros(cutoff)
    _save_boundary_snapshots(
        store, boundary_df.filter(f"ts < {timestamp_literal(cutoff)}"), cutoff
    )
    _reindex_oldest_day(store, cutoff)
    if store.has_files(tables.ALERT_LOG):
        purge_alerts(store, store.read(tables.DAY_INDEX), cutoff)
    for table, expiry_column in _EXPIRY_COLUMN_BY_TABLE.items():
        is_retained = expr(f"{expiry_column} >= {timestamp_literal(cutoff)}")
        if store.has(table) and not store.read(table).filter(~is_retained).isEmpty():
            store.replace(table, store.read(table).filter(is_retained))


def purge_alerts(store: Store, day_index_df: DataFrame, cutoff: datetime) -> None:
    """Delete logged alerts whose id is below their source's minimum id in `day_index_df`.

    The index covers snapshots from `cutoff` onward, so only earlier alerts are scanned. A source
    with no remaining snapshots keeps its alerts. The join key is source and day, which avoids skew
    from sources with many alerts.
    """
    min_ids_df = day_index_df.groupBy("source").agg(F.min("min_id").alias("_floor"))
    old_alerts_df = store.read(tables.ALERT_LOG, end=cutoff)
    days_df = (
        build_period_index(old_alerts_df)
        .join(min_ids_df, "source")
        .filter("min_id < _floor")
    )
    expired_df = old_alerts_df.join(
        days_df.selectExpr("source AS _source", "ts AS _midnight", "_floor"),
        expr(f"source = _source AND {floor_to('ts', DAY)} = _midnight AND id < _floor"),
        "semi",
    )
    expires_soon = f"ts < {timestamp_literal(cutoff + timedelta(hours=6))}"
    store.delete(tables.ALERT_LOG, materialized(expired_df), apart=expires_soon)


def _get_boundary_spans(store: Store, cutoff: datetime) -> list[TimeRange]:
    """Return time ranges for the cutoff day and each source's last indexed snapshot before it."""
    cutoff_micros = epoch_micros(cutoff)
    midnight = cutoff_micros - cutoff_micros % (DAY * MICROS_PER_SECOND)
    days_df = store.read(tables.DAY_INDEX, end=from_epoch_micros(midnight))
    return [
        *collect_time_ranges(
            days_df.groupBy("source").agg(F.max("last_ts").alias("ts"))
        ),
        (midnight, cutoff_micros),
    ]


def _save_boundary_snapshots(
    store: Store, purged_df: DataFrame, cutoff: datetime
) -> None:
    if store.has(tables.PURGE_BOUNDARY):
        purged_df = purged_df.unionByName(
            store.read(tables.PURGE_BOUNDARY), allowMissingColumns=True
        )
    in_cutoff_hour = expr(f"ts >= {floor_to(timestamp_literal(cutoff), HOUR)}")
    rank = row_number().over(Window.partitionBy("source").orderBy(desc("ts")))
    latest_prior_df = (
        purged_df.filter(~in_cutoff_hour).withColumn("_rank", rank).filter("_rank = 1")
    )
    store.replace(
        tables.PURGE_BOUNDARY,
        purged_df.filter(in_cutoff_hour).union(latest_prior_df.drop("_rank")),
    )


def _reindex_oldest_day(store: Store, cutoff: datetime) -> None:
    next_midnight = cutoff + timedelta(
        microseconds=-epoch_micros(cutoff) % (DAY * MICROS_PER_SECOND)
    )
    store.delete_before(tables.DAY_INDEX, cutoff)
    if next_midnight > cutoff:
        oldest_day_df = build_period_index(
            store.read(tables.SNAPSHOTS, cutoff, next_midnight)
        )
        store.append(tables.DAY_INDEX, oldest_day_df)
