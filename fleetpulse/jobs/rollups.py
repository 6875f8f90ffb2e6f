"""Backfill and refresh the stored hourly and daily rollups.

Rollups are the only record of purged snapshots, so their columns and buckets are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetpulse.catalog import COUNTER, Catalog
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import DAY, HOUR, floor_to
from fleetpulse.history import History, read_rollups
from fleetpulse.jobs.snapshots import with_boundary_snapshots
from fleetpulse.operators.periods import (
    Periods,
    TimeRange,
    last_period_predicate,
    collect_time_ranges,
    align_time_ranges,
)
from fleetpulse.operators.rollups import find_missing_buckets, rollup
from fleetpulse.operators.timeline import link_periods
from fleetpulse.session import materialized
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import ROLLUPS

BUCKET_KEY = ["source", "grain", "ts"]

_HOURS, _DAYS = ROLLUPS["hour"], ROLLUPS["day"]


def ensure_rollup_tables(store: Store, catalog: Catalog) -> None:
    """Create the rollup tables, or add any missing value and delta columns from `catalog`."""
    stored_catalog = _get_rollup_catalog(store)
    counter_kinds = dict.fromkeys(stored_catalog.differenced, COUNTER)
    schema = Catalog(
        {**stored_catalog.kinds, **catalog.kinds, **counter_kinds}
    ).rollup_schema
    for table in ROLLUPS.values():
        store.declare(table, schema)


def backfill_rollups(store: Store, history: History) -> DataFrame:
    """Insert missing buckets that have samples and return their keys. Others are unchanged."""
    ensure_rollup_tables(store, history.catalog)
    if not any(map(store.has_files, ROLLUPS.values())):
        time_ranges = collect_time_ranges(history.days(), "first_ts", "last_ts")
        return _upsert_hourly_and_daily_rollups(
            store, history.catalog, history.samples(), time_ranges
        )

    missing_df = materialized(
        find_missing_buckets(history.snapshots, read_rollups(store)).select(BUCKET_KEY)
    )
    if not missing_df.isEmpty():
        days_df = link_periods(history.days()).join(
            _get_distinct_days(missing_df), ["source", "ts"], "semi"
        )
        samples_df = history.samples_in(
            Periods.of(days_df.select("source", "ts", "prev_ts"))
        )
        rollups_df = materialized(
            rollup(samples_df, history.catalog).join(missing_df, BUCKET_KEY, "semi")
        )
        for grain, table in ROLLUPS.items():
            store.append(table, rollups_df.filter(rollups_df.grain == grain))
    return missing_df


def refresh_rollups(
    store: Store, history: History, new_snapshots_df: DataFrame
) -> DataFrame:
    """Recompute the buckets affected by `new_snapshots_df` and return their keys.

    `history` must already contain the new snapshots. A late-arriving snapshot also changes the
    sample of the next snapshot, regardless of the gap between them.
    """
    ensure_rollup_tables(store, history.catalog)
    history = with_boundary_snapshots(store, history)
    hours = Periods.of(history.touched_hours(new_snapshots_df), HOUR)
    return _upsert_hourly_and_daily_rollups(
        store, history.catalog, history.samples_in(hours), hours.spans
    )


def _get_rollup_catalog(store: Store) -> Catalog:
    return Catalog.of_rollups(store.schema(_HOURS).names if store.has(_HOURS) else [])


def _upsert_hourly_and_daily_rollups(
    store: Store,
    catalog: Catalog,
    samples_df: DataFrame,
    time_ranges: Sequence[TimeRange],
) -> DataFrame:
    """Upsert hourly rollups of `samples_df`, then re-aggregate their days from the hourly table.

    The latest hour and day are stored separately, so the next poll rewrites no other bucket.
    """
    join_keys = ["source", "ts"]
    had_hourly_data = store.has_files(_HOURS)
    hourly_df = rollup(samples_df, catalog, ["hour"])
    if retired_columns := set(store.schema(_HOURS).names) - set(hourly_df.columns):
        stored_df = store.read_during(_HOURS, time_ranges).selectExpr(
            *join_keys, *map(quoted, retired_columns)
        )
        hourly_df = hourly_df.join(stored_df, join_keys, "left")
    hourly_result = store.upsert(
        _HOURS, hourly_df, last_period_predicate(time_ranges, HOUR)
    )
    hourly_df = hourly_result.rows
    if had_hourly_data:
        hourly_df = (
            store.read_during(_HOURS, align_time_ranges(time_ranges, DAY))
            .selectExpr("*", f"{floor_to('ts', DAY)} AS _midnight")
            .join(
                _get_distinct_days(hourly_result.rows).toDF("source", "_midnight"),
                ["source", "_midnight"],
                "semi",
            )
        )
    daily_result = store.upsert(
        _DAYS,
        rollup(hourly_df, _get_rollup_catalog(store), ["day"]),
        last_period_predicate(time_ranges, DAY),
    )
    return hourly_result.rows.selectExpr("source", "'hour' AS grain", "ts").union(
        daily_result.rows.selectExpr("source", "'day' AS grain", "ts")
    )


def _get_distinct_days(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.selectExpr("source", f"{floor_to('ts', DAY)} AS ts").distinct()
