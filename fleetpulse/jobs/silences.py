"""Track silences: gaps during which a server sent no snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from fleetpulse.functions.times import from_epoch_micros, timestamp_literal
from fleetpulse.jobs.revisions import apply_row_changes
from fleetpulse.jobs.snapshots import get_purge_cutoff
from fleetpulse.operators.silences import sessionize_snapshots, with_session_gaps
from fleetpulse.session import materialized
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import CLOSED_ACTIVITY_PERIODS, OPEN_ACTIVITY_PERIODS

# Store property holding the fleet's latest event time, used as the current time for silences.
LAST_HEARD = "last_heard"


def record_silences(store: Store, arrived: DataFrame, patience: int) -> None:
    """Merge new snapshots into activity periods, split at gaps longer than `patience` seconds.

    Silences that ended before the earliest new snapshot are neither read nor written.
    """
    min_micros, max_micros = arrived.agg(
        unix_micros(F.min("ts")), unix_micros(F.max("ts"))
    ).first()
    if min_micros is None:
        return
    now_micros = store.properties[LAST_HEARD] = max(
        max_micros, store.properties.get(LAST_HEARD, max_micros)
    )
    reopened_df = store.read(
        CLOSED_ACTIVITY_PERIODS, start=from_epoch_micros(min_micros)
    )
    existing_df = (
        reopened_df.drop("ts")
        .union(store.read(OPEN_ACTIVITY_PERIODS))
        .drop("silent_seconds")
    )
    merged_df = with_session_gaps(
        sessionize_snapshots(arrived, patience, existing_df),
        patience,
        from_epoch_micros(now_micros),
    )
    merged_df = materialized(merged_df.withColumnRenamed("back_at", "ts"))
    apply_row_changes(
        store, CLOSED_ACTIVITY_PERIODS, reopened_df, merged_df.filter("ts IS NOT NULL")
    )
    store.replace(OPEN_ACTIVITY_PERIODS, merged_df.filter("ts IS NULL"))


def stored_silences(store: Store) -> DataFrame:
    """Return the silences that follow retained snapshots. `back_at` is null for ongoing ones."""
    periods_df = store.read(CLOSED_ACTIVITY_PERIODS).unionByName(
        store.read(OPEN_ACTIVITY_PERIODS), allowMissingColumns=True
    )
    if cutoff := get_purge_cutoff(store):
        periods_df = periods_df.filter(f"last_ts >= {timestamp_literal(cutoff)}")
    return periods_df.filter("silent_seconds IS NOT NULL").selectExpr(
        "source", "last_ts AS last_seen", "ts AS back_at", "silent_seconds"
    )
