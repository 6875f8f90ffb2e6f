"""Compaction of the small files written by frequent collect cycles and micro-batches."""

from fleetpulse.sources import tables
from fleetpulse.sources.store import Store

# A partition is compacted once this many writes have each added a small directory to it.
MAX_WRITES_PER_PART = 24

_COMPACTION_TABLES = (
    *(
        tables.SNAPSHOTS,
        tables.DAY_INDEX,
        tables.SAMPLES,
        tables.CLOSED_ACTIVITY_PERIODS,
    ),
    *(
        tables.DUMP_LINES,
        tables.DUMPED_SNAPSHOTS,
        tables.POLL_FRAGMENTS,
        tables.STREAMED_SNAPSHOTS,
    ),
    *(tables.ALERT_LOG, tables.NOTICE_OUTBOX, tables.WITHDRAWN_NOTICES),
    *(tables.ATTRIBUTE_READINGS, tables.ATTRIBUTE_PERIODS),
    *(tables.REJECTED_READINGS, tables.REJECTED_RESULTS, tables.REJECTED_SNAPSHOTS),
)


def compact(store: Store) -> None:
    """Compact partitions that have too many directories. This is a no-op if there are none.

    Each rollup table's latest partition is skipped to keep open and closed buckets separate.
    """
    for table in _COMPACTION_TABLES:
        store.compact(table, MAX_WRITES_PER_PART)
    for table in tables.ROLLUPS.values():
        store.compact(table, MAX_WRITES_PER_PART, spare_newest=True)
