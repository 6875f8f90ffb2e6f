"""Definitions of the tables that jobs persist in a store."""

from dataclasses import dataclass
from enum import Enum, auto


class Partitioning(Enum):
    """How a table is partitioned: by ranges of `ts`, by a hash of `source`, or not at all."""

    TIME = auto()
    SOURCE = auto()
    NONE = auto()


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `columns` declares a fixed schema so that the table can be read before its first write. For
    time-partitioned tables, `periods` is the number of store periods that each partition covers.
    """

    name: str
    key: tuple[str, ...]
    columns: str | None = None
    split: Partitioning = Partitioning.TIME
    file_format: str = "parquet"
    periods: int = 1


# Tables with fewer rows than the snapshots use longer time ranges to keep partition sizes similar.
_SPARSE_PARTITION_PERIODS = 16
_DAILY_PARTITION_PERIODS = 128


def _source_partitioned_table(
    name: str, *key_cols: str, file_format: str = "parquet"
) -> Table:
    return Table(
        name, ("source", *key_cols), split=Partitioning.SOURCE, file_format=file_format
    )


def _sparse_table(name: str, columns: str, *key_cols: str) -> Table:
    columns = f"source string, ts timestamp, {columns}"
    return Table(
        name, ("source", "ts", *key_cols), columns, periods=_SPARSE_PARTITION_PERIODS
    )


SNAPSHOTS = Table("snapshots", ("source", "ts"))
SAMPLES = Table("samples", ("source", "ts"))
ROLLUPS = {
    "hour": Table("rollup_hour", ("source", "ts"), periods=_SPARSE_PARTITION_PERIODS),
    "day": Table("rollup_day", ("source", "ts"), periods=_DAILY_PARTITION_PERIODS),
}

# One row per source and day with snapshots. Incremental jobs look up adjacent snapshots and the
# maximum id here to avoid scanning the history.
DAY_INDEX = Table(
    "day_index",
    ("source", "ts"),
    "source string, ts timestamp, first_ts timestamp, last_ts timestamp, min_id bigint, "
    "max_id bigint, snapshots bigint",
    periods=_DAILY_PARTITION_PERIODS,
)

# Purged snapshots still needed to recompute the oldest hours when a poll arrives late: those in
# the hour containing the retention cutoff, and each source's last snapshot before that hour.
PURGE_BOUNDARY = _source_partitioned_table("purged_edge", "ts")

# Quarantine tables for input that could not be stored as is, with the reason. Exempt from retention.
REJECTED_READINGS = _sparse_table(
    "rejected_readings", "name string, raw_value string, reason string", "name"
)
REJECTED_RESULTS = _sparse_table(
    "rejected_results", "custom_id bigint, reason string", "custom_id"
)
REJECTED_SNAPSHOTS = _sparse_table(
    "rejected_snapshots", "content string, reason string", "content"
)
REJECTED_LINES = Table(
    "rejected_lines",
    ("source", "line"),
    "source string, line string, reason string",
    Partitioning.SOURCE,
)

ATTRIBUTE_READINGS = _sparse_table(
    "attribute_readings", "name string, attribute_value string", "name"
)
ATTRIBUTE_PERIODS = Table(
    "attribute_periods",
    ("source", "name", "valid_from"),
    "source string, name string, valid_from timestamp, attribute_value string, "
    "previous_value string, last_seen timestamp, valid_to timestamp, polls bigint",
    Partitioning.SOURCE,
)

ALERT_LOG = _sparse_table(
    "alert_log", "rule_id bigint, id bigint, start_ts timestamp", "rule_id"
)
PENDING_ALERTS = Table(
    "pending_alerts",
    ("source", "rule_id"),
    "source string, rule_id bigint, start_ts timestamp, end_ts timestamp, notified_ts timestamp",
    Partitioning.SOURCE,
)
ALERT_WATERMARKS = Table(
    "alert_marks",
    ("source",),
    "source string, checked_ts timestamp",
    Partitioning.SOURCE,
)

# Both are append-only. A notice invalidated by a late snapshot is copied to `WITHDRAWN_NOTICES`.
NOTICE_OUTBOX, WITHDRAWN_NOTICES = (
    Table(
        name,
        ("source", "ts", "rule_id"),
        "source string, rule_id bigint, ts timestamp, kind string, error_level string, "
        "start_ts timestamp, elapsed_minutes bigint, message string",
        periods=_SPARSE_PARTITION_PERIODS,
    )
    for name in ("notice_outbox", "withdrawn_notices")
)
DIGEST_OUTBOX = Table(
    "digest_outbox", ("source", "ts"), periods=_SPARSE_PARTITION_PERIODS
)

# State that the streaming jobs persist between micro-batches, and their output.
DUMP_LINES = Table(
    "dump_lines",
    ("ts", "source"),
    "source string, ts timestamp, "
    "lines array<struct<name: string, precedence: bigint, raw_value: string>>",
)
DUMPED_SNAPSHOTS = Table("dumped_snapshots", ("source", "ts"))
POLL_FRAGMENTS = Table("poll_pieces", ("ts", "source"))
STREAMED_SNAPSHOTS = _sparse_table(
    "streamed_snapshots", "id bigint, loaded_at timestamp"
)

# Each source's latest activity period, and its earlier ones, where `ts` is when the source resumed.
OPEN_ACTIVITY_PERIODS = Table(
    "open_spells",
    ("source",),
    "source string, first_ts timestamp, last_ts timestamp, silent_seconds bigint",
    Partitioning.SOURCE,
)
CLOSED_ACTIVITY_PERIODS = Table(
    "closed_spells",
    ("source", "ts"),
    "source string, ts timestamp, first_ts timestamp, last_ts timestamp, silent_seconds bigint",
    periods=_DAILY_PARTITION_PERIODS,
)

# Output tables of the report jobs.
BRIEF_DOCUMENTS = _source_partitioned_table("brief_documents", file_format="json")
BRIEF_OUTBOX = _source_partitioned_table("brief_outbox")
BOARD_DOCUMENTS = _source_partitioned_table("board_documents", file_format="json")
BOARD_OUTBOX = _source_partitioned_table("board_outbox")
DASHBOARD = _source_partitioned_table("dashboard", "page", "chart", "grain")
CUSTOM_PAGES = _source_partitioned_table("custom_pages", "page", file_format="json")
CUSTOM_SIDE_BY_SIDE = _source_partitioned_table("custom_side_by_side", "grain")
WEEKLY_PAGES = _source_partitioned_table("weekly_pages", "metric", "wd", "hr")
TEXT_REPORTS = Table("text_reports", (), "report string", Partitioning.NONE, "text")
