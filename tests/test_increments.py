"""Check what incremental runs read and write, measured at the file level."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq

from fleetpulse import Catalog, StoredHistory
from fleetpulse.config import Rule
from fleetpulse.jobs import retention
from fleetpulse.jobs.alerts import standing_notices
from fleetpulse.operators import kpis
from fleetpulse.sources import tables
from fleetpulse.streaming import steps
from tests.building import (
    DAY,
    FACTS_SCHEMA,
    HOUR,
    at,
    make_df,
    make_history,
    collect_sorted,
)

CATALOG = Catalog({"questions": "counter"})


@contextmanager
def rows_written(store):
    """Count rows per table in the Parquet files created inside the `with` block."""
    root, row_counts = Path(store.path), Counter()
    existing_files = set(root.rglob("*.parquet"))
    yield row_counts
    for file in set(root.rglob("*.parquet")) - existing_files:
        row_counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows


def deliver(store, rows, *downstream_steps):
    snapshots_df = make_history(
        store.spark, "questions", [(s, t, t, v) for s, t, v in rows]
    ).snapshots
    steps.make_snapshot_storage_step(CATALOG, *downstream_steps)(store, snapshots_df)


def test_in_order_poll_writes_new_and_open_rows_without_rewriting_earlier_hours(
    spark, store
):
    def ingest_polls(*polls):
        downstream_steps = (
            steps.update_samples,
            steps.update_rollups,
            steps.make_silence_detection_step(600),
        )
        deliver(store, [(source, ts, ts) for source, ts in polls], *downstream_steps)
        lines = [(source, ts, 0, "status", "questions", "1") for source, ts in polls]
        steps.make_dump_assembly_step(CATALOG)(
            store, make_df(spark, "variable_dumps", lines)
        )

    ingest_polls(
        *((source, ts) for source in "abc" for ts in range(0, 20 * HOUR + 1000, 900))
    )
    with rows_written(store) as row_counts:
        ingest_polls(("a", 20 * HOUR + 1800))
    per_poll_tables = (
        "snapshots",
        "samples",
        "dump_lines",
        "dumped_snapshots",
        "closed_spells",
    )
    per_server_tables = ("rollup_hour", "rollup_day", "day_index", "open_spells")
    assert row_counts == {
        **dict.fromkeys(per_poll_tables, 1),
        **dict.fromkeys(per_server_tables, 3),
    }

    with rows_written(store) as row_counts:
        retention.purge(store, at(DAY + 60), days=1)
    assert row_counts == {"purged_edge": 3, "day_index": 3}
    assert collect_sorted(store.read(tables.SNAPSHOTS), "ts")[0] == (900,)


def test_late_row_writes_only_changed_notifications(spark, store):
    rules = [
        Rule(1, "questions_psec > 0", repetitive=True),
        Rule(2, "questions_psec > 0"),
    ]
    alert_step = steps.make_alert_step(
        lambda: make_df(spark, FACTS_SCHEMA, []), lambda: rules
    )
    polls = {0: 0, 600: 100, 1200: 200, 1800: 300, 2400: 300}
    deliver(store, [("db", *poll) for poll in polls.items()], alert_step)

    with rows_written(store) as row_counts:
        deliver(store, [("db", 900, 150)], alert_step)
    assert [row_counts[name] for name in ("notice_outbox", "withdrawn_notices")] == [
        1,
        0,
    ]

    # The late row shows a counter drop, so the last poll was not idle and the alerts never resolved.
    with rows_written(store) as row_counts:
        deliver(store, [("db", 2100, 200)], alert_step)
    assert [row_counts[name] for name in ("notice_outbox", "withdrawn_notices")] == [
        2,
        2,
    ]
    repeats = [(1, ts, "repeat") for ts in (900, 1200, 1800, 2100, 2400)]
    notifications = collect_sorted(standing_notices(store), "rule_id ts kind")
    assert notifications == [(1, 600, "raised"), *repeats, (2, 600, "raised")]
    assert collect_sorted(store.read(tables.PENDING_ALERTS), "rule_id notified_ts") == [
        (1, 2400),
        (2, 600),
    ]


def test_chart_queries_prune_old_partitions_even_with_inactive_server(store):
    rows = [("live", day * DAY, day) for day in range(0, 200, 20)]
    deliver(store, [*rows, ("dormant", 0, 0), ("dormant", 60, 1)], steps.update_rollups)
    history = StoredHistory.open(store)
    chart_kpis = [kpis.copied("questions_psec")]
    for grain, table, expected_files in (
        ("hour", "rollup_hour", 2),
        ("sample", "snapshots", 3),
    ):
        recent_df = history.recent(chart_kpis, [grain])
        assert (
            len([file for file in recent_df.inputFiles() if f"/{table}/" in file])
            == expected_files
        )
        assert collect_sorted(recent_df, "source") == [("dormant",), ("live",)]
