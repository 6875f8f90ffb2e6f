"""Tests that streaming matches batch results regardless of arrival order or restarts."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetpulse import Catalog, Layout, Store
from fleetpulse.history import read_rollups
from fleetpulse.jobs.alerts import standing_notices
from fleetpulse.jobs.silences import stored_silences
from fleetpulse.sources import tables
from fleetpulse.sources.schemas import INPUT_SCHEMAS
from fleetpulse.streaming import steps
from fleetpulse.streaming.runner import start_stream, read_inbox
from tests.alerting import (
    NOTICE_COLUMNS,
    PENDING_COLUMNS,
    RULES,
    compute_expected_alerts,
)
from tests.building import (
    FACTS_SCHEMA,
    HOUR,
    RANDOM_METRICS,
    make_arrow_table,
    make_df,
    make_history,
    sort_rows,
    collect_sorted,
    random_snapshots,
    make_snapshot_table,
)


class StreamHarness:
    """Writes batches to an inbox and restarts the stream from its checkpoint for each one."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.schema = schema
        self.folder = base_dir
        self.store = Store(
            spark, str(base_dir / "store"), Layout(period_days=7, shards=2)
        )
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def deliver(self, table, step) -> Store:
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")
        stream = read_inbox(self.spark, str(self.inbox), self.schema, files_per_batch=1)
        start_stream(
            stream, self.store, str(self.folder / "checkpoint"), step
        ).awaitTermination()
        return self.store.reopened()


def fail_after_commit(step):
    """Wrap `step` to fail after the store commit but before Spark checkpoints the batch."""

    def failing_step(store, batch):
        step(store, batch)
        store.commit()
        raise RuntimeError("stopped for the test")

    return failing_step


ROWS = random_snapshots(seed=6)


@pytest.fixture(scope="module")
def history(spark):
    return make_history(spark, RANDOM_METRICS, ROWS)


@pytest.fixture(scope="module")
def streamed(spark, history, tmp_path_factory):
    """The store after streaming out-of-order and duplicate rows, with a crash in batch two."""
    rows = random.Random(6).sample(ROWS, len(ROWS))
    step = steps.make_snapshot_storage_step(
        history.catalog,
        steps.update_samples,
        steps.update_rollups,
        steps.make_alert_step(lambda: make_df(spark, FACTS_SCHEMA, []), lambda: RULES),
        steps.make_silence_detection_step(),
    )
    harness = StreamHarness(
        spark, tmp_path_factory.mktemp("stream"), history.snapshots.schema
    )
    harness.deliver(make_snapshot_table(RANDOM_METRICS, rows[:120] + rows[:5]), step)
    with pytest.raises(StreamingQueryException):
        harness.deliver(
            make_snapshot_table(RANDOM_METRICS, rows[110:235]), fail_after_commit(step)
        )
    return harness.deliver(make_snapshot_table(RANDOM_METRICS, rows[235:]), step)


def test_samples_match_batch_result(streamed, history):
    samples = streamed.read(tables.SAMPLES)
    assert collect_sorted(samples) == collect_sorted(
        history.rates().select(samples.columns)
    )


def test_rollups_match_batch_result(streamed, history):
    assert collect_sorted(read_rollups(streamed)) == collect_sorted(history.rollups())


def test_alerts_match_evaluation_in_event_time_order(streamed):
    notices, pending = compute_expected_alerts(ROWS)
    assert collect_sorted(standing_notices(streamed), NOTICE_COLUMNS) == notices
    assert (
        collect_sorted(streamed.read(tables.PENDING_ALERTS), PENDING_COLUMNS) == pending
    )


def test_silences_match_gaps_between_polls(streamed):
    latest_ts = max(row[1] for row in ROWS)
    expected = []
    for row, next_row in pairwise([*sort_rows(ROWS), (None, None)]):
        next_ts = next_row[1] if next_row[0] == row[0] else None
        gap_seconds = (latest_ts if next_ts is None else next_ts) - row[1]
        if gap_seconds > HOUR:
            expected.append((row[0], row[1], next_ts, gap_seconds))
    assert collect_sorted(stored_silences(streamed)) == expected


def test_ongoing_silence_is_recorded_and_cleared_by_late_row(spark, tmp_path):
    schema = "source string, ts timestamp"
    harness = StreamHarness(spark, tmp_path, schema)

    def ingest_and_get_silences(*polls):
        store = harness.deliver(
            make_arrow_table(schema, polls), steps.make_silence_detection_step()
        )
        return collect_sorted(stored_silences(store))

    assert ingest_and_get_silences(("quiet", 0), ("other", HOUR + 1)) == [
        ("quiet", 0, None, HOUR + 1)
    ]
    assert ingest_and_get_silences(("quiet", 2 * HOUR)) == [
        ("quiet", 0, 2 * HOUR, 2 * HOUR)
    ]
    assert ingest_and_get_silences(("quiet", HOUR)) == []


def test_poll_can_span_batches_and_be_superseded_by_earlier_poll(spark, tmp_path):
    schema = INPUT_SCHEMAS["variable_dumps"]
    harness = StreamHarness(spark, tmp_path, schema)
    step = steps.make_dump_assembly_step(
        Catalog({"questions": "counter", "uptime": "counter"})
    )

    def make_dump_table(*rows):
        return make_arrow_table(
            schema, [("db", ts, n, "status", *pair) for ts, n, *pair in rows]
        )

    # "junk" is a synthetic value that cannot be parsed as a number.
    first_batch = [
        (0.6, 1, "Questions", "6"),
        (0.6, 2, "Uptime", "6"),
        (5, 1, "Questions", "junk"),
    ]
    with pytest.raises(StreamingQueryException):
        harness.deliver(make_dump_table(*first_batch), fail_after_commit(step))
    second_batch = [
        (0.1, 1, "Questions", "1"),
        (5, 2, "questions", "50"),
        (5, 3, "Uptime", "junk"),
    ]
    store = harness.deliver(
        make_dump_table(*second_batch, first_batch[0], (9, 1, "Ssl_accepts", "0")), step
    )
    assert collect_sorted(
        store.read(tables.DUMPED_SNAPSHOTS), "ts poll_ts questions uptime"
    ) == [
        (0, 0.1, 1, None),
        (5, 5, 50, None),
        (9, 9, None, None),
    ]
    assert collect_sorted(store.read(tables.REJECTED_READINGS), "ts name") == [
        (5, "uptime")
    ]
