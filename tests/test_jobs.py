"""Tests that store maintenance jobs are idempotent and lose no data when interrupted."""

import json
import random

import pytest

from fleetpulse import Catalog, Inputs, StoredHistory, views
from fleetpulse.history import has_active_rollups, read_rollups
from fleetpulse.jobs import collect, retention
from fleetpulse.jobs.alerts import AlertContext, check_alerts
from fleetpulse.jobs.deploy import deploy, is_deployed
from fleetpulse.jobs.rollups import backfill_rollups, refresh_rollups
from fleetpulse.jobs.snapshots import (
    import_history,
    import_shifted_history,
    get_stored_catalog,
)
from fleetpulse.operators import kpis
from fleetpulse.sources import tables
from tests.alerting import (
    NOTICE_COLUMNS,
    PENDING_COLUMNS,
    RULES,
    compute_expected_alerts,
)
from tests.building import (
    DAY,
    FACTS_SCHEMA,
    HOUR,
    RANDOM_METRICS,
    at,
    make_df,
    make_history,
    collect_sorted,
    random_snapshots,
    write_inputs,
)


def load(store, rows, metrics=RANDOM_METRICS):
    """Import snapshots into the store and refresh its rollups."""
    inserted = import_history(store, make_history(store.spark, metrics, rows))
    return refresh_rollups(store, StoredHistory.open(store), inserted.rows)


def test_incremental_refresh_with_late_rows_matches_full_rebuild(spark, store):
    rows = random_snapshots(seed=1)
    random.Random(1).shuffle(rows)
    for batch in (rows[:200], rows[190:]):
        load(store, batch)
    expected = make_history(spark, RANDOM_METRICS, rows)
    stored = StoredHistory.open(store)
    assert collect_sorted(stored.rollups()) == collect_sorted(expected.rollups())
    assert collect_sorted(stored.newest_samples()) == collect_sorted(
        expected.newest_samples()
    )
    selected_kpis = [kpis.copied("questions_psec"), kpis.copied("threads_running")]
    assert collect_sorted(stored.series(selected_kpis)) == collect_sorted(
        expected.series(selected_kpis)
    )


def test_late_row_refreshes_next_snapshot_buckets_across_gap(store):
    load(store, [("db", ts, 1, ts) for ts in (0, HOUR, 9 * DAY, 10 * DAY)], "questions")
    refreshed_buckets = load(store, [("db", 2 * HOUR, 5, 2 * HOUR)], "questions")
    assert collect_sorted(refreshed_buckets, "grain ts") == [
        ("day", 0),
        ("day", 9 * DAY),
        ("hour", 2 * HOUR),
        ("hour", 9 * DAY),
    ]


def test_backfill_adds_missing_buckets_without_updating_stale_ones(spark, store):
    rows = [("db", ts, 1, ts) for ts in (0, 60, 120, 3 * DAY)]
    backfill_rollups(store, make_history(spark, "questions", rows[:2]))
    history = make_history(spark, "questions", rows)
    assert collect_sorted(backfill_rollups(store, history), "ts") == [(3 * DAY,)] * 2
    hourly_rollups = collect_sorted(read_rollups(store, ["hour"]), "ts questions_diff")
    assert hourly_rollups == [(0, 60), (3 * DAY, 3 * DAY - 120)]
    assert backfill_rollups(store, history).isEmpty()


def test_retention_keeps_rollups_and_rejects_rows_before_cutoff(store):
    cutoff = DAY + 12 * HOUR
    load(store, [("db", ts, 1, ts) for ts in range(0, 3 * DAY, 6 * HOUR)], "questions")
    original_rollups = collect_sorted(read_rollups(store, ["day"]), "ts questions_diff")
    with pytest.raises(ValueError, match="at least 1 day"):
        retention.purge(store, at(cutoff), days=0)
    retention.purge(store, at(cutoff + DAY), days=1)
    assert collect_sorted(store.read(tables.SNAPSHOTS), "ts")[0] == (cutoff,)
    assert collect_sorted(store.read(tables.DAY_INDEX), "first_ts snapshots") == [
        (cutoff, 2),
        (2 * DAY, 4),
    ]

    load(store, [("db", ts, 2, ts) for ts in (HOUR, cutoff + 7 * HOUR)], "questions")
    assert store.read(tables.SNAPSHOTS).count() == 7
    [(_, rejected_ts, content, reason)] = collect_sorted(
        store.read(tables.REJECTED_SNAPSHOTS)
    )
    assert (rejected_ts, json.loads(content)["questions"], reason) == (
        HOUR,
        HOUR,
        "after_purge",
    )
    refreshed_rollups = collect_sorted(
        read_rollups(store, ["day"]), "ts questions_diff"
    )
    assert refreshed_rollups == [
        original_rollups[0],
        (DAY, DAY + HOUR),
        (2 * DAY, DAY - HOUR),
    ]

    deploy(store, get_stored_catalog(store), rebuild=True)
    rebuilt_rollups = collect_sorted(read_rollups(store, ["day"]), "ts questions_diff")
    assert rebuilt_rollups == [(DAY, 7 * HOUR), (2 * DAY, DAY - HOUR)]


def test_late_polls_near_retention_cutoff_preserve_totals(store):
    def ingest_polls(values_by_minute: dict[int, int]):
        load(
            store,
            [("db", 60 * minute, 1, n) for minute, n in values_by_minute.items()],
            "questions",
        )
        return collect_sorted(read_rollups(store), "grain ts questions_diff")

    ingest_polls({-90: 0, -80: 0, 0: 0, 20: 1000, 65: 5000, 75: 6000})
    for minute in (10, 30):
        retention.purge(store, at(DAY + 60 * minute), days=1)
    assert ("day", 0, 6000) in ingest_polls({70: 5500})
    assert {("day", 0, 7000), ("hour", 0, 1400), ("hour", HOUR, 5600)} < set(
        ingest_polls({40: 400})
    )


def test_pausing_rollups_preserves_all_buckets(spark, store):
    load(store, [("db", day * DAY, day, day) for day in range(4)], "questions")
    retention.purge(store, at(3 * DAY), days=1)
    deploy(store, get_stored_catalog(store), rollups=False)
    import_history(
        store, make_history(spark, "questions", [("db", 3 * DAY + 60, 9, 10)])
    )
    deploy(store, get_stored_catalog(store))
    daily_rollups = collect_sorted(read_rollups(store, ["day"]), "ts questions_diff")
    assert daily_rollups == [(DAY, 1), (2 * DAY, 1), (3 * DAY, 8)]


def test_purge_deletes_expired_alerts_unless_source_has_no_snapshots(spark, store):
    rows = [("live", DAY * i, i, 9) for i in range(4)]
    rows += [("dead", i, i, 9) for i in range(2)]
    import_history(store, make_history(spark, "threads_running", rows))
    check_alerts(
        store,
        AlertContext(
            StoredHistory.open(store), make_df(spark, FACTS_SCHEMA, []), RULES[:1]
        ),
    )
    retention.purge(store, at(3 * DAY), days=1)
    alert_log = collect_sorted(store.read(tables.ALERT_LOG), "source id")
    assert alert_log == [("dead", 1), ("live", 2), ("live", 3)]
    pending = collect_sorted(
        store.read(tables.PENDING_ALERTS), "source start_ts notified_ts"
    )
    assert pending == [("live", DAY, DAY)]


def test_deploy_adds_metrics_and_drops_only_deleted_custom_metrics(store):
    load(
        store, [("db", ts, 1, ts, 2, 3) for ts in (0, 60)], "questions retired custom_9"
    )
    target_catalog = Catalog({"questions": "counter", "fresh": "gauge"})
    assert not is_deployed(store, target_catalog)
    deploy(store, target_catalog)
    store.commit()
    assert store.read(tables.SNAPSHOTS).columns[4:] == ["fresh", "questions", "retired"]
    hourly_rollups = read_rollups(store, ["hour"])
    assert collect_sorted(
        hourly_rollups, "fresh fresh_diff questions_diff retired"
    ) == [(None, None, 60, 2)]

    reopened_store = store.reopened()
    assert is_deployed(reopened_store, target_catalog)
    deploy(reopened_store, target_catalog)
    reopened_store.commit()
    assert reopened_store.version == store.version

    deploy(reopened_store, target_catalog, rollups=False)
    assert not has_active_rollups(reopened_store)
    computed_rollups = StoredHistory.open(reopened_store).rollups(["hour"])
    assert collect_sorted(computed_rollups) == collect_sorted(
        hourly_rollups.select(computed_rollups.columns)
    )

    load(store, [("db", 120, 1, 120)], "questions")
    assert (
        collect_sorted(read_rollups(store), "questions_diff custom_9") == [(120, 3)] * 2
    )


def test_alert_checks_resume_from_stored_state(spark, store):
    rows = random_snapshots(seed=2)
    for cutoff in (2 * DAY + HOUR, 9 * DAY, 999 * DAY, 999 * DAY):
        store, version = store.reopened(), store.version
        history = make_history(
            spark, RANDOM_METRICS, [row for row in rows if row[1] < cutoff]
        )
        check_alerts(
            store, AlertContext(history, make_df(spark, FACTS_SCHEMA, []), RULES)
        )
        store.commit()
    assert store.version == version
    notices, pending = compute_expected_alerts(rows)
    assert collect_sorted(store.read(tables.NOTICE_OUTBOX), NOTICE_COLUMNS) == notices
    assert collect_sorted(store.read(tables.PENDING_ALERTS), PENDING_COLUMNS) == pending


def test_shifted_import_preserves_weekday_and_time_of_day(spark, store):
    rows = [("old", HOUR, 1, 5), ("old", DAY, 2, 6), ("ahead", 40 * DAY, 1, 7)]
    import_shifted_history(store, make_history(spark, "questions", rows), at(22 * DAY))
    assert collect_sorted(store.read(tables.SNAPSHOTS), "source ts questions") == [
        ("ahead", 33 * DAY, 7),
        ("old", 28 * DAY + HOUR, 5),
        ("old", 29 * DAY, 6),
    ]


def make_poll_inputs(spark, input_dir, threads_by_ts: dict[float, str]) -> Inputs:
    """Build inputs with one poll per timestamp, each reporting the given Threads_running value."""
    lines = [
        ("db", ts, line_number, "status", name, value)
        for ts, threads in threads_by_ts.items()
        for line_number, name, value in [
            (0, "Questions", str(ts)),
            (1, "Threads_running", threads),
        ]
    ]
    path = write_inputs(
        input_dir,
        variable_dumps=lines,
        custom_results=[("db", ts, 1, [[str(ts)]], 4) for ts in threads_by_ts],
        metric_catalog=[("threads_running", "gauge")],
        custom_queries=[(1, True, "SELECT 1", None, "value", 0)],
        alert_rules=[(1, True, "threads_running > 4", "", "Busy", "error", 5, False)],
    )
    return Inputs(spark, path)


def test_collect_cycles_are_incremental_and_idempotent(
    spark, store, tmp_path, monkeypatch
):
    first_inputs = make_poll_inputs(
        spark, tmp_path / "first", {0: "1", 300.2: "9", 300.4: "2"}
    )
    collect.collect(store, first_inputs, at(DAY))
    store.commit()

    # "lots" is a synthetic value that cannot be parsed as a number.
    second_inputs = make_poll_inputs(
        spark, tmp_path / "second", {100: "7", 300: "1", 600: "8", 900: "lots"}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(collect, "purge", lambda *_: 1 / 0)
        collect.collect(store.reopened(), second_inputs, at(DAY))
    store = store.reopened()
    cycle = collect.collect(
        store, second_inputs, at(DAY), collect.CollectOptions(digests=True)
    )
    store.commit()

    assert collect_sorted(
        store.read(tables.SNAPSHOTS), "ts id threads_running custom_1"
    ) == [
        (0, 1, 1, 0),
        (100, 3, 7, 100),
        (300, 2, 9, 300),
        (600, 4, 8, 600),
        (900, 5, None, 900),
    ]
    assert collect_sorted(collect.summarize_cycle(store, cycle)) == [
        ("db", 3, 0, 5, 900, 1, 1, 900, 2)
    ]
    assert collect_sorted(store.read(tables.ALERT_LOG), "ts") == [
        (100,),
        (300,),
        (600,),
    ]
    outbox = collect_sorted(store.read(tables.NOTICE_OUTBOX), "ts kind start_ts")
    assert outbox == [(600, "raised", 300), (900, "resolved", 300)]
    assert collect_sorted(store.read(tables.DIGEST_OUTBOX), "ts open_count") == [
        (600, 1),
        (900, 0),
    ]
    rejected_readings = collect_sorted(
        store.read(tables.REJECTED_READINGS), "ts raw_value reason"
    )
    assert rejected_readings == [(900, "lots", "not_a_number")]

    reopened_store = store.reopened()
    collect.collect(reopened_store, second_inputs, at(DAY))
    reopened_store.commit()
    assert reopened_store.version == store.version


def test_collect_handles_conflicting_names_and_excess_metrics_without_data_loss(
    spark, store, tmp_path
):
    conflicting_names = [
        "day",
        "part",
        "prev_questions",
        "questions",
        "questions_diff",
        "_day",
    ]
    lines = [
        ("db", ts, n, "status", name, str(ts))
        for ts in (0, 60)
        for n, name in enumerate(conflicting_names)
    ]
    lines += [("noisy", 0, n, "status", f"junk_{n}", str(n)) for n in range(2001)]
    rules = [(1, True, "source rlike '*db'", "", None, "error", 0, False)]
    inputs = Inputs(
        spark, write_inputs(tmp_path / "in", variable_dumps=lines, alert_rules=rules)
    )
    collect.collect(
        store,
        inputs,
        at(DAY),
        collect.CollectOptions(max_metrics=len(conflicting_names)),
    )
    diff_columns = " ".join(
        f"{name}_diff" for name in (*conflicting_names[:4], "questions_diff$", "_day$")
    )
    assert collect_sorted(read_rollups(store, ["day"]), diff_columns) == [(60,) * 6]
    extra_readings = views.run_query(
        StoredHistory.open(store), "SELECT name, reading FROM extra_readings"
    )
    assert dict(collect_sorted(extra_readings)) == {f"junk_{n}": n for n in range(2001)}
