"""Tests for alert rule evaluation, episodes, notifications, boards and digests."""

import statistics
from random import Random

import pytest

from fleetpulse.config import Rule
from fleetpulse.jobs.alerts import AlertContext
from fleetpulse.operators import alerts, processes
from fleetpulse.operators.statistics import exact_median
from tests.alerting import (
    NOTICE_COLUMNS,
    PENDING_COLUMNS,
    RULES,
    compute_expected_alerts,
)
from tests.building import (
    FACTS_SCHEMA,
    MINUTE,
    RANDOM_METRICS,
    make_df,
    make_history,
    collect_sorted,
    random_snapshots,
)


def make_watch(spark, values: dict[int, int | None], rules, facts=()) -> AlertContext:
    """Build an AlertContext from rules and a mapping of timestamp to `threads_running` value."""
    rows = [
        ("db", ts, row_id, value)
        for row_id, (ts, value) in enumerate(values.items(), 1)
    ]
    history = make_history(spark, "threads_running", [("db", -60, 0, 0), *rows])
    return AlertContext(history, make_df(spark, FACTS_SCHEMA, facts), rules)


def test_rules_fire_when_condition_is_blank_true_or_at_least_one_in_magnitude(spark):
    firing = [
        "",
        " \n",
        "THREADS_running = 2 -- note",
        "-threads_running",
        "grain = 'sample'",
    ]
    non_firing = [
        "threads_running / 4",
        "NULL",
        "uptime > 0",
        "1 / (threads_running - 2)",
    ]
    non_firing += ["double('nan')", "source > 5"]
    rules = [
        Rule(rule_id, condition)
        for rule_id, condition in enumerate(firing + non_firing)
    ]
    context = make_watch(spark, {0: 2}, [*rules, Rule(99, enabled=False)])
    assert collect_sorted(context.verdicts(), "fired") == [(list(range(len(firing))),)]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_invalid_conditions_are_logged_without_affecting_other_rules(spark, caplog):
    invalid = [
        "threads_running >",
        "gone > 1",
        "'1'",
        "ts",
        "*",
        "max(threads_running) > 0",
    ]
    invalid += [
        "explode(array(1, 2))",
        "lag(id) OVER (ORDER BY ts)",
        "prev_ts IS NOT NULL",
    ]
    rules = [Rule(rule_id, condition) for rule_id, condition in enumerate(invalid)]
    rules += [
        Rule(50, host_condition="threads_running > 0"),
        Rule(51, "threads_running > 0"),
    ]
    assert collect_sorted(make_watch(spark, {0: 2}, rules).verdicts(), "fired") == [
        ([51],)
    ]
    logged_ids = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("fleetpulse")
    ]
    assert logged_ids == [*range(len(invalid)), 50]


@pytest.mark.parametrize("side", ["report_condition", "host_condition"])
def test_runtime_condition_errors_are_logged_without_affecting_other_rules(
    spark, caplog, side
):
    invalid = [
        "source rlike '*db'",
        "date_format(ts, 'YYYY') = '2025'",
        r"source like 'a\\b'",
    ]
    invalid += [f"source <> '' OR {invalid[0]}"]
    invalid += [f"CASE WHEN ts IS NULL THEN {invalid[1]} ELSE true END"]
    invalid += ["regexp_replace(source, '*', '') = 'db'"] * 2
    rules = [
        Rule(rule_id, **{side: condition})
        for rule_id, condition in enumerate([*invalid, "source = 'db'"])
    ]
    assert collect_sorted(make_watch(spark, {0: 2}, rules).verdicts(), "fired") == [
        ([len(invalid)],)
    ]
    logged_ids = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("fleetpulse")
    ]
    assert logged_ids == list(range(len(invalid)))


def test_condition_that_errors_on_some_rows_still_fires_on_others(spark):
    rule = Rule(1, "element_at(array(1), int(threads_running))")
    verdicts_df = make_watch(spark, {0: 0, 60: 1}, [rule]).verdicts()
    assert collect_sorted(verdicts_df, "ts fired") == [(0, []), (60, [1])]


def test_host_facts_join_on_source_and_exact_timestamp(spark):
    rules = [
        Rule(1, host_condition="in_maintenance"),
        Rule(2, "", "in_maintenance IS NULL"),
    ]
    facts = [("db", 0, True), ("db", 0, True), ("other", 60, True)]
    log_df = alerts.build_firing_log(
        make_watch(spark, {0: 1, 60: 1}, rules, facts).verdicts(), rules
    )
    assert collect_sorted(log_df, "ts rule_id") == [(0, 1), (60, 2)]


def test_no_notifications_without_rules(spark):
    assert alerts.notices(make_watch(spark, {0: 1}, []).firings()).isEmpty()


@pytest.mark.parametrize("repetitive", [False, True])
def test_notifies_after_delay_elapses(spark, repetitive):
    values = {0: 1, 300: 1, 598: 1, 900: 1, 1200: None, 1500: 1, 1800: 0}
    rule = Rule(
        1, "threads_running", "", " Busy ", delay_minutes=10, repetitive=repetitive
    )
    firings_df = make_watch(spark, values, [rule]).firings()
    columns = "start_ts end_ts firings resolved_ts elapsed_minutes in_error"
    assert collect_sorted(alerts.aggregate_episodes(firings_df), columns) == [
        (0, 900, 4, 1200, 15, True),
        (1500, 1500, 1, 1800, 0, False),
    ]
    notices = collect_sorted(
        alerts.notices(firings_df), "ts kind elapsed_minutes message"
    )
    repeats = [(900, "repeat", 15)] if repetitive else []
    assert [row[:3] for row in notices] == [
        (598, "raised", 10),
        *repeats,
        (1200, "resolved", 15),
    ]
    message = notices[0][3]
    assert (
        message
        == "[error] rule 1 - Busy; firing for 10 min, since 2024-01-01 00:00:00 UTC"
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_episodes_across_days_match_sequential_reference(spark, seed):
    rows = random_snapshots(seed, count=600)
    context = AlertContext(
        make_history(spark, RANDOM_METRICS, rows),
        make_df(spark, FACTS_SCHEMA, []),
        RULES,
    )
    firings_df = context.firings()
    expected_notices, expected_pending = compute_expected_alerts(rows)
    assert (
        collect_sorted(alerts.notices(firings_df), NOTICE_COLUMNS) == expected_notices
    )
    assert (
        collect_sorted(alerts.get_open_episodes(firings_df), PENDING_COLUMNS)
        == expected_pending
    )


def test_alert_board_is_sorted_by_urgency(spark):
    rules = [
        Rule(1, error_level="critical", delay_minutes=30),
        Rule(2, error_level="unheard of"),
        Rule(3, "threads_running", error_level="info"),
        Rule(4, error_level="info", repetitive=True),
    ]
    episodes_df = alerts.aggregate_episodes(
        make_watch(spark, {0: 0, 300: 1}, rules).firings()
    )
    board_df = alerts.build_alert_board(
        episodes_df, rules, make_df(spark, "source string", [("db",), ("idle",)])
    )
    assert collect_sorted(
        board_df, "source board_pos status rule_id notified_ts eta"
    ) == [
        ("db", 1, "in_error", 4, 300, None),
        ("db", 2, "in_error", 3, 300, None),
        ("db", 3, "in_error", 2, 0, None),
        ("db", 4, "awaiting", 1, None, 30 * MINUTE),
        ("idle", 1, "ok", None, None, None),
    ]


def make_process_summary(spark, timestamps):
    # The sessions and statements are synthetic test data.
    sessions = [
        (1, "app", "web-1:4000", None, "Sleep", 900, None, None),
        (2, "app", None, "shop", "Query", None, "sending", "SELECT\n" + "x" * 20_000),
        (4, "app", "web-2", "shop", "sleep", 5, None, None),
        (3, None, "web-2", "shop", "Query", 5, None, "COMMIT"),
    ]
    rows = [("db", ts, *session) for ts in timestamps for session in sessions * 2]
    return processes.summarize_processes(make_df(spark, "process_lists", rows))


def test_active_sessions_are_listed_untruncated_by_descending_duration(spark):
    [(*stats, listing)] = collect_sorted(
        make_process_summary(spark, [0]).drop("source", "ts")
    )
    assert stats == [3, 1, 5, "3,4,2"]
    assert listing.startswith("process_id=3 | user_name=NULL |")
    assert listing.endswith("x" * 20_000 + "\nsleeping sessions: 1")


def test_digests_include_sessions_only_while_alerts_are_open(spark):
    rules = [
        Rule(1, "threads_running"),
        Rule(2, "threads_running > 1", error_level="critical"),
    ]
    context = make_watch(spark, {0: 2, 60: 0, 120: 0}, rules)
    notices_df = alerts.notices(context.firings())
    digests_df = alerts.digests(
        notices_df,
        rules,
        make_process_summary(spark, [0, 60]),
        context.history.samples(),
    )
    rows = collect_sorted(
        digests_df, "ts open_rules resolved_rules active_count subject body"
    )
    assert [row[:4] for row in rows] == [
        (0, "2,1", "", 3),
        (60, "", "2,1", None),
        (120, "", "", None),
    ]
    assert [row[4].split(" at ")[0] for row in rows] == [
        "ALERT: db",
        "RESOLVED: db",
        "OK: db",
    ]
    assert ["sleeping sessions" in row[5] for row in rows] == [True, False, False]


def test_exact_median_matches_statistics_median(spark):
    rng = Random(1)
    groups = {
        size: [rng.randrange(size * 900) for _ in range(size)] for size in range(1, 30)
    }
    groups |= {40: [5] * 6, 41: [0, 0, 10**7, 10**7]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        make_df(spark, "key int, seconds bigint", rows), "key", "seconds"
    )
    assert collect_sorted(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]
