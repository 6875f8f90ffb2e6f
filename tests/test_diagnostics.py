"""Tests for monitoring diagnostics: collection gaps and alert rule backtests."""

from fleetpulse.config import Rule
from fleetpulse.operators import backtests, coverage
from tests.building import DAY, HOUR, make_df, make_history, collect_sorted


def test_id_gap_detection_respects_auto_increment_step(spark):
    base_schema = "source string, ts timestamp, id bigint, loaded_at timestamp"
    rows = [
        ("db", 0, 1, DAY, 2),
        ("db", 60, 3, 60 + HOUR, 2),
        ("db", 600, 7, 601 + HOUR, 2),
        ("db", 2 * DAY, 8, 2 * DAY, None),
        ("once", 0, 1, 0, 1),
    ]
    snapshots_df = make_df(
        spark, f"{base_schema}, auto_increment_increment bigint", rows
    )
    assert collect_sorted(coverage.compute_collection_health(snapshots_df)) == [
        ("db", 0, 2, 540, 1, 1, HOUR + 1),
        ("db", 2 * DAY, 1, 2 * DAY - 600, 0, 0, 0),
    ]


def test_never_reported_metric_is_not_stale(spark):
    rows = [
        ("db", 0, 1, 5, 5, None),
        ("db", 1, 2, None, 5, None),
        ("db", HOUR + 1, 3, None, None, None),
    ]
    history = make_history(spark, "gone paused never", rows)
    stale_df = coverage.find_stale_metrics(history.snapshots, history.catalog.metrics)
    assert collect_sorted(stale_df) == [("db", "gone", 0, HOUR + 1)]


def test_delay_backtest_includes_configured_delay_and_rules_that_never_fired(spark):
    durations = [("a", 1, 0), ("a", 1, 7), ("a", 1, 10), ("b", 1, 9)]
    episodes_df = make_df(
        spark, "source string, rule_id bigint, elapsed_minutes bigint", durations
    )
    rules = [
        Rule(1, delay_minutes=7),
        Rule(2, delay_minutes=10),
        Rule(3, enabled=False),
    ]
    assert collect_sorted(
        backtests.backtest_delays(episodes_df, rules, delays=[10])
    ) == [
        (1, 7, True, 3, 2),
        (1, 10, False, 1, 1),
        (2, 10, True, 0, 0),
    ]
    assert (
        backtests.backtest_delays(episodes_df, map(Rule, range(3000))).count() == 21_000
    )


def test_statement_seen_only_while_rule_fires_has_higher_lift(spark):
    evaluation_rows = [("db", 0, [1]), ("db", 60, [])]
    evaluations_df = make_df(
        spark, "source string, ts timestamp, fired array<bigint>", evaluation_rows
    )
    statement_rows = [
        ("db", 0, "report"),
        *(("db", ts, "lookup") for ts in (0, 60, 120)),
    ]
    statements_df = make_df(
        spark, "source string, ts timestamp, shape string", statement_rows
    )
    assert collect_sorted(
        backtests.find_correlated_statements(evaluations_df, statements_df)
    ) == [
        (1, "lookup", 1, 0.5, 0.5 / 0.75),
        (1, "report", 1, 0.5, 2.0),
    ]
