"""Tests for formulas against values computed by hand, independently of the code and its SQL."""

import pytest

from fleetpulse.config import Rule
from fleetpulse.operators import (
    backtests,
    fleet,
    kpis,
    processes,
    replication,
    series,
    traffic,
)
from tests.building import DAY, HOUR, make_df, make_history, collect_sorted

MIB = 2**20

# Values of each metric at three polls, 100 and 200 seconds apart.
POLLS = {
    "innodb_buffer_pool_pages_total": (800, 800, 800),
    "innodb_buffer_pool_pages_free": (700, 150, 10),
    "innodb_buffer_pool_pages_dirty": (0, 2, 1),
    "key_blocks_unused": (9, 3, 3),
    "key_cache_block_size": (1024, 1024, 1024),
    "key_buffer_size": (8192, 8192, 8192),
    "open_tables": (1, 90, 30),
    "table_open_cache": (60, 60, 60),
    "max_used_connections": (1, 2, 2),
    "max_connections": (3, 3, 3),
    "threads_cached": (1, 1, 1),
    "thread_cache_size": (0, 0, 0),
    "threads_connected": (1, 1, 1),
    "relay_log_space": (0, MIB // 2, MIB // 4),
    "relay_log_space_limit": (4 * MIB, 4 * MIB, 4 * MIB),
    "innodb_buffer_pool_reads": (0, 1, 1),
    "innodb_buffer_pool_read_requests": (0, 300, 800),
    "key_reads": (50, 70, 10),
    "key_read_requests": (0, 100, 401),
    "key_writes": (0, 1, 12),
    "key_write_requests": (0, 9, 10),
    "com_select": (0, 10, 80),
    "select_scan": (0, 1, 1),
    "select_full_join": (0, 0, 0),
    "select_range": (0, 50, 100),
    "table_locks_waited": (0, 1, 2),
    "table_locks_immediate": (0, 4, 6),
    "created_tmp_disk_tables": (0, 1, 1),
    "created_tmp_tables": (0, 2, 3),
    "aborted_connects": (0, 0, 2),
    "connections": (0, 1, 3),
    "innodb_data_writes": (0, 0, 3),
    "innodb_log_writes": (0, 0, 1),
    "innodb_dblwr_writes": (0, 0, 1),
    "innodb_os_log_written": (0, MIB, 3 * MIB),
    "bytes_sent": (0, 0, 150 * MIB),
    "bytes_received": (0, 0, 100),
    "opened_table_definitions": (0, 5, 6),
    "table_definition_cache": (400, 400, 400),
    "max_relay_log_size": (0, 0, 0),
    "max_binlog_size": (MIB, MIB, 3 * MIB // 2),
    "os_cpu_user": (0, 100, 300),
    "os_cpu_nice": (0, 0, 20),
    "os_cpu_system": (0, 30, 80),
    "os_cpu_idle": (0, 700, 2000),
    "os_loadavg_millis": (9000, 1005, 20),
    "os_mem_total_kb": (8050, 8050, 8050),
    "os_mem_free_kb": (0, 1049, 500),
    "os_mem_active_kb": (0, 1, 2250),
    "os_swap_total_kb": (1000, 1000, 1000),
}

EXPECTED = {
    "capacity": (kpis.CAPACITY, "hour", (81.3, 0.3, 62.5, 150, 66.7, None, 33.3, 12.5)),
    "hit ratios": (kpis.HIT_RATIOS, "hour", (99.88, 92.5, -20)),
    "event shares": (kpis.EVENT_SHARES, "day", (1.3, 0, 125, 25, 33.3, 66.7)),
    "net rates": (kpis.NET_RATES, "sample", (0, 1.46, -0.05)),
    "volumes": (kpis.VOLUMES, "hour", (36, 0.5, 0.33 / MIB, 4, 0.5)),
    "settings": (
        kpis.EFFECTIVE_SETTINGS,
        "sample",
        (60, 400, 0, 0.01, 3 * MIB // 2, 1.5),
    ),
    "cpu": (kpis.CPU, "hour", (16.7, 1.01)),
    "memory": (kpis.MEMORY, "hour", (8.1, 1.0, 2.3, 7.0, 1.0, None, None)),
}


@pytest.fixture(scope="module")
def newest_rows(spark) -> dict[str, dict]:
    rows = [
        ("db", ts, 1, *values) for ts, *values in zip((0, 100, 300), *POLLS.values())
    ]
    all_kpis = [kpi for family, _, _ in EXPECTED.values() for kpi in family]
    report = make_history(spark, " ".join(POLLS), rows).report(all_kpis).toArrow()
    return {row["grain"]: row for row in report.sort_by("ts").to_pylist()}


@pytest.mark.parametrize("name", EXPECTED)
def test_kpi_family(newest_rows, name):
    family, grain, expected = EXPECTED[name]
    assert tuple(newest_rows[grain][kpi.name] for kpi in family) == expected


def test_extents_and_display_precision(spark):
    schema = "source string, grain string, ts timestamp, fine double, flat double, none double"
    rows = [("db", "hour", 0, 0.5, 3, None), ("db", "hour", 2 * HOUR, 0.51, None, None)]
    extents_df = series.compute_extents(
        ["fine", "flat", "none"], make_df(spark, schema, rows)
    )
    assert collect_sorted(
        extents_df, "metric count_rows span_seconds min_value max_value round_digits"
    ) == [
        ("fine", 2, 7200, 0.5, 0.51, 5),
        ("flat", 2, 7200, 3, 3, 1),
        ("none", 2, 7200, None, None, 1),
    ]


def test_rule_statistics(spark):
    schema = (
        "source string, rule_id bigint, start_ts timestamp, resolved_ts timestamp, "
        "in_error boolean, times_told bigint"
    )
    episodes = [
        ("a", 1, 0, 10, False, 0),
        ("a", 1, 50, 80, True, 3),
        ("a", 1, 99, None, True, 1),
    ]
    episodes += [("b", 1, 0, 20, False, 0), ("b", 1, 100, 200, True, 1)]
    stats_df = backtests.compute_rule_stats(
        make_df(spark, schema, episodes), [Rule(1), Rule(2)]
    )
    assert collect_sorted(stats_df) == [
        (1, 2, 5, 3, 1, 7, 40, 25),
        (2, 0, 0, 0, 0, 0, None, None),
    ]


def test_top_server_share_is_relative_to_all_servers_with_non_null_rate(spark):
    schema = "source string, ts timestamp, questions_psec double, questions_diff bigint"
    rows = [
        ("b", 0, 2, 20),
        ("B", 0, 2, 30),
        ("c", 0, 1, 50),
        ("d", 0, None, 9),
        ("a", DAY, 0, 0),
    ]
    assert collect_sorted(
        fleet.rank_busiest_servers(make_df(spark, schema, rows), places=2)
    ) == [
        (0, 1, "B", 2, 30, 3, 30),
        (0, 2, "b", 2, 20, 3, 20),
        (DAY, 1, "a", 0, 0, 1, None),
    ]


def test_frequent_statements_count_each_session_once(spark):
    statements = [("Query", f"SELECT {n}") for n in range(3)] + [
        ("Query", "COMMIT"),
        ("Sleep", "SET 1"),
    ]
    rows = [
        ("db", 0, n, None, None, None, c, 0, None, info)
        for n, (c, info) in enumerate(statements)
    ]
    frequent_df = processes.find_frequent_statements(
        make_df(spark, "process_lists", rows * 2), min_percent=26
    )
    assert collect_sorted(frequent_df) == [("select ?", 3, 4)]


def test_traffic_is_prorated_across_hours_spanned_by_sample(spark):
    rows = [("a", 3000, 1, 100), ("a", 4800, 2, 700), ("a", 5000, 3, None)]
    rows += [("b", HOUR, 1, 900), ("b", 3 * HOUR, 2, 72)]
    traffic_df = traffic.compute_hourly_traffic(
        make_history(spark, "questions", rows).samples(), ["questions"]
    )
    assert collect_sorted(traffic_df, "ts sources covered_seconds total") == [
        (0, 1, 600, 200),
        (HOUR, 2, 4800, 436),
        (2 * HOUR, 1, 3600, 36),
    ]


def test_reports_only_strong_correlations_with_enough_samples(spark):
    schema = (
        "source string, y int, against int, partly int, flat int, sparse int, weak int"
    )
    rows = [
        ("db", 1, 8, 1, 5, 1, 2),
        ("db", 2, 6, 3, 5, 2, 1),
        ("db", None, 0, 0, 0, 0, 0),
    ]
    rows += [("db", 3, None, 2, 5, None, 1), ("db", 4, 2, 4, 5, None, 2)]
    report_df = make_df(spark, schema, rows)
    correlations_df = traffic.find_correlations(
        report_df, ["y"], report_df.columns[2:], min_samples=3
    )
    assert collect_sorted(correlations_df, "metric samples correlation") == [
        ("against", 3, pytest.approx(-1)),
        ("partly", 4, pytest.approx(0.8)),
    ]


def test_detects_failovers_and_failbacks_across_days_and_gaps(spark):
    rows = [(0, "m", 4), (DAY, "", 9), (2 * DAY, "m", None), (2 * DAY + 1, "M", None)]
    rows += [
        (2 * DAY + 2, "m", None),
        (5 * DAY, "m", 7),
        (5 * DAY, "m", 7),
        (6 * DAY, "x", 1),
    ]
    failovers_df = replication.detect_failovers(
        make_df(spark, "replica_history", [("db", *row) for row in rows])
    )
    assert [row[1:] for row in collect_sorted(failovers_df)] == [
        (2 * DAY + 1, 2 * DAY, "m", "M", 4, None),
        (2 * DAY + 2, 2 * DAY + 1, "M", "m", None, 7),
        (6 * DAY, 5 * DAY, "m", "x", 7, 1),
    ]
