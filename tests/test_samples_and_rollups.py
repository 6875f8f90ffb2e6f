"""Test snapshot pairing, diffs, rates and rollups against hand-computed and pure Python results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetpulse import History
from fleetpulse.operators import kpis, periods, reshape, rollups, timeline
from fleetpulse.operators.kpis import copied
from fleetpulse.operators.samples import paired_by_id_step, with_diffs, with_rates
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    RANDOM_METRICS,
    make_df,
    make_history,
    sort_rows,
    collect_sorted,
    random_snapshots,
)

TEN, ELEVEN = 10 * HOUR, 11 * HOUR


@pytest.fixture(scope="module")
def morning(spark):
    """Irregular polls with a restart at 10:25, nulls, and a missing second-to-last snapshot."""
    return make_history(
        spark,
        "questions threads_connected uptime max_connections auto_increment_increment",
        [
            ("db", TEN, 1, 1000, 10, 5000, 100, 1),
            ("db", TEN + 5 * MINUTE, 2, 1600, 14, 5300, 100, None),
            ("db", TEN + 20 * MINUTE, 3, 2500, 9, 6200, 200, 0),
            ("db", TEN + 25 * MINUTE, 4, 150, 2, 60, 200, 1),
            ("db", ELEVEN, 5, None, 3, 2160, None, 1),
            ("db", ELEVEN + 5 * MINUTE, 6, 900, 3, None, 300, 1),
            ("db", ELEVEN + 10 * MINUTE, 8, 1200, 5, 2760, 300, 1),
        ],
    )


def consecutive_pairs(rows: list[tuple]) -> list[tuple[tuple, tuple]]:
    return [
        (prev_row, row)
        for prev_row, row in pairwise(sort_rows(rows))
        if prev_row[0] == row[0]
    ]


def test_samples_handle_counter_resets_and_propagate_nulls(morning):
    columns = "id ts_diff_seconds questions_diff questions_psec threads_connected_diff"
    assert collect_sorted(morning.rates(), columns) == [
        (2, 300, 600, 2.0, 4),
        (3, 900, 900, 1.0, -5),
        (4, 300, 150, 0.5, -7),
        (5, 2100, None, None, 1),
        (6, 300, None, None, 0),
        (8, 300, 300, 1.0, 2),
    ]


def test_rollup_rates_are_weighted_by_time(morning):
    rollup_rates = with_rates(morning.rollups(), ["questions"])
    assert collect_sorted(
        rollup_rates, "grain ts end_ts id ts_diff_seconds questions questions_psec"
    ) == [
        ("day", 0, DAY, 2, 4200, 2500, 0.46),
        ("hour", TEN, ELEVEN, 2, 1500, 2500, 1.1),
        ("hour", ELEVEN, 12 * HOUR, 5, 2700, 1200, 0.11),
    ]


def test_pairing_by_id_and_mean_rates_are_independent_options(spark):
    rows = [
        ("db", 0, 1, 0),
        ("db", 100, 2, 100),
        ("db", 400, 3, 1000),
        ("db", 500, 5, 2000),
    ]
    snapshots = make_history(spark, "questions", rows).snapshots
    selected_kpis = [copied("questions_psec")]
    for pair_by_id, use_mean_rates, expected_rate in [
        (False, True, 4.67),
        (True, False, 2.5),
        (True, True, 2),
    ]:
        recent = History.of(snapshots, pair_by_id, use_mean_rates).recent(
            selected_kpis, ["hour"]
        )
        assert collect_sorted(recent, "questions_psec") == [(expected_rate,)]


def test_mean_rates_weight_samples_equally(morning):
    mean_rates = rollups.mean_rates(morning.rates(), ["questions"])
    assert collect_sorted(mean_rates, "grain ts samples questions_psec") == [
        ("day", 0, 6, 1.13),
        ("hour", TEN, 3, 1.17),
        ("hour", ELEVEN, 3, 1.0),
    ]


def test_null_uptime_is_not_counted_as_full_availability(morning):
    report = morning.report(kpis.AVAILABILITY, ["sample", "hour"])
    assert collect_sorted(report, "grain id uptime_percent") == [
        ("hour", 2, 84.0),
        ("hour", 5, 77.8),
        *(
            ("sample", sample_id, percent)
            for sample_id, percent in [(2, 100), (3, 100), (4, 20), (5, 100)]
        ),
        ("sample", 6, None),
        ("sample", 8, None),
    ]


def test_pairing_by_id_does_not_diff_across_missing_snapshot(morning):
    catalog = morning.catalog.only(["questions"])
    pairs = with_diffs(paired_by_id_step(morning.snapshots, ["questions"]), catalog)
    assert collect_sorted(pairs, "prev_id id") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
    hourly_rollups = rollups.rollup(pairs, catalog, ["hour"])
    assert collect_sorted(hourly_rollups, "ts ts_diff_seconds questions_diff")[1] == (
        ELEVEN,
        2400,
        None,
    )


def test_long_format_preserves_signs_and_decimals(morning):
    history = morning.only(["threads_connected", "max_connections"])
    long_df = reshape.to_long(history.rollups(["hour"]), history.catalog).filter(
        "id = 2"
    )
    assert collect_sorted(long_df, "variable_name variable_value") == [
        ("max_connections", 200),
        ("threads_connected", 14),
        ("threads_connected_diff", -8),
        ("threads_connected_psec", Decimal("-0.01")),
    ]


def test_metric_history_is_in_time_order_across_weeks(spark):
    values = [7, 3, None, -2, 2**63 - 1]
    rows = [("db", 5 * DAY * i, i, value) for i, value in enumerate(values)]
    history = make_history(spark, "threads_running", rows[::-1])
    metric_history = reshape.build_metric_history(
        history.rollups(["hour"]), history.catalog
    )
    assert collect_sorted(metric_history, "id hours history") == [
        (1, 4, f"3,_,-2,{2**63 - 1}")
    ]


def test_overflow_and_sql_keyword_names_do_not_fail_job(spark):
    max_int64 = 2**63 - 1
    rows = [
        ("db", 0, 1, 0, -max_int64),
        ("db", 0.5, 2, max_int64, max_int64),
        ("db", 9, 3, max_int64 - 1, max_int64),
    ]
    history = make_history(spark, "select threads_running", rows)
    assert collect_sorted(
        history.rates(), "id ts_diff_seconds select_diff threads_running_psec"
    ) == [
        (2, 0, max_int64, None),
        (3, 8, max_int64 - 1, 0.0),
    ]
    assert collect_sorted(history.rollups(["day"]), "select select_diff") == [
        (max_int64, None)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_pairing_spans_day_boundaries_and_polling_gaps(spark, partitions):
    rows = random_snapshots(seed=partitions)
    snapshots = make_history(spark, RANDOM_METRICS, rows).snapshots.repartition(
        partitions
    )
    pairs = timeline.with_previous(snapshots, ["questions"])
    expected = [
        (row[0], row[1], prev_row[1], prev_row[3])
        for prev_row, row in consecutive_pairs(rows)
    ]
    assert collect_sorted(pairs, "source ts prev_ts _prev_questions") == expected


def test_skewed_source_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    snapshots = session.range(60_000).selectExpr(
        "'hub' AS source", "timestamp_seconds(id * 60) AS ts"
    )
    partition_sizes = (
        timeline.with_previous(snapshots, []).groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in partition_sizes.collect()]
    assert sum(counts) == 59_999
    assert max(counts) < 20_000


@pytest.mark.parametrize(
    "limit", [0, periods.MAX_BROADCAST_PERIODS], ids=["shuffled", "broadcast"]
)
def test_touched_hours_match_new_rows_and_their_successors(spark, monkeypatch, limit):
    monkeypatch.setattr(periods, "MAX_BROADCAST_PERIODS", limit)
    rows = random_snapshots(seed=3)
    new_rows = random.Random(3).sample(rows, 25)
    history = make_history(spark, RANDOM_METRICS, rows)
    hours = history.touched_hours(
        make_history(spark, RANDOM_METRICS, new_rows).snapshots
    )
    affected_rows = new_rows + [
        row for prev_row, row in consecutive_pairs(rows) if prev_row in new_rows
    ]
    expected_hours = {(row[0], row[1] // HOUR * HOUR) for row in affected_rows}
    assert collect_sorted(hours, "source ts") == sorted(expected_hours)
    assert collect_sorted(
        history.samples_in(periods.Periods.of(hours, HOUR)), "source ts prev_ts"
    ) == [
        (row[0], row[1], prev_row[1])
        for prev_row, row in consecutive_pairs(rows)
        if (row[0], row[1] // HOUR * HOUR) in expected_hours
    ]


def test_daily_rollups_from_hours_match_rollups_from_samples(spark):
    history = make_history(spark, RANDOM_METRICS, random_snapshots(seed=4))
    daily_from_hourly = rollups.rollup(
        history.rollups(["hour"]).drop("grain"), history.catalog, ["day"]
    )
    assert collect_sorted(daily_from_hourly) == collect_sorted(history.rollups(["day"]))


def test_sample_counts_exclude_first_snapshot_per_source(spark):
    rows = random_snapshots(seed=5)
    counts = rollups.count_samples_per_bucket(
        make_history(spark, RANDOM_METRICS, rows).snapshots, ["day"]
    )
    expected = Counter(
        (row[0], row[1] // DAY * DAY) for _, row in consecutive_pairs(rows)
    )
    assert collect_sorted(counts, "source ts samples") == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_row_numbers_continue_across_days(spark):
    rows = [("a", 3 * DAY), ("a", 5), ("a", 9), ("b", 1)]
    offsets = make_df(spark, "source string, base bigint", [("a", 40)])
    numbered_df = timeline.with_row_number(
        make_df(spark, "source string, ts timestamp", rows), "n", offsets
    )
    assert collect_sorted(numbered_df) == [
        ("a", 5, 41),
        ("a", 9, 42),
        ("a", 3 * DAY, 43),
        ("b", 1, 1),
    ]


def test_replica_catchup_is_estimated_only_while_lag_decreases(spark):
    lags = [810, 600, 600, 0]
    rows = [("db", 300 * i, i, lag) for i, lag in enumerate(lags)]
    history = make_history(spark, "seconds_behind_master", rows)
    report = history.report(kpis.REPLICA_CATCHUP, ["sample"])
    columns = "id seconds_behind_master_psec estimated_slave_catchup_seconds"
    assert collect_sorted(report, columns) == [
        (1, -0.7, 857),
        (2, 0.0, None),
        (3, -2.0, 0),
    ]


def test_statement_mix_falls_back_to_questions_only_when_queries_is_null(spark):
    rows = [
        (source, 0, 1, 0, 0, queries) for source, queries in (("new", 0), ("old", None))
    ]
    rows += [("new", 60, 2, 30, 120, 0), ("old", 60, 2, 30, 120, None)]
    history = make_history(spark, "com_select questions queries", rows)
    report = history.report(kpis.STATEMENT_MIX, ["hour"])
    columns = "source com_select_percent com_insert_percent"
    assert collect_sorted(report, columns) == [("new", None, None), ("old", 25.0, None)]
