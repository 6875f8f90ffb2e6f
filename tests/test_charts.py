"""Tests for lookback windows, gap filling, packed series, sparklines and pages."""

import math
import random
from datetime import UTC, datetime
from fractions import Fraction

import pytest

from fleetpulse import pages
from fleetpulse.config import Chart, CustomQuery
from fleetpulse.operators import charts, kpis, series
from tests.building import DAY, HOUR, MINUTE, START, at, make_history, collect_sorted

POINT_INTERVAL = 10 * MINUTE
THREADS_RUNNING_KPIS = [kpis.copied("threads_running")]


def make_gauge_history(
    spark, values: dict[int, int | None], metric: str = "threads_running"
):
    """Build a single-gauge history from a mapping of sample timestamp to value."""
    rows = [
        ("db", ts, row_id, value)
        for row_id, (ts, value) in enumerate(values.items(), 1)
    ]
    return make_history(spark, metric, [("db", min(values) - 1, 0, 0), *rows])


def test_lookback_windows_are_relative_to_latest_snapshot(spark):
    latest_ts = int((datetime(2024, 2, 29, 12, 34, tzinfo=UTC) - START).total_seconds())
    ages = [366 * DAY, 365 * DAY, 10 * DAY, 10 * DAY - HOUR, DAY + 241, DAY + 240, 0]
    history = make_gauge_history(spark, {latest_ts - age: age for age in ages})
    max_age_df = (
        history.recent(THREADS_RUNNING_KPIS).groupBy("grain").max("threads_running")
    )
    assert collect_sorted(max_age_df) == [
        ("day", 365 * DAY),
        ("hour", 10 * DAY - HOUR),
        ("sample", DAY + 240),
    ]
    samples_df = history.recent(THREADS_RUNNING_KPIS, ["sample"])
    assert collect_sorted(samples_df, "ts_diff_seconds") == [(1,), (DAY + 240,)]


def test_gap_fill_inserts_null_rows_for_missing_polls(spark):
    history = make_gauge_history(
        spark, {5: 1, 300: 2, 3 * POINT_INTERVAL: None, 4 * POINT_INTERVAL: 9}
    )
    filled_df = series.gap_fill(history.series(THREADS_RUNNING_KPIS, ["sample"]))
    assert collect_sorted(
        filled_df, "timeseries_key timeseries_ts id threads_running"
    ) == [
        (0, 0, 2, 1.5),
        (1, POINT_INTERVAL, None, None),
        (2, 2 * POINT_INTERVAL, None, None),
        (3, 3 * POINT_INTERVAL, 3, None),
        (4, 4 * POINT_INTERVAL, 4, 9.0),
    ]


@pytest.mark.parametrize(
    ("now", "stale"), [(150 * MINUTE, False), (150 * MINUTE + 1, True)]
)
def test_series_becomes_stale_one_hour_after_last_point(spark, now, stale):
    points_df = make_gauge_history(spark, {5: 1, 95 * MINUTE: 2}).series([], ["sample"])
    [row] = collect_sorted(
        series.compute_freshness(points_df, at(now)),
        "stale coverage coverage_unit caption",
    )
    assert row[:3] == (stale, 2, "hours")
    assert ("STALE" in row[3]) == stale
    assert "2024-01-01 01:30:00" in row[3]


def compute_expected_packed_series(values: list[Fraction]) -> str:
    value_range = max(values) - min(values)
    decimals = max(1, math.ceil(-math.log(value_range))) if value_range else 1
    formatted = []
    for value in values:
        int_part, frac_part = divmod(
            math.floor(abs(value) * 10**decimals), 10**decimals
        )
        formatted.append(
            f"{'-' if value < 0 and int_part + frac_part else ''}{int_part}.{frac_part:0{decimals}d}"
        )
    return ",".join(formatted)


def test_packed_values_are_truncated_from_exact_fractions(spark):
    rng = random.Random(1)
    divisors = [1, 100, 100 * 2**20]
    scaled_kpis = [
        kpis.Kpi(f"per_{divisor}", f"`threads_running` / {divisor}", divisor)
        for divisor in divisors
    ]
    rows, expected = [], []
    for source, (low, high) in enumerate(
        [(-60, 60), (29, 29), (-2, 1), (10**11, 10**11 + 2)]
    ):
        points = [[rng.randint(low, high) for _ in range(1 + n % 3)] for n in range(12)]
        rows.append((str(source), -1, 0, 0))
        for index, values in enumerate(points):
            rows += [
                (str(source), index * POINT_INTERVAL + n, 1, value)
                for n, value in enumerate(values)
            ]
        for divisor in divisors:
            means = [Fraction(sum(values), len(values) * divisor) for values in points]
            expected.append(
                (str(source), f"per_{divisor}", compute_expected_packed_series(means))
            )
    history = make_history(spark, "threads_running", rows)
    packed_df = charts.with_packed_values(
        charts.build_traces(history.series(scaled_kpis, ["sample"]), scaled_kpis)
    )
    assert collect_sorted(packed_df, "source metric packed") == expected


def test_sparklines_share_chart_axis_range(spark):
    history = make_gauge_history(
        spark, {1: 0, POINT_INTERVAL: 5, 3 * POINT_INTERVAL: 10}
    )
    chart_specs = [
        Chart("plain", ["threads_running", "no_such_metric", "uptime"]),
        Chart("to_100", ["threads_running"], to_100=True),
        Chart("empty", ["uptime"], to_100=True),
        Chart("flat", ["table_cache_size"]),
    ]
    lines_df = charts.with_sparkline(pages.lines(history, chart_specs, ["sample"]))
    assert collect_sorted(lines_df, "chart series_pos lo hi sparkline") == [
        ("empty", 0, None, None, "____"),
        ("flat", 0, 0.0, 0.0, "____"),
        ("plain", 0, 0.0, 10.0, "Af_9"),
        ("plain", 1, 0.0, 10.0, "____"),
        ("plain", 2, 0.0, 10.0, "____"),
        ("to_100", 0, 0.0, 100.0, "AD_G"),
    ]


def test_dashboard_keeps_empty_series_and_charts(spark):
    history = make_gauge_history(spark, {1: 4, 2 * POINT_INTERVAL: 8})
    chart_specs = [
        Chart("load", ["threads_running", "gone"], from_zero=False, full_slot=3),
        Chart("unfinished", [], full_slot=4),
        Chart("hidden", ["threads_running"]),
    ]
    dashboard_df = pages.build_dashboard(
        history, chart_specs, at(HOUR), zoom="load"
    ).filter("grain = 'sample'")
    expected_load_chart = (4.0, "threads_running|gone", "A_9,___", "4.0,_,8.0|_,_,_")
    assert collect_sorted(dashboard_df, "page slot lo legend sparklines packed") == [
        ("full", 3, *expected_load_chart),
        ("full", 4, None, "", "", ""),
        ("zoom", 1, *expected_load_chart),
    ]


def test_custom_charts_keep_their_slot_without_data(spark):
    history = make_gauge_history(spark, {1: 3, POINT_INTERVAL: 7}, metric="custom_1")
    queries = [
        CustomQuery(1, description="Queue", chart_order=2),
        CustomQuery(2, chart_type="time", chart_order=2),
        CustomQuery(3, chart_type="none"),
        CustomQuery(4, description="Off", chart_type="value_psec", enabled=False),
    ]
    charts_df = pages.build_custom_charts(history, queries).filter("grain = 'sample'")
    assert collect_sorted(charts_df, "slot series label lo hi packed") == [
        (1, "custom_4_psec", "Off [value_psec]", None, None, None),
        (2, "custom_1", "Queue [value]", 0.0, 7.0, "3.0,7.0"),
        (3, "custom_2_time", None, None, None, None),
    ]


def test_heatmap_cells_average_across_weeks(spark):
    sunday_night = 6 * DAY + 23 * HOUR
    history = make_gauge_history(
        spark, {HOUR: 0, DAY + 2 * HOUR: None, sunday_night: 4, 7 * DAY + HOUR: 1}
    )
    chart_specs = [
        Chart(name, ["threads_running", "gone"], "heatmap") for name in ("one", "again")
    ]
    assert collect_sorted(
        pages.build_weekly_heatmaps(history, chart_specs),
        "wd hr mean_value x y intensity",
    ) == [
        (0, 1, 0.5, 4, 0, 13),
        (1, 2, None, 9, 17, None),
        (6, 23, 4.0, 100, 100, 100),
    ]


def test_pages_without_charts_are_empty(spark):
    history = make_gauge_history(spark, {1: 1})
    assert pages.build_brief_page(history, [], at(0)).isEmpty()
    assert pages.build_weekly_heatmaps(history, []).isEmpty()
    assert pages.build_custom_points(history, []).isEmpty()


def test_sparkline_matches_known_encoding(spark):
    """Check the sparkline for a daily replication lag series with a three-day gap."""
    lags = "0 40 12533 11 119 2167 72 63 1050 1807 451 1 1 10 4 2 5980 16 _ _ _".split()
    lags += "0 0 0 0 0 0 0 0 0 0 8612 1 0 0 0 0 0".split()
    rows = [
        ("db", day * DAY + 1, day, int(lag))
        for day, lag in enumerate(lags)
        if lag != "_"
    ]
    history = make_history(spark, "seconds_behind_master", [("db", 0, 0, 0), *rows])
    lines_df = pages.lines(
        history, [Chart("lag", ["seconds_behind_master"], to_100=True)], ["day"]
    )
    actual = collect_sorted(charts.with_sparkline(lines_df), "lo hi sparkline")
    assert actual == [(0, 12533, "AA9ABLAAFJCAAAAAdA___AAAAAAAAAAqAAAAAA")]
