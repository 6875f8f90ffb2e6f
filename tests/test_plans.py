"""Physical plan tests that catch regressions affecting performance at scale but not results."""

import re

import pytest

from fleetpulse.operators import periods
from fleetpulse.plans import alerts, fleet, ingest, samples, series
from fleetpulse.plans.common import read_history


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain_query(query) -> str:
        query(session, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_series_and_weekly_profile_each_pair_snapshots_once(plan_of):
    def query_extents_without_aqe(spark, data_dir):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        return series.series_extents(spark, data_dir)

    def count_wide_scans(query) -> int:
        return sum(
            schema.count(",") > 10
            for schema in re.findall(r"ReadSchema: (.*)", plan_of(query))
        )

    assert (
        count_wide_scans(query_extents_without_aqe)
        == count_wide_scans(series.weekly_profile)
        == 2
    )


def test_capture_file_name_filter_is_pushed_down(plan_of):
    assert "EqualTo(file_name,meminfo)" in plan_of(ingest.ingest_memory)


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [(0, 0), (periods.MAX_BROADCAST_PERIODS, 1)]
)
def test_periods_are_broadcast_only_within_limit(
    plan_of, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(periods, "MAX_BROADCAST_PERIODS", limit)
    plan = plan_of(
        lambda spark, data_dir: read_history(spark, data_dir).recent([], ["sample"])
    )
    assert plan.count("BroadcastExchange") == broadcasts
    assert "GreaterThanOrEqual(ts," in plan


@pytest.mark.parametrize("query", [fleet.disk_full_forecast])
def test_recent_queries_push_time_filter_into_single_scan(plan_of, query):
    [pushed_filters] = re.findall(r"PushedFilters: (.*?), ReadSchema", plan_of(query))
    assert "GreaterThanOrEqual(ts," in pushed_filters


def test_time_range_filter_skips_gaps_between_distant_ranges(spark):
    day_micros = 86_400_000_000
    df = spark.range(100).selectExpr("id", f"timestamp_micros(id * {day_micros}) AS ts")
    time_ranges = [
        (90 * day_micros, 91 * day_micros),
        (2 * day_micros, 2 * day_micros),
        (91 * day_micros + 1, 92 * day_micros),
    ]
    assert sorted(
        row.id for row in periods.filter_by_time_ranges(df, time_ranges).collect()
    ) == [2, 90, 91, 92]
