"""Check fleet views and graph operators against brute-force results on edge-case data."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from fleetpulse.operators import fleet, processes, replication, settings
from fleetpulse.operators.graph import resolve_roots
from fleetpulse.operators.incidents import assign_replication_groups, assign_incidents
from fleetpulse.operators.skew import salted_join
from fleetpulse.operators.timeline import with_previous
from tests.building import DAY, HOUR, make_df, make_history, collect_sorted

MASTERS_SCHEMA = "source string, master_host string, seconds_behind_master bigint"


def test_setting_changes_ignore_null_transitions_and_timestamp_setting(spark):
    rows = [("db", ts, 1, value, ts) for ts, value in enumerate([100, None, 200, 300])]
    history = make_history(spark, "max_connections timestamp", rows)
    pairs_df = with_previous(history.snapshots, history.catalog.settings)
    changes_df = settings.detect_setting_changes(pairs_df, history.catalog)
    assert collect_sorted(changes_df) == [("db", 3, "max_connections", 200, 300)]


def test_impact_windows_are_inclusive_and_span_midnight(spark):
    change_ts = DAY + 60
    offsets = [-HOUR - 2, -HOUR - 1, -HOUR, -HOUR + 10, 0, HOUR, HOUR + 1]
    questions = [0, 900, 903, 953, 10**6, 10**6 + HOUR, 10**7]
    rows = [
        ("db", change_ts + o, 1, count, int(o >= 0))
        for o, count in zip(offsets, questions)
    ]
    history = make_history(spark, "questions read_only", rows)
    impact_df = settings.compute_change_impact(
        history.snapshots, history.catalog, {"load": "questions"}
    )
    assert collect_sorted(impact_df) == [
        ("db", change_ts, "read_only", 0, 1, 2, 1, 4.0, 1.0)
    ]


def test_drift_uses_latest_non_null_value_and_breaks_ties_by_lowest_value(spark):
    rows = [("a", 0, 1, 9), ("a", 1, 2, 200), ("a", 2, 3, None)]
    rows += [("b", 0, 1, 100), ("c", 0, 1, None)]
    history = make_history(spark, "max_connections", rows)
    drift_df = settings.detect_config_drift(history.snapshots, history.catalog)
    assert collect_sorted(drift_df) == [("a", "max_connections", 200, 100, 1, 2, 1)]


def test_restart_is_detected_even_if_uptime_increased(spark):
    uptimes = {0: 50, 100: None, 200: -1, 2 * DAY: 1000, 2 * DAY + 60: 60}
    history = make_history(
        spark, "uptime", [("db", ts, 1, uptime) for ts, uptime in uptimes.items()]
    )
    start_ts = 2 * DAY - 1000
    assert collect_sorted(fleet.detect_restarts(history.snapshots)) == [
        ("db", 2 * DAY, 0, 50, start_ts, start_ts)
    ]


def test_extreme_outlier_does_not_distort_peer_statistics(spark):
    weekly_rates = {
        "spiky": [1.0, 1.02, 1.0, 1.02, 1.01, 1e12],
        "flat": [1.0] * 5 + [50.0],
    }
    rows = [
        (s, 7 * DAY * n, rate)
        for s, rates in weekly_rates.items()
        for n, rate in enumerate(rates)
    ]
    rates = make_df(spark, "source string, ts timestamp, questions_psec double", rows)
    [anomaly] = collect_sorted(
        fleet.detect_weekly_anomalies(rates), "source peers expected spread score"
    )
    assert anomaly == ("spiky", 5, 1.01, pytest.approx(0.01), pytest.approx(1e14))


def test_normalize_statement_masks_literals_and_collapses_lists(spark):
    # The statements are synthetic.
    cases = {
        " SELECT É\n FROM t12 WHERE a IN (1, 'x y', 3,4) ": "select É from t? where a in (?,?)",
        "SET a = 'it''s', b = 'open 5": "set a = ??, b = 'open ?",
        f"IN ({', '.join(['7'] * 50_000)}) END": "in (?) end",
    }
    statements_df = make_df(spark, "info string", [(text,) for text in cases])
    normalized_df = statements_df.select(
        "info", processes.normalize_statement(col("info"))
    )
    assert dict(collect_sorted(normalized_df)) == cases


def test_replication_chains_resolve_to_any_depth_and_flag_cycles(spark):
    deep_chain = [(f"n{i:02d}", f"n{i - 1:02d}", 2) for i in range(1, 41)]
    edge_cases = [("self", "self", 1), ("a", "b", 1), ("b", "a", 1), ("tail", "a", 1)]
    edge_cases += [("stopped", "n01", None), ("below", "stopped", 5)]
    chains_df = replication.resolve_replication_chains(
        make_df(spark, MASTERS_SCHEMA, deep_chain + edge_cases)
    )
    actual = {source: tuple(rest) for source, _, *rest in collect_sorted(chains_df)}
    assert actual == {
        **{f"n{depth:02d}": ("n00", depth, 2 * depth, False) for depth in range(1, 41)},
        **dict.fromkeys(["self", "a", "b", "tail"], (None, None, None, True)),
        "stopped": ("n00", 2, None, False),
        "below": ("n00", 3, None, False),
    }


@pytest.mark.parametrize(("seed", "replicas_per_lane"), [(1, 64), (2, 2)])
def test_incidents_match_connected_components_of_overlapping_episodes(
    spark, seed, replicas_per_lane
):
    rng = random.Random(seed)
    masters = {f"r{i}": "hub" for i in range(7)}
    masters |= {"leaf": "r0", "hub": "top", "x": "y", "y": "x", "self": "self"}
    episodes = {}
    for source in [*masters, "top", "alone"]:
        for _ in range(25):
            start = HOUR * rng.randrange(24 * 20)
            duration = HOUR * rng.choices([0, 1, 4, 60], [3, 4, 4, 1])[0]
            episodes[start, source, rng.randrange(3)] = start + duration

    components = {episode: {episode} for episode in episodes}
    for left, right in combinations(episodes, 2):
        is_adjacent = (
            right[1] in (left[1], masters.get(left[1]))
            or masters.get(right[1]) == left[1]
        )
        if is_adjacent and left[0] <= episodes[right] and right[0] <= episodes[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    expected = [
        (source, rule_id, start, *min(component), max(map(episodes.get, component)))
        + (len(component), len({member[1] for member in component}))
        for (start, source, rule_id), component in components.items()
    ]

    schema = "start_ts timestamp, source string, rule_id bigint, end_ts timestamp"
    incidents_df = assign_incidents(
        make_df(spark, schema, [(*episode, end) for episode, end in episodes.items()]),
        make_df(spark, MASTERS_SCHEMA, [(*edge, 0) for edge in masters.items()]),
        replicas_per_lane,
    )
    assert collect_sorted(incidents_df) == sorted(expected)


@pytest.fixture
def unhelped(spark):
    """Return a session with auto-broadcast and AQE (coalescing, skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_rows_per_partition(df, column: str = "*") -> list[int]:
    return [
        n for _, n in df.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    ]


def test_salted_join_spreads_hot_and_null_keys_across_partitions(unhelped):
    skewed_df = unhelped.range(30_000).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS key"
    )
    lookup_df = (
        skewed_df.dropna()
        .groupBy("key")
        .agg(F.count("*").alias("members"), expr("1 AS found"))
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert sum(count_rows_per_partition(joined_df, "found")) == 20_000
    partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000


def test_paths_with_shared_target_are_spread_across_partitions(unhelped):
    star_graph_df = unhelped.range(1, 8001).selectExpr(
        "id AS node", "0L AS target", "1 AS depth"
    )
    partition_sizes = count_rows_per_partition(
        resolve_roots(star_graph_df).filter("ended AND target = 0 AND depth = 1")
    )
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 2500


def test_large_incident_is_spread_across_partitions(unhelped):
    schema = "source string, rule_id bigint, start_ts timestamp, end_ts timestamp"
    episodes = [("hub", 1, 0, DAY), *(("hub", 2, ts, ts) for ts in range(1, 4000))]
    incidents_df = assign_incidents(
        make_df(unhelped, schema, episodes), make_df(unhelped, MASTERS_SCHEMA, [])
    )
    partition_sizes = count_rows_per_partition(
        incidents_df.filter("incident_episodes = 4000")
    )
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1500


def test_replication_grouping_spreads_noisy_replica_across_partitions(unhelped):
    nodes_df = unhelped.range(8000).selectExpr(
        "struct(timestamp_seconds(id) AS start_ts, 'noisy' AS source, 1L AS rule_id) AS node",
        "'noisy' AS source",
        "timestamp_seconds(id) AS end_ts",
    )
    assigned_df = assign_replication_groups(
        nodes_df, make_df(unhelped, MASTERS_SCHEMA, [("noisy", "hub", 0)]), 64
    )
    counts_df = assigned_df.groupBy("family", "own").count()
    assert collect_sorted(counts_df) == [("hub", False, 8000), ("noisy", True, 8000)]
    assert max(count_rows_per_partition(assigned_df)) < 5000
