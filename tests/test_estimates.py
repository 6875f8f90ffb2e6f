"""Check approximations against their error bounds and evaluate models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from fleetpulse.operators import clusters, forecasts, processes
from fleetpulse.operators.fleet import compute_daily_percentiles
from fleetpulse.plans import fleet, fleet_sql, kpis_sql
from tests.building import DAY, HOUR, at, make_df, make_history, collect_sorted
from tests.comparing import run_sql

HOURLY_SCHEMA = (
    "source string, ts timestamp, ts_diff_seconds bigint, questions_psec double"
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough that approximations are no longer exact."""
    return str(data_root / "sf0.1")


def test_percentiles_are_within_rank_error_bound(spark, large_dir):
    sql = f"FROM {kpis_sql.report(fleet.PERCENTILE_KPIS)} WHERE grain = 'sample'"
    samples = (
        run_sql(sql, large_dir).to_pandas().melt("ts", fleet.PERCENTILE_KPIS).dropna()
    )
    daily_groups = samples.groupby([samples.ts.dt.floor("D"), "variable"]).value
    actual = fleet.fleet_percentiles(spark, large_dir).toArrow().to_pylist()
    assert len(actual) == daily_groups.ngroups
    for row in actual:
        values = np.sort(
            daily_groups.get_group((pd.Timestamp(row["ts"]), row["metric"]))
        )
        assert (row["n"], row["max_value"]) == (len(values), values[-1])
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_percentiles_skip_nulls_and_days_without_values(spark):
    values = [(0, 999), *((ts, ts % 5) for ts in range(1, 101)), (200, None)]
    values += [(DAY, -7), (2 * DAY, None)]
    history = make_history(
        spark, "threads_running", [("db", ts, 1, n) for ts, n in values]
    )
    percentiles_df = compute_daily_percentiles(history.samples(), ["threads_running"])
    assert collect_sorted(percentiles_df, "ts n p50 p95 p99 max_value") == [
        (0, 100, 2, 4, 4, 4),
        (DAY, 1, -7, -7, -7, -7),
    ]


def test_distinct_clients_ignore_port_and_case(spark):
    # The host names are synthetic.
    hosts = ["web-1:80", "WEB-1:81", "web-1", " web-1", "Ü", "ü", ":80", "", None]
    rows = [("db", 0, process_id, host) for process_id, host in enumerate(hosts)] * 2
    schema = "source string, ts timestamp, process_id bigint, client_host string"
    sessions_df = make_df(
        spark, schema, [*rows, ("db", DAY, 1, "web-1"), ("idle", 0, 1, None)]
    )
    assert collect_sorted(processes.estimate_distinct_clients(sessions_df)) == [
        ("db", "2024-01-01", 6, 4),
        ("db", "2024-01-02", 1, 1),
        ("db", "all", 7, 4),
    ]


def test_approximate_client_counts_are_close_to_exact_counts(spark, large_dir):
    exact_rows = run_sql(fleet_sql.EXACT_CLIENTS_SQL, large_dir).to_pylist()
    estimates = collect_sorted(fleet.distinct_clients(spark, large_dir))
    for estimate, exact in zip(
        estimates, sorted(tuple(row.values()) for row in exact_rows), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_clients_are_counted_once_across_days_at_high_cardinality(spark):
    sessions_df = spark.range(200_000).selectExpr(
        "'hub' AS source",
        f"timestamp_seconds(id div 50000 * {DAY}) AS ts",
        "id AS process_id",
        "if(id < 100000, 'WEB-', 'web-') || (id % 40000) || ':' || id AS client_host",
    )
    total_df = processes.estimate_distinct_clients(sessions_df).where("period = 'all'")
    assert collect_sorted(total_df, "sightings clients") == [
        (200_000, pytest.approx(40_000, rel=0.05))
    ]


def test_servers_are_assigned_to_nearest_centroid(spark, large_dir):
    rates = run_sql(fleet_sql.STATEMENT_RATES_SQL, large_dir).to_pandas()
    means = rates.groupby(["source", rates.ts.dt.hour]).questions_psec.mean().unstack()
    means = means[means.mean(axis=1) != 0].reindex(columns=range(24))
    profiles = means.div(means.mean(axis=1), axis=0).fillna(1)

    actual = fleet.workload_clusters(spark, large_dir).toArrow().to_pandas()
    actual = actual.set_index("source").sort_index()
    assert list(actual.index) == list(profiles.index)
    assert set(actual.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(actual.cluster)
    assert np.allclose(actual.distance, distances.min(axis=1))
    assert list(actual.peak_hour) == list(centroids.argmax(axis=1)[actual.cluster])
    assert list(actual.hours_seen) == list(means.count(axis=1))


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, distinct):
    rows = [
        (
            f"db-{profile_id}-{scale}",
            hour * HOUR,
            1,
            scale * (profile_id + 2 if hour else 1) / 100,
        )
        for profile_id in range(distinct)
        for scale in (1, 7, 30)
        for hour in (0, 1, 2)
    ]
    profiles_df = clusters.compute_daily_profiles(
        make_df(spark, HOURLY_SCHEMA, [*rows, ("idle", 0, 1, 0.0)])
    )
    actual = collect_sorted(clusters.cluster_workloads(profiles_df), "cluster distance")
    assert [cluster for cluster, _ in actual] == sorted([*range(distinct)] * 3)
    assert all(distance < 1e-9 for _, distance in actual)


def test_load_forecast_beats_mean_baseline_on_held_out_hours(spark, large_dir):
    forecast = fleet.load_forecast(spark, large_dir).toArrow().to_pandas()
    assert len(forecast) >= 500
    assert (np.isfinite(forecast.predicted) & (forecast.predicted >= 0)).all()

    def compute_scaled_error(estimate: pd.Series) -> float:
        return ((estimate - forecast.actual).abs() / forecast.baseline).sum()

    assert compute_scaled_error(forecast.predicted) <= 0.8 * compute_scaled_error(
        forecast.baseline
    )


def test_load_forecast_fits_daily_seasonality_despite_nulls_and_outlier(spark):
    rates = {
        hour: round(50 + 40 * math.sin(hour * math.tau / 24), 2)
        for hour in range(24 * 11)
    }
    rates |= {30: None, 31: None, 55: 900.0}
    rows = [("db", hour * HOUR, HOUR, rate) for hour, rate in rates.items()]
    rows += [
        ("idle", 0, HOUR, 0.0),
        ("idle", 10 * DAY, HOUR, 1.0),
        ("new", 10 * DAY, HOUR, 1.0),
    ]
    forecast = (
        forecasts.forecast_load(make_df(spark, HOURLY_SCHEMA, rows), at(10 * DAY))
        .toArrow()
        .to_pandas()
    )
    assert list(forecast.source) == ["db"] * 24
    errors = (
        forecast[["predicted", "baseline"]].sub(forecast.actual, axis=0).abs().sum()
    )
    assert errors.predicted <= 0.25 * errors.baseline


def test_load_forecast_does_not_leak_held_out_values(spark):
    def predict(held_out_rate: float) -> list[tuple]:
        rows = [
            ("db", HOUR * n, HOUR, 90.0 if n % 24 == 12 else 10.0) for n in range(48)
        ]
        rows += [("idle", 0, HOUR, 0.0)]
        rows += [
            (s, HOUR * n, HOUR, held_out_rate)
            for s in ("db", "idle", "new")
            for n in (50, 60)
        ]
        forecast_df = forecasts.forecast_load(
            make_df(spark, HOURLY_SCHEMA, rows), at(2 * DAY)
        )
        return collect_sorted(forecast_df, "source ts predicted")

    night, noon = predict(1.0)
    assert [night, noon] == predict(5000.0)
    assert night[2] == pytest.approx(10, rel=0.05)
    assert noon[2] > 3 * night[2]


def test_cpu_costs_match_least_squares_fit(spark, data_dir):
    snapshots = pd.read_parquet(f"{data_dir}/snapshots.parquet").sort_values("ts")
    counter_groups = [forecasts.BUSY_COUNTERS, *forecasts.COST_TERMS.values()]
    by_source = snapshots.groupby("source")
    deltas = by_source[[name for group in counter_groups for name in group]].diff()
    rates = deltas.div(by_source.ts.diff().dt.total_seconds(), axis=0)[
        (deltas >= 0).all(axis=1)
    ]
    expected = []
    for cores, rows in rates.groupby(snapshots.os_total_cpu_cores):
        busy_rate, *features = (
            rows[list(group)].sum(axis=1) for group in counter_groups
        )
        design_matrix = np.column_stack([np.ones(len(rows)), *features])
        coefs, _, rank, _ = np.linalg.lstsq(design_matrix, busy_rate / 100)
        fit_stats = [
            *coefs,
            np.sqrt(np.mean((design_matrix @ coefs - busy_rate / 100) ** 2)),
        ]
        is_solvable = len(rows) >= 10 and rank == 4
        expected.append(
            pytest.approx(
                (cores, len(rows), *(fit_stats if is_solvable else [None] * 5))
            )
        )
    assert collect_sorted(fleet.cpu_cost_model(spark, data_dir)) == expected


def test_cpu_costs_are_null_if_fit_is_not_unique(spark):
    rng = random.Random(1)
    metrics = "os_total_cpu_cores os_cpu_user com_select com_insert select_scan"
    rows = []
    for cores, num_snapshots in ((1, 30), (2, 30), (4, 30), (8, 10)):
        reads = writes = scans = 0
        for i in range(num_snapshots):
            reads = reads + rng.randrange(99)
            writes = writes + rng.randrange(99)
            scans = {2: reads + writes, 4: 7 * i}.get(cores, scans + rng.randrange(99))
            busy_ticks = 300 * i + 2 * reads + 5 * writes + 9 * scans
            rows.append(
                (
                    str(cores),
                    60 * i,
                    1,
                    cores,
                    busy_ticks,
                    reads,
                    writes,
                    scans,
                    0,
                    0,
                    0,
                    0,
                )
            )
    history = make_history(
        spark, f"{metrics} os_cpu_nice os_cpu_system com_update com_delete", rows
    )
    exact_fit, *unsolved = collect_sorted(
        forecasts.fit_cpu_cost_model(history.snapshots)
    )
    assert exact_fit == pytest.approx((1, 29, 0.05, 0.02, 0.05, 0.09, 0), abs=1e-8)
    assert [row[2:] for row in unsolved] == [(None,) * 5] * 3


def test_disk_growth_is_fitted_over_last_ten_days(spark):
    usage = {
        "filling": {-1: 5, 0: 70, 5 * DAY: 80, 10 * DAY: None},
        "steady": {0: 33, 7: 33, 1000: 33},
        "overfull": {0: 90, DAY: 100, 2 * DAY: None},
        "unknown": {0: 50, DAY: None},
    }
    rows = [
        (source, ts, 1, used)
        for source, polls in usage.items()
        for ts, used in polls.items()
    ]
    history = make_history(spark, "os_datadir_mountpoint_usage_percent", rows)
    assert collect_sorted(
        forecasts.forecast_disk_full(history.snapshots, history.days())
    ) == [
        ("filling", 2, 2.0, 90.0, 5.0),
        ("overfull", 2, 10.0, 110.0, 0.0),
        ("steady", 3, 0.0, 33.0, None),
    ]
