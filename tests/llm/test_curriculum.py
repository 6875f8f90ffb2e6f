"""Tests for source mixing: target sizes, epochs and curriculum positions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetpulse.llm.curriculum import assign_schedules_round_robin, mix_sources
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    conflicting_columns_preserved,
    get_query_plan,
    with_conflicting_columns,
)

ROWS = "doc_id bigint, source string, words int"
SCHEDULES = "source string, weights array<double>"


def run_mix(spark, rows, schedules: dict, *limits):
    schedules = make_df(spark, SCHEDULES, schedules.items())
    return mix_sources(make_df(spark, ROWS, rows), col("words"), schedules, *limits)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {"flat": [1.0], "rising": [0.0, 2.0], "pausing": [3.0, 0.0, 0.0, 3.0]}
    rows = [(doc_id, source, 10) for source in schedules for doc_id in range(4)]
    copies = (
        run_mix(spark, rows, schedules).copies.select("position", "source").collect()
    )
    quantiles = np.array([1, 3, 5, 7]) / 8
    first_half = (1 - np.sqrt(1 - 2 * quantiles[:2])) / 3
    expected = {
        "flat": quantiles,
        "rising": np.sqrt(quantiles),
        "pausing": [*first_half, *(1 - first_half[::-1])],
    }
    for source, positions in expected.items():
        assert [row[0] for row in copies if row[1] == source] == pytest.approx(
            positions
        )
    assert [row[0] for row in copies] == sorted(row[0] for row in copies)


def test_redistributes_excess_budget_from_capped_sources(spark):
    counts = {"tiny": 10, "small": 90, None: 900}
    rows = [
        (n, source, 1 + n % 3)
        for source, count in counts.items()
        for n in range(3 * count)
    ]
    result = run_mix(spark, rows, {"tiny": [50.0], "small": [2.0], None: [1.0]}, 1.5, 2)
    sources = collect_sorted(result.sources, "source source_size target")
    assert sources == [
        (None, 5400, pytest.approx(7800)),
        ("small", 540, 1080),
        ("tiny", 60, 120),
    ]
    sampled_totals = collect_sorted(
        result.copies.groupBy("source").agg(F.sum("words"), F.max("epoch"))
    )
    assert sampled_totals == [
        (source, pytest.approx(target, abs=1.5), 1) for source, _, target in sources
    ]


def test_order_depends_on_seed_not_partitioning(spark):
    docs = make_df(spark, ROWS, [(n, "ab"[n % 2], n % 7 + 1) for n in range(200)])
    schedules = make_df(spark, SCHEDULES, [("a", [1.0]), ("b", [1.0])])

    def collect_mix(df, seed):
        return mix_sources(df, col("words"), schedules, 0.5, seed=seed).copies.collect()

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(5), 1)
        != collect_mix(docs, 2)
    )


def test_drops_only_rows_without_size_or_schedule(spark):
    docs = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", 0),
        (3, "a", None),
        (4, "a", 10**9),
    ]
    docs += [(5, "unplanned", 5), (6, "muted", 5), (7, "blank", 5)]
    schedules = make_df(
        spark, SCHEDULES, [("a", [1.0]), ("muted", [0.0, 0.0]), ("blank", [])]
    )
    passthrough_columns = ["size", "row", "draw", "stretch", "target"]
    docs = with_conflicting_columns(
        make_df(spark, ROWS, docs), [*passthrough_columns, "position"]
    )
    copies = mix_sources(docs, col("words"), schedules).copies
    assert collect_sorted(copies, "doc_id epoch") == [(None, 0), (1, 0), (1, 0), (4, 0)]
    assert conflicting_columns_preserved(copies, passthrough_columns)


def test_shuffles_once_to_assign_positions_and_once_to_sort(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(run_mix(session, [(1, "a", 1)], {"a": [1.0]}).copies, capsys)
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 2


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, ROWS, [])
    assert mix_sources(
        docs, col("words"), assign_schedules_round_robin(docs, [[1]])
    ).copies.isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="at least 0"):
        run_mix(spark, [(1, "a", 1)], {"a": [1.0, -1.0]})


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sources = make_df(
        spark, "source string", [(s,) for s in ("b", None, "B", "\uff5e", "𝒳", "b", "")]
    )
    assignments = dict(
        collect_sorted(assign_schedules_round_robin(sources, [[5], [2], [1]]))
    )
    assert assignments == {
        "": [5],
        "B": [2],
        "b": [1],
        "\uff5e": [5],
        "𝒳": [2],
        None: [1],
    }
