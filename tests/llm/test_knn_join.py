"""Tests comparing the kNN join with brute force, on data the bounds can and cannot prune."""

import math

import numpy as np
import pytest

from fleetpulse.llm import knn_join
from tests.building import make_df, collect_sorted
from tests.llm.building import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-s, n) for n, s in enumerate(vectors @ vectors[query_id]) if n != query_id
        )
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return rows


def run_knn_join(spark, vectors: np.ndarray, step: int, k: int) -> list[tuple]:
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries = vectors_df.filter(f"vec_id % {step} = 0")
    return collect_sorted(
        knn_join.top_k(
            queries, vectors_df, k, True, 40, block_queries=12, slice_rows=90
        )
    )


def test_clustered_vectors_are_routed_only_to_nearby_queries(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=800)]
    vectors += rng.integers(-12, 12, vectors.shape)
    routed_dfs, original_routed = [], knn_join._routed

    def spy_routed(*args, **kwargs):
        routed_dfs.append(original_routed(*args, **kwargs))
        return routed_dfs[-1]

    monkeypatch.setattr(knn_join, "_routed", spy_routed)
    assert run_knn_join(spark, vectors, 7, 5) == brute_force_top_k(
        vectors, range(0, 800, 7), 5
    )
    assignments = set(collect_sorted(routed_dfs[1], "group vec_id"))
    assert len(assignments) < 0.4 * 800 * len({group for group, _ in assignments})


def test_matches_brute_force_with_ties_duplicates_zero_vectors_and_mixed_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (450, 3)) * rng.choice([1, 1, 40], (450, 1))
    vectors[::3], vectors[5] = [1, 2, 0], 0
    assert run_knn_join(spark, vectors, 5, 10) == brute_force_top_k(
        vectors, range(0, 450, 5), 10
    )


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    large_value = 2**30 + 1
    rows = [
        (1, [large_value, 1]),
        (1, [large_value, 1]),
        (2, [large_value]),
        (3, [9, 9]),
        (3, [0, 1]),
        (4, []),
    ]
    rows += [(None, [1, 1]), (5, None), (6, [1, None])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), ["cell", "distance", "score", "rank"]
    )
    neighbors = knn_join.top_k(vectors_df.filter("vec_id IN (1, 5, 6)"), vectors_df, 10)
    assert collect_sorted(neighbors) == [
        (1, 1, 1, large_value**2 + 1),
        (1, 2, 2, large_value**2),
        (1, 3, 3, 1),
        (1, 4, 4, 0),
    ]


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    overflow_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**32])])
    assert knn_join.top_k(overflow_df, make_df(spark, VECTORS_SCHEMA, []), 3).isEmpty()
    with pytest.raises(ValueError, match="64 bits"):
        knn_join.top_k(overflow_df, overflow_df, 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], None, [None], [math.nan], [1.0, -math.inf]]
    vectors_df = make_df(spark, "n int, v array<float>", enumerate(vectors))
    quantized = collect_sorted(vectors_df.select("n", knn_join.quantize("v", 1024)))
    assert [vector for _, vector in quantized] == [[512, -1], None, None, None, None]
