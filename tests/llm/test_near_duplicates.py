"""Tests comparing near-duplicate clusters with brute-force connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetpulse.llm import near_duplicates as module
from fleetpulse.llm.minhash import SimilarityConfig
from fleetpulse.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    DOCS_SCHEMA,
    conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else ()
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def replace_random_words(base_words: list[str], seed: int, num_edits: int) -> str:
    edit_indices = random.Random(seed).sample(range(len(base_words)), num_edits)
    return " ".join(
        f"new{seed}" if n in edit_indices else word for n, word in enumerate(base_words)
    )


def make_edge_case_corpus() -> list[str | None]:
    cluster_words = words(1, 120)
    chain_words = words(2, 260)
    shared_prefix = random_text(3, 80)
    threshold_words = words(4, 22)
    texts = [
        replace_random_words(cluster_words, seed, 1 + seed % 6) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 6)]
    texts += [f"{shared_prefix} {random_text(100 + n // 2, 3 * n)}" for n in range(30)]
    texts += [" ".join(threshold_words[:length]) for length in (22, 19, 16)]
    texts += [
        random_text(5, 30_000),
        random_text(5, 29_000),
        *[random_text(6, 40)] * 20,
    ]
    texts += [None, None, "", " \n", "a b", "A\tB", "a", "b a"]
    texts += ["É x y", "é x y", "x x x x", "x x x"]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent", "slice_docs"), [(3, 85, 6), (5, 80, 512)])
def test_clusters_match_brute_force(spark, width, percent, slice_docs):
    texts = make_edge_case_corpus()
    clusters = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(width, percent), slice_docs
    )
    assert collect_sorted(clusters) == brute_force_clusters(texts, width, percent)


def test_documents_in_large_cluster_are_processed_about_once(spark, monkeypatch):
    tile_sizes = []
    original_links_in = module._links_in

    def spy_links_in(candidates, *args):
        tile_sizes.extend(
            size
            for (size,) in candidates.groupBy("tile").count().select("count").collect()
        )
        return original_links_in(candidates, *args)

    monkeypatch.setattr(module, "_links_in", spy_links_in)
    docs = documents(
        spark, (replace_random_words(words(1, 200), seed, 1) for seed in range(1000))
    )
    assert set(
        collect_sorted(find_near_duplicates(docs, slice_docs=50), "component_id")
    ) == {(0,)}
    assert sum(tile_sizes) < 1300
    assert max(tile_sizes) < 100


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 60)
    other_text = random_text(2, 60)
    rows = [
        (-5, text),
        (-5, text),
        (-5, "short"),
        (2, text),
        (3, None),
        *[(None, other_text)] * 2,
    ]
    passthrough_columns = ["kept", "row", "text_hash", "repeat", "component_id"]
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), passthrough_columns)
    )
    assert collect_sorted(deduplicated_df, "doc_id text") == [
        (None, other_text),
        (None, other_text),
        (-5, text),
        (3, None),
    ]
    assert conflicting_columns_preserved(deduplicated_df, passthrough_columns)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_match_counts_follow_binomial_distribution():
    config, match_counts = SimilarityConfig(1, 80), []
    for pair in range(400):
        tokens = [f"{pair}-{n}" for n in range(100)]
        left, right = (
            config.shingles(" ".join(subset).encode())
            for subset in (tokens[:90], tokens[10:])
        )
        match_counts.append((config.signature(left) == config.signature(right)).sum())
    assert np.mean(match_counts) == pytest.approx(64 * 0.8, rel=0.01)
    assert np.var(match_counts) == pytest.approx(64 * 0.8 * 0.2, rel=0.2)
    assert min(match_counts) > config.min_matches == 33


def test_rejects_threshold_too_low_for_minhash():
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=10)
