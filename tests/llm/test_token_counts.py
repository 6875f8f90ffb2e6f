"""Tests that fast-path token counts match the tokenizer's counts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.token_counts import Shortcut, with_token_counts
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def shortcut():
    return Shortcut.prove(tokenizer_file("piece_bpe_32k.model"))


def test_fast_path_includes_only_single_token_strings(shortcut):
    processor = SentencePieceProcessor(model_proto=shortcut.model)
    assert " the" in shortcut.whole_tokens
    assert len(shortcut.whole_tokens) > 10_000
    encoded = processor.encode(
        [f"I{token} go" for token in shortcut.whole_tokens if token.strip()]
    )
    assert set(map(len, encoded)) == {3}


def test_separators_exclude_characters_that_tokens_can_span(shortcut):
    assert set(shortcut.separators) == set(" \t\n\v\f")


def test_token_counts_match_tokenizer(spark, shortcut):
    rng = random.Random(0)
    parts = [
        *filter(None, EDGE_CASE_TEXTS),
        *" \n\r;",
        *rng.sample(shortcut.whole_tokens, 30),
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(1, 220_000), "x" * 30_000]
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(2500)]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, texts), ["n_tokens"]), shortcut
    )
    encoded = SentencePieceProcessor(model_proto=shortcut.model).encode(
        [t or "" for t in texts]
    )
    assert collect_sorted(counts_df, "doc_id n_tokens") == list(
        enumerate(map(len, encoded))
    )
    assert conflicting_columns_preserved(counts_df.drop("n_tokens"), [])


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, shortcut, texts):
    counts_df = with_token_counts(documents(spark, texts), shortcut)
    assert collect_sorted(counts_df, "n_tokens") == [(0,)] * len(texts)
