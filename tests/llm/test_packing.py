"""Tests for best-fit packing against a list-based reference, and the text/sequence round trip."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpulse.llm.packing import (
    TOKEN_ID_DTYPE,
    OpenBins,
    pack_best_fit,
    assemble_sequences,
    tokenize_into_pieces,
)
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_places_items_in_best_fit_bin_and_closes_fullest_at_limit(
    lengths, max_open_bins
):
    bins = OpenBins(20, max_open_bins)
    fill_levels = []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        assert bins.place(length)[1] == best_fill
        if best_fill:
            fill_levels.remove(best_fill)
        if best_fill + length < 20:
            if len(fill_levels) == max_open_bins:
                fill_levels.remove(max(fill_levels))
            fill_levels.append(best_fill + length)


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        OpenBins(20, 2).place(21)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 20_000),
        *(random_text(n, 5 * n) for n in range(40)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, texts).coalesce(2), tokenizer_file(name), 64, end_id=7
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_best_fit(pieces, 64, documents=len(texts))
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sum(span.length for span in sequence.spans) <= 64
        for span in sequence.spans:
            pieces_by_doc[span.doc_id][span.start] = ids[
                span.offset : span.offset + span.length
            ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert pieces_by_doc[doc_id] == {
            start: ids[start : start + 64] for start in range(0, len(ids), 64)
        }


def test_multi_lane_packing_is_efficient_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).geometric(0.03, 4000).clip(1, 100).tolist()
    pieces = make_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    packed_rows = collect_sorted(
        pack_best_fit(pieces, 100, open_bins=128), "sequence_id offset length doc_id"
    )
    end_offsets = defaultdict(int)
    for sequence_id, offset, length, _ in packed_rows:
        assert offset == end_offsets[sequence_id] <= 100 - length
        end_offsets[sequence_id] += length
    assert len({sequence_id >> 32 for sequence_id in end_offsets}) == 8
    assert len(end_offsets) <= 1.02 * sum(lengths) / 100
    repacked_df = pack_best_fit(pieces.repartition(3), 100, open_bins=128)
    assert (
        collect_sorted(repacked_df, "sequence_id offset length doc_id") == packed_rows
    )


def test_packing_follows_order_column_and_stays_efficient(spark):
    lengths = np.random.default_rng(1).geometric(0.03, 4000).clip(1, 100).tolist()
    rows = [
        (-position, 0, length, position or None)
        for position, length in enumerate(lengths)
    ]
    pieces = make_df(spark, f"{PIECES_SCHEMA}, place bigint", rows).repartition(3)
    packed_df = pack_best_fit(pieces, 100, open_bins=125, order="place")
    packed_rows = collect_sorted(
        packed_df.fillna({"place": 0}), "sequence_id offset place"
    )
    assert sorted(position for *_, position in packed_rows) == list(range(4000))
    first_piece_batches = [
        position // 125 for _, offset, position in packed_rows if offset == 0
    ]
    assert first_piece_batches == sorted(first_piece_batches)
    assert len(first_piece_batches) <= 1.02 * sum(lengths) / 100
    assert (
        np.corrcoef(range(4000), [position for *_, position in packed_rows])[0, 1]
        > 0.99
    )


def test_packs_duplicate_pieces_and_null_doc_ids(spark):
    pieces = make_df(spark, PIECES_SCHEMA, [(1, 0, 5), (1, 0, 5), (None, 0, 10)])
    packed_df = pack_best_fit(
        with_conflicting_columns(pieces, ["lane", "wave", "row", "offset"]), 10
    )
    assert collect_sorted(packed_df, "sequence_id offset doc_id") == [
        (0, 0, None),
        (1, 0, 1),
        (1, 5, 1),
    ]
    assert conflicting_columns_preserved(packed_df, ["lane", "wave", "row"])


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), 8, 0
    )
    assert assemble_sequences(pack_best_fit(pieces, 8)).isEmpty()
