"""Tests for the built-in queries on full tables against SQL, tokenizers and held-out labels."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import tokenizer_file

SQL_CASES = {
    queries.duplicate_groups: queries_sql.DUPLICATE_GROUPS_SQL,
    queries.line_removals: queries_sql.LINE_REMOVALS_SQL,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS_SQL,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS_SQL,
}
NON_SQL_QUERIES = (
    *(queries.url_verdicts, queries.source_mix, queries.languages),
    *(queries.packing_plan, queries.token_lengths, queries.chat_examples),
)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Run the queries concurrently, since one query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query: query(spark.newSession(), data_dir).toArrow(), query
            )
            for query in (*SQL_CASES, *NON_SQL_QUERIES)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_same_rows(result_of(query), run_sql(SQL_CASES[query], data_dir))


def test_url_verdict_uses_matching_rule_or_falls_back_to_bound(result_of, data_dir):
    actual = result_of(queries.url_verdicts).sort_by("page_id")
    expected = run_sql(queries_sql.URL_RULE_MATCHES_SQL, data_dir).sort_by("page_id")
    fallback = pc.if_else(pc.less(actual["bound"], 0.5), "block", "allow")
    expected = expected.set_column(
        4, "verdict", pc.coalesce(expected["verdict"], fallback)
    )
    assert_same_rows(actual.select(expected.column_names), expected)


def test_source_mix_meets_each_target_within_half_a_document(result_of, data_dir, docs):
    actual = result_of(queries.source_mix)
    expected = run_sql(queries_sql.MIX_TARGETS_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected, tolerance=1e-12)
    for source in {doc["source"] for doc in docs.values()}:
        rows = [
            row for row in actual.to_pylist() if docs[row["doc_id"]]["source"] == source
        ]
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        deviation = sum(row["taken"] for row in rows) - rows[0]["target"]
        assert abs(deviation) <= max(row["size"] for row in rows) / 2


def test_language_detection_is_accurate_on_held_out_documents(result_of, docs):
    rows = result_of(queries.languages).to_pylist()
    assert len(rows) == len(docs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    predictions = [
        (row["lang_pred"], docs[row["doc_id"]]) for row in rows if row["held_out"]
    ]
    is_correct = [
        lang == doc["lang"] for lang, doc in predictions if doc["lang"] and doc["text"]
    ]
    assert np.mean(is_correct) > 0.95


def test_packing_plan_preserves_tokens_with_little_padding(result_of, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    encoded = tokenizer.encode_batch(
        [d["text"] or "" for d in docs.values()], False, False
    )
    for doc_id, encoding in zip(docs, encoded):
        ids = np.array([*encoding.ids, 0], "<u4")
        for index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            )
    rows = result_of(queries.packing_plan).sort_by("offset").to_pylist()
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    sequence_lengths = Counter()
    for row in rows:
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= 2048 - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert len(sequence_lengths) <= math.ceil(1.01 * sequence_lengths.total() / 2048)


def test_token_lengths_match_tokenizer(result_of, docs):
    texts = [doc["text"] or "" for doc in docs.values()]
    encoded = SentencePieceProcessor(tokenizer_file("piece_bpe_32k.model")).encode(
        texts
    )
    assert {
        tuple(row.values()) for row in result_of(queries.token_lengths).to_pylist()
    } == {
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in zip(docs, texts, encoded)
    }


def test_loss_mask_covers_each_participant_turn_once(result_of, data_dir):
    turns_sql = "SELECT DISTINCT * FROM conversations WHERE role <> 'system'"
    assert Counter(
        (row["conv_id"], row["perspective"], row["text"][span["start"] : span["end"]])
        for row in result_of(queries.chat_examples).to_pylist()
        for span in row["mask"]
    ) == Counter(
        (turn["conv_id"], turn["role"], f"{turn['text'] or ''}<|im_end|>")
        for turn in run_sql(turns_sql, data_dir).to_pylist()
    )


def test_quality_verdicts_match_labels_for_documents_passing_base_rules(
    result_of, data_dir
):
    labels = pq.read_table(f"{data_dir}/labels.parquet").drop_null()
    rows = (
        result_of(queries.quality_verdicts)
        .join(labels, "doc_id", join_type="inner")
        .to_pylist()
    )
    matches_label = [
        row["kept"] == row["quality"] for row in rows if not row["base_failed"]
    ]
    assert np.mean(matches_label) > 0.99
