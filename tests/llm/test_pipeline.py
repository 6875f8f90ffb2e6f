"""Tests for pipeline stages on synthetic data with low-quality text, boilerplate and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from fleetpulse.session import staged
from tests.building import make_df
from tests.llm.building import random_text, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSTHROUGH_COLUMNS = [
    "row",
    "size",
    "epoch",
    "position",
    "kept",
    "n_lines",
    "n_dropped",
    "length",
]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list[dict]]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    texts = {n: f"{random_text(n, 100)}\nShare this page" for n in range(12)}
    texts |= {
        20: None,
        21: "",
        22: "spam " * 80,
        23: random_text(0, 101),
        24: random_text(24, 5000),
    }
    rows = [(n, t, None, ["a", None][n % 2], len(t or "")) for n, t in texts.items()]
    rows += [rows[1], (None, random_text(25, 60), None, None, None)]
    docs, stage_outputs = (
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), PASSTHROUGH_COLUMNS
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, ""))
        stage_outputs[name] = [row.asDict() for row in docs.collect()]
    return stage_outputs


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_removes_only_low_quality_and_duplicate_documents(results):
    assert ids(results["quality_rules"]) == Counter([*range(12), 1, 23, 24, None])
    assert ids(results["line_dedup"]) == ids(results["quality_rules"])
    assert ids(results["near_dedup"]) == Counter([*range(12), 24, None])


def test_removes_boilerplate_and_updates_n_chars(results):
    for row in results["line_dedup"]:
        assert "Share" not in row["text"]
        assert row["n_chars"] == (None if row["doc_id"] is None else len(row["text"]))


def test_preserves_document_columns_until_packing(results):
    columns = [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *PASSTHROUGH_COLUMNS,
        "odd.name",
    ]
    for rows in list(results.values())[:-1]:
        assert list(rows[0]) == columns
        assert {row[column] for row in rows for column in columns[5:]} == {"foreign"}


def test_packs_every_document_copy_in_mix(results):
    copy_counts = ids(results["mix_sources"])
    assert set(copy_counts.values()) <= {1, 2}
    assert all(copy_counts[doc_id] == 2 for doc_id in range(1, 12, 2))
    pieces = results["best_fit_packing"]
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == copy_counts
    assert all(len(row["ids"]) == 4 * row["length"] for row in pieces)


def test_packing_numbers_documents_in_mix_order(results):
    first_pieces = [row for row in results["best_fit_packing"] if row["piece"] == 0]
    doc_ids_by_number = {row["doc_number"]: row["doc_id"] for row in first_pieces}
    assert doc_ids_by_number == dict(
        enumerate(row["doc_id"] for row in results["mix_sources"])
    )


@pytest.mark.parametrize(
    "stage", ["line_dedup", "near_dedup", "mix_sources", "best_fit_packing"]
)
def test_downstream_stages_handle_null_and_empty_texts(spark, stage):
    expected = [] if stage == "mix_sources" else [1, 2]
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, None, None, None, None), (2, "", "en", "a", 0)]
    )
    assert ids(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, "").collect()
    ) == Counter(expected)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
