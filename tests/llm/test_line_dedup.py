"""Tests for frequent-line removal and for incremental updates and compaction of the line index."""

from pathlib import Path

from fleetpulse.llm.line_dedup import (
    LineIndex,
    LinePolicy,
    hash_lines,
    remove_frequent_lines,
)
from tests.building import make_df, sort_rows, collect_sorted
from tests.llm.building import (
    DOCS_SCHEMA,
    conflicting_columns_preserved,
    documents,
    get_query_plan,
    with_conflicting_columns,
)


def test_removes_all_occurrences_of_frequent_lines(spark):
    unique_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        ((1, "Menu\nown\n menu\r\n\nÉTÉ\nab"), ("own\n\nÉTÉ\nab", 6, 2)),
        *[((2, "MENU\ntwice"), ("twice", 2, 1))] * 2,
        ((2, "été\nab\n"), ("été\nab\n", 3, 0)),
        ((None, "menu"), ("", 1, 1)),
        ((3, "echo\necho\necho\nété\nab"), ("echo\necho\necho\nété\nab", 5, 0)),
        ((4, "\nmenu\n".join(unique_lines)), ("\n".join(unique_lines), 59_999, 29_999)),
        *(((5, text), (text, 1, 0)) for text in (None, None, "", " ")),
    ]
    passthrough_columns = ["key", "row", "dropped", "identity"]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [row for row, _ in cases]),
        [*passthrough_columns, "n_lines"],
    )
    cleaned_df = remove_frequent_lines(docs, LinePolicy(min_documents=3, min_length=3))
    expected = sort_rows((row[0], *result) for row, result in cases)
    assert collect_sorted(cleaned_df, "doc_id text n_lines n_dropped") == expected
    assert conflicting_columns_preserved(cleaned_df, passthrough_columns)


def test_empty_input_returns_no_rows(spark):
    assert remove_frequent_lines(documents(spark, []), batches=3).isEmpty()


def test_batch_counts_accumulate_across_restarts_and_compactions(
    spark, tmp_path, capsys
):
    run_levels = []
    for day in range(7):
        index = LineIndex(spark, str(tmp_path), LinePolicy(7), fanout=2, buckets=2)
        lines = hash_lines(documents(spark, [f"slow\nday {day}", *["fast"] * 7]), 1)
        index.add(f"day {day}", lines)
        index.add(f"day {day}", lines)
        run_levels.append([run.level for run in index.runs])
    assert run_levels == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]

    counts = index._merged(index.runs)
    assert "Exchange" not in get_query_plan(counts, capsys)
    assert collect_sorted(counts, "documents") == [(1,)] * 7 + [(7,)] * 2
    docs = documents(spark, ["fast\nslow\nday 6\nnew"])
    assert collect_sorted(index.stripped(docs, hash_lines(docs, 1)), "text") == [
        ("day 6\nnew",)
    ]
    assert len(index.unreferenced()) == 7
    assert all(Path(run_dir).exists() for run_dir in index.unreferenced())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
