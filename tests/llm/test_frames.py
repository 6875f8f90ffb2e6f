"""Tests for global row indexing, executor-side text helpers and connected components."""

import pyarrow as pa
from pyspark.sql.functions import desc

from fleetpulse.llm import texts
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.frames import with_row_index, with_file_order_index
from tests.building import make_df, collect_sorted


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_row_index(session.range(500), desc("id"), "place")
    assert collect_sorted(indexed_df) == [(n, 499 - n) for n in range(500)]


def test_file_order_index_restores_sort_order_from_uneven_and_split_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    sorted_df = session.range(3000, numPartitions=3).selectExpr(
        "id", "repeat(id, id DIV 99) AS text"
    )
    options = {"maxRecordsPerFile": 700, "parquet.block.size": 1024}
    sorted_df.write.options(**options).parquet(str(tmp_path / "rows"))
    stored_df = session.read.parquet(str(tmp_path / "rows"))
    assert [row.id for row in stored_df.collect()] != list(range(3000))
    assert collect_sorted(with_file_order_index(stored_df, "place"), "id place") == [
        (n, n) for n in range(3000)
    ]


def test_file_order_index_falls_back_to_input_order_without_files(spark):
    indexed_df = with_file_order_index(spark.range(9, -1, -1, numPartitions=3), "place")
    assert collect_sorted(indexed_df) == [(n, 9 - n) for n in range(10)]


def test_texts_are_not_split_across_blocks():
    blocks = texts.iter_text_blocks(
        pa.array(["skipped", "ab", None, "cd", "longer", "e"])[1:], size=4
    )
    assert [block.to_pylist() for block in blocks] == [
        ["ab", "", "cd"],
        ["longer"],
        ["e"],
    ]


def test_pre_tokens_never_span_two_texts():
    spans, bounds = texts.pre_tokenize(
        pa.array(["x", "a  b ", "", " c"], pa.large_string())[1:], " "
    )
    assert (spans.to_pylist(), list(bounds)) == (["a", "  b", " ", " c"], [0, 3, 3, 4])


def test_full_cache_evicts_newer_half(monkeypatch):
    cache, computed_keys = {}, []

    def to_upper(keys: list[str]) -> pa.Array:
        computed_keys.extend(keys)
        return pa.array([key.upper() for key in keys], pa.string())

    for keys in ("abc", "dcb"):
        assert texts.get_or_compute(
            cache, pa.array(keys), to_upper
        ).to_pylist() == list(keys.upper())
    monkeypatch.setattr(texts, "_MEMO_BYTES", 0)
    assert texts.get_or_compute(cache, pa.array("ad"), to_upper).to_pylist() == [
        "A",
        "D",
    ]
    assert computed_keys == list("abcdd")


def test_connected_components_handles_paths_cycles_and_duplicate_edges(spark):
    path = [5, 12, 3, 9, 14, 7, 11, 4]
    pairs = [*zip(path, path[1:]), (-1, 20), (20, 21), (21, -1), (20, 21), (-1, 20)]
    edges = make_df(
        spark, "high long, low long", [(max(pair), min(pair)) for pair in pairs]
    )
    assert dict(collect_sorted(connected_components(edges))) == {
        **dict.fromkeys(path, 3),
        -1: -1,
        20: -1,
        21: -1,
    }
