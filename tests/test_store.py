"""Tests for store commits, partition pruning, upserts and schema evolution."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from fleetpulse.sources.store import ConcurrentCommitError
from fleetpulse.sources.tables import Partitioning, Table
from tests.building import DAY, HOUR, at, make_df, collect_sorted

READINGS_SCHEMA = "source string, ts timestamp, value bigint"
READINGS = Table("readings", ("source", "ts"))
PAGES = Table("pages", ("source",), split=Partitioning.SOURCE)

THREE_DAYS = [("db", ts, 1) for ts in (0, DAY, DAY + HOUR, 2 * DAY)]


@pytest.fixture
def filled(spark, store):
    store.append(READINGS, make_df(spark, READINGS_SCHEMA, THREE_DAYS))
    store.commit()
    return store


def list_store_files(store) -> set[Path]:
    return {path for path in Path(store.path).rglob("*") if path.is_file()}


def test_staged_changes_are_committed_atomically(spark, filled):
    filled.delete_before(READINGS, at(DAY + 1))
    filled.replace(PAGES, make_df(spark, "source string", [("db",)]))
    concurrent_reader = filled.reopened()
    assert collect_sorted(concurrent_reader.read(READINGS)) == THREE_DAYS
    assert not concurrent_reader.has(PAGES)
    filled.commit()
    assert collect_sorted(filled.reopened().read(READINGS)) == THREE_DAYS[2:]
    assert filled.reopened().has(PAGES)


def test_second_concurrent_commit_fails(spark, filled):
    concurrent_writer = filled.reopened()
    for store, value in ((concurrent_writer, 2), (filled, 3)):
        store.upsert(READINGS, make_df(spark, READINGS_SCHEMA, [("db", 0, value)]))
    concurrent_writer.commit()
    with pytest.raises(ConcurrentCommitError):
        filled.commit()
    assert collect_sorted(filled.reopened().read(READINGS, end=at(1))) == [("db", 0, 2)]


def test_range_read_prunes_partitions(filled):
    range_df = filled.read(READINGS, at(DAY), at(2 * DAY))
    assert len(range_df.inputFiles()) == 1
    before_df = filled.read(READINGS, end=at(DAY))
    after_df = filled.read(READINGS, start=at(2 * DAY))
    assert (
        collect_sorted(before_df) + collect_sorted(range_df) + collect_sorted(after_df)
        == THREE_DAYS
    )
    assert filled.read(READINGS, start=at(9 * DAY)).isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    unaffected_files = set(filled.read(READINGS, end=at(DAY)).inputFiles())
    filled.upsert(
        READINGS, make_df(spark, READINGS_SCHEMA, [("db", DAY, 5), ("new", DAY, 6)])
    )
    values = collect_sorted(filled.read(READINGS), "source value")
    assert values == [*[("db", 1)] * 3, ("db", 5), ("new", 6)]
    assert unaffected_files < set(filled.read(READINGS).inputFiles())


def test_repeated_delete_and_duplicate_insert_are_no_ops(spark, filled):
    assert filled.delete_before(READINGS, at(DAY + HOUR))
    filled.commit()
    version = filled.version
    assert not filled.delete_before(READINGS, at(DAY + HOUR))
    assert not filled.insert_new(
        READINGS, make_df(spark, READINGS_SCHEMA, [("db", DAY + HOUR, 9)])
    )
    filled.commit()
    assert filled.version == version


def test_re_adding_dropped_column_does_not_restore_old_values(filled):
    original_files = list_store_files(filled)
    filled.declare(
        READINGS, StructType.fromDDL("source string, ts timestamp, other bigint")
    )
    assert list_store_files(filled) == original_files
    filled.declare(READINGS, StructType.fromDDL(READINGS_SCHEMA))
    assert collect_sorted(filled.read(READINGS), "value") == [(None,)] * 4


def test_column_type_can_be_widened(filled):
    filled.declare(
        READINGS, StructType.fromDDL(READINGS_SCHEMA.replace("bigint", "decimal(20,0)"))
    )
    assert filled.read(READINGS).dtypes[-1] == ("value", "decimal(20,0)")
    assert collect_sorted(filled.read(READINGS)) == THREE_DAYS


def test_compaction_preserves_rows_and_does_not_delete_files(spark, filled):
    filled.append(READINGS, make_df(spark, READINGS_SCHEMA, [("other", 5, 2)]))
    rows = collect_sorted(filled.read(READINGS))
    original_files = list_store_files(filled)
    filled.compact(READINGS, max_writes=1)
    filled.commit()
    assert collect_sorted(filled.read(READINGS)) == rows
    assert original_files < list_store_files(filled)
    active_files = filled.read(READINGS).inputFiles()
    assert len(active_files) == 3
    unreferenced_paths = [path for path in filled.unreferenced() if "part=" in path]
    assert len(unreferenced_paths) == 2
    assert not any(path in file for path in unreferenced_paths for file in active_files)


def test_compaction_skips_large_directory(spark, store):
    bulk_write = store.append(
        READINGS,
        make_df(spark, READINGS_SCHEMA, [(str(n), 0, n**4) for n in range(9000)]),
    )
    for ts in (1, 2):
        store.append(READINGS, make_df(spark, READINGS_SCHEMA, [("db", ts, 1)]))
    store.compact(READINGS, max_writes=2)
    files = set(store.read(READINGS).inputFiles())
    assert files > set(bulk_write.rows.inputFiles())
    assert len(files - set(bulk_write.rows.inputFiles())) == 1


def test_upsert_after_delete_is_visible_without_restoring_deleted_rows(spark, filled):
    filled.delete_before(READINGS, at(DAY + 1))
    filled.upsert(
        READINGS,
        make_df(spark, READINGS_SCHEMA, [("db", DAY + HOUR, 5), ("late", DAY, 6)]),
    )
    assert collect_sorted(filled.read(READINGS)) == [
        ("db", DAY + HOUR, 5),
        THREE_DAYS[3],
        ("late", DAY, 6),
    ]


def test_read_source_scans_single_shard(spark, store):
    sources = ["", "a/b", "ä", *(f"db-{i}" for i in range(20))]
    store.replace(
        PAGES, make_df(spark, "source string", [(source,) for source in sources])
    )
    for source in sources[:3]:
        page = store.read_source(PAGES, source)
        assert collect_sorted(page) == [(source,)]
        assert len(page.inputFiles()) == 1
