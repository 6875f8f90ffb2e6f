"""Shuffle and write behavior of the jobs. Auto-broadcast is disabled to simulate large tables."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetpulse import Catalog, StoredHistory
from fleetpulse.jobs import retention
from fleetpulse.jobs.collect import RawPolls
from fleetpulse.jobs.publish import publish_text_reports
from fleetpulse.jobs.snapshots import import_history
from fleetpulse.operators import keys
from fleetpulse.operators.periods import Periods
from fleetpulse.operators.readings import (
    dump_lines,
    extract_readings,
    get_unstorable_readings,
)
from fleetpulse.operators.rollups import rollup
from fleetpulse.operators.snapshots import deduplicate_snapshots
from fleetpulse.operators.timeline import link_periods, build_period_index
from fleetpulse.sources import exports, tables
from fleetpulse.streaming import steps
from tests.building import (
    DAY,
    HOUR,
    RANDOM_METRICS,
    at,
    make_df,
    make_history,
    collect_sorted,
    random_snapshots,
)

CATALOG = Catalog({"questions": "counter", "read_only": "setting"})


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_operator_columns(df, operator):
    """Return the output columns of each matching operator in the physical plan of `df`."""

    def to_list(seq):
        return [seq.apply(i) for i in range(seq.size())]

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.initialPlan())
        matches = [
            columns
            for child in to_list(node.children())
            for columns in walk_plan(child)
        ]
        if node.nodeName().startswith(operator):
            matches.append([column.name() for column in to_list(node.output())])
        return matches

    return walk_plan(df._jdf.queryExecution().executedPlan())


def count_shuffles(df, column):
    return sum(column in columns for columns in get_operator_columns(df, "Exchange"))


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test."""
    df_class, dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


@pytest.mark.parametrize(("most_blocks", "shuffles"), [(3, 0), (2, 1)])
def test_export_lines_are_shuffled_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, written, most_blocks, shuffles
):
    monkeypatch.setattr(exports, "MAX_BROADCAST_BLOCKS", most_blocks, raising=False)
    # Synthetic exports; the last one has no header.
    contents = {
        "a": "ID,ts,x\n1,2024-01-01 00:00:00,5",
        "b": "y,ts,id\n6,2024-01-01 00:00:07,2",
    }
    for source, text in {**contents, "c": "3,4"}.items():
        (tmp_path / f"source={source}").mkdir()
        (tmp_path / f"source={source}" / "all.csv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    result = exports.read_exports(spark, str(tmp_path), ",")
    assert collect_sorted(result.snapshots) == [
        ("a", 0, 1, 5, None),
        ("b", 7, 2, None, 6),
    ]
    assert collect_sorted(result.rejected) == [("c", "3,4", "no_header")]
    [parsed_df] = written
    assert (
        count_shuffles(parsed_df, "_line"),
        count_shuffles(parsed_df, "_fields"),
    ) == (shuffles, 0)


def test_deduplication_does_not_shuffle_unique_snapshots(spark, store):
    rows = [("db", ts, ts, 1) for ts in range(3)]
    store.append(tables.SNAPSHOTS, make_history(spark, "questions", rows[:1]).snapshots)
    incoming_df = deduplicate_snapshots(
        make_history(spark, "questions", rows).snapshots
    )
    assert count_shuffles(incoming_df, "questions") == 0
    new_df = store.unstored(tables.SNAPSHOTS, incoming_df, keys_first=True)
    assert (collect_sorted(new_df, "ts"), count_shuffles(new_df, "questions")) == (
        [(1,), (2,)],
        0,
    )


@pytest.mark.parametrize("most_keys", [1, 2])
def test_deduplication_keeps_earliest_load_regardless_of_broadcast_limit(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", most_keys)
    expected = [(None, 0, 1, 1), ("db", 0, 3, 1), ("db", 5, 4, 9)]
    rows = [(None, 0, 2, 1), ("db", 0, 2, 7), *expected, expected[1]]
    snapshots_df = make_df(
        spark, "source string, ts timestamp, id bigint, loaded_at timestamp", rows
    )
    assert collect_sorted(deduplicate_snapshots(snapshots_df)) == expected


def test_poll_lines_are_deduplicated_and_validated_without_shuffle(spark, written):
    # The unparseable values are synthetic.
    lines = [
        ("db", 0, 1, "status", "Questions", "junk"),
        ("db", 0, 2, "status", " questions", "7"),
        ("db", 0, 3, "variables", "read_only", "ON"),
        ("db", 0, 4, "status", "read_only", "0"),
        ("db", 0, 5, "status", "extra", "junk"),
        ("db", 0, 6, "status", "extra", "3"),
        ("db", 0, 7, "status", "other", "junk"),
        ("db", 1, 1, "status", "questions", "8"),
        ("db", 1, 2, "status", "questions", str(2**63)),
        ("db", 1, None, "status", "read_only", "1"),
        ("db", 2, 1, "status", "Ssl_accepts", "junk"),
    ] * 2

    def read_table(name):
        return make_df(spark, name, lines if name == "variable_dumps" else [])

    raw_polls = RawPolls.of(read_table, CATALOG, None)
    assert [count_shuffles(df, "name") for df in written] == [0]
    assert collect_sorted(raw_polls.assembled) == [
        ("db", 0, 7, 1),
        ("db", 1, None, None),
        ("db", 2, None, None),
    ]
    expected_df = get_unstorable_readings(
        extract_readings(read_table("variable_dumps"), CATALOG), CATALOG.metrics
    )
    assert collect_sorted(raw_polls.unstorable) == collect_sorted(expected_df)
    assert collect_sorted(raw_polls.unstorable, "reason") == [
        ("no_column",),
        ("not_a_number",),
        ("too_large",),
    ]


def test_append_per_poll_groups_fragments_and_migrates_ungrouped_rows(spark, store):
    def make_fragments(*values):
        df = make_df(
            spark, "source string, ts timestamp, n int", [("db", 0, n) for n in values]
        )
        return df.selectExpr("source", "ts", "struct(n) AS piece")

    store.append(tables.POLL_FRAGMENTS, make_fragments(1, 2))
    steps.append_per_poll(
        store, tables.POLL_FRAGMENTS, make_fragments(3, 4), piece=col("piece")
    )
    stored_df = store.read(tables.POLL_FRAGMENTS).selectExpr("sort_array(piece.n)")
    assert collect_sorted(stored_df) == [([1, 2],), ([3, 4],)]


def test_dump_stream_appends_one_row_per_poll_to_existing_per_line_table(spark, store):
    existing_df = make_df(
        spark, "variable_dumps", [("db", 0, 0, "variables", "read_only", "ON")]
    )
    store.append(
        replace(tables.DUMP_LINES, columns=None),
        dump_lines(existing_df, CATALOG.settings),
    )
    new_lines = [("db", 0, i, "status", "questions", str(i)) for i in range(1, 10)]
    steps.make_dump_assembly_step(CATALOG)(
        store, make_df(spark, "variable_dumps", new_lines)
    )
    assert collect_sorted(store.read(tables.DUMPED_SNAPSHOTS)) == [("db", 0, 0, 9, 1)]
    assert store.read(tables.DUMP_LINES).count() == 2


def test_rates_are_not_shuffled_on_insert_or_late_data_rewrite(spark, store, written):
    step = steps.make_snapshot_storage_step(
        Catalog({"questions": "counter"}), steps.update_samples
    )
    for timestamps in ((0, 20, 2 * HOUR), (10,)):
        step(
            store,
            make_history(
                spark, "questions", [("db", t, t, 3 * t) for t in timestamps]
            ).snapshots,
        )
    rates = collect_sorted(
        store.read(tables.SAMPLES), "ts questions_diff questions_psec"
    )
    assert rates == [(10, 30, 3.0), (20, 30, 3.0), (2 * HOUR, 6 * HOUR - 60, 3.0)]
    sample_dfs = [df for df in written if "questions_psec" in df.columns]
    assert [count_shuffles(df, "questions_psec") for df in sample_dfs] == [0, 0, 0]


def test_retention_scans_only_partitions_with_a_purge_boundary_snapshot(
    spark, store, written
):
    rows = [("live", day * DAY, day, day) for day in range(12)] + [
        ("dormant", DAY + 5, 1, 1)
    ]
    import_history(store, make_history(spark, "questions", rows))
    written.clear()
    retention.purge(store, at(11 * DAY), days=1)
    boundary = collect_sorted(store.read(tables.PURGE_BOUNDARY), "source ts")
    assert boundary == [("dormant", DAY + 5), ("live", 9 * DAY)]
    assert len(written[0].inputFiles()) == 3


def test_stored_history_computes_samples_in_one_scan(spark, store):
    history = make_history(spark, RANDOM_METRICS, random_snapshots(seed=2))
    import_history(store, history)
    samples_df = StoredHistory.open(store).samples()
    assert (
        sum(
            "questions" in columns
            for columns in get_operator_columns(samples_df, "Scan")
        )
        == 1
    )
    assert collect_sorted(samples_df) == collect_sorted(history.samples())


def test_text_reports_are_compressed_losslessly(spark, store):
    history = make_history(
        spark, "com_select", [("db", n * 60, n, n * n) for n in range(50)]
    )
    reports = [
        report
        for (report,) in collect_sorted(
            publish_text_reports(store, history, ["sample"]), "report"
        )
    ]
    compressed = b"".join(
        file.read_bytes() for file in sorted(Path(store.path).rglob("part-*"))
    )
    assert len(compressed) < sum(map(len, reports)) / 5
    assert gzip.decompress(compressed).decode().split("\f\n") == [*reports, ""]


def test_hourly_rollup_above_broadcast_limit_uses_one_shuffle(spark, monkeypatch):
    history = make_history(spark, RANDOM_METRICS, random_snapshots(seed=3))
    predicate = f"unix_seconds(ts) div {HOUR} % 5 > 0"
    index_df = link_periods(build_period_index(history.snapshots, HOUR))
    hours = Periods.of(
        index_df.filter(predicate).select("source", "ts", "prev_ts"), HOUR
    )
    monkeypatch.setattr(
        "fleetpulse.operators.periods.MAX_BROADCAST_PERIODS", hours.count - 1
    )
    rollup_df = rollup(history.samples_in(hours), history.catalog, ["hour"])
    assert len(get_operator_columns(rollup_df, "Exchange")) == 1
    assert collect_sorted(rollup_df) == collect_sorted(
        history.rollups(["hour"]).filter(predicate)
    )
