"""Tests for ingesting exports, attributes and streamed polls into a store."""

import pyarrow.parquet as pq

from fleetpulse import Catalog, Store, StoredHistory, views
from fleetpulse.cli import main
from fleetpulse.jobs.imports import import_exports, summarize_import
from fleetpulse.jobs.inventory import update_inventory
from fleetpulse.jobs.snapshots import import_history
from fleetpulse.operators.inventory import get_current_attributes
from fleetpulse.sources import tables
from fleetpulse.sources.schemas import INPUT_SCHEMAS
from tests.building import (
    DAY,
    make_arrow_table,
    at,
    make_df,
    make_history,
    collect_sorted,
    write_inputs,
)


def test_import_matches_columns_by_header_and_rejects_malformed_lines(store, tmp_path):
    # The malformed lines are synthetic test data.
    lines_by_source = {
        "a": [
            "id,ts,Questions",
            "1,2024-01-01 00:00:00,5",
            "2,2024-01-01T01:01:00+01:00,9",
        ],
        "b+c": [
            "max_join_size,ts,uptime,id",
            f"{2**64 - 1},2024-01-01 00:00:07,NULL,4",
        ],
        "bad": [
            "id,ts,uptime",
            "1,2",
            "x,2024-01-01 00:00:00,1",
            "1,2024-01-01 00:00:00,1.5",
        ],
        "bare": ["1,2024-01-01 00:00:00"],
    }
    for source, lines in lines_by_source.items():
        (tmp_path / "exports" / f"source={source}").mkdir(parents=True)
        (tmp_path / "exports" / f"source={source}" / "all.csv").write_text(
            "\n".join(lines * 2)
        )
    for _ in range(2):
        import_exports(store, str(tmp_path / "exports"), at(DAY), ",")
        store.commit()
    assert store.version == 1
    assert collect_sorted(summarize_import(store)) == [
        ("a", 2, 0, 60, 2, 1, 2, None, 1, 1, 4),
        ("b c", 1, 7, 7, 4, 1, 1, 2**64 - 1, 0, 0, None),
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted(store.read(tables.REJECTED_LINES), "reason")
    ]
    assert reasons == ["bad_key", "no_header", "not_a_number", "wrong_field_count"]


def test_late_polls_extend_and_split_attribute_periods(spark, store):
    def ingest_readings(*readings):
        lines = [
            ("db", ts, 0, "variables", name, value) for ts, name, value in readings
        ]
        update_inventory(store, make_df(spark, "variable_dumps", lines), Catalog({}))
        store.commit()

    initial_readings = [(ts, "Version", " 5.7\n") for ts in (0, DAY, 2 * DAY, 3 * DAY)]
    ingest_readings(
        *initial_readings,
        (1, "sql_mode", ""),
        (9, "sql_mode", " "),
        (2, "tmpdir", ""),
        (3, "version", None),
    )
    for _ in range(2):
        ingest_readings(
            (DAY + 5, "version", "8.0"),
            (4 * DAY, "version", "5.7"),
            (5, "sql_mode", ""),
            initial_readings[0],
        )
    assert store.version == 2
    periods = store.read(tables.ATTRIBUTE_PERIODS)
    assert [row[1:] for row in collect_sorted(periods)] == [
        ("sql_mode", 1, "", None, 9, None, 3),
        ("version", 0, "5.7", None, DAY, DAY + 5, 2),
        ("version", DAY + 5, "8.0", "5.7", DAY + 5, 2 * DAY, 1),
        ("version", 2 * DAY, "5.7", "8.0", 4 * DAY, None, 3),
    ]
    assert collect_sorted(
        get_current_attributes(periods), "version sql_mode tmpdir"
    ) == [("5.7", "", None)]


def test_streamed_partial_polls_produce_snapshots_rollups_and_alert(
    spark, store, tmp_path
):
    config = write_inputs(
        tmp_path / "config",
        metric_catalog=[("threads_running", "gauge"), ("os_loadavg_millis", "counter")],
        custom_queries=[(6, True, "SELECT 1", None, "value", 0)],
        alert_rules=[
            (1, True, "threads_running + custom_6 > 9", "", " Busy ", "error", 0, False)
        ],
    )
    import_history(store, make_history(spark, "threads_running", [("db", 0, 7, 1)]))
    store.commit()

    def ingest_batch(batch_id: int, **rows_by_input) -> Store:
        for name, rows in rows_by_input.items():
            (tmp_path / "inbox" / name).mkdir(parents=True, exist_ok=True)
            table = make_arrow_table(
                INPUT_SCHEMAS[name], [("db", *row) for row in rows]
            )
            pq.write_table(table, tmp_path / "inbox" / name / f"{batch_id}.parquet")
        path_args = [
            "--inbox",
            str(tmp_path / "inbox"),
            "--checkpoint",
            str(tmp_path / "progress"),
        ]
        main(
            ["stream-polls", "--store", store.path, "--inputs", config, *path_args],
            spark,
        )
        return store.reopened()

    def make_threads_row(ts: float, threads: str) -> tuple:
        return ts, 0, "status", "Threads_running", threads

    first_batch = [
        make_threads_row(0.5, "9"),
        make_threads_row(60.5, "2"),
        make_threads_row(120, "5"),
    ]
    ingest_batch(
        1, variable_dumps=first_batch, os_captures=[(60.1, "loadavg", "1.50 1 1\n")]
    )
    store = ingest_batch(
        2,
        variable_dumps=[make_threads_row(60.1, "3")],
        custom_results=[(120, 6, [["8"]], 1)],
    )

    snapshots = store.read(tables.SNAPSHOTS)
    assert collect_sorted(
        snapshots, "ts id threads_running os_loadavg_millis custom_6"
    ) == [
        (0, 7, 1, None, None),
        (60, 8, 3, 1500, None),
        (120, 9, 5, None, 8),
    ]
    statement = """
        SELECT threads_running_diff, description, in_error, notified_ts, kind
        FROM rollup_day JOIN open_alerts USING (source) JOIN notices USING (source)
    """
    result = views.run_query(StoredHistory.open(store), statement)
    assert collect_sorted(result) == [(4, "Busy", True, 120, "raised")]
