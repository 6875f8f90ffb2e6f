"""End-to-end CLI tests, from importing a small history to reading the published reports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetpulse import Store, StoredHistory, views
from fleetpulse.cli import main
from fleetpulse.jobs.publish import read_dashboard
from fleetpulse.jobs.silences import stored_silences
from fleetpulse.plans import alerts, maintenance
from fleetpulse.sources import tables
from tests.building import (
    DAY,
    HOUR,
    at,
    collect_sorted,
    make_snapshot_table,
    write_inputs,
)

METRICS = "com_select threads_running custom_1 custom_9"
NOW = at(HOUR).isoformat()


class CommandHarness:
    """Run CLI commands against a directory containing inputs, a store and an output store."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.inputs = write_inputs(
            folder / "inputs",
            metric_catalog=[("threads_running", "gauge"), ("sync_binlog", "setting")],
            custom_queries=[(1, True, "SELECT 1", "Queue", "value", 0)],
            alert_rules=[
                (1, True, "threads_running > 4", "", "Busy", "error", 0, False)
            ],
            chart_specs=[
                ("load", "line", ["threads_running"], True, False, "Work", 2, 1),
                ("reads", "line", ["com_select_psec"], True, False, "Work", 1, 2),
                ("week", "heatmap", ["threads_running"], True, False, None, None, None),
            ],
        )
        rows = [("db", 600 * n, n, 1500 * n, 3 * n, 7, 9) for n in range(3)]
        rows.append(("idle", 0, 1, None, None, None, None))
        pq.write_table(
            make_snapshot_table(METRICS, rows), f"{self.inputs}/snapshots.parquet"
        )

    def run(self, command: str, *options: object) -> None:
        main(
            [command, "--store", str(self.folder / "store"), *map(str, options)],
            self.spark,
        )

    def open(self, name: str = "store") -> Store:
        return Store(self.spark, str(self.folder / name))

    def publish(self, command: str, *options: str) -> Store:
        self.run(command, "--output", self.folder / "output", *options)
        return self.open("output")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> CommandHarness:
    harness = CommandHarness(spark, tmp_path_factory.mktemp("site"))
    for command in ("import", "deploy", "check-alerts"):
        harness.run(command, "--inputs", harness.inputs, "--shards", 2)
    return harness


def test_brief_report_orders_charts_by_slot(site):
    output = site.publish("brief", "--inputs", site.inputs, "--now", NOW)
    [(source, attachment)] = collect_sorted(
        output.read(tables.BRIEF_OUTBOX), "source attachment"
    )
    charts = json.loads(attachment)["charts"]
    chart_series = [(chart["chart"], chart["series"][0]["packed"]) for chart in charts]
    assert (source, chart_series) == ("db", [("reads", "2.5,2.5"), ("load", "3.0,6.0")])
    assert collect_sorted(
        output.read_source(tables.BRIEF_DOCUMENTS, "db"), "stale points"
    ) == [(False, 2)]


def test_republishing_overwrites_dashboard(site):
    for zoom in ("load", "reads"):
        output = site.publish(
            "dashboard", "--inputs", site.inputs, "--now", NOW, "--zoom", zoom
        )
    assert collect_sorted(
        read_dashboard(output, "db", "zoom"), "chart grain packed"
    ) == [
        ("reads", "day", "2.5"),
        ("reads", "hour", "2.5"),
        ("reads", "sample", "2.5,2.5"),
    ]


def test_publishes_alert_board_for_every_server(site):
    output = site.publish("pending", "--inputs", site.inputs)
    boards = collect_sorted(
        output.read(tables.BOARD_DOCUMENTS), "source entries.status"
    )
    assert boards == [("db", ["in_error"]), ("idle", ["ok"])]
    assert collect_sorted(output.read(tables.BOARD_OUTBOX), "source") == [
        ("db",),
        ("idle",),
    ]


def test_publishes_custom_charts_as_pages_and_side_by_side(site):
    output = site.publish("custom", "--inputs", site.inputs)
    pages = collect_sorted(output.read(tables.CUSTOM_PAGES), "page charts.grain")
    assert pages == [("brief", ["sample"]), ("full", ["sample", "hour", "day"])]
    assert (
        collect_sorted(output.read(tables.CUSTOM_SIDE_BY_SIDE), "custom_1.hi")
        == [(7.0,)] * 3
    )


def test_text_report_has_twelve_sections_and_marks_missing_values(site):
    output = site.publish("text", "--grains", "hour")
    [(report,)] = collect_sorted(output.read(tables.TEXT_REPORTS))
    title, _, *lines = report.splitlines()
    assert title == "Server db, hour of 2024-01-01 00:00:00 UTC"
    assert len([line for line in lines if not line.startswith(" ")]) == 12
    assert "  length           0d 00:20:00" in lines
    assert "  select           2.50 /s, N/A %" in lines


def test_sql_joins_reports_with_stored_tables(site, tmp_path):
    statement = "SELECT ts, com_select_psec FROM alert_log JOIN report_sample USING (source, ts)"
    site.run("sql", statement, "--save-as", tmp_path / "answer")
    assert collect_sorted(site.spark.read.parquet(str(tmp_path / "answer"))) == [
        (1200, 2.5)
    ]


def test_source_is_first_column_of_every_view(site):
    session = site.spark.newSession()
    views.register_views(StoredHistory.open(Store(session, site.open().path)))
    assert all(session.table(name).columns[0] == "source" for name in views.VIEW_NAMES)


def test_schema_evolution_adds_null_columns_and_preserves_values(site):
    evolved_df = maintenance.evolve_schema(site.spark, site.inputs).filter(
        "source = 'db' AND id = 2"
    )
    metrics = "com_select custom_1 custom_1_time sync_binlog threads_running"
    assert evolved_df.columns[4:] == metrics.split()
    assert collect_sorted(evolved_df, metrics) == [(3000, 7, None, None, 6)]


def test_latest_only_evaluates_rules_on_latest_sample(site):
    outcomes_df = alerts.evaluate_rules(site.spark, site.inputs, latest_only=True)
    assert collect_sorted(outcomes_df, "source ts holds") == [("db", 1200, True)]


def test_force_ok_emits_digest_for_checks_without_alerts(site):
    digests_df = alerts.alert_digest(site.spark, site.inputs, force_ok=True)
    assert [subject[:2] for _, subject in collect_sorted(digests_df, "ts subject")] == [
        "OK",
        "AL",
    ]


def test_purge_rejects_retention_under_one_day(site):
    with pytest.raises(SystemExit):
        site.run("purge", "--retention-days", 0)


def test_purge_removes_expired_streamed_snapshots_and_poll_gaps(spark, tmp_path):
    harness = CommandHarness(spark, tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    rows = [("db", day * DAY, day, 1) for day in range(3)]
    pq.write_table(
        make_snapshot_table("threads_running", rows), inbox / "polls.parquet"
    )
    harness.run("deploy", "--inputs", harness.inputs, "--skip-rollups", "--shards", 2)
    path_options = ("--inbox", inbox, "--checkpoint", tmp_path / "progress")
    harness.run("stream", "--inputs", harness.inputs, *path_options, "--skip-alerts")
    assert collect_sorted(stored_silences(harness.open()), "last_seen") == [
        (0,),
        (DAY,),
    ]

    harness.run("purge", "--now", at(2 * DAY).isoformat(), "--retention-days", 1)
    assert collect_sorted(harness.open().read(tables.SNAPSHOTS), "ts") == [
        (DAY,),
        (2 * DAY,),
    ]
    assert collect_sorted(stored_silences(harness.open()), "last_seen") == [(DAY,)]
