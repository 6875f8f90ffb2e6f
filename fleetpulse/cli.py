"""Maintain a monitoring store for a fleet of database servers and publish reports from it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import views
from fleetpulse.catalog import Catalog
from fleetpulse.history import History, StoredHistory, has_active_rollups
from fleetpulse.jobs import alerts, publish, retention
from fleetpulse.jobs.collect import CollectOptions, collect
from fleetpulse.jobs.deploy import deploy, build_target_catalog
from fleetpulse.jobs.imports import import_exports
from fleetpulse.jobs.rollups import refresh_rollups
from fleetpulse.jobs.snapshots import (
    import_history,
    import_shifted_history,
    get_stored_catalog,
)
from fleetpulse.operators.rollups import GRAINS
from fleetpulse.operators.schema import MAX_METRICS
from fleetpulse.session import build_session
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.schemas import INPUT_SCHEMAS
from fleetpulse.sources.store import Layout, Store
from fleetpulse.sources.tables import PENDING_ALERTS, SNAPSHOTS
from fleetpulse.streaming import steps
from fleetpulse.streaming.polls import make_poll_collection_step, read_poll_inbox
from fleetpulse.streaming.runner import Step, start_stream, read_inbox


@dataclass
class _CommandContext:
    """A command's parsed options and the stores and inputs they refer to."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def store(self) -> Store:
        layout = Layout(self.options.period_days, self.options.shards)
        return Store(self.spark, self.options.store, layout)

    @cached_property
    def output(self) -> Store:
        return Store(self.spark, self.options.output, self.store.layout)

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs, self.options.input_format)

    @property
    def history(self) -> StoredHistory:
        return StoredHistory.open(
            self.store, self.options.pair_by_id, self.options.mean_rates
        )


def _deploy(run: _CommandContext) -> None:
    """Create the store, or migrate its schema to the target metric catalog."""
    target_catalog = build_target_catalog(
        run.store, run.inputs, run.options.max_metrics
    )
    deploy(run.store, target_catalog, not run.options.skip_rollups, run.options.rebuild)


def _import_history(run: _CommandContext) -> None:
    """Import an existing snapshot table into the store."""
    snapshots_df = run.inputs.table("snapshots")
    catalog = Catalog.of_columns(snapshots_df.columns, run.inputs.catalog().kinds)
    imported = import_history(run.store, History(snapshots_df, catalog))
    if imported and has_active_rollups(run.store):
        refresh_rollups(run.store, run.history, imported.rows)


def _import_exports(run: _CommandContext) -> None:
    """Import history exported as delimited text by standalone installations."""
    import_exports(
        run.store, run.options.exports, run.options.now, run.options.delimiter
    )


def _collect(run: _CommandContext) -> None:
    """Ingest new polls, refresh rollups, evaluate alerts and apply retention."""
    options = CollectOptions(
        retention_days=run.options.retention_days,
        max_metrics=run.options.max_metrics,
        custom=not run.options.skip_custom,
        alerts=not run.options.skip_alerts,
        digests=run.options.digests,
        force_ok=run.options.force_ok,
    )
    collect(run.store, run.inputs, run.options.now, options)


def _check_alerts(run: _CommandContext) -> None:
    """Evaluate alert rules on the samples since the last check and queue notifications."""
    alert_context = alerts.AlertContext(
        run.history, run.inputs.table("host_facts"), run.inputs.rules()
    )
    result = alerts.check_alerts(run.store, alert_context)
    if run.options.digests or run.options.force_ok:
        ok_checks_df = result.samples if run.options.force_ok else None
        process_lists_df = run.inputs.table("process_lists")
        alerts.queue_digests(
            run.store,
            result.notices,
            alert_context.rules,
            process_lists_df,
            ok_checks_df,
        )


def _purge(run: _CommandContext) -> None:
    """Delete snapshots older than the retention period, along with their alerts."""
    retention.purge(run.store, run.options.now, run.options.retention_days)


def _shift_history(run: _CommandContext) -> None:
    """Copy the history to another store, shifting timestamps forward by whole weeks."""
    import_shifted_history(run.output, run.history, run.options.now)


def _publish_brief(run: _CommandContext) -> None:
    """Publish one summary document per server covering the last 24 hours."""
    publish.publish_brief(run.output, run.history, run.inputs.charts(), run.options.now)


def _publish_pending_alerts(run: _CommandContext) -> None:
    """Publish each server's board of open alerts."""
    pending_df = run.store.read(PENDING_ALERTS)
    publish.publish_alert_boards(
        run.output, pending_df, run.inputs.rules(), run.history.latest_marks()
    )


def _publish_dashboard(run: _CommandContext) -> None:
    """Publish each server's full dashboard and single-chart zoom page."""
    charts, options = run.inputs.charts(), run.options
    publish.publish_dashboard(
        run.output, run.history, charts, options.now, options.zoom
    )


def _publish_custom_charts(run: _CommandContext) -> None:
    """Publish the custom metric charts."""
    publish.publish_custom_charts(run.output, run.history, run.inputs.custom_queries())


def _publish_weekly_heatmaps(run: _CommandContext) -> None:
    """Publish heatmaps of each server's typical week."""
    publish.publish_weekly_heatmaps(run.output, run.history, run.inputs.charts())


def _publish_text_reports(run: _CommandContext) -> None:
    """Publish a plain-text report per server and period."""
    publish.publish_text_reports(run.output, run.history, run.options.grains)


def _stream_snapshots(run: _CommandContext) -> None:
    """Ingest a stream of snapshots, updating rollups and alerts and detecting silent servers."""
    downstream_steps = [steps.update_samples, steps.make_silence_detection_step()]
    if has_active_rollups(run.store):
        downstream_steps.append(steps.update_rollups)
    downstream_steps += _build_alerting_steps(run)
    stream_df = read_inbox(run.spark, run.options.inbox, run.store.schema(SNAPSHOTS))
    _run_stream(
        run,
        stream_df,
        steps.make_snapshot_storage_step(
            get_stored_catalog(run.store), *downstream_steps
        ),
    )


def _stream_dumps(run: _CommandContext) -> None:
    """Pivot incoming status and variable dumps into wide rows, without ids or alerting."""
    stream_df = read_inbox(
        run.spark, run.options.inbox, INPUT_SCHEMAS["variable_dumps"]
    )
    _run_stream(run, stream_df, steps.make_dump_assembly_step(run.inputs.catalog()))


def _stream_polls(run: _CommandContext) -> None:
    """Stream raw polls into snapshots with ids, rollups and alerts, and detect silent servers."""
    step = make_poll_collection_step(
        run.inputs, steps.make_silence_detection_step(), *_build_alerting_steps(run)
    )
    _run_stream(run, read_poll_inbox(run.spark, run.options.inbox), step)


def _build_alerting_steps(run: _CommandContext) -> list[Step]:
    if run.options.skip_alerts:
        return []
    return [
        steps.make_alert_step(lambda: run.inputs.table("host_facts"), run.inputs.rules)
    ]


def _run_stream(run: _CommandContext, stream_df: DataFrame, step: Step) -> None:
    start_stream(
        stream_df, run.store, run.options.checkpoint, step, run.options.interval
    ).awaitTermination()


def _run_sql(run: _CommandContext) -> None:
    """Run a SQL statement against the history views."""
    result_df = views.run_query(run.history, run.options.statement)
    if run.options.save_as:
        result_df.write.parquet(run.options.save_as)
    else:
        result_df.show(truncate=False)


def _list_unreferenced_paths(run: _CommandContext) -> None:
    """List paths that the store no longer references. Nothing is deleted."""
    for path in run.store.unreferenced():
        print(path)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _int_option(default: int, help_text: str) -> dict:
    return {
        "type": _positive_int,
        "default": default,
        "help": f"{help_text} (default {default})",
    }


_OPTIONS = {
    "--store": _required_option("folder of the store"),
    "--period-days": _int_option(
        Layout.period_days, "days per part, if the store is new"
    ),
    "--shards": _int_option(
        Layout.shards, "parts of a per-server table, if the store is new"
    ),
    "--inputs": _required_option(
        "folder of the raw polls and the configuration tables"
    ),
    "--input-format": {"default": "parquet", "choices": ("parquet", "orc", "json")},
    "--output": _required_option("folder of the store to write to"),
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC unless a zone is given",
    },
    "--retention-days": _int_option(
        retention.DEFAULT_RETENTION_DAYS, "days to keep snapshots for"
    ),
    "--max-metrics": _int_option(
        MAX_METRICS, "columns beyond which new names are kept in long form"
    ),
    "--exports": _required_option(
        "folder with one subfolder source=<name> for each server"
    ),
    "--delimiter": {
        "default": "\t",
        "help": "what separates the fields (default: a tab)",
    },
    "--pair-by-id": _flag_option(
        "take changes only between snapshots whose ids follow one another"
    ),
    "--mean-rates": _flag_option(
        "give hours and days the plain mean of their samples' rates"
    ),
    "--skip-rollups": _flag_option(
        "let the rollup tables rest; reports compute what they need"
    ),
    "--rebuild": _flag_option(
        "recompute the rollups; buckets older than the snapshots are lost"
    ),
    "--skip-custom": _flag_option("leave out the custom metrics"),
    "--skip-alerts": _flag_option("do not check the alert rules"),
    "--digests": _flag_option(
        "also bundle the notices into one message per server and check"
    ),
    "--force-ok": _flag_option("write a message even when there is nothing to report"),
    "--zoom": _required_option("name of the chart on the zoom page"),
    "--grains": {"nargs": "+", "choices": GRAINS, "default": GRAINS},
    "--inbox": _required_option("folder in which new Parquet files appear"),
    "--checkpoint": _required_option("folder in which the stream records its progress"),
    "--interval": {
        "help": "such as '1 minute'; without it, stop once the inbox is worked off"
    },
    "statement": {"help": f"may use the views {', '.join(views.VIEW_NAMES)}"},
    "--save-as": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
}

_COMMON_OPTIONS = "--store --period-days --shards"
_INPUT_OPTIONS = "--inputs --input-format"
_STREAMING_OPTIONS = f"{_INPUT_OPTIONS} --inbox --checkpoint --interval"
_PAIRING_OPTIONS = "--pair-by-id --mean-rates"
_REPORT_OPTIONS = f"{_INPUT_OPTIONS} {_PAIRING_OPTIONS} --output"

_COMMANDS: dict[str, tuple[Callable[[_CommandContext], None], str]] = {
    "deploy": (_deploy, f"{_INPUT_OPTIONS} --max-metrics --skip-rollups --rebuild"),
    "import": (_import_history, _INPUT_OPTIONS),
    "import-exports": (_import_exports, "--exports --delimiter --now"),
    "collect": (
        _collect,
        f"{_INPUT_OPTIONS} --now --retention-days --max-metrics --skip-custom --skip-alerts "
        "--digests --force-ok",
    ),
    "check-alerts": (_check_alerts, f"{_INPUT_OPTIONS} --digests --force-ok"),
    "purge": (_purge, "--now --retention-days"),
    "shift": (_shift_history, "--output --now"),
    "brief": (_publish_brief, f"{_REPORT_OPTIONS} --now"),
    "pending": (_publish_pending_alerts, f"{_INPUT_OPTIONS} --output"),
    "dashboard": (_publish_dashboard, f"{_REPORT_OPTIONS} --now --zoom"),
    "custom": (_publish_custom_charts, _REPORT_OPTIONS),
    "weekly": (_publish_weekly_heatmaps, _REPORT_OPTIONS),
    "text": (_publish_text_reports, f"{_PAIRING_OPTIONS} --output --grains"),
    "stream": (_stream_snapshots, f"{_STREAMING_OPTIONS} --skip-alerts"),
    "stream-polls": (_stream_polls, f"{_STREAMING_OPTIONS} --skip-alerts"),
    "stream-dumps": (_stream_dumps, _STREAMING_OPTIONS),
    "sql": (_run_sql, f"statement {_PAIRING_OPTIONS} --save-as"),
    "unreferenced": (_list_unreferenced_paths, ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetpulse", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in f"{_COMMON_OPTIONS} {options}".split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=handler, now=datetime.now(UTC))
        subparser.set_defaults(pair_by_id=False, mean_rates=False)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Its writes are committed only if it succeeds."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    run = _CommandContext(
        spark or build_session(f"fleetpulse {options.command}"), options
    )
    options.action(run)
    (run.output if "output" in options else run.store).commit()
