"""Micro-batch processing steps for the streaming jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, inline, struct
from pyspark.sql.types import ArrayType

from fleetpulse.catalog import Catalog
from fleetpulse.config import Rule
from fleetpulse.functions.times import HOUR, floor_to
from fleetpulse.history import History, StoredHistory
from fleetpulse.jobs.alerts import AlertContext, recheck_alerts
from fleetpulse.jobs.revisions import apply_row_changes
from fleetpulse.jobs.rollups import refresh_rollups
from fleetpulse.jobs.silences import record_silences
from fleetpulse.jobs.snapshots import import_history, with_boundary_snapshots
from fleetpulse.operators.keys import count_and_hint
from fleetpulse.operators.periods import Periods, align_time_ranges
from fleetpulse.operators.readings import dump_lines, is_dumped, validate_lines
from fleetpulse.operators.samples import with_rates
from fleetpulse.operators.snapshots import (
    POLL_KEY,
    UNSTORABLE_COLUMN,
    assembled,
    deduplicate_snapshots,
    deduplicate_polls,
    extract_unstorable_readings,
)
from fleetpulse.session import materialized
from fleetpulse.sources import tables
from fleetpulse.sources.store import Store, WriteResult
from fleetpulse.streaming.runner import Step


def make_snapshot_storage_step(catalog: Catalog, *downstream_steps: Step) -> Step:
    """Return a step that stores incoming snapshots and passes new ones to `downstream_steps`."""

    def step(store: Store, batch_df: DataFrame) -> None:
        inserted = import_history(
            store, History(deduplicate_snapshots(batch_df), catalog)
        )
        if inserted:
            for downstream_step in downstream_steps:
                downstream_step(store, inserted.rows)

    return step


def update_samples(store: Store, arrived: DataFrame) -> None:
    """Upsert the samples for new snapshots and for the snapshots that follow them."""
    history = with_boundary_snapshots(store, StoredHistory.open(store))
    affected_hours = Periods.of(history.touched_hours(arrived), HOUR)
    samples_df = history.samples_in(affected_hours).filter("ts >= _since")
    store.declare(tables.SAMPLES, history.catalog.sample_schema)
    add_rates = partial(with_rates, metrics=history.catalog.differenced)
    store.upsert(tables.SAMPLES, samples_df, derive=add_rates)


def update_rollups(store: Store, arrived: DataFrame) -> None:
    """Recompute the hourly and daily rollups affected by new snapshots."""
    refresh_rollups(store, StoredHistory.open(store), arrived)


def make_alert_step(
    load_facts: Callable[[], DataFrame], load_rules: Callable[[], Sequence[Rule]]
) -> Step:
    """Return a step that raises, repeats and resolves alerts.

    Host facts and rules are reloaded for every batch.
    """

    def step(store: Store, arrived: DataFrame) -> None:
        recheck_alerts(
            store,
            AlertContext(StoredHistory.open(store), load_facts(), load_rules()),
            arrived,
        )

    return step


def make_silence_detection_step(patience: int = HOUR) -> Step:
    """Return a step that records reporting gaps longer than `patience` seconds.

    The latest snapshot timestamp across the fleet is used as the current time.
    """
    return partial(record_silences, patience=patience)


def append_per_poll(
    store: Store, table: tables.Table, rows: DataFrame, **collect_cols: Column
) -> WriteResult:
    """Append one row per poll, with an array of the non-null values of each of `collect_cols`.

    A poll has hundreds of lines, which can then be sorted, joined and shuffled as a single row. A
    table that still has one row per line is migrated first.
    """

    def aggregate_by_poll(df: DataFrame) -> DataFrame:
        grouped = df.withColumns(collect_cols).groupBy("ts", "source")
        return grouped.agg(*(collect_list(name).alias(name) for name in collect_cols))

    if store.has(table) and not isinstance(store.schema(table)[-1].dataType, ArrayType):
        store.replace(table, aggregate_by_poll(store.read(table)))
    return store.append(table, aggregate_by_poll(rows))


def read_matching_rows(
    store: Store, table: tables.Table, fragments: WriteResult
) -> DataFrame:
    """Read the rows that match `fragments` on source and timestamp, truncated to the second."""
    second_expr = floor_to("ts", 1)
    keys_df = fragments.rows.selectExpr(
        "source AS _source", f"{second_expr} AS _second"
    ).distinct()
    join_condition = expr(f"source = _source AND {second_expr} = _second")
    return store.read_during(table, align_time_ranges(fragments.spans, 1)).join(
        keys_df, join_condition, "semi"
    )


def read_matching_polls(
    store: Store, table: tables.Table, fragments: WriteResult
) -> DataFrame:
    """Like `read_matching_rows`, but for large rows: filter by key, then repartition by poll."""
    key_cols = ["ts", "source"]
    keys_df = count_and_hint(
        read_matching_rows(store, table, fragments).select(key_cols)
    )
    stored_df = store.read_during(table, align_time_ranges(fragments.spans, 1))
    return stored_df.join(keys_df, key_cols, "semi").repartition(*key_cols)


def dumped_snapshots(readings_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one snapshot per source and second, with the metrics available from dumps alone."""
    return deduplicate_polls(_assemble_dump_polls(readings_df, catalog))


def _assemble_dump_polls(readings_df: DataFrame, catalog: Catalog) -> DataFrame:
    return assembled(readings_df, list(filter(is_dumped, catalog.metrics)))


def make_dump_assembly_step(catalog: Catalog) -> Step:
    """Return a step that assembles incoming dump lines into snapshots.

    A poll's lines may span batches, and an earlier poll from the same second may arrive late.
    Lines are therefore persisted, and every second affected by a batch is reassembled.
    """

    def step(store: Store, batch_df: DataFrame) -> None:
        cleaned_df = dump_lines(batch_df, catalog.settings)
        line_struct = struct("name", "precedence", "raw_value")
        fragments = append_per_poll(
            store, tables.DUMP_LINES, cleaned_df, lines=line_struct
        )
        if not fragments:
            return
        stored_df = read_matching_polls(store, tables.DUMP_LINES, fragments)
        validated_df = validate_lines(
            stored_df.select(*POLL_KEY, inline("lines")), catalog.metrics
        )
        polls_df = materialized(_assemble_dump_polls(validated_df, catalog))
        rejected_df = read_matching_rows(store, tables.REJECTED_READINGS, fragments)
        apply_row_changes(
            store,
            tables.REJECTED_READINGS,
            rejected_df,
            extract_unstorable_readings(polls_df),
        )
        store.upsert(
            tables.DUMPED_SNAPSHOTS, deduplicate_polls(polls_df.drop(UNSTORABLE_COLUMN))
        )

    return step
