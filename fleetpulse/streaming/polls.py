"""Streaming poll collection: builds snapshots, rollups and alerts from incoming poll fragments."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct

from fleetpulse.catalog import Catalog
from fleetpulse.history import StoredHistory, has_active_rollups, rollups_enabled
from fleetpulse.jobs.collect import RawPolls
from fleetpulse.jobs.revisions import apply_row_changes
from fleetpulse.jobs.rollups import backfill_rollups, ensure_rollup_tables
from fleetpulse.jobs.snapshots import (
    append_polls,
    ensure_snapshot_table,
    get_stored_catalog,
)
from fleetpulse.operators.custom import get_rejected_results
from fleetpulse.operators.periods import align_time_ranges
from fleetpulse.operators.schema import conform_to_schema, wanted_metrics
from fleetpulse.operators.snapshots import POLL_KEY, deduplicate_polls
from fleetpulse.session import materialized
from fleetpulse.sources import tables
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.schemas import INPUT_SCHEMAS, POLL_TABLES
from fleetpulse.sources.store import Store, WriteResult
from fleetpulse.streaming.runner import Step, read_inbox
from fleetpulse.streaming.steps import (
    append_per_poll,
    read_matching_rows,
    read_matching_polls,
    update_rollups,
)


def read_poll_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the Parquet files under `<inbox>/<raw table>/` as a single stream of poll fragments.

    Each raw table gets a struct column, which is null in rows from the other tables.
    """
    fs, streams = FileSystem(spark, inbox), []
    for name in POLL_TABLES:
        fs.create_folder(name)
        df = read_inbox(spark, f"{fs.root}/{name}", INPUT_SCHEMAS[name])
        streams.append(
            df.select(*POLL_KEY, struct(*df.drop(*POLL_KEY).columns).alias(name))
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def make_poll_collection_step(
    config: Inputs,
    *downstream_steps: Step,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> Step:
    """Return a step that assembles fragments into snapshots, assigns ids and updates rollups.

    Inserted and updated snapshots are passed to `downstream_steps`.

    A poll may span batches, and an earlier poll from the same second may arrive late. Fragments are
    therefore persisted, and every second affected by a batch is reassembled, preserving its snapshot
    id. Snapshots written by other jobs are not modified. `config` is reloaded for every batch.
    """

    def step(store: Store, batch_df: DataFrame) -> None:
        collect_cols = {name: col(name) for name in POLL_TABLES}
        fragments = append_per_poll(
            store, tables.POLL_FRAGMENTS, batch_df, **collect_cols
        )
        if not fragments:
            return
        polls_df = _reassemble_polls(store, config, fragments)
        updated = _update_snapshots(store, polls_df, fragments)
        inserted = append_polls(store, polls_df, clock())
        store.append(tables.STREAMED_SNAPSHOTS, inserted.rows)
        if inserted or updated:
            for downstream_step in (
                (update_rollups, *downstream_steps)
                if has_active_rollups(store)
                else downstream_steps
            ):
                downstream_step(store, inserted.rows.union(updated.rows))

    return step


def prepare_store(store: Store, config: Inputs) -> Catalog:
    """Add the catalog and custom metrics to the store, and initialize rollups unless paused."""
    required_metrics = wanted_metrics(config.catalog(), (), config.custom_queries())
    catalog = Catalog({**get_stored_catalog(store).kinds, **required_metrics.kinds})
    ensure_snapshot_table(store, catalog)
    if rollups_enabled(store) and not has_active_rollups(store):
        ensure_rollup_tables(store, catalog)
        if store.has_files(tables.SNAPSHOTS):
            backfill_rollups(store, StoredHistory.open(store))
    return catalog


def _reassemble_polls(
    store: Store, config: Inputs, fragments: WriteResult
) -> DataFrame:
    """Rebuild the earliest poll of each affected source and second from all stored fragments."""
    catalog = prepare_store(store, config)
    stored_df = read_matching_polls(store, tables.POLL_FRAGMENTS, fragments)

    def extract_raw_table(name: str) -> DataFrame:
        return stored_df.select(*POLL_KEY, inline(name))

    raw_polls = RawPolls.of(
        extract_raw_table, catalog, config.custom_queries(), materialized
    )
    rejected_df = read_matching_rows(store, tables.REJECTED_READINGS, fragments)
    apply_row_changes(
        store, tables.REJECTED_READINGS, rejected_df, raw_polls.unstorable
    )
    store.insert_new(tables.REJECTED_RESULTS, get_rejected_results(raw_polls.results))
    return materialized(deduplicate_polls(raw_polls.assembled))


def _update_snapshots(
    store: Store, polls_df: DataFrame, fragments: WriteResult
) -> WriteResult:
    """Update snapshots written by earlier batches where they differ from `polls_df`."""
    time_ranges = align_time_ranges(fragments.spans, 1)
    stored_df = store.read_during(tables.SNAPSHOTS, time_ranges)
    matched_df = polls_df.join(
        store.read_during(tables.STREAMED_SNAPSHOTS, time_ranges), POLL_KEY
    )
    if matched_df.isEmpty():
        return WriteResult(stored_df.limit(0), [])
    row_struct = struct("*").alias("whole")
    changed_df = conform_to_schema(matched_df, stored_df.schema).select(
        *POLL_KEY, row_struct
    )
    changed_df = changed_df.join(
        stored_df.select(*POLL_KEY, row_struct), [*POLL_KEY, "whole"], "anti"
    )
    return store.upsert(tables.SNAPSHOTS, changed_df.select("whole.*"))
