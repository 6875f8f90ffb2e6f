"""Queries that replay an input table through a streaming job and return its stored output.

Snapshots are replayed in load order, which preserves late arrivals. Some raw polls are delayed
and some are split across micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from fleetpulse.functions.times import DAY, HOUR, floor_to
from fleetpulse.history import read_rollups
from fleetpulse.jobs.alerts import standing_notices
from fleetpulse.jobs.rollups import BUCKET_KEY, ensure_rollup_tables
from fleetpulse.jobs.silences import stored_silences
from fleetpulse.operators.kpis import copied, report
from fleetpulse.operators.readings import extract_readings
from fleetpulse.plans import columns
from fleetpulse.plans.common import (
    select_output_columns,
    open_store,
    read_history,
    read_reported_history,
    add_suffixes,
    writing,
)
from fleetpulse.plans.samples import SAMPLE_COLUMNS
from fleetpulse.sources import tables
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.schemas import POLL_TABLES
from fleetpulse.sources.store import Store
from fleetpulse.streaming import steps
from fleetpulse.streaming.polls import (
    make_poll_collection_step,
    prepare_store,
    read_poll_inbox,
)
from fleetpulse.streaming.replay import LATE_ARRIVAL_EXPR, replay, replay_tables


def stream_snapshots(
    spark: SparkSession, data_dir: str, full: bool = False
) -> DataFrame:
    """Build snapshots from streamed status and variable dumps, one per server and second."""
    inputs = Inputs(spark, data_dir)
    dumps = inputs.table("variable_dumps")
    catalog = inputs.catalog()
    with writing(inputs) as store:
        schema = steps.dumped_snapshots(
            extract_readings(dumps, catalog), catalog
        ).schema
        store.declare(tables.DUMPED_SNAPSHOTS, schema)
    store = replay(
        dumps, LATE_ARRIVAL_EXPR, store, steps.make_dump_assembly_step(catalog)
    )
    output_columns = ["source", "ts", "poll_ts", *columns.DUMPED_METRICS]
    return select_output_columns(
        store.read(tables.DUMPED_SNAPSHOTS), output_columns, full
    )


def stream_samples(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Compute restart-aware deltas and rates from streamed snapshots."""
    history = read_history(spark, data_dir)
    with writing(Inputs(spark, data_dir)) as store:
        store.declare(tables.SAMPLES, history.catalog.sample_schema)
    step = steps.make_snapshot_storage_step(history.catalog, steps.update_samples)
    store = replay(history.snapshots, "loaded_at", store, step)
    output_columns = [
        *SAMPLE_COLUMNS,
        *add_suffixes(columns.STREAMED_METRICS, "_diff", "_psec"),
    ]
    return select_output_columns(store.read(tables.SAMPLES), output_columns, full)


def stream_rollups(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Incrementally update hourly and daily rollups from streamed snapshots."""
    history = read_history(spark, data_dir)
    with writing(Inputs(spark, data_dir)) as store:
        ensure_rollup_tables(store, history.catalog)
    step = steps.make_snapshot_storage_step(history.catalog, steps.update_rollups)
    store = replay(history.snapshots, "loaded_at", store, step)
    return select_output_columns(
        read_rollups(store), [*BUCKET_KEY, *columns.ROLLUP_COLUMNS], full
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox of alerts raised, repeated and resolved as snapshots arrive."""
    inputs = Inputs(spark, data_dir)
    history = read_reported_history(spark, data_dir)
    alert_step = steps.make_alert_step(lambda: inputs.table("host_facts"), inputs.rules)
    step = steps.make_snapshot_storage_step(history.catalog, alert_step)
    store = replay(history.snapshots, "loaded_at", open_store(inputs), step)
    return standing_notices(store)


def stream_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than an hour in each server's streamed snapshots."""
    inputs = Inputs(spark, data_dir)
    snapshot_times = inputs.table("snapshots").select("source", "ts", "loaded_at")
    store = replay(
        snapshot_times,
        "loaded_at",
        open_store(inputs),
        steps.make_silence_detection_step(),
    )
    return stored_silences(store)


def stream_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed raw polls into rollups with snapshot and alert counts per bucket."""
    inputs = Inputs(spark, data_dir)
    with writing(inputs) as store:
        prepare_store(store, inputs)
    alert_step = steps.make_alert_step(lambda: inputs.table("host_facts"), inputs.rules)
    raw_tables = {name: inputs.table(name) for name in POLL_TABLES}
    read_inbox = partial(read_poll_inbox, spark)
    store = replay_tables(
        raw_tables,
        read_inbox,
        LATE_ARRIVAL_EXPR,
        store,
        make_poll_collection_step(inputs, alert_step),
    )

    metric_columns = [
        *columns.COLLECTED_VALUES,
        *add_suffixes(columns.COLLECTED_CHANGES, "_diff"),
    ]
    rollups = report(
        read_rollups(store),
        list(map(copied, metric_columns)),
        [*BUCKET_KEY, "ts_diff_seconds"],
    )
    counts = _counts_per_bucket(store)
    return rollups.join(counts, BUCKET_KEY, "left").fillna(
        0, counts.drop(*BUCKET_KEY).columns
    )


def _counts_per_bucket(store: Store) -> DataFrame:
    events = (
        store.read(tables.SNAPSHOTS)
        .selectExpr("source", "ts", "'snapshot' AS kind", "id")
        .union(
            store.read(tables.ALERT_LOG).selectExpr("source", "ts", "'firing'", "NULL")
        )
        .union(standing_notices(store).selectExpr("source", "ts", "kind", "NULL"))
    )
    bucket_starts = f"'hour', {floor_to('ts', HOUR)}, 'day', {floor_to('ts', DAY)}"
    alert_kinds = {
        "firings": "firing",
        "raised": "raised",
        "repeated": "repeat",
        "resolved": "resolved",
    }
    return (
        events.selectExpr(
            "source", "kind", "id", f"stack(2, {bucket_starts}) AS (grain, ts)"
        )
        .groupBy(BUCKET_KEY)
        .agg(
            count("id").alias("snapshots"),
            count_distinct("id").alias("distinct_ids"),
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in alert_kinds.items()
            ),
        )
    )
