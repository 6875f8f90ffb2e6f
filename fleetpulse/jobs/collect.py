"""The collect cycle: store new polls, refresh rollups, check alerts and apply retention."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.catalog import Catalog
from fleetpulse.config import CustomQuery
from fleetpulse.history import StoredHistory, has_active_rollups, rollups_enabled
from fleetpulse.jobs.alerts import AlertContext, check_alerts, queue_digests
from fleetpulse.jobs.compaction import compact
from fleetpulse.jobs.deploy import deploy, is_deployed, build_target_catalog
from fleetpulse.jobs.inventory import update_inventory
from fleetpulse.jobs.retention import (
    DEFAULT_RETENTION_DAYS,
    purge,
    get_retention_cutoff,
)
from fleetpulse.jobs.rollups import refresh_rollups
from fleetpulse.jobs.snapshots import (
    append_polls,
    quarantine_expired,
    get_stored_catalog,
)
from fleetpulse.operators import custom
from fleetpulse.operators.readings import dump_lines, validate_lines
from fleetpulse.operators.samples import diff_of
from fleetpulse.operators.schema import MAX_METRICS
from fleetpulse.operators.snapshots import (
    UNSTORABLE_COLUMN,
    assembled,
    deduplicate_polls,
    extract_host_readings,
    latest_marks,
    extract_unstorable_readings,
)
from fleetpulse.session import materialized, staged
from fleetpulse.sources import tables
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.store import Store


@dataclass(frozen=True)
class CollectOptions:
    """`digests` also bundles notices into messages, and `force_ok` writes one when all is well.

    Without `retention_days` nothing is purged. `inventory` keeps the servers' text attributes.
    """

    retention_days: int | None = DEFAULT_RETENTION_DAYS
    max_metrics: int = MAX_METRICS
    inventory: bool = True
    custom: bool = True
    alerts: bool = True
    digests: bool = False
    force_ok: bool = False


@dataclass(frozen=True, eq=False)
class CycleResult:
    """What a collect cycle found and added."""

    index_before: DataFrame
    added: DataFrame
    firings: DataFrame


@dataclass(frozen=True, eq=False)
class RawPolls:
    """Raw polls `assembled` into wide rows, their `unstorable` readings and custom `results`."""

    unstorable: DataFrame
    results: DataFrame | None
    assembled: DataFrame

    @classmethod
    def of(
        cls,
        table: Callable[[str], DataFrame],
        catalog: Catalog,
        queries: Sequence[CustomQuery] | None,
        computed_once: Callable[[DataFrame], DataFrame] = staged,
    ) -> Self:
        """`table` gives each raw table by name. Without `queries`, custom results are not read."""
        dumps = table("variable_dumps")
        dumped = validate_lines(dump_lines(dumps, catalog.settings), catalog.metrics)
        results = None
        hosts = map(table, ("replication_dumps", "os_captures", "mount_stats"))
        pieces = [extract_host_readings(dumps, *hosts)]
        if queries is not None:
            results = custom.validate_results(table("custom_results"), queries)
            pieces.append(custom.to_custom_readings(results))
        polls = computed_once(assembled(dumped, catalog.metrics, *pieces))
        return cls(
            extract_unstorable_readings(polls), results, polls.drop(UNSTORABLE_COLUMN)
        )


def assemble_polls(
    store: Store, inputs: Inputs, catalog: Catalog, with_custom: bool
) -> DataFrame:
    """One wide row per raw poll. Values that it cannot hold are set aside in the store."""
    raw = RawPolls.of(
        inputs.table, catalog, inputs.custom_queries() if with_custom else None
    )
    store.insert_new(tables.REJECTED_READINGS, raw.unstorable)
    if with_custom:
        store.insert_new(
            tables.REJECTED_RESULTS, custom.get_rejected_results(raw.results)
        )
    return raw.assembled


def collect(
    store: Store,
    inputs: Inputs,
    now: datetime,
    options: CollectOptions = CollectOptions(),
) -> CycleResult:
    """Run one cycle over the raw polls in `inputs`, deploying first if the store is out of date."""
    if options.retention_days is not None:
        get_retention_cutoff(now, options.retention_days)
    wanted = build_target_catalog(store, inputs, options.max_metrics)
    if not is_deployed(store, wanted):
        deploy(store, wanted, rollups=rollups_enabled(store))

    index_before = store.read(tables.DAY_INDEX)
    catalog = get_stored_catalog(store)
    polls = materialized(
        deduplicate_polls(assemble_polls(store, inputs, catalog, options.custom))
    )
    added = append_polls(store, polls, now)
    if options.inventory:
        update_inventory(store, inputs.table("variable_dumps"), catalog)
    history = StoredHistory.open(store)
    firings = store.read_during(tables.ALERT_LOG, [])
    if added and has_active_rollups(store):
        refresh_rollups(store, history, added.rows)
    if added and options.alerts:
        watch = AlertContext(history, inputs.table("host_facts"), inputs.rules())
        check = check_alerts(store, watch, added.rows, latest_marks(index_before))
        firings = check.firings
        if options.digests or options.force_ok:
            ok_checks = check.samples if options.force_ok else None
            sessions = inputs.table("process_lists")
            queue_digests(store, check.notices, watch.rules, sessions, ok_checks)

    if options.retention_days is not None:
        purge(store, now, options.retention_days)
        quarantine_expired(store, polls, "purged_on_arrival")
    compact(store)
    return CycleResult(index_before, added.rows, firings)


def summarize_cycle(
    store: Store, cycle: CycleResult, totals: tuple[str, ...] = ("questions",)
) -> DataFrame:
    """Per source: what the cycle added and purged, and what the store holds now.

    `<metric>_total` sums a metric's changes over the day rollups.
    """
    tallies = [
        cycle.index_before.selectExpr("source", "snapshots AS before"),
        cycle.added.selectExpr("source", "1L AS added"),
        cycle.firings.selectExpr("source", "1L AS new_firings"),
        store.read(tables.DAY_INDEX).selectExpr(
            *(
                "source",
                "snapshots AS kept",
                "last_ts",
                "0L AS hour_rows",
                "0L AS day_rows",
            ),
            *(f"CAST(NULL AS BIGINT) AS {diff_of(metric)}" for metric in totals),
        ),
    ]
    if has_active_rollups(store):
        summed = map(diff_of, get_stored_catalog(store).only(totals).differenced)
        tallies += [
            store.read(tables.ROLLUPS["hour"]).selectExpr("source", "1L AS hour_rows"),
            store.read(tables.ROLLUPS["day"]).selectExpr(
                "source", "1L AS day_rows", *summed
            ),
        ]

    def count(name: str) -> str:
        return f"coalesce(sum({name}), 0)"

    columns = [
        f"{count('added')} AS added",
        f"{count('before')} + {count('added')} - {count('kept')} AS purged",
        f"{count('kept')} AS kept",
        "max(last_ts) AS ts_latest",
        f"{count('hour_rows')} AS hour_rows",
        f"{count('day_rows')} AS day_rows",
        *(f"try_sum({diff_of(metric)}) AS {metric}_total" for metric in totals),
        f"{count('new_firings')} AS new_firings",
    ]
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tallies
    )
    return rows.groupBy("source").agg(*map(expr, columns))
