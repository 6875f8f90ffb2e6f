"""Spark SQL views over the layers of a history, for ad hoc queries."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from fleetpulse.history import History, StoredHistory
from fleetpulse.jobs.alerts import get_checked_rules, standing_notices
from fleetpulse.jobs.silences import stored_silences
from fleetpulse.operators import alerts, reshape, series, settings
from fleetpulse.operators.inventory import get_current_attributes
from fleetpulse.operators.readings import get_extra_readings
from fleetpulse.operators.rollups import GRAINS, ROLLUP_GRAINS, mean_rates
from fleetpulse.operators.samples import with_rates
from fleetpulse.operators.text_report import REPORTED_KPIS, render_text_report
from fleetpulse.sources import tables
from fleetpulse.sources.store import Store


def _samples(history: History) -> DataFrame:
    return history.rates().drop("_day")


def _rollup(history: History, grain: str) -> DataFrame:
    return with_rates(history.rollups([grain]), history.catalog.differenced)


def _mean_rates(history: History, grain: str) -> DataFrame:
    return mean_rates(history.rates(), history.catalog.differenced, [grain])


def _long_rollup(history: History, grain: str) -> DataFrame:
    return reshape.to_long(history.rollups([grain]), history.catalog)


def _report(history: History, grain: str) -> DataFrame:
    return history.report(history.kpis, [grain])


def _recent(history: History, grain: str) -> DataFrame:
    return history.recent(history.kpis, [grain]).drop("_day")


def _gap_filled_series(history: History, grain: str) -> DataFrame:
    return series.gap_fill(history.series(history.kpis, [grain]).drop("weights"))


def _text_report(history: History, grain: str) -> DataFrame:
    return render_text_report(history.report(REPORTED_KPIS, [grain]))


def _weekly_profile(history: History) -> DataFrame:
    return series.compute_weekly_profile(_report(history, "sample"), history.kpis)


def _setting_changes(history: History) -> DataFrame:
    return settings.detect_setting_changes(
        history.pairs(history.catalog.settings), history.catalog
    )


def _alert_history(store: Store) -> DataFrame:
    return alerts.enrich_firings(store.read(tables.ALERT_LOG), get_checked_rules(store))


def _open_alerts(store: Store) -> DataFrame:
    return alerts.enrich_pending_alerts(
        store.read(tables.PENDING_ALERTS), get_checked_rules(store)
    )


VIEWS: dict[str, Callable[[History], DataFrame]] = {
    "snapshots": lambda history: history.snapshots,
    "servers": lambda history: history.latest_marks(),
    "samples": _samples,
    **{f"rollup_{grain}": partial(_rollup, grain=grain) for grain in ROLLUP_GRAINS},
    **{
        f"mean_rates_{grain}": partial(_mean_rates, grain=grain)
        for grain in ROLLUP_GRAINS
    },
    **{f"long_{grain}": partial(_long_rollup, grain=grain) for grain in ROLLUP_GRAINS},
    **{f"report_{grain}": partial(_report, grain=grain) for grain in GRAINS},
    **{f"recent_{grain}": partial(_recent, grain=grain) for grain in GRAINS},
    **{f"grid_{grain}": partial(_gap_filled_series, grain=grain) for grain in GRAINS},
    **{f"text_{grain}": partial(_text_report, grain=grain) for grain in GRAINS},
    "weekly_profile": _weekly_profile,
    "setting_changes": _setting_changes,
}

# Additional views available when the history is backed by a store.
STORED_VIEWS: dict[str, Callable[[Store], DataFrame]] = {
    "alert_history": _alert_history,
    "open_alerts": _open_alerts,
    "notices": standing_notices,
    "silences": stored_silences,
    "inventory": lambda store: get_current_attributes(
        store.read(tables.ATTRIBUTE_PERIODS)
    ),
    "extra_readings": lambda store: get_extra_readings(
        store.read(tables.REJECTED_READINGS)
    ),
    **{
        table.name: partial(Store.read, table=table)
        for table in (
            *(tables.ALERT_LOG, tables.PENDING_ALERTS, tables.ATTRIBUTE_PERIODS),
            *(tables.NOTICE_OUTBOX, tables.WITHDRAWN_NOTICES, tables.REJECTED_LINES),
            *(
                tables.REJECTED_READINGS,
                tables.REJECTED_RESULTS,
                tables.REJECTED_SNAPSHOTS,
            ),
        )
    },
}

VIEW_NAMES = (*VIEWS, *STORED_VIEWS)


def register_store_views(
    store: Store, names: Iterable[str] = tuple(STORED_VIEWS)
) -> None:
    """Register the requested views that need no snapshots as temp views in the store's session."""
    for name in STORED_VIEWS.keys() & names:
        STORED_VIEWS[name](store).createOrReplaceTempView(name)


def register_views(history: History, names: Iterable[str] = VIEW_NAMES) -> None:
    """Register the requested views that `history` supports as temp views in its session."""
    names = set(names)
    for name in VIEWS.keys() & names:
        VIEWS[name](history).createOrReplaceTempView(name)
    if isinstance(history, StoredHistory):
        register_store_views(history.store, names)


def run_query(history: History, statement: str) -> DataFrame:
    """Run a SQL statement, registering only the views it references."""
    register_views(history, re.findall(r"\w+", statement.lower()))
    return history.days().sparkSession.sql(statement)
