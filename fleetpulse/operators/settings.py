"""Detect server configuration changes over time and configuration drift across the fleet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    try_divide,
    unix_micros,
    zeroifnull,
)

from fleetpulse.catalog import Catalog
from fleetpulse.functions.numeric import to_fixed_point
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import HOUR, day_of, plus_seconds
from fleetpulse.operators.samples import RATE_UNIT, rate_of, with_diffs, with_rates
from fleetpulse.operators.timeline import previous, with_previous

# The server's clock is reported as a variable and changes with every poll.
_CLOCK_SETTING = "timestamp"

# Metrics whose rates are compared before and after a change, keyed by output column prefix.
IMPACT_METRICS = {"questions": "questions", "slow": "slow_queries"}

_VALUE_TYPE = "DECIMAL(20, 0)"
_CHANGES_TYPE = f"ARRAY<STRUCT<variable_name: STRING, old_value: {_VALUE_TYPE}, new_value: {_VALUE_TYPE}>>"


def get_tracked_settings(catalog: Catalog) -> list[str]:
    return [name for name in catalog.settings if name != _CLOCK_SETTING]


def _changed_settings_sql(catalog: Catalog) -> str:
    """Build SQL for an array of a paired row's changed settings.

    Most rows have no changes and short-circuit to null without building the array.
    """
    change_predicates, entries = ["false"], []
    for name in get_tracked_settings(catalog):
        old, new = previous(name), quoted(name)
        change = f"struct('{name}', CAST({old} AS {_VALUE_TYPE}), CAST({new} AS {_VALUE_TYPE}))"
        change_predicates.append(f"{old} <> {new}")
        entries.append(f"if({old} <> {new}, {change}, NULL)")
    changes_sql = f"array_compact(CAST(array({', '.join(entries)}) AS {_CHANGES_TYPE}))"
    return f"if(array_contains(array({', '.join(change_predicates)}), true), {changes_sql}, NULL)"


def detect_setting_changes(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per setting changed between paired snapshots, unless either value is null."""
    return pairs.selectExpr("source", "ts", f"inline({_changed_settings_sql(catalog)})")


def compute_change_impact(
    snapshots: DataFrame,
    catalog: Catalog,
    metrics: Mapping[str, str] = IMPACT_METRICS,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Return each setting change with the mean rates over `window_seconds` before and after it.

    Means are derived from differences of running totals over each day, padded by the window on
    both sides. This avoids a range join between changes and samples, so a setting that flaps at
    every poll costs no more than a stable one.
    """
    rate_catalog = catalog.only(metrics.values())
    pairs = with_previous(
        snapshots, [*get_tracked_settings(catalog), *rate_catalog.differenced]
    )
    first_day, last_day = (
        day_of(plus_seconds("ts", offset))
        for offset in (-window_seconds, window_seconds)
    )
    days = f"sequence({first_day}, {last_day})"
    samples = with_rates(
        with_diffs(pairs, rate_catalog), rate_catalog.differenced
    ).selectExpr(
        *("source", "ts", "_day", f"{_changed_settings_sql(catalog)} AS changes"),
        *(
            f"CAST({to_fixed_point(rate_of(metric), RATE_UNIT)} AS DECIMAL(22, 0)) AS {label}"
            for label, metric in metrics.items()
        ),
    )
    exploded_df = samples.selectExpr("*", f"explode({days}) AS serves_day")

    window = Window.partitionBy("serves_day", "source").orderBy(unix_micros("ts"))
    window_micros = window_seconds * 1_000_000
    frame_bounds = {"before": (-window_micros, -1), "after": (1, window_micros)}

    def window_total(aggregate: Column, side: str) -> Column:
        lower, upper = frame_bounds[side]
        total_at_end, total_before_start = (
            zeroifnull(
                aggregate.over(window.rangeBetween(Window.unboundedPreceding, end))
            )
            for end in (upper, lower - 1)
        )
        return total_at_end - total_before_start

    def window_mean(label: str, side: str) -> Column:
        scaled_sum = window_total(F.sum(label), side).cast("double")
        return try_divide(scaled_sum, window_total(count(label), side) * RATE_UNIT)

    impact_cols = {
        f"samples_{side}": window_total(count("*"), side) for side in frame_bounds
    }
    impact_cols |= {
        f"{label}_{side}": window_mean(label, side)
        for label in metrics
        for side in frame_bounds
    }
    return (
        exploded_df.withColumns(impact_cols)
        .filter("serves_day = _day")
        .selectExpr("source", "ts", "inline(changes)", *impact_cols)
    )


def detect_config_drift(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Return current settings that differ from the fleet-wide mode (the smallest value on ties)."""
    latest_setting_exprs = []
    for name in get_tracked_settings(catalog):
        seen_ts = f"if({quoted(name)} IS NULL, NULL, ts)"
        value = f"CAST(max_by({quoted(name)}, {seen_ts}) AS {_VALUE_TYPE})"
        latest_setting_exprs.append(f"struct('{name}', {value}, max({seen_ts}))")
    entry_type = f"STRUCT<variable_name: STRING, current_value: {_VALUE_TYPE}, seen_ts: TIMESTAMP>"
    current_settings = (
        snapshots.groupBy("source")
        .agg(
            expr(
                f"CAST(array({', '.join(latest_setting_exprs)}) AS ARRAY<{entry_type}>) AS settings"
            )
        )
        .selectExpr("source", "inline_outer(settings)")
        .filter("current_value IS NOT NULL")
    )
    value_counts = current_settings.groupBy("variable_name", "current_value").count()
    fleet_modes = value_counts.groupBy("variable_name").agg(
        expr("min_by(current_value, struct(-count, current_value)) AS fleet_value"),
        F.sum("count").alias("fleet_sources"),
        F.max("count").alias("agreeing_sources"),
    )
    # Safe to broadcast: `fleet_modes` has one row per catalogued setting, regardless of fleet size.
    return (
        current_settings.join(broadcast(fleet_modes), "variable_name")
        .filter("current_value <> fleet_value")
        .select(
            *("source", "variable_name", "current_value", "fleet_value", "seen_ts"),
            *("fleet_sources", "agreeing_sources"),
        )
    )
