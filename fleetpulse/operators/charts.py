"""Chart data: series packed into rows, shared value ranges, sparklines and heatmaps.

The time grid is partitioned by source and grain, and every downstream step preserves that
partitioning, so a whole page is built without another shuffle.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    map_from_entries,
    when,
)

from fleetpulse.config import Chart, create_lookup_table
from fleetpulse.functions.numeric import level, rounded_divide
from fleetpulse.functions.text import quoted, string_array_literal
from fleetpulse.operators.kpis import Kpi
from fleetpulse.operators.series import ROUND_DIGITS, STEP_SECONDS

MISSING_POINT_CHAR = "_"

BLANK_KPI = Kpi("_blank", "CAST(NULL AS DOUBLE)")

# The 62 levels of a sparkline, from the lowest to the highest.
SPARKLINE_LEVELS = ascii_uppercase + ascii_lowercase + digits

# Decimal digits per long division step; a step must not overflow for any unit and weight.
_STEP_DIGITS = 7


def resolve_chart_kpis(kpis: Iterable[Kpi], names: Iterable[str | None]) -> list[Kpi]:
    """Resolve chart series names to distinct KPIs. Unknown names fall back to `BLANK_KPI`."""
    kpis_by_name = {kpi.name: kpi for kpi in kpis}
    return list(dict.fromkeys(kpis_by_name.get(name, BLANK_KPI) for name in names)) or [
        BLANK_KPI
    ]


def build_traces(series: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Build one row per source, grain and `metric`, with time-ordered `values` and their range.

    `series` has one column per KPI plus their `weights`. Gaps in the time grid become nulls.
    """
    values_sql = f"array({', '.join(quoted(kpi.name) for kpi in kpis)})"
    point_sql = f"struct(unix_seconds(ts), struct({values_sql} AS row, weights))"
    time_grid_sql = (
        "sequence(unix_seconds(ts_start), unix_seconds(ts_max), step_seconds)"
    )
    metric_structs = ", ".join(
        f"struct('{kpi.name}' AS name, {kpi.unit}L AS unit)" for kpi in kpis
    )
    transpose_sql = f"""
        inline(transform(array({metric_structs}), (kpi, i) -> struct(
            kpi.name AS metric,
            transform(grid, point -> point.row[i]) AS values,
            transform(grid, point -> kpi.unit * point.weights[i]) AS divisors
        )))
    """
    return (
        series.groupBy("source", "grain")
        .agg(
            F.min("ts").alias("ts_start"),
            F.max("ts").alias("ts_max"),
            expr(STEP_SECONDS).alias("step_seconds"),
            map_from_entries(collect_list(expr(point_sql))).alias("known"),
        )
        .selectExpr(
            "* EXCEPT (known)",
            f"transform({time_grid_sql}, time -> known[time]) AS grid",
        )
        .selectExpr("* EXCEPT (grid)", transpose_sql)
        .selectExpr(
            "*",
            "size(values) AS points",
            "array_min(values) AS min_value",
            "array_max(values) AS max_value",
        )
    )


def with_packed_values(traces: DataFrame) -> DataFrame:
    """Add `round_digits` and `packed`, the values as text truncated toward zero at that precision.

    Each value is first converted back to its exact fraction to avoid floating-point error: the
    double nearest to 0.29 is slightly smaller and would truncate to 0.28.
    """
    numerator_bound = "greatest(abs(min_value), abs(max_value), 1D) * coalesce(array_max(divisors), 1L)"
    formatted_values = f"if({numerator_bound} * _scale < {2**62}D, {_format_by_direct_division()}, {_format_by_long_division()})"
    return (
        traces.selectExpr("*", f"{ROUND_DIGITS} AS round_digits")
        .selectExpr("*", "try_cast(power(10, round_digits) AS BIGINT) AS _scale")
        .selectExpr(
            "* EXCEPT (_scale)",
            f"array_join({formatted_values}, ',', '{MISSING_POINT_CHAR}') AS packed",
        )
    )


def _format_by_direct_division() -> str:
    """Return SQL to format a trace whose numerators fit in 64 bits when multiplied by `_scale`."""
    return """
        transform(
            zip_with(values, divisors, (v, d) -> bigint(rint(v * d)) * _scale div d),
            cut -> if(cut IS NULL, NULL, concat(
                if(cut < 0, '-', ''),
                string(abs(cut) div _scale),
                '.',
                substr(string(abs(cut) % _scale + _scale), 2)
            ))
        )
    """


def _format_by_long_division() -> str:
    """Return SQL to format a trace a few digits at a time, when direct division could overflow."""
    scaled_remainder = f"so_far.rest * {10**_STEP_DIGITS}L"
    fractional_digits = f"""
        aggregate(
            sequence(1, round_digits, {_STEP_DIGITS}),
            struct(abs(n) % d AS rest, '' AS text),
            (so_far, i) -> struct(
                {scaled_remainder} % d AS rest,
                so_far.text || lpad(string({scaled_remainder} div d), {_STEP_DIGITS}, '0') AS text
            )
        ).text
    """
    sign = "if(n < 0 AND -n * power(10, round_digits) >= d, '-', '')"
    exact_text = f"concat({sign}, string(abs(n) div d), '.', left({fractional_digits}, round_digits))"
    numerators = "zip_with(values, divisors, (v, d) -> try_cast(rint(v * d) AS BIGINT))"
    overflow_fallback = (
        "string(CAST(v AS DECIMAL(38, 0))) || '.' || repeat('0', round_digits)"
    )
    return f"""
        zip_with(
            zip_with({numerators}, divisors, (n, d) -> if(n > -{2**63 - 1}L, {exact_text}, NULL)),
            values,
            (text, v) -> coalesce(text, {overflow_fallback})
        )
    """


def build_chart_traces(
    traces: DataFrame, kpis: Sequence[Kpi], charts: Iterable[Chart]
) -> DataFrame:
    """Build one trace per chart and series, with the chart's shared range `lo` to `hi`.

    Series without values do not affect the range, which is null only if no series has a value. A
    chart with no series gets one blank trace with a null `series_pos`.
    """
    series_lookup = create_lookup_table(
        traces.sparkSession,
        (
            {
                **vars(chart),
                "series_pos": position,
                "series": name,
                "metric": resolve_chart_kpis(kpis, [name])[0].name,
            }
            for chart in charts
            for position, name in list(enumerate(chart.series)) or [(None, None)]
        ),
        "metric string, chart string, series_pos int, series string, from_zero boolean, "
        "to_100 boolean, brief_slot int, brief_section string",
    )
    chart_window = Window.partitionBy("source", "grain", "chart")
    lo = F.min("min_value").over(chart_window)
    hi = F.max("max_value").over(chart_window)
    return traces.join(series_lookup, "metric").withColumns(
        {
            "lo": when(col("from_zero") & (lo > 0), 0.0).otherwise(lo),
            "hi": when(col("to_100") & (hi < 100), 100.0).otherwise(hi),
        }
    )


def with_sparkline(chart_traces: DataFrame) -> DataFrame:
    """Add `sparkline`, encoding each point's level between `lo` and `hi` as one character."""
    max_level = len(SPARKLINE_LEVELS) - 1
    levels_sql = f"transform(values, v -> {level('v', 'lo', 'hi', max_level)})"
    chars_sql = f"transform({levels_sql}, level -> {string_array_literal(SPARKLINE_LEVELS)}[if(level > {max_level}, {max_level}, level)])"
    return chart_traces.selectExpr(
        "*", f"array_join({chars_sql}, '', '{MISSING_POINT_CHAR}') AS sparkline"
    )


def build_heatmap(profile: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Build heatmap cells per metric from a weekly profile, scaling x, y and intensity to 0-100."""
    cells = profile.repartition("source").unpivot(
        ["source", "wd", "hr"],
        [quoted(metric) for metric in metrics],
        "metric",
        "mean_value",
    )
    metric_window = Window.partitionBy("source", "metric")
    lo = least(F.min("mean_value").over(metric_window), lit(0.0))
    hi = F.max("mean_value").over(metric_window)
    return cells.withColumns({"lo": lo, "hi": hi}).selectExpr(
        *("source", "metric", "wd", "hr", "mean_value"),
        f"int({rounded_divide('hr', 23, 0, times=100)}) AS x",
        f"int({rounded_divide('wd', 6, 0, times=100)}) AS y",
        f"{level('mean_value', 'lo', 'hi', 100)} AS intensity",
    )
