"""DuckDB SQL equivalents of the queries in `series`. Values are kept as exact fractions `n / d`."""

from collections.abc import Sequence

from fleetpulse.plans.columns import HEADLINE_KPIS
from fleetpulse.plans.common_sql import (
    bucket,
    format_each,
    add_seconds,
    timestamp_literal,
    round_divide,
    seconds,
)
from fleetpulse.plans.defaults import NOW
from fleetpulse.plans.kpis_sql import (
    KPI_NAMES,
    all_grains_sql,
    get_kpi_fraction,
    report,
)

_IS_RECENT = f"""
    ts >= CASE grain WHEN 'sample' THEN {add_seconds(bucket("latest", 600), -86400)}
                     WHEN 'hour' THEN {add_seconds("latest", -864000)}
                     ELSE timezone('UTC', timezone('UTC', latest) - INTERVAL 1 YEAR) END
"""
_LATEST = "(SELECT source, max(ts) AS latest FROM snapshots GROUP BY source)"


def scale_expr(max_level: int) -> str:
    """Build SQL that min-max scales `n / d` from the fractions [low, high] to [0, max_level]."""
    return round_divide(
        f"{max_level} * (n * low.d - low.n * d) * high.d",
        "d * (high.n * low.d - low.n * high.d)",
    )


def series_ctes(kpi_names: Sequence[str] = tuple(KPI_NAMES)) -> str:
    """Build the CTEs that transform the report into packed series for the given KPIs."""
    numerators = ", ".join(
        f"({get_kpi_fraction(name)[0]})::HUGEINT" for name in kpi_names
    )
    return f"""
    WITH cells AS (
        SELECT source, grain, ts, id, unnest({list(kpi_names)}) AS metric, unnest([{numerators}]) AS n,
               unnest({[get_kpi_fraction(name)[1] for name in kpi_names]})::HUGEINT AS unit
        FROM {all_grains_sql()}
    ), weekly AS (
        SELECT source, (isodow(timezone('UTC', ts)) - 1)::INT AS wd,
               hour(timezone('UTC', ts))::INT AS hr, metric, count(*) AS samples, sum(n) AS n,
               count(n) * max(unit) AS d
        FROM cells WHERE grain = 'sample' GROUP BY 1, 2, 3, 4
    ), steps(grain, step, patience) AS (
        VALUES ('sample', 600, 3600), ('hour', 3600, 7200), ('day', 86400, 86400)
    ), series AS (
        SELECT source, grain, {bucket("ts", "step")} AS ts, metric, max(id) AS id,
               count(*) AS samples, sum(n) AS n, count(n) * max(unit) AS d
        FROM cells JOIN {_LATEST} USING (source) JOIN steps USING (grain)
        WHERE {_IS_RECENT} GROUP BY 1, 2, 3, 4
    ), extents AS (
        SELECT source, grain, metric, count(*) AS count_rows, min(ts) AS ts_min, max(ts) AS ts_max,
               {seconds("min(ts)", "max(ts)")} AS span_seconds,
               min(n / d) AS min_value, max(n / d) AS max_value,
               greatest(1, ceil(-ln(nullif(max_value - min_value, 0))))::INT AS round_digits,
               arg_min(struct_pack(n, d), n / d) AS low, arg_max(struct_pack(n, d), n / d) AS high
        FROM (FROM series UNION ALL BY NAME SELECT 'weekly' AS grain, * FROM weekly)
        GROUP BY 1, 2, 3
    ), spans AS (
        SELECT source, grain, step, min(ts) AS ts_min, max(ts) AS ts_max,
               {seconds("max(ts)", timestamp_literal(NOW))} > max(patience) AS stale,
               ({seconds("min(ts)", "max(ts)")} // step + 1)::INT AS points
        FROM series JOIN steps USING (grain) GROUP BY 1, 2, 3
    ), grid AS (
        SELECT source, grain, key::INT AS timeseries_key, {add_seconds("ts_min", "key * step")} AS ts
        FROM (SELECT *, unnest(range(points)) AS key FROM spans)
    ), cut AS (
        SELECT source, grain, metric, ts, round_digits, n,
               ('1' || repeat('0', round_digits))::HUGEINT AS shift, abs(n) * shift // d AS digits
        FROM grid JOIN extents USING (source, grain)
        LEFT JOIN series USING (source, grain, metric, ts)
    ), packs AS (
        SELECT source, grain, metric, round_digits, string_agg(coalesce(
                   if(n < 0 AND digits > 0, '-', '') || (digits // shift) || '.'
                   || lpad((digits % shift)::VARCHAR, round_digits, '0'), '_'
               ), ',' ORDER BY ts) AS packed
        FROM cut GROUP BY ALL
    ), entries AS (
        SELECT chart, unnest(range(len(series)))::INT AS series_pos, unnest(series) AS metric
        FROM chart_specs WHERE chart_kind = 'line'
    ), ranges AS (
        SELECT source, grain, chart,
               arg_min(low, min_value) AS least, arg_max(high, max_value) AS most
        FROM entries JOIN extents USING (metric) GROUP BY ALL
    ), bounds AS (
        SELECT source, grain, chart,
               if(from_zero AND least.n > 0, {{'n': 0, 'd': 1}}, least) AS low,
               if(to_100 AND most.n < 100 * most.d, {{'n': 100, 'd': 1}}, most) AS high,
               low['n'] / low['d'] AS lo, high['n'] / high['d'] AS hi
        FROM spans CROSS JOIN chart_specs LEFT JOIN ranges USING (source, grain, chart)
        WHERE chart_kind = 'line'
    ), levels AS (
        SELECT source, grain, chart, series_pos, metric, ts, {scale_expr(61)}::INT AS level
        FROM bounds JOIN entries USING (chart) JOIN grid USING (source, grain)
        LEFT JOIN series USING (source, grain, metric, ts)
    ), sparks AS (
        SELECT source, grain, chart, series_pos, metric, string_agg(coalesce(
                   chr(level + CASE WHEN level < 26 THEN 65 WHEN level < 52 THEN 71 ELSE -4 END),
                   '_'
               ), '' ORDER BY ts) AS sparkline
        FROM levels GROUP BY ALL
    ), slots AS (
        SELECT *, (row_number() OVER (ORDER BY chart_order, custom_id))::INT AS slot,
               'custom_' || custom_id || replace('_' || chart_type, '_value', '') AS metric
        FROM custom_queries WHERE chart_type IN ('value', 'value_psec', 'time')
    )
    """


_PIVOT_COLUMNS = format_each("max(n / d) FILTER (metric = '{0}') AS {0}", HEADLINE_KPIS)

RECENT_SQL = f"""
    SELECT * EXCLUDE (latest) FROM {report(HEADLINE_KPIS)} JOIN {_LATEST} USING (source)
    WHERE {_IS_RECENT}
"""

DOWNSAMPLE_SQL = f"""
    {series_ctes(HEADLINE_KPIS)}
    SELECT source, ts, id, samples, {_PIVOT_COLUMNS} FROM series WHERE grain = 'sample' GROUP BY ALL
"""

WEEKLY_PROFILE_SQL = f"""
    {series_ctes(HEADLINE_KPIS)}
    SELECT source, wd, hr, samples, {_PIVOT_COLUMNS} FROM weekly GROUP BY ALL
"""

GAP_FILL_SQL = f"""
    {series_ctes(HEADLINE_KPIS)}
    SELECT source, grain, timeseries_key, ts AS timeseries_ts, id, {_PIVOT_COLUMNS}
    FROM grid LEFT JOIN series USING (source, grain, ts) GROUP BY ALL
"""

SERIES_EXTENTS_SQL = f"{series_ctes()} SELECT * EXCLUDE (low, high) FROM extents"

FRESHNESS_SQL = f"""
    {series_ctes(["uptime"])}
    SELECT source, grain, ts_min, ts_max, stale,
           {round_divide(seconds("ts_min", "ts_max"), "if(grain = 'sample', 3600, 86400)")} AS coverage,
           if(grain = 'sample', 'hours', 'days') AS coverage_unit
    FROM spans
"""

PACKED_SERIES_SQL = f"""
    {series_ctes()}
    SELECT source, grain, metric, ts_min AS ts_start, step AS step_seconds, points, round_digits,
           packed
    FROM packs JOIN spans USING (source, grain)
"""

CHART_BOUNDS_SQL = f"{series_ctes()} SELECT source, grain, chart, lo, hi FROM bounds"

SPARKLINES_SQL = f"{series_ctes()} SELECT * RENAME (metric AS series) FROM sparks"

CUSTOM_KPIS = [name for name in KPI_NAMES if name.startswith("custom_")]

CUSTOM_SERIES_SQL = f"""
    {series_ctes(CUSTOM_KPIS)}
    SELECT source, grain, custom_id, timeseries_key, ts AS timeseries_ts, slot, metric AS series,
           n / d AS point_value
    FROM grid CROSS JOIN slots LEFT JOIN series USING (source, grain, metric, ts)
"""
