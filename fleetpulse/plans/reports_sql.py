"""DuckDB SQL equivalents of the `reports` queries."""

from fleetpulse.plans.common_sql import round_divide
from fleetpulse.plans.defaults import ZOOM_CHART
from fleetpulse.plans.series_sql import CUSTOM_KPIS, scale_expr, series_ctes

_PACKED_OR_PLACEHOLDERS = "coalesce(packed, repeat('_,', points - 1) || '_')"

BRIEF_PAGE_SQL = f"""
    {series_ctes()}
    SELECT source, chart, series_pos, metric AS series, brief_slot, brief_section, lo, hi, stale,
           ts_min AS ts_start, points, {_PACKED_OR_PLACEHOLDERS} AS packed
    FROM bounds JOIN spans USING (source, grain) JOIN chart_specs USING (chart)
    JOIN entries USING (chart) LEFT JOIN packs USING (source, grain, metric)
    WHERE grain = 'sample' AND brief_slot IS NOT NULL
"""

DASHBOARD_SQL = f"""
    {series_ctes()}, places AS (
        SELECT 'full' AS page, chart, full_slot AS slot FROM chart_specs WHERE full_slot IS NOT NULL
        UNION ALL SELECT 'zoom', '{ZOOM_CHART}', 1
    ), drawn AS (
        SELECT source, grain, chart, string_agg(metric, '|' ORDER BY series_pos) AS legend,
               string_agg(sparkline, ',' ORDER BY series_pos) AS sparklines,
               string_agg({_PACKED_OR_PLACEHOLDERS}, '|' ORDER BY series_pos) AS packed
        FROM sparks JOIN spans USING (source, grain) LEFT JOIN packs USING (source, grain, metric)
        GROUP BY ALL
    )
    SELECT source, page, chart, grain, slot, lo, hi, stale, ts_min AS ts_start,
           step AS step_seconds, points, coalesce(legend, '') AS legend,
           coalesce(sparklines, '') AS sparklines, coalesce(packed, '') AS packed
    FROM places JOIN bounds USING (chart) JOIN spans USING (source, grain)
    LEFT JOIN drawn USING (source, grain, chart)
"""

CUSTOM_CHARTS_SQL = f"""
    {series_ctes(CUSTOM_KPIS)}
    SELECT source, grain, custom_id, slot, metric AS series,
           description || ' [' || chart_type || ']' AS label,
           if(enabled AND min_value IS NOT NULL, least(min_value, 0), NULL) AS lo,
           if(enabled, max_value, NULL) AS hi, if(enabled, packed, NULL) AS packed
    FROM spans CROSS JOIN slots LEFT JOIN extents USING (source, grain, metric)
    LEFT JOIN packs USING (source, grain, metric)
"""

WEEKLY_HEATMAP_SQL = f"""
    {series_ctes()}, shown AS (
        SELECT *, arg_max(struct_pack(n, d), n / d) OVER week AS high,
               arg_min(struct_pack(n := least(n, 0), d), n / d) OVER week AS low
        FROM weekly
        WHERE metric IN (SELECT unnest(series) FROM chart_specs WHERE chart_kind = 'heatmap')
        WINDOW week AS (PARTITION BY source, metric)
    )
    SELECT source, metric, wd, hr, n / d AS mean_value, {round_divide("100 * hr", 23)}::INT AS x,
           {round_divide("100 * wd", 6)}::INT AS y, {scale_expr(100)}::INT AS intensity
    FROM shown
"""
