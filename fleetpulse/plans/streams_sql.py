"""DuckDB SQL equivalents of the queries in `streams`. For alerts, see `alerts_sql.NOTICES_SQL`."""

from fleetpulse.plans import columns
from fleetpulse.plans.alerts_sql import EPISODE_TABLES, evaluate_rules_sql
from fleetpulse.plans.common_sql import (
    GRAINS,
    bucket,
    format_each,
    rate_columns,
    rollups,
    samples,
    seconds,
)
from fleetpulse.plans.ingest_sql import polls_sql
from fleetpulse.plans.maintenance_sql import append_polls_sql

DUMPED_SNAPSHOTS_SQL = f"""
    SELECT source, {bucket("p.ts", 1)} AS ts, p.ts AS poll_ts, {format_each("{0}", columns.DUMPED_METRICS)}
    FROM {polls_sql(columns.DUMPED_METRICS)} p
    QUALIFY p.ts = min(p.ts) OVER (PARTITION BY source, {bucket("p.ts", 1)})
"""

STORED_SAMPLES_SQL = f"""
    SELECT source, ts, id, ts_diff_seconds, {format_each("{0}_diff", columns.STREAMED_METRICS)},
           {rate_columns(columns.STREAMED_METRICS)}
    FROM {samples(columns.STREAMED_METRICS)}
"""

STORED_ROLLUPS_SQL = f"""
    SELECT source, grain, ts, {format_each("{0}", columns.ROLLUP_COLUMNS)}
    FROM {rollups(columns.ROLLUP_METRICS)}
"""

SILENCES_SQL = f"""
    SELECT source, ts AS last_seen, back_at, {seconds("ts", "until")} AS silent_seconds
    FROM (
        SELECT source, ts, lead(ts) OVER (PARTITION BY source ORDER BY ts) AS back_at,
               coalesce(back_at, max(ts) OVER ()) AS until
        FROM snapshots
    )
    WHERE epoch(until) - epoch(ts) > 3600
"""

COLLECTED_BUCKETS_SQL = f"""
    {append_polls_sql("(FROM snapshots LIMIT 0)")}
    {evaluate_rules_sql("grown")}
    {EPISODE_TABLES}, counts AS (
        SELECT source, grain, {bucket("ts", "width")} AS ts,
               {format_each("count(*) FILTER (kind = '{0}') AS n_{0}",
                     ["firing", "raised", "repeat", "resolved"])}
        FROM {GRAINS},
             (SELECT source, ts, kind FROM notices UNION ALL SELECT source, ts, 'firing' FROM fired)
        GROUP BY 1, 2, 3
    )
    SELECT source, grain, ts, ts_diff_seconds, {format_each("{0}", columns.COLLECTED_VALUES)},
           {format_each("{0}_diff", columns.COLLECTED_CHANGES)},
           polls AS snapshots, polls AS distinct_ids, coalesce(n_firing, 0) AS firings,
           coalesce(n_raised, 0) AS raised, coalesce(n_repeat, 0) AS repeated,
           coalesce(n_resolved, 0) AS resolved
    FROM {rollups([*columns.COLLECTED_VALUES, *columns.COLLECTED_CHANGES], "grown")}
    JOIN (
        SELECT source, grain, {bucket("ts", "width")} AS ts, count(*) AS polls
        FROM grown, {GRAINS} GROUP BY 1, 2, 3
    ) USING (source, grain, ts)
    LEFT JOIN counts USING (source, grain, ts)
"""
