"""DuckDB SQL equivalents of the `maintenance` queries."""

from collections.abc import Iterable
from datetime import timedelta

from fleetpulse.operators.kpis import BUILT_IN_KPIS, get_required_metrics
from fleetpulse.plans import columns, defaults
from fleetpulse.plans.alerts_sql import evaluate_rules_sql
from fleetpulse.plans.common_sql import (
    GRAINS,
    bucket,
    format_each,
    add_seconds,
    unpivot_metrics_sql,
    timestamp_literal,
    rate_columns,
    rollups,
    samples,
    seconds,
)
from fleetpulse.plans.ingest_sql import CUSTOM_METRICS_SQL, STATUS_VALUES_SQL, polls_sql
from fleetpulse.plans.kpis_sql import REPORTED_CUSTOM_IDS

_RETENTION = timedelta(days=182)
_RETENTION_CUTOFF = timestamp_literal(defaults.NOW - _RETENTION)
_RETAINED_SNAPSHOTS = f"(FROM snapshots WHERE ts >= {_RETENTION_CUTOFF})"
_PREVIOUSLY_LOADED_SNAPSHOTS = (
    f"(FROM snapshots WHERE loaded_at < {timestamp_literal(defaults.LAST_RUN)})"
)
_ROLLUP_COLUMNS = format_each("{0}", columns.ROLLUP_COLUMNS)

SNAPSHOT_RANGE_SQL = f"""
    SELECT source, ts, id, loaded_at, {format_each("{0}", columns.STORED_METRICS)} FROM snapshots
    WHERE ts >= {timestamp_literal(defaults.RANGE_START)} AND ts < {timestamp_literal(defaults.RANGE_END)}
"""


def _accepted_polls_sql(metrics: Iterable[str], table: str = "snapshots") -> str:
    return f"""(
        SELECT * EXCLUDE (top), true AS is_new,
               coalesce(top, 0) + row_number() OVER (PARTITION BY source ORDER BY ts) AS id
        FROM (
            SELECT * REPLACE ({bucket("ts", 1)} AS ts), ts AS poll_ts FROM {polls_sql(metrics)} p
            QUALIFY p.ts = min(p.ts) OVER (PARTITION BY source, {bucket("p.ts", 1)})
        )
        ANTI JOIN {table} USING (source, ts)
        LEFT JOIN (SELECT source, max(id) AS top FROM {table} GROUP BY source) USING (source)
    )"""


APPENDED_SNAPSHOTS_SQL = f"""
    SELECT source, ts, id, is_new IS true AS is_new, {format_each("{0}", columns.APPENDED_METRICS)}
    FROM (FROM snapshots UNION ALL BY NAME FROM {_accepted_polls_sql(columns.APPENDED_METRICS)})
"""

PURGE_COUNTS_SQL = f"""
    SELECT source, count(*) FILTER (NOT stays) AS purged, count(*) FILTER (stays) AS kept,
           min(ts) FILTER (stays) AS oldest_ts, min(id) FILTER (stays) AS smallest_id
    FROM (SELECT *, ts >= {_RETENTION_CUTOFF} AS stays FROM snapshots) GROUP BY source
"""

PURGED_ALERT_LOG_SQL = f"""
    {evaluate_rules_sql()}
    SELECT source, ts, rule_id, id FROM judged
    LEFT JOIN (SELECT source, min(id) AS floor FROM {_RETAINED_SNAPSHOTS} GROUP BY source) USING (source)
    WHERE firing AND (id < floor) IS NOT true
"""

MISSING_BUCKETS_SQL = f"""
    SELECT source, grain, ts, samples
    FROM {rollups([])} ANTI JOIN {rollups([], _PREVIOUSLY_LOADED_SNAPSHOTS)} USING (source, grain, ts)
"""

BACKFILLED_ROLLUPS_SQL = f"""
    WITH stored AS {rollups(columns.ROLLUP_METRICS, _PREVIOUSLY_LOADED_SNAPSHOTS)}
    SELECT source, grain, ts, false AS backfilled, {_ROLLUP_COLUMNS} FROM stored
    UNION ALL
    SELECT source, grain, ts, true, {_ROLLUP_COLUMNS}
    FROM {rollups(columns.ROLLUP_METRICS)} ANTI JOIN stored USING (source, grain, ts)
"""

REFRESHED_ROLLUPS_SQL = f"""
    WITH loads AS (
        SELECT source, ts,
               max(loaded_at) OVER (PARTITION BY source ORDER BY ts ROWS 1 PRECEDING) AS at
        FROM snapshots
    ), touched AS (
        SELECT source, grain, {bucket("ts", "width")} AS ts,
               max(loads.at) >= {timestamp_literal(defaults.LAST_RUN)} AS refreshed
        FROM loads, {GRAINS} GROUP BY 1, 2, 3
    )
    SELECT source, grain, ts, refreshed, {_ROLLUP_COLUMNS}
    FROM {rollups(columns.ROLLUP_METRICS)} JOIN touched USING (source, grain, ts)
"""

REBUILD_OUTCOMES_SQL = f"""
    SELECT source, grain, ts,
           CASE WHEN rebuilt.id IS NULL THEN 'lost'
                WHEN rebuilt.ts_diff_seconds = complete.ts_diff_seconds THEN 'same'
                ELSE 'changed' END AS outcome,
           rebuilt.id, rebuilt.ts_diff_seconds, rebuilt.questions, rebuilt.questions_diff
    FROM {rollups([])} complete
    LEFT JOIN {rollups(["questions"], _RETAINED_SNAPSHOTS)} rebuilt USING (source, grain, ts)
"""

DEPLOYED_COLUMNS_SQL = f"""
    WITH wanted AS (
        SELECT metric FROM metric_catalog
        UNION SELECT name FROM ({STATUS_VALUES_SQL})
        WHERE regexp_full_match(name, '[a-z0-9_]+')
          AND name NOT IN ('source', 'ts', 'id', 'loaded_at')
        UNION SELECT 'custom_' || custom_id || unnest(['', '_time']) FROM custom_queries
    ), stored AS (
        SELECT metric, count(value) AS stored_values,
               count(DISTINCT (source, {bucket("ts", 3600)})) FILTER (sampled) AS hour_values,
               count(DISTINCT (source, {bucket("ts", 86400)})) FILTER (sampled) AS day_values
        FROM (
            SELECT *, value IS NOT NULL AND ts > min(ts) OVER (PARTITION BY source) AS sampled
            FROM {unpivot_metrics_sql()}
        ) GROUP BY metric
    )
    SELECT metric, coalesce(kind, 'counter') AS kind,
           CASE WHEN stored.metric IS NULL THEN 'added'
                WHEN wanted.metric IS NULL AND regexp_full_match(metric, 'custom_[0-9]+(_time)?')
                THEN 'dropped' ELSE 'kept' END AS action,
           {format_each("if(action = 'dropped', NULL, coalesce({0}_values, 0)) AS {0}_values",
                 ["stored", "hour", "day"])}
    FROM wanted FULL JOIN stored USING (metric) LEFT JOIN metric_catalog USING (metric)
"""

# IDs of the reported custom queries, plus one that has no columns yet.
_CUSTOM_IDS = (*REPORTED_CUSTOM_IDS, 6)
_CUSTOM_COLUMNS = format_each(
    "max(custom_value) FILTER (custom_id = {0}) AS custom_{0}, "
    "max(custom_time) FILTER (custom_id = {0}) AS custom_{0}_time",
    map(str, _CUSTOM_IDS),
)


def append_polls_sql(table: str = "snapshots") -> str:
    """Build SQL that unions the snapshots in `table` and accepted polls into temp table `grown`."""
    return f"""
    CREATE OR REPLACE TEMP TABLE grown AS
        FROM {table}
        UNION ALL BY NAME
        FROM {_accepted_polls_sql(sorted(get_required_metrics(BUILT_IN_KPIS)), table)}
        LEFT JOIN (
            SELECT source, ts AS poll_ts, {_CUSTOM_COLUMNS} FROM ({CUSTOM_METRICS_SQL}) GROUP BY ALL
        ) USING (source, poll_ts);
    """


def _custom_rows_sql(number: int) -> str:
    metrics = [f"custom_{number}", f"custom_{number}_time"]
    return f"""
        SELECT source, grain, ts, {number}::BIGINT AS custom_id,
               {number not in REPORTED_CUSTOM_IDS} AS is_new, {metrics[0]} AS custom_value,
               {metrics[0]}_psec AS custom_psec, {metrics[1]} AS custom_time
        FROM (
            SELECT *, {rate_columns(metrics[:1])} FROM (
                SELECT 'sample' AS grain, * FROM {samples(metrics, "grown")}
                UNION ALL BY NAME FROM {rollups(metrics, "grown")}
            )
        )
    """


CUSTOM_ROLLOUT_SQL = append_polls_sql() + " UNION ALL ".join(
    map(_custom_rows_sql, _CUSTOM_IDS)
)

CYCLE_SUMMARY_SQL = f"""
    {append_polls_sql()}
    {evaluate_rules_sql("grown")}
    SELECT source, added, purged, kept, ts_latest, coalesce(hour_rows, 0) AS hour_rows,
           coalesce(day_rows, 0) AS day_rows, questions_total, custom_2_total,
           coalesce(new_firings, 0) AS new_firings
    FROM (
        SELECT source, count(is_new) AS added, count(*) FILTER (NOT stays) AS purged,
               count(*) FILTER (stays) AS kept, max(ts) FILTER (stays) AS ts_latest
        FROM (SELECT *, ts >= {timestamp_literal(defaults.COLLECT_TIME - _RETENTION)} AS stays FROM grown)
        GROUP BY source
    ) LEFT JOIN (
        SELECT source, count(*) FILTER (grain = 'hour') AS hour_rows,
               count(*) FILTER (grain = 'day') AS day_rows,
               (sum(questions_diff) FILTER (grain = 'day'))::BIGINT AS questions_total,
               (sum(custom_2_diff) FILTER (grain = 'day'))::BIGINT AS custom_2_total
        FROM {rollups(["questions", "custom_2"], "grown")} GROUP BY source
    ) USING (source) LEFT JOIN (
        SELECT source, count(*) AS new_firings FROM judged JOIN grown USING (source, ts)
        WHERE firing AND is_new GROUP BY source
    ) USING (source)
"""

SHIFTED_HISTORY_SQL = f"""
    SELECT source, ts, id,
           {seconds("max(ts) OVER (PARTITION BY source)", timestamp_literal(defaults.REPLAY_TIME))}
               // 604800 + 1
               AS weeks,
           {add_seconds("ts", "weeks * 604800")} AS shifted_ts
    FROM snapshots
"""
