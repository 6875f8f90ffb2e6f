"""DuckDB SQL equivalents of the `fleet` queries, with exact results in place of approximations."""

from fleetpulse.catalog import SETTING
from fleetpulse.plans.alerts_sql import CURRENT_MASTERS_SQL, RUNNING_STATEMENTS_SQL
from fleetpulse.plans.columns import TRAFFIC_METRICS, CORRELATION_TARGET_KPIS
from fleetpulse.plans.common_sql import (
    WHITESPACE_CHARS,
    ascii_lower,
    bucket,
    format_each,
    hundredths_per_second,
    add_seconds,
    unpivot_metrics_sql,
    names_of_kind,
    rate_columns,
    rollups,
    samples,
    seconds,
)
from fleetpulse.plans.ingest_sql import SETTING_VALUES_SQL
from fleetpulse.plans.kpis_sql import KPI_NAMES, report

_SETTINGS = f"""(
    SELECT source, ts, metric AS variable_name, value::DECIMAL(20, 0) AS value
    FROM {unpivot_metrics_sql()} WHERE metric IN {names_of_kind(SETTING)}
)"""

SETTING_CHANGES_SQL = f"""
    SELECT source, ts, variable_name,
           lag(value) OVER (PARTITION BY source, variable_name ORDER BY ts) AS old_value,
           value AS new_value
    FROM {_SETTINGS} QUALIFY old_value <> new_value
"""

_BEFORE_AFTER_MEANS = (
    "sum({0}) FILTER (r.ts < c.ts) / (100 * count({0}) FILTER (r.ts < c.ts)) AS {0}_before, "
    "sum({0}) FILTER (r.ts > c.ts) / (100 * count({0}) FILTER (r.ts > c.ts)) AS {0}_after"
)
CHANGE_IMPACT_SQL = f"""
    SELECT c.*, count(*) FILTER (r.ts < c.ts) AS samples_before,
           count(*) FILTER (r.ts > c.ts) AS samples_after,
           {format_each(_BEFORE_AFTER_MEANS, ["questions", "slow"])}
    FROM ({SETTING_CHANGES_SQL}) c
    LEFT JOIN (
        SELECT source, ts, {hundredths_per_second("questions")} AS questions,
               {hundredths_per_second("slow_queries")} AS slow
        FROM {samples(["questions", "slow_queries"])}
    ) r ON r.source = c.source
       AND r.ts BETWEEN {add_seconds("c.ts", -3600)} AND {add_seconds("c.ts", 3600)}
    GROUP BY ALL
"""

CONFIG_DRIFT_SQL = f"""
    WITH newest AS (
        SELECT source, variable_name, arg_max(value, ts) AS current_value, max(ts) AS seen_ts
        FROM {_SETTINGS} WHERE value IS NOT NULL GROUP BY ALL
    ), fleet AS (
        SELECT variable_name, current_value AS fleet_value, count(*) AS agreeing_sources,
               (sum(count(*)) OVER (PARTITION BY variable_name))::BIGINT AS fleet_sources
        FROM newest GROUP BY 1, 2
        QUALIFY row_number()
            OVER (PARTITION BY variable_name ORDER BY count(*) DESC, fleet_value) = 1
    )
    SELECT source, variable_name, current_value, fleet_value, seen_ts,
           fleet_sources, agreeing_sources
    FROM newest JOIN fleet USING (variable_name) WHERE current_value <> fleet_value
"""

RESTARTS_SQL = f"""
    SELECT source, ts, lag(ts) OVER w AS prev_ts, lag(uptime) OVER w AS prev_uptime,
           {add_seconds("ts", "-uptime")} AS started_at,
           {seconds("prev_ts", "started_at")} AS max_down_seconds
    FROM snapshots WHERE uptime >= 0
    WINDOW w AS (PARTITION BY source ORDER BY ts) QUALIFY max_down_seconds > 0
"""

TOP_SERVERS_SQL = f"""
    SELECT ts, (row_number() OVER (day ORDER BY questions_psec DESC, source))::INT AS place, source,
           questions_psec, questions_diff, count(*) OVER day AS fleet_sources,
           100 * questions_diff / nullif(sum(questions_diff) OVER day, 0) AS fleet_percent
    FROM (SELECT *, {rate_columns(["questions"])} FROM {rollups(["questions"])})
    WHERE grain = 'day' AND questions_psec IS NOT NULL
    WINDOW day AS (PARTITION BY ts) QUALIFY place <= 10
"""

STATEMENT_RATES_SQL = f"""
    SELECT source, ts, {rate_columns(["questions"])} FROM {samples(["questions"])}
    WHERE questions_psec IS NOT NULL
"""

WEEKLY_ANOMALIES_SQL = f"""
    WITH rated AS (SELECT *, floor(epoch(ts) / 3600) % 168 AS cell FROM ({STATEMENT_RATES_SQL}))
    SELECT s.source, s.ts, s.questions_psec, count(*) AS peers, avg(p.questions_psec) AS expected,
           stddev_samp(p.questions_psec) AS spread, (s.questions_psec - expected) / spread AS score
    FROM rated s JOIN rated p ON p.source = s.source AND p.cell = s.cell AND p.ts <> s.ts
    GROUP BY 1, 2, 3
    HAVING peers >= 5 AND min(p.questions_psec) < max(p.questions_psec) AND abs(score) > 3
"""

REPLICATION_CHAINS_SQL = f"""
    WITH RECURSIVE links AS ({CURRENT_MASTERS_SQL}), walk(source, host, depth, total_lag) AS (
        SELECT source, master_host, 1, lag FROM links
        UNION ALL
        SELECT walk.source, master_host, depth + 1, total_lag + lag
        FROM walk JOIN links ON links.source = host WHERE depth <= (SELECT count(*) FROM links)
    )
    SELECT source, master_host, host AS root, depth, total_lag, host IS NULL AS looped
    FROM links LEFT JOIN (FROM walk WHERE host NOT IN (SELECT source FROM links)) USING (source)
"""

EXACT_CLIENTS_SQL = f"""
    SELECT source, period, count(*) AS sightings, count(DISTINCT client) AS clients
    FROM (
        SELECT source, unnest([timezone('UTC', ts)::DATE::VARCHAR, 'all']) AS period,
               {ascii_lower("split_part(client_host, ':', 1)")} AS client
        FROM (SELECT DISTINCT * FROM process_lists)
    )
    WHERE client <> '' GROUP BY ALL
"""

FREQUENT_STATEMENTS_SQL = f"""
    SELECT shape, count(*) AS sightings, (sum(count(*)) OVER ())::BIGINT AS total
    FROM ({RUNNING_STATEMENTS_SQL}) GROUP BY shape QUALIFY 100 * sightings >= total
"""

COLLECTION_HEALTH_SQL = f"""
    SELECT source, day AS ts, count(*) AS samples, max(gap) AS longest_gap_seconds,
           count(*) FILTER (id_step <> greatest(auto_increment_increment, 1)) AS id_breaks,
           count(*) FILTER (delay > 3600) AS late_loads, max(delay) AS longest_delay_seconds
    FROM (
        SELECT source, {bucket("ts", 86400)} AS day, {seconds("lag(ts) OVER w", "ts")} AS gap,
               id - lag(id) OVER w AS id_step, auto_increment_increment,
               {seconds("ts", "loaded_at")} AS delay
        FROM snapshots WINDOW w AS (PARTITION BY source ORDER BY ts)
    )
    WHERE gap IS NOT NULL GROUP BY source, day
"""

METRIC_DROPOUTS_SQL = f"""
    SELECT source, metric, max(ts) FILTER (value IS NOT NULL) AS last_seen,
           {seconds("last_seen", "max(ts)")} AS missing_seconds
    FROM {unpivot_metrics_sql()} GROUP BY source, metric HAVING missing_seconds > 3600
"""

DISK_FORECAST_SQL = """
    SELECT source, count(*) AS points, regr_slope(used, age) AS slope_per_day,
           regr_intercept(used, age) AS fitted_percent,
           if(slope_per_day > 0.001, greatest((100 - fitted_percent) / slope_per_day, 0), NULL)
               AS days_to_full
    FROM (
        SELECT source, os_datadir_mountpoint_usage_percent AS used,
               (epoch(ts) - epoch(max(ts) OVER (PARTITION BY source))) / 86400 AS age
        FROM snapshots
    )
    WHERE used IS NOT NULL AND age >= -10 GROUP BY source HAVING points >= 2
"""

ATTRIBUTE_PERIODS_SQL = f"""
    WITH readings AS (
        SELECT source, ts, name, trim(raw_value, {WHITESPACE_CHARS}) AS attribute_value
        FROM ({SETTING_VALUES_SQL})
        WHERE is_attribute AND raw_value IS NOT NULL
          AND (attribute_value <> '' OR name = 'sql_mode')
    ), periods AS (
        SELECT source, name, min(ts) AS valid_from, attribute_value, max(ts) AS last_seen,
               count(*) AS polls
        FROM (
            SELECT *, row_number() OVER (PARTITION BY source, name ORDER BY ts)
                - row_number() OVER (PARTITION BY source, name, attribute_value ORDER BY ts) AS run
            FROM readings
        ) GROUP BY source, name, attribute_value, run
    )
    SELECT source, name, valid_from, attribute_value, lag(attribute_value) OVER w AS previous_value,
           last_seen, lead(valid_from) OVER w AS valid_to, polls
    FROM periods WINDOW w AS (PARTITION BY source, name ORDER BY valid_from)
"""

FAILOVERS_SQL = """
    WITH stints AS (
        SELECT source, master_host, min(ts) AS first_ts, max(ts) AS last_ts,
               arg_min(seconds_behind_master, ts) AS first_lag,
               arg_max(seconds_behind_master, ts) AS last_lag
        FROM (
            SELECT *, row_number() OVER (PARTITION BY source ORDER BY ts)
                - row_number() OVER (PARTITION BY source, master_host ORDER BY ts) AS run
            FROM (SELECT DISTINCT * FROM replica_history WHERE master_host <> '')
        ) GROUP BY source, master_host, run
    )
    SELECT source, first_ts AS ts, lag(last_ts) OVER w AS prev_ts,
           lag(master_host) OVER w AS old_master, master_host AS new_master,
           lag(last_lag) OVER w AS lag_before, first_lag AS lag_after
    FROM stints WINDOW w AS (PARTITION BY source ORDER BY first_ts) QUALIFY prev_ts IS NOT NULL
"""

HOURLY_TRAFFIC_SQL = f"""
    WITH changes AS (
        UNPIVOT (
            SELECT source, epoch(prev_ts)::BIGINT AS since, epoch(ts)::BIGINT AS until,
                   {format_each("{0}_diff AS {0}", TRAFFIC_METRICS)}
            FROM {samples(TRAFFIC_METRICS)}
        ) ON {format_each("{0}", TRAFFIC_METRICS)} INTO NAME metric VALUE diff
    ), shares AS (
        SELECT *, least(until, start + 3600) - greatest(since, start) AS shared
        FROM (SELECT *, unnest(range(since // 3600 * 3600, until, 3600)) AS start FROM changes)
    )
    SELECT to_timestamp(start) AS ts, metric, count(DISTINCT source) AS sources,
           sum(shared)::BIGINT AS covered_seconds,
           sum(diff::HUGEINT * shared / (until - since)) AS total, total / 3600 AS total_psec
    FROM shares WHERE shared > 0 GROUP BY start, metric
"""

_RATES = [name for name in KPI_NAMES if name.endswith("_psec")]


def _unpivot_report_sql(columns: list[str], name_column: str, value_column: str) -> str:
    return f"""(
        UNPIVOT (SELECT source, ts, {format_each("{0}::DOUBLE AS {0}", columns)} FROM sample_kpis)
        ON {format_each("{0}", columns)} INTO NAME {name_column} VALUE {value_column}
    )"""


CORRELATIONS_SQL = f"""
    WITH sample_kpis AS (FROM {report([*CORRELATION_TARGET_KPIS, *_RATES])} WHERE grain = 'sample')
    SELECT source, target, metric, count(*) AS samples, corr(x, y) AS correlation
    FROM {_unpivot_report_sql(CORRELATION_TARGET_KPIS, "target", "y")}
    JOIN {_unpivot_report_sql(_RATES, "metric", "x")} USING (source, ts)
    GROUP BY ALL
    HAVING samples >= 30 AND min(x) < max(x) AND min(y) < max(y) AND abs(correlation) > 0.7
"""
