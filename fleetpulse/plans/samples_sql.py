"""DuckDB SQL equivalents of the queries in `samples`."""

from fleetpulse.catalog import GAUGE, SETTING
from fleetpulse.plans import columns
from fleetpulse.plans.common_sql import (
    GRAINS,
    bucket,
    format_each,
    hundredths_per_second,
    unpivot_metrics_sql,
    names_of_kind,
    round_divide,
    rate_columns,
    rollups,
    samples,
    seconds,
)

LATEST_MARKS_SQL = """
    SELECT source, max(id) AS id_latest, max(ts) AS ts_latest FROM snapshots GROUP BY source
"""

COUNTER_DELTAS_SQL = f"""
    SELECT source, ts, id, ts_diff_seconds, {format_each("{0}_diff", columns.DELTA_COUNTERS)},
           {format_each("{0}", columns.DELTA_SETTINGS)}
    FROM {samples(columns.DELTA_COUNTERS)}
"""

_GAUGES = """
    exec_master_log_pos innodb_buffer_pool_pages_data innodb_buffer_pool_pages_dirty
    innodb_buffer_pool_pages_flushed innodb_buffer_pool_pages_free innodb_buffer_pool_pages_misc
    innodb_buffer_pool_pages_total key_blocks_unused master_status_position open_table_definitions
    open_tables read_master_log_pos relay_log_pos relay_log_space seconds_behind_master
    threads_cached threads_connected threads_running
""".split()
GAUGE_DELTAS_SQL = f"""
    SELECT source, ts, id, ts_diff_seconds, {format_each("{0}", _GAUGES)}, {format_each("{0}_diff", _GAUGES)}
    FROM {samples(_GAUGES)}
"""

RATES_SQL = f"""
    SELECT source, ts, id, ts_diff_seconds, {rate_columns(columns.RATED_METRICS)}
    FROM {samples(columns.RATED_METRICS)}
"""

ID_GAP_PAIRS_SQL = f"""
    SELECT s.source, s.ts, p.ts AS prev_ts, s.id, p.id AS prev_id, s.id - p.id AS step,
           {seconds("p.ts", "s.ts")} AS ts_diff_seconds,
           s.questions - if(s.questions < p.questions, 0, p.questions) AS questions_diff,
           s.threads_connected - p.threads_connected AS threads_connected_diff
    FROM snapshots s JOIN snapshots p
      ON p.source = s.source
     AND p.id = s.id - if(s.auto_increment_increment > 1, s.auto_increment_increment, 1)
"""

_ROLLUPS_WITH_RATES = f"""
    SELECT source, ts, {format_each("{0}", columns.ROLLUP_COLUMNS)}, {rate_columns(columns.ROLLUP_CHANGES)}
    FROM {rollups(columns.ROLLUP_METRICS)}
"""
HOUR_ROLLUP_SQL = f"{_ROLLUPS_WITH_RATES} WHERE grain = 'hour'"
DAY_ROLLUP_SQL = f"{_ROLLUPS_WITH_RATES} WHERE grain = 'day'"

_RATE = hundredths_per_second("{0}")
_MEAN_RATE = round_divide(f"sum({_RATE})", f"count({_RATE})") + " / 100 AS {0}_psec"
MEAN_RATES_SQL = f"""
    SELECT source, grain, {bucket("ts", "width")} AS ts, min(id) AS id, count(*) AS samples,
           sum(ts_diff_seconds)::BIGINT AS ts_diff_seconds,
           {format_each(_MEAN_RATE, columns.RATED_METRICS)}
    FROM {samples(columns.RATED_METRICS)}, {GRAINS}
    GROUP BY 1, 2, 3
"""

_HOURLY_LONG_FORMAT = f"""(
    SELECT source, {bucket("ts", 3600)} AS ts, metric, min(id) AS id, max(value) AS value,
           sum(value - if(value < before AND metric NOT IN {names_of_kind(GAUGE)}, 0, before))
               AS value_diff,
           sum({seconds("prev_ts", "ts")}) AS ts_diff_seconds
    FROM (
        SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS before
        FROM {unpivot_metrics_sql()}
        WINDOW w AS (PARTITION BY source, metric ORDER BY ts)
    )
    WHERE prev_ts IS NOT NULL
    GROUP BY 1, 2, 3
)"""

LONG_ROLLUP_SQL = f"""
    SELECT source, ts, metric || suffix AS variable_name, id,
           (CASE suffix WHEN '' THEN 100 * value
                        WHEN '_diff' THEN 100 * value_diff
                        ELSE {hundredths_per_second("value")}
            END::DECIMAL(24, 0) * 0.01)::DECIMAL(22, 2) AS variable_value
    FROM {_HOURLY_LONG_FORMAT}, (VALUES (''), ('_diff'), ('_psec')) forms(suffix)
    WHERE suffix = '' OR metric NOT IN {names_of_kind(SETTING)}
"""

METRIC_HISTORY_SQL = f"""
    SELECT source, metric AS variable_name, min(id) AS id, min(ts) AS min_ts, max(ts) AS max_ts,
           count(*) AS hours, string_agg(coalesce(value::VARCHAR, '_'), ',' ORDER BY ts) AS history
    FROM {_HOURLY_LONG_FORMAT}
    GROUP BY source, metric
"""
