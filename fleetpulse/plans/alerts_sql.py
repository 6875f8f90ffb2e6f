"""DuckDB SQL equivalents of the `alerts` queries, excluding free-form message text.

Rule conditions are stored as data, so each script generates SQL from the rule table and runs it.
"""

from fleetpulse.operators.backtests import TRIAL_DELAY_MINUTES
from fleetpulse.plans.common_sql import (
    WHITESPACE_CHARS,
    ascii_lower,
    add_seconds,
    seconds,
)
from fleetpulse.plans.kpis_sql import KPI_NAMES, report

_SQL_KEYWORDS = "and or not is null between nullif coalesce in true false abs".split()


def evaluate_rules_sql(snapshots_table: str = "snapshots") -> str:
    """Return SQL that creates the `judged` table, with one row per sample and enabled rule."""
    return rf"""
    CREATE OR REPLACE TEMP TABLE sample_kpis AS
        FROM {report(KPI_NAMES, snapshots_table)}
        LEFT JOIN (SELECT DISTINCT * FROM host_facts) USING (source, ts) WHERE grain = 'sample';
    CREATE OR REPLACE TEMP MACRO as_test(condition) AS
        'coalesce(abs((' || if(trim(condition, {WHITESPACE_CHARS}) = '', '1', condition)
        || ')::DOUBLE) >= 1, false)';
    SET VARIABLE judge = (
        SELECT string_agg(format(
            'SELECT source, ts, {{}}::BIGINT AS rule_id, id,
                    {{}} AS report_holds, {{}} AS host_holds
             FROM sample_kpis',
            rule_id,
            as_test(if(
                list_has_all(
                    {[*KPI_NAMES, *_SQL_KEYWORDS]},
                    regexp_extract_all(lower(report_condition), '[a-z]\w*')
                ),
                report_condition,
                'false'
            )),
            as_test(host_condition)
        ), ' UNION ALL ')
        FROM alert_rules WHERE enabled
    );
    CREATE OR REPLACE TEMP TABLE judged AS
        SELECT *, report_holds AND host_holds AS firing FROM query(getvariable('judge'));
    """


RULE_OUTCOMES_SQL = f"{evaluate_rules_sql()} SELECT source, ts, rule_id, id, report_holds AS holds FROM judged"

GUARDED_OUTCOMES_SQL = f"""
    {evaluate_rules_sql()}
    SELECT source, ts, rule_id, report_holds, host_holds, firing
    FROM judged JOIN alert_rules USING (rule_id) WHERE trim(host_condition, {WHITESPACE_CHARS}) <> ''
"""

FIRINGS_SQL = f"""
    {evaluate_rules_sql()}
    SELECT source, ts, rule_id, id, error_level, trim(report_condition, ' ') AS report_condition,
           trim(host_condition, ' ') AS host_condition, trim(description, ' ') AS description
    FROM judged JOIN alert_rules USING (rule_id) WHERE firing
"""

PROCESS_SUMMARY_SQL = """
    SELECT source, ts, count(*) FILTER (active) AS active_count,
           count(*) FILTER (NOT active) AS sleeping_count,
           max(time_seconds) FILTER (active) AS longest_seconds,
           coalesce(string_agg(process_id::VARCHAR, ','
                               ORDER BY time_seconds DESC NULLS LAST, process_id) FILTER (active),
                    '') AS active_ids
    FROM (SELECT DISTINCT *, command <> 'Sleep' AS active FROM process_lists)
    GROUP BY source, ts
"""

RUNNING_STATEMENTS_SQL = rf"""
    SELECT source, ts,
           {ascii_lower("info")}
               .regexp_replace($$'[^']*'$$, '?', 'g')
               .regexp_replace('[0-9]+', '?', 'g')
               .regexp_replace('[\s\v]+', ' ', 'g')
               .regexp_replace('^ | $', '', 'g')
               .regexp_replace('\?(, \?)+', '?', 'g') AS shape
    FROM (SELECT DISTINCT * FROM process_lists WHERE command = 'Query' AND info IS NOT NULL)
"""

SUSPECT_STATEMENTS_SQL = f"""
    {evaluate_rules_sql()}
    WITH running AS ({RUNNING_STATEMENTS_SQL}), overall AS (
        SELECT shape, count(*) / sum(count(*)) OVER () AS overall_share FROM running GROUP BY shape
    ), while_firing AS (
        SELECT rule_id, shape, count(*) AS sightings,
               count(*) / sum(count(*)) OVER (PARTITION BY rule_id) AS share
        FROM running JOIN judged USING (source, ts) WHERE firing GROUP BY rule_id, shape
    )
    SELECT rule_id, shape, sightings, share, share / overall_share AS lift
    FROM while_firing JOIN overall USING (shape)
"""

CURRENT_MASTERS_SQL = """
    SELECT DISTINCT source, master_host, seconds_behind_master AS lag
    FROM replication_dumps WHERE side = 'replica' AND master_host <> ''
    QUALIFY ts = max(ts) OVER (PARTITION BY source)
"""

_URGENCY_ORDER = """
    list_position(['critical', 'error', 'warning', 'info', 'debug'], error_level) NULLS LAST,
    elapsed_minutes DESC, rule_id
"""

# Defines the `fired`, `episodes` and `notices` CTEs over the `judged` table.
EPISODE_TABLES = f"""
    WITH RECURSIVE runs AS (
        SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (NOT firing) OVER w AS run
        FROM judged WINDOW w AS (PARTITION BY source, rule_id ORDER BY ts)
    ), fired AS (
        SELECT *, min(ts) OVER (PARTITION BY source, rule_id, run) AS start_ts,
               ({seconds("start_ts", "ts")} + 3) // 60 AS elapsed_minutes
        FROM runs JOIN alert_rules USING (rule_id) WHERE firing
    ), episodes AS (
        SELECT source, rule_id, start_ts, max(ts) AS end_ts, arg_min(id, ts) AS start_id,
               arg_max(id, ts) AS end_id, count(*) AS firings,
               arg_max_null(next_ts, ts) AS resolved_ts,
               max(elapsed_minutes) AS elapsed_minutes,
               max(elapsed_minutes) >= max(delay_minutes) AS in_error
        FROM fired GROUP BY 1, 2, 3
    ), notices AS (
        SELECT source, rule_id, ts,
               if(ts = min(ts) OVER (PARTITION BY source, rule_id, run),
                  'raised', 'repeat') AS kind,
               error_level, start_ts, elapsed_minutes
        FROM fired WHERE elapsed_minutes >= delay_minutes QUALIFY kind = 'raised' OR repetitive
        UNION ALL
        SELECT source, rule_id, resolved_ts, 'resolved', error_level, start_ts, elapsed_minutes
        FROM episodes JOIN alert_rules USING (rule_id) WHERE in_error AND resolved_ts IS NOT NULL
    )
"""

_WITH_EPISODES = evaluate_rules_sql() + EPISODE_TABLES

EPISODES_SQL = f"{_WITH_EPISODES} SELECT * FROM episodes"

NOTICES_SQL = f"{_WITH_EPISODES} SELECT * FROM notices"

_RULE_IDS = f"string_agg(rule_id::VARCHAR, ',' ORDER BY {_URGENCY_ORDER})"
DIGESTS_SQL = f"""
    {_WITH_EPISODES}
    SELECT source, ts, count(*) FILTER (kind <> 'resolved') AS open_count,
           count(*) FILTER (kind = 'resolved') AS resolved_count,
           coalesce({_RULE_IDS} FILTER (kind <> 'resolved'), '') AS open_rules,
           coalesce({_RULE_IDS} FILTER (kind = 'resolved'), '') AS resolved_rules,
           max(active_count) FILTER (kind <> 'resolved') AS active_count,
           max(sleeping_count) FILTER (kind <> 'resolved') AS sleeping_count
    FROM notices LEFT JOIN ({PROCESS_SUMMARY_SQL}) USING (source, ts)
    GROUP BY source, ts
"""

BOARD_SQL = f"""
    {_WITH_EPISODES}
    SELECT source,
           (row_number() OVER (PARTITION BY source ORDER BY in_error DESC, {_URGENCY_ORDER}))::INT
               AS board_pos,
           CASE in_error WHEN true THEN 'in_error' WHEN false THEN 'awaiting'
                ELSE 'ok' END AS status,
           rule_id, error_level, trim(description, ' ') AS description, repetitive, start_ts,
           elapsed_minutes, notified_ts,
           if(in_error, NULL, {add_seconds("start_ts", "60::BIGINT * delay_minutes")}) AS eta
    FROM (SELECT DISTINCT source FROM snapshots)
    LEFT JOIN (FROM episodes WHERE resolved_ts IS NULL) USING (source)
    LEFT JOIN alert_rules USING (rule_id)
    LEFT JOIN (SELECT source, rule_id, start_ts, max(ts) AS notified_ts FROM notices GROUP BY ALL)
        USING (source, rule_id, start_ts)
"""

CHECK_TOTALS_SQL = f"""
    {_WITH_EPISODES}
    SELECT source, rule_id, firings, count(*) FILTER (kind = 'raised') AS raised,
           count(*) FILTER (kind = 'repeat') AS repeated,
           count(*) FILTER (kind = 'resolved') AS resolved, max(ts) AS last_notice_ts, pending_since
    FROM (
        SELECT source, rule_id, sum(firings)::BIGINT AS firings,
               max(start_ts) FILTER (resolved_ts IS NULL) AS pending_since
        FROM episodes GROUP BY ALL
    ) LEFT JOIN notices USING (source, rule_id)
    GROUP BY ALL
"""

DELAY_TRIALS_SQL = f"""
    {_WITH_EPISODES}
    SELECT rule_id, tried AS delay_minutes, tried = own AS is_current,
           count(*) FILTER (elapsed_minutes >= tried) AS raised,
           count(DISTINCT source) FILTER (elapsed_minutes >= tried) AS sources
    FROM (
        SELECT DISTINCT rule_id, delay_minutes AS own,
               unnest([delay_minutes] || {list(TRIAL_DELAY_MINUTES)}) AS tried
        FROM alert_rules WHERE enabled
    ) LEFT JOIN episodes USING (rule_id)
    GROUP BY rule_id, tried, own
"""

RULE_STATS_SQL = f"""
    {_WITH_EPISODES}
    SELECT r.rule_id, count(DISTINCT source) AS sources, count(start_ts) AS episodes,
           count(*) FILTER (in_error) AS raised, count(start_ts) - count(resolved_ts) AS still_open,
           (SELECT count(*) FROM notices n WHERE n.rule_id = r.rule_id) AS notices,
           avg({seconds("start_ts", "resolved_ts")}) AS mean_seconds,
           median({seconds("start_ts", "resolved_ts")}) AS median_seconds
    FROM alert_rules r LEFT JOIN episodes USING (rule_id) WHERE enabled GROUP BY r.rule_id
"""

INCIDENTS_SQL = f"""
    {_WITH_EPISODES}, raised AS (
        SELECT *, row_number() OVER (ORDER BY start_ts, source, rule_id) AS node
        FROM episodes WHERE in_error
    ), neighbours(one, other) AS (
        SELECT source, master_host FROM ({CURRENT_MASTERS_SQL})
        UNION ALL (SELECT master_host, source FROM ({CURRENT_MASTERS_SQL})
                   UNION ALL SELECT DISTINCT source, source FROM raised)
    ), edges AS (
        SELECT a.node, b.node AS onward
        FROM raised a JOIN neighbours ON one = a.source JOIN raised b ON b.source = other
        WHERE a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
    ), reach(origin, node) AS (
        SELECT node, node FROM raised
        UNION SELECT origin, onward FROM reach JOIN edges USING (node)
    )
    SELECT source, rule_id, start_ts, min(start_ts) OVER incident AS incident_start,
           arg_min(source, node) OVER incident AS incident_source,
           arg_min(rule_id, node) OVER incident AS incident_rule_id,
           max(end_ts) OVER incident AS incident_end, count(*) OVER incident AS incident_episodes,
           count(DISTINCT source) OVER incident AS incident_sources
    FROM raised JOIN (SELECT node, min(origin) AS root FROM reach GROUP BY node) USING (node)
    WINDOW incident AS (PARTITION BY root)
"""

TRIAGE_SQL = f"""
    {_WITH_EPISODES}
    SELECT source, rule_id, error_level, trim(description, ' ') AS description,
           trim(report_condition, ' ') AS report_condition,
           trim(host_condition, ' ') AS host_condition, delay_minutes, repetitive, start_ts, end_ts,
           elapsed_minutes, in_error, notified_ts IS NOT NULL AS is_notified, notified_ts,
           earlier_firings, last_earlier_ts
    FROM (
        SELECT *, (sum(firings) OVER w - firings)::BIGINT AS earlier_firings,
               lag(end_ts) OVER w AS last_earlier_ts
        FROM episodes WINDOW w AS (PARTITION BY source, rule_id ORDER BY start_ts)
    )
    JOIN alert_rules USING (rule_id)
    LEFT JOIN (SELECT source, rule_id, start_ts, max(ts) AS notified_ts FROM notices GROUP BY ALL)
        USING (source, rule_id, start_ts)
    WHERE resolved_ts IS NULL
"""
