"""DuckDB SQL equivalents of the `ingest` queries."""

from collections.abc import Iterable

from fleetpulse.catalog import metric_type
from fleetpulse.plans.columns import ASSEMBLED_METRICS
from fleetpulse.plans.common_sql import WHITESPACE_CHARS, format_each

_DEDUPLICATED_LINES = f"""(
    SELECT DISTINCT source, ts, dump_kind, name, variable_value AS raw_value
    FROM (SELECT *, lower(trim(variable_name, {WHITESPACE_CHARS})) AS name FROM variable_dumps)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY source, ts, dump_kind, name)
)"""

STATUS_VALUES_SQL = f"""
    SELECT source, ts, name, raw_value FROM {_DEDUPLICATED_LINES}
    WHERE dump_kind = 'status' AND left(name, 4) NOT IN ('ssl_', 'ndb_')
      AND name NOT IN ('last_query_cost', 'rpl_status')
"""

SETTING_VALUES_SQL = f"""
    SELECT source, ts, name, metric IS NULL AS is_attribute, raw_value
    FROM {_DEDUPLICATED_LINES} LEFT JOIN metric_catalog ON metric = name AND kind = 'setting'
    WHERE dump_kind = 'variables'
      AND (metric IS NOT NULL OR name IN ('hostname', 'datadir', 'tmpdir', 'version', 'sql_mode'))
"""

READINGS_SQL = rf"""
    SELECT source, ts, name,
           TRY_CAST(CASE
               WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
               THEN TRY_CAST(split_part(text, '.', 1) AS HUGEINT)
                    + if(split_part(text, '.', 2) >= '5', if(text LIKE '-%', -1, 1), 0)
               WHEN text IN ('off', 'no', 'not started') THEN 0
               WHEN text IN ('on', 'yes', 'started') THEN 1
               WHEN text = 'demand' OR (name = 'delay_key_write' AND text = 'all') THEN 2
               WHEN name = 'concurrent_insert'
                   THEN list_position(['never', 'auto', 'always'], text) - 1
           END AS DECIMAL(20, 0)) AS reading,
           CASE WHEN coalesce(text, '') = '' THEN 'empty'
                WHEN reading IS NULL THEN 'rejected' ELSE 'ok' END AS outcome
    FROM (
        SELECT *, trim(lower(raw_value), {WHITESPACE_CHARS}) AS text
        FROM (({STATUS_VALUES_SQL}) UNION ALL BY NAME ({SETTING_VALUES_SQL}))
        WHERE is_attribute IS NOT true
        QUALIFY row_number()
            OVER (PARTITION BY source, ts, name ORDER BY is_attribute NULLS LAST) = 1
    )
"""


def _parse_bigint_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{1,18}}'), TRY_CAST({expr} AS BIGINT), NULL)"


REPLICATION_SQL = f"""
    SELECT source, ts, m.log_position AS master_status_position,
           {_parse_bigint_sql("string_split(m.log_file, '.')[-1]")} AS master_status_file_number,
           r.read_master_log_pos, r.relay_log_pos, r.exec_master_log_pos, r.relay_log_space,
           r.seconds_behind_master
    FROM (SELECT DISTINCT * FROM replication_dumps WHERE side = 'master') m
    FULL JOIN (SELECT DISTINCT * FROM replication_dumps WHERE side = 'replica') r USING (source, ts)
"""


def _tokenize_capture_sql(file_name: str) -> str:
    return rf"""(
        SELECT DISTINCT source, ts, content,
               [regexp_extract_all(line, '[^\s\v]+') FOR line IN string_split(content, chr(10))]
                   AS lines
        FROM os_captures WHERE file_name = '{file_name}'
    )"""


CPU_TICKS_SQL = rf"""
    SELECT source, ts, n[1] AS os_cpu_user, n[2] AS os_cpu_nice, n[3] AS os_cpu_system,
           n[4] AS os_cpu_idle, n[5] AS os_total_cpu_cores
    FROM (
        SELECT *, [{_parse_bigint_sql("token")} FOR token IN lines[1][2:5]] AS ticks,
               len(regexp_extract_all(content, '(?m)^cpu[0-9]+[\s\v]')) AS cores,
               if(list_count(ticks) = 4, list_append(ticks, cores), NULL) AS n
        FROM {_tokenize_capture_sql("stat")}
    )
"""

LOAD_AVERAGE_SQL = rf"""
    SELECT source, ts,
           CASE WHEN regexp_full_match(lines[1][1], '[0-9]{{1,15}}(\.[0-9]*)?')
                THEN (split_part(lines[1][1], '.', 1)
                      || left(split_part(lines[1][1], '.', 2) || '000', 3))::BIGINT
           END AS os_loadavg_millis
    FROM {_tokenize_capture_sql("loadavg")}
"""


def _memory_size_sql(name: str) -> str:
    predicate = f"replace(lower(t[1]), ':', '') = '{name}' AND {_parse_bigint_sql('t[2]')} IS NOT NULL"
    return f"[t[2] FOR t IN lines IF {predicate}][-1]::BIGINT"


MEMORY_SIZES_SQL = f"""
    SELECT source, ts, {_memory_size_sql("memtotal")} AS os_mem_total_kb,
           {_memory_size_sql("memfree")} AS os_mem_free_kb,
           {_memory_size_sql("active")} AS os_mem_active_kb,
           {_memory_size_sql("swaptotal")} AS os_swap_total_kb,
           {_memory_size_sql("swapfree")} AS os_swap_free_kb
    FROM {_tokenize_capture_sql("meminfo")}
"""

_PAGING_COUNTERS = ", ".join(
    _parse_bigint_sql(f"[t[2] FOR t IN lines IF t[1] = '{name}'][-1]")
    for name in ("pgpgin", "pgpgout", "pswpin", "pswpout")
)
PAGING_SQL = f"""
    SELECT source, ts, n[1] AS os_page_ins, n[2] AS os_page_outs, n[3] AS os_swap_ins,
           n[4] AS os_swap_outs
    FROM (
        SELECT *, [{_PAGING_COUNTERS}] AS found, if(list_count(found) = 4, found, NULL) AS n
        FROM {_tokenize_capture_sql("vmstat")}
    )
"""

DISK_USAGE_SQL = f"""
    SELECT p.source, p.ts, path_role, path, mount,
           ((100::HUGEINT * (blocks - bfree) + blocks - bfree + bavail - 1)
               // nullif(blocks - bfree + bavail, 0))::BIGINT AS usage_percent
    FROM (
        SELECT source, ts, name AS path_role, if(name = 'root', '/', raw_value) AS path
        FROM (SELECT DISTINCT source, ts FROM mount_stats)
        CROSS JOIN (VALUES ('root'), ('datadir'), ('tmpdir')) roles(name)
        LEFT JOIN (FROM {_DEDUPLICATED_LINES} WHERE dump_kind = 'variables') USING (source, ts, name)
    ) p
    LEFT JOIN mount_stats m
      ON m.source = p.source AND m.ts = p.ts
     AND (starts_with(path || '/', mount || '/') OR (mount = '/' AND starts_with(path, '/')))
    QUALIFY row_number() OVER (PARTITION BY p.source, p.ts, path_role ORDER BY len(mount) DESC) = 1
"""

CUSTOM_METRICS_SQL = rf"""
    SELECT source, ts, custom_id,
           CASE WHEN result_rows IS NULL THEN 'failed'
                WHEN len(result_rows) <> 1 OR len(result_rows[1]) IS DISTINCT FROM 1
                    THEN 'bad_shape'
                WHEN NOT regexp_full_match(cell, '-?[0-9]{{1,18}}(\.[0-9]+)?') THEN 'not_number'
                ELSE 'ok' END AS outcome,
           if(outcome = 'ok', split_part(cell, '.', 1), NULL)::BIGINT AS custom_value,
           if(outcome = 'ok', elapsed_ms, NULL) AS custom_time
    FROM (SELECT DISTINCT *, trim(result_rows[1][1], {WHITESPACE_CHARS}) AS cell FROM custom_results)
    WHERE custom_id IN (SELECT custom_id FROM custom_queries WHERE enabled)
"""

_HOST_METRIC_QUERIES = (
    REPLICATION_SQL,
    CPU_TICKS_SQL,
    LOAD_AVERAGE_SQL,
    MEMORY_SIZES_SQL,
    PAGING_SQL,
)
_REPLICATION_METRICS = """
    master_status_position master_status_file_number read_master_log_pos relay_log_pos
    exec_master_log_pos relay_log_space seconds_behind_master
""".split()
_DISK_USAGE_TEMPLATE = (
    "max(usage_percent) FILTER (path_role = '{0}') AS os_{0}_mountpoint_usage_percent"
)


def polls_sql(metrics: Iterable[str]) -> str:
    """Build a subquery that returns one row per poll with the given built-in metrics."""
    metrics = list(metrics)
    pivot_columns = ", ".join(
        f"TRY_CAST(max(reading) FILTER (name = '{name}') AS {metric_type(name).simpleString()})"
        f" AS {name}"
        for name in metrics
        if not name.startswith("os_") and name not in _REPLICATION_METRICS
    )
    return f"""(
        SELECT source, ts, {format_each("{0}", metrics)}
        FROM (SELECT DISTINCT source, ts FROM variable_dumps)
        LEFT JOIN (SELECT source, ts, {pivot_columns} FROM ({READINGS_SQL}) GROUP BY ALL)
            USING (source, ts)
        LEFT JOIN (
            SELECT source, ts, {format_each(_DISK_USAGE_TEMPLATE, ["root", "datadir", "tmpdir"])}
            FROM ({DISK_USAGE_SQL}) GROUP BY ALL
        ) USING (source, ts)
        {" ".join(f"LEFT JOIN ({query}) USING (source, ts)" for query in _HOST_METRIC_QUERIES)}
    )"""


ASSEMBLED_POLLS_SQL = f"SELECT * FROM {polls_sql(ASSEMBLED_METRICS)}"
