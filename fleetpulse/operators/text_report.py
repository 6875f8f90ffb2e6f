"""Render KPI report rows as human-readable text."""

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.numeric import rounded_divide
from fleetpulse.functions.text import text_literal
from fleetpulse.functions.times import DAY, format_utc
from fleetpulse.operators.kpis import BUILT_IN_KPIS, CATCHUP_ETA, MEBIBYTE

MISSING = "N/A"

# Each placeholder is a report column with an optional format: decimal places, `time`, `span` or `mib`.
TEMPLATE = """\
Server {source}, {grain} of {ts:time} UTC

Period
  length           {ts_diff_seconds:span}
  available        {uptime_percent:1} %, up for {uptime:span}
Machine
  load             {os_loadavg:2} on {os_total_cpu_cores} cores
  CPU              {os_cpu_utilization_percent:1} % busy
  memory           {os_mem_used_mb:1} of {os_mem_total_mb:1} MB, {os_mem_active_mb:1} MB active
  swap             {os_swap_used_mb:1} of {os_swap_total_mb:1} MB
  root disk        {os_root_mountpoint_usage_percent} % full
  data disk        {os_datadir_mountpoint_usage_percent} % full
  temporary disk   {os_tmpdir_mountpoint_usage_percent} % full
InnoDB
  buffer pool      {innodb_buffer_pool_size:mib} MiB, {innodb_buffer_pool_used_percent:1} % in use
  read hits        {innodb_read_hit_percent:2} %
  page reads       {innodb_buffer_pool_reads_psec:2} /s
  page flushes     {innodb_buffer_pool_pages_flushed_psec:2} /s
  log volume       {innodb_estimated_log_mb_written_per_hour:1} MiB per hour
  row lock waits   {innodb_row_lock_waits_psec:2} /s, {innodb_row_lock_current_waits} waiting
Key cache
  buffer           {key_buffer_size:mib} MiB, {key_buffer_used_percent:1} % in use
  hits             {key_read_hit_percent:1} % of reads, {key_write_hit_percent:1} % of writes
Statements
  select           {com_select_psec:2} /s, {com_select_percent:1} %
  insert           {com_insert_psec:2} /s, {com_insert_percent:1} %
  update           {com_update_psec:2} /s, {com_update_percent:1} %
  delete           {com_delete_psec:2} /s, {com_delete_percent:1} %
  replace          {com_replace_psec:2} /s, {com_replace_percent:1} %
  set              {com_set_option_psec:2} /s, {com_set_option_percent:1} %
  commit           {com_commit_psec:2} /s, {com_commit_percent:1} %
  slow             {slow_queries_psec:2} /s, {slow_queries_percent:1} %, over {long_query_time} s
Selects
  table scans      {select_scan_psec:2} /s, {select_scan_percent:1} %
  unindexed joins  {select_full_join_psec:2} /s, {select_full_join_percent:1} %
  range scans      {select_range_psec:2} /s, {select_range_percent:1} %
  sort merges      {sort_merge_passes_psec:2} /s
Locks
  table lock waits {table_locks_waited_psec:2} /s, {table_lock_waited_percent:1} %
Tables
  cache            {table_cache_size} entries, {table_cache_use_percent:1} % in use
  opened           {opened_tables_psec:2} /s
Temporary tables
  size limits      {tmp_table_size:mib} MiB, heap {max_heap_table_size:mib} MiB
  created          {created_tmp_tables_psec:2} /s
  on disk          {created_tmp_disk_tables_psec:2} /s, {created_disk_tmp_tables_percent:1} %
Connections
  peak             {max_used_connections} of {max_connections}, {max_connections_used_percent:1} %
  opened           {connections_psec:2} /s
  aborted          {aborted_connects_psec:2} /s, {aborted_connections_percent:1} %
Threads
  cache            {thread_cache_size} entries, {thread_cache_used_percent:1} % in use
  created          {threads_created_psec:2} /s
Replication
  binary log       file {master_status_file_number} at {master_status_position}
  relay log        {relay_log_space:mib} MiB, {relay_log_space_used_percent:1} % of the limit
  relay log limit  {relay_log_space_limit:mib} MiB
  lag              {seconds_behind_master} s
  caught up        in {estimated_slave_catchup_seconds:span}, at {eta:time}
"""

_TEMPLATE_PARTS = list(Formatter().parse(TEMPLATE))

REPORTED_KPIS = [
    kpi
    for kpi in BUILT_IN_KPIS
    if any(kpi.name == name for _, name, _, _ in _TEMPLATE_PARTS)
]


def _format_value_sql(value: str, format_spec: str) -> str:
    if format_spec == "time":
        return format_utc(value)
    if format_spec == "span":
        time_part = format_utc(f"timestamp_seconds(abs({value} % {DAY}))")
        return f"if({value} < 0, '-', '') || abs({value} div {DAY}) || 'd ' || right({time_part}, 8)"
    if format_spec == "mib":
        return _format_value_sql(rounded_divide(value, MEBIBYTE, 1), "1")
    return (
        f"string(CAST({value} AS DECIMAL(38, {format_spec})))"
        if format_spec
        else f"string({value})"
    )


def render_text_report(report: DataFrame) -> DataFrame:
    """Render each row as text in a `report` column. Requires `REPORTED_KPIS`; nulls show as N/A."""
    parts = []
    for text, name, format_spec, _ in _TEMPLATE_PARTS:
        parts.append(text_literal(text))
        if name:
            parts.append(
                f"coalesce({_format_value_sql(name, format_spec)}, '{MISSING}')"
            )
    return report.withColumn("eta", expr(CATCHUP_ETA)).selectExpr(
        "source", "grain", "ts", f"concat({', '.join(parts)}) AS report"
    )
