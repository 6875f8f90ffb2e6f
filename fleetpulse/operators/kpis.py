"""The KPI report: health indicators with the same formulas for samples, hours and days.

Hourly and daily ratios are recomputed from summed deltas, never averaged. Gauges are rolled up to
their maximum, so a "used" value derived from a "free" gauge shows the bucket's minimum usage.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from fleetpulse.functions.numeric import to_fixed_point, percent, rounded_divide
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import plus_seconds
from fleetpulse.operators.samples import RATE_UNIT, diff_of, rate_of, with_rates

MEBIBYTE = 2**20

REPORT_KEY = ("source", "grain", "ts", "id", "ts_diff_seconds")

_METRIC_REF_PATTERN = re.compile(r"`([^`]+?)(_diff|_psec|)`")


@dataclass(frozen=True)
class Kpi:
    """The definition of a report column.

    `formula` is Spark SQL that references metric values, deltas and rates in backticks. Every
    result is an integer multiple of `1 / unit`, so means and charts can be computed exactly.
    """

    name: str
    formula: str
    unit: int = 1

    @property
    def inputs(self) -> set[tuple[str, str]]:
        """The columns referenced by the formula, as (metric, suffix) pairs."""
        return set(_METRIC_REF_PATTERN.findall(self.formula))


def _sum_sql(*terms: str) -> str:
    return reduce(lambda left, right: f"try_add({left}, {right})", terms)


def _coalesce_zero(metric: str) -> str:
    return f"coalesce({quoted(metric)}, 0L)"


def copied(column: str) -> Kpi:
    """Build a pass-through KPI that reports a value, delta or rate unchanged."""
    return Kpi(column, quoted(column), RATE_UNIT if column.endswith("_psec") else 1)


def _percent_kpi(name: str, part: str, total: str, places: int = 1) -> Kpi:
    return Kpi(name, percent(part, total, places), 10**places)


def _remaining_percent_kpi(name: str, part: str, total: str, places: int = 1) -> Kpi:
    """Build a KPI for `100 * (total - part) / total`, rounded after the subtraction."""
    return _percent_kpi(name, f"try_subtract({total}, {part})", total, places)


def _net_rate_kpi(name: str, gross: str, *deductions: str) -> Kpi:
    """Build a KPI that subtracts `deductions` from `gross`, using their already rounded rates."""
    terms = " - ".join(
        to_fixed_point(rate_of(metric), RATE_UNIT) for metric in (gross, *deductions)
    )
    return Kpi(name, f"({terms}) / {RATE_UNIT}", RATE_UNIT)


def _mebibytes_kpi(name: str, size_bytes: str, unit: int = 1) -> Kpi:
    return Kpi(name, f"{size_bytes} / {MEBIBYTE}D", unit * MEBIBYTE)


def _megabytes_kpi(name: str, size_kb: str) -> Kpi:
    return Kpi(name, rounded_divide(size_kb, 1000, 1), 10)


# `least` would skip a null and report unknown uptime as 100 percent.
_UPTIME_SECONDS = "if(`uptime_diff` > ts_diff_seconds, ts_diff_seconds, `uptime_diff`)"
AVAILABILITY = (_percent_kpi("uptime_percent", _UPTIME_SECONDS, "ts_diff_seconds"),)

_TABLE_CACHE = _sum_sql(
    _coalesce_zero("table_cache"), _coalesce_zero("table_open_cache")
)
_POOL_PAGES = "`innodb_buffer_pool_pages_total`"
CAPACITY = (
    _remaining_percent_kpi(
        "innodb_buffer_pool_used_percent",
        "`innodb_buffer_pool_pages_free`",
        _POOL_PAGES,
    ),
    _percent_kpi(
        "innodb_buffer_pool_pages_dirty_percent",
        "`innodb_buffer_pool_pages_dirty`",
        _POOL_PAGES,
    ),
    _remaining_percent_kpi(
        "key_buffer_used_percent",
        "try_multiply(`key_blocks_unused`, `key_cache_block_size`)",
        "`key_buffer_size`",
    ),
    _percent_kpi("table_cache_use_percent", "`open_tables`", _TABLE_CACHE),
    _percent_kpi(
        "max_connections_used_percent", "`max_used_connections`", "`max_connections`"
    ),
    _percent_kpi(
        "thread_cache_used_percent", "`threads_cached`", "`thread_cache_size`"
    ),
    _percent_kpi(
        "threads_connected_used_percent", "`threads_connected`", "`max_connections`"
    ),
    _percent_kpi(
        "relay_log_space_used_percent", "`relay_log_space`", "`relay_log_space_limit`"
    ),
)

HIT_RATIOS = (
    _remaining_percent_kpi(
        "innodb_read_hit_percent",
        "`innodb_buffer_pool_reads_diff`",
        "`innodb_buffer_pool_read_requests_diff`",
        places=2,
    ),
    _remaining_percent_kpi(
        "key_read_hit_percent", "`key_reads_diff`", "`key_read_requests_diff`"
    ),
    _remaining_percent_kpi(
        "key_write_hit_percent", "`key_writes_diff`", "`key_write_requests_diff`"
    ),
)

# Older server versions have no `queries` counter.
_STATEMENTS = "coalesce(`queries_diff`, `questions_diff`)"
_STATEMENT_TYPES = """
    com_select com_insert com_insert_select com_update com_delete com_replace com_set_option
    com_commit slow_queries
""".split()
STATEMENT_MIX = (
    copied("questions_psec"),
    *(
        _percent_kpi(f"{metric}_percent", diff_of(metric), _STATEMENTS)
        for metric in _STATEMENT_TYPES
    ),
)

EVENT_SHARES = (
    *(
        _percent_kpi(f"{metric}_percent", diff_of(metric), "`com_select_diff`")
        for metric in ("select_scan", "select_full_join", "select_range")
    ),
    _percent_kpi(
        "table_lock_waited_percent",
        "`table_locks_waited_diff`",
        _sum_sql("`table_locks_waited_diff`", "`table_locks_immediate_diff`"),
    ),
    _percent_kpi(
        "created_disk_tmp_tables_percent",
        "`created_tmp_disk_tables_diff`",
        "`created_tmp_tables_diff`",
    ),
    _percent_kpi(
        "aborted_connections_percent", "`aborted_connects_diff`", "`connections_diff`"
    ),
)

NET_RATES = (
    _net_rate_kpi(
        "innodb_data_files_writes_psec",
        "innodb_data_writes",
        "innodb_log_writes",
        "innodb_dblwr_writes",
    ),
    _net_rate_kpi("key_read_hits_psec", "key_read_requests", "key_reads"),
    _net_rate_kpi("key_write_hits_psec", "key_write_requests", "key_writes"),
)

_LOG_RATE_UNITS = (
    f"try_cast({to_fixed_point('`innodb_os_log_written_psec`', RATE_UNIT)} AS BIGINT)"
)
VOLUMES = (
    Kpi(
        "innodb_estimated_log_mb_written_per_hour",
        rounded_divide(_LOG_RATE_UNITS, RATE_UNIT * MEBIBYTE, places=1, times=3600),
        10,
    ),
    _mebibytes_kpi("mega_bytes_sent_psec", "`bytes_sent_psec`", RATE_UNIT),
    _mebibytes_kpi("mega_bytes_received_psec", "`bytes_received_psec`", RATE_UNIT),
    _mebibytes_kpi("relay_log_space_limit_mb", "`relay_log_space_limit`"),
    _mebibytes_kpi("relay_log_space_mb", "`relay_log_space`"),
)

# A `max_relay_log_size` of 0 falls back to `max_binlog_size`.
_RELAY_LOG_SIZE = (
    "if(`max_relay_log_size` = 0, `max_binlog_size`, `max_relay_log_size`)"
)
EFFECTIVE_SETTINGS = (
    Kpi("table_cache_size", _TABLE_CACHE),
    Kpi("table_definition_cache_size", _coalesce_zero("table_definition_cache")),
    Kpi("open_table_definitions", _coalesce_zero("open_table_definitions")),
    Kpi(
        "opened_table_definitions_psec",
        _coalesce_zero("opened_table_definitions_psec"),
        RATE_UNIT,
    ),
    Kpi("relay_log_max_size", _RELAY_LOG_SIZE),
    _mebibytes_kpi("relay_log_max_size_mb", _RELAY_LOG_SIZE),
)

REPLICA_CATCHUP = (
    copied("seconds_behind_master"),
    copied("seconds_behind_master_psec"),
    Kpi(
        "estimated_slave_catchup_seconds",
        f"if(`seconds_behind_master_psec` < 0, floor(`seconds_behind_master` * -{RATE_UNIT}D"
        f" / {to_fixed_point('`seconds_behind_master_psec`', RATE_UNIT)}), NULL)",
    ),
)
CATCHUP_ETA = plus_seconds("ts", "estimated_slave_catchup_seconds")

_BUSY_TICKS = _sum_sql(
    "`os_cpu_user_diff`", "`os_cpu_nice_diff`", "`os_cpu_system_diff`"
)
CPU = (
    _percent_kpi(
        "os_cpu_utilization_percent",
        _BUSY_TICKS,
        _sum_sql(_BUSY_TICKS, "`os_cpu_idle_diff`"),
    ),
    Kpi("os_loadavg", rounded_divide("`os_loadavg_millis`", 1000, 2), 100),
)

MEMORY = (
    _megabytes_kpi("os_mem_total_mb", "`os_mem_total_kb`"),
    _megabytes_kpi("os_mem_free_mb", "`os_mem_free_kb`"),
    _megabytes_kpi("os_mem_active_mb", "`os_mem_active_kb`"),
    _megabytes_kpi(
        "os_mem_used_mb", "try_subtract(`os_mem_total_kb`, `os_mem_free_kb`)"
    ),
    _megabytes_kpi("os_swap_total_mb", "`os_swap_total_kb`"),
    _megabytes_kpi("os_swap_free_mb", "`os_swap_free_kb`"),
    _megabytes_kpi(
        "os_swap_used_mb", "try_subtract(`os_swap_total_kb`, `os_swap_free_kb`)"
    ),
)

# Metrics whose value, delta or rate is reported unchanged.
_REPORTED_VALUES = """
    innodb_buffer_pool_pages_data innodb_buffer_pool_pages_dirty innodb_buffer_pool_pages_misc
    innodb_buffer_pool_pages_total innodb_buffer_pool_size innodb_flush_log_at_trx_commit
    innodb_row_lock_current_waits key_buffer_size long_query_time master_status_file_number
    master_status_position max_connections max_heap_table_size max_relay_log_size
    max_used_connections open_tables os_datadir_mountpoint_usage_percent
    os_root_mountpoint_usage_percent os_tmpdir_mountpoint_usage_percent os_total_cpu_cores
    relay_log_space relay_log_space_limit thread_cache_size threads_cached threads_connected
    threads_running tmp_table_size uptime
""".split()
_REPORTED_DIFFS = "key_read_requests key_reads key_write_requests key_writes".split()
_REPORTED_RATES = """
    aborted_connects com_commit com_delete com_insert com_insert_select com_replace com_select
    com_set_option com_update connections created_tmp_disk_tables created_tmp_tables
    handler_read_first handler_read_key handler_read_next handler_read_prev handler_read_rnd
    handler_read_rnd_next innodb_buffer_pool_pages_flushed innodb_buffer_pool_read_ahead
    innodb_buffer_pool_read_ahead_evicted innodb_buffer_pool_reads innodb_data_reads
    innodb_dblwr_writes innodb_log_writes innodb_os_log_written innodb_row_lock_time
    innodb_row_lock_waits innodb_rows_deleted innodb_rows_inserted innodb_rows_read
    innodb_rows_updated key_read_requests key_reads key_write_requests key_writes opened_tables
    os_page_ins os_page_outs os_swap_ins os_swap_outs queries select_full_join select_range
    select_scan slow_queries sort_merge_passes table_locks_waited threads_created
""".split()

BUILT_IN_KPIS = (
    *AVAILABILITY,
    *CAPACITY,
    *HIT_RATIOS,
    *STATEMENT_MIX,
    *EVENT_SHARES,
    *NET_RATES,
    *VOLUMES,
    *EFFECTIVE_SETTINGS,
    *REPLICA_CATCHUP,
    *CPU,
    *MEMORY,
    *(copied(metric) for metric in _REPORTED_VALUES),
    *(copied(f"{metric}_diff") for metric in _REPORTED_DIFFS),
    *(copied(f"{metric}_psec") for metric in _REPORTED_RATES),
)


def build_custom_kpis(custom_ids: Iterable[int]) -> list[Kpi]:
    """Build KPIs for the value, rate and execution time of each custom query."""
    return [
        copied(f"custom_{query_id}{suffix}")
        for query_id in custom_ids
        for suffix in ("", "_psec", "_time")
    ]


def get_report_kpis(custom_ids: Iterable[int] = ()) -> list[Kpi]:
    return [*BUILT_IN_KPIS, *build_custom_kpis(custom_ids)]


def get_required_metrics(kpis: Iterable[Kpi]) -> set[str]:
    """Return the metrics required to compute the given KPIs."""
    return {metric for kpi in kpis for metric, _ in kpi.inputs}


def report(
    df: DataFrame, kpis: Sequence[Kpi], keep_cols: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Compute KPIs from samples or rollups, retaining `keep_cols`. Missing metrics count as null."""
    existing_cols = set(df.columns)
    inputs = {column for kpi in kpis for column in kpi.inputs}
    rate_metrics = sorted(metric for metric, suffix in inputs if suffix == "_psec")
    required_cols = {metric + ("_diff" if suffix else "") for metric, suffix in inputs}
    null_exprs = [
        f"CAST(NULL AS BIGINT) AS {quoted(name)}"
        for name in sorted(required_cols - existing_cols)
    ]
    padded_df = df.selectExpr("*", *null_exprs) if null_exprs else df
    return with_rates(padded_df, rate_metrics).selectExpr(
        *keep_cols, *(f"{kpi.formula} AS {quoted(kpi.name)}" for kpi in kpis)
    )
