"""Catalog of metric names and kinds, and the table schemas derived from them.

A *counter* is monotonic, so a decrease indicates a server restart. A *gauge* can go up or down.
A *setting* is a configuration value and has no deltas. Unknown metrics default to counters.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COUNTER = "counter"
GAUGE = "gauge"
SETTING = "setting"

# MySQL global variables tracked by default, unless overridden by a catalog table.
MYSQL_SETTINGS = """
    auto_increment_increment binlog_cache_size bulk_insert_buffer_size concurrent_insert
    connect_timeout delay_key_write delayed_insert_limit delayed_insert_timeout delayed_queue_size
    expire_logs_days foreign_key_checks group_concat_max_len innodb_additional_mem_pool_size
    innodb_autoextend_increment innodb_autoinc_lock_mode innodb_buffer_pool_size innodb_checksums
    innodb_commit_concurrency innodb_concurrency_tickets innodb_fast_shutdown innodb_file_io_threads
    innodb_file_per_table innodb_flush_log_at_trx_commit innodb_force_recovery
    innodb_lock_wait_timeout innodb_log_buffer_size innodb_log_file_size innodb_log_files_in_group
    innodb_max_dirty_pages_pct innodb_max_purge_lag innodb_mirrored_log_groups innodb_open_files
    innodb_rollback_on_timeout innodb_stats_on_metadata innodb_support_xa innodb_sync_spin_loops
    innodb_table_locks innodb_thread_concurrency innodb_thread_sleep_delay join_buffer_size
    key_buffer_size key_cache_age_threshold key_cache_block_size key_cache_division_limit
    large_files_support large_page_size large_pages locked_in_memory log_queries_not_using_indexes
    log_slow_queries long_query_time low_priority_updates max_allowed_packet max_binlog_cache_size
    max_binlog_size max_connect_errors max_connections max_delayed_threads max_error_count
    max_heap_table_size max_insert_delayed_threads max_join_size max_length_for_sort_data
    max_prepared_stmt_count max_relay_log_size max_seeks_for_key max_sort_length
    max_sp_recursion_depth max_tmp_tables max_user_connections max_write_lock_count
    min_examined_row_limit multi_range_count myisam_data_pointer_size myisam_max_sort_file_size
    myisam_repair_threads myisam_sort_buffer_size myisam_use_mmap net_buffer_length net_read_timeout
    net_retry_count net_write_timeout old_passwords open_files_limit optimizer_prune_level
    optimizer_search_depth port preload_buffer_size profiling profiling_history_size
    protocol_version pseudo_thread_id query_alloc_block_size query_cache_limit
    query_cache_min_res_unit query_cache_size query_cache_type query_cache_wlock_invalidate
    query_prealloc_size range_alloc_block_size read_buffer_size read_only read_rnd_buffer_size
    relay_log_space_limit rpl_recovery_rank server_id skip_external_locking skip_networking
    skip_show_database slave_compressed_protocol slave_net_timeout slave_transaction_retries
    slow_launch_time slow_query_log sort_buffer_size sql_auto_is_null sql_big_selects sql_big_tables
    sql_buffer_result sql_log_bin sql_log_off sql_log_update sql_low_priority_updates
    sql_max_join_size sql_notes sql_quote_show_create sql_safe_updates sql_select_limit sql_warnings
    sync_binlog sync_frm table_cache table_definition_cache table_lock_wait_timeout table_open_cache
    thread_cache_size thread_stack timed_mutexes timestamp tmp_table_size
    transaction_alloc_block_size transaction_prealloc_size unique_checks updatable_views_with_limit
    wait_timeout warning_count
""".split()

# MySQL status and replication values that can decrease without a restart.
MYSQL_GAUGES = """
    threads_cached threads_connected threads_running open_table_definitions open_tables
    slave_open_temp_tables qcache_free_blocks qcache_free_memory qcache_queries_in_cache
    qcache_total_blocks innodb_page_size innodb_buffer_pool_pages_total
    innodb_buffer_pool_pages_free innodb_buffer_pool_pages_data innodb_buffer_pool_pages_dirty
    innodb_buffer_pool_pages_flushed innodb_buffer_pool_pages_misc key_blocks_unused
    master_status_position read_master_log_pos relay_log_pos exec_master_log_pos relay_log_space
    seconds_behind_master
""".split()

# Settings that use 2**64 - 1 for "no limit", which overflows a bigint.
UNSIGNED_SETTINGS = """
    max_binlog_cache_size max_join_size max_seeks_for_key max_write_lock_count sql_max_join_size
    sql_select_limit
""".split()

MYSQL_METRIC_KINDS = {
    **dict.fromkeys(MYSQL_GAUGES, GAUGE),
    **dict.fromkeys(MYSQL_SETTINGS, SETTING),
}

_POLL_FIELDS = {"source": StringType(), "ts": TimestampType()}
_SNAPSHOT_FIELDS = {**_POLL_FIELDS, "id": LongType(), "loaded_at": TimestampType()}
_INTERVAL_FIELDS = {"id": LongType(), "ts_diff_seconds": LongType()}

SNAPSHOT_COLUMNS = tuple(_SNAPSHOT_FIELDS)

_CUSTOM_COLUMN_PATTERN = re.compile(r"custom_(-?[0-9]+)(?:_time)?")

# Names reserved for columns the library adds alongside metrics. Internal columns start with `_`.
_RESERVED_NAME_PATTERN = re.compile(
    r"_.*|.*_(diff|psec)|end_ts|grain|is_new|poll_ts|prev_id|prev_ts|samples|shifted_ts|step"
    r"|ts_diff_seconds|ts_latest|weeks"
)
_RENAME_MARKER = "$"


def column_name(name: str) -> str:
    """Return the column name for a server-reported metric, appending `$` if it is reserved."""
    return name + _RENAME_MARKER if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def reported_name(column: str) -> str:
    return column.removesuffix(_RENAME_MARKER)


def custom_columns(custom_ids: Iterable[int]) -> list[str]:
    """Return the result and execution time column names for each custom query."""
    return [
        f"custom_{custom_id}{suffix}"
        for custom_id in custom_ids
        for suffix in ("", "_time")
    ]


def parse_custom_id(metric: str) -> int | None:
    """Extract the custom query id from a column name, or return None for other columns."""
    match = _CUSTOM_COLUMN_PATTERN.fullmatch(metric)
    return int(match[1]) if match else None


def metric_type(metric: str) -> DataType:
    return DecimalType(20, 0) if metric in UNSIGNED_SETTINGS else LongType()


def _build_schema(column_types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Catalog:
    """Maps each metric that an operator processes to its kind."""

    kinds: Mapping[str, str]

    def __post_init__(self) -> None:
        unknown_kinds = set(self.kinds.values()) - {COUNTER, GAUGE, SETTING}
        if unknown_kinds:
            raise ValueError(f"unknown metric kinds: {sorted(unknown_kinds)}")

    @classmethod
    def of_columns(
        cls, columns: Iterable[str], kinds: Mapping[str, str] = MYSQL_METRIC_KINDS
    ) -> "Catalog":
        """Build a catalog from the columns of a snapshot table."""
        metrics = (name for name in columns if name not in SNAPSHOT_COLUMNS)
        return cls({name: kinds.get(name, COUNTER) for name in metrics})

    @classmethod
    def of_rollups(cls, columns: Iterable[str]) -> "Catalog":
        """Infer a catalog from rollup columns, which do not distinguish gauges from counters."""
        columns = set(columns)
        metrics = {name for name in columns if not name.endswith("_diff")}
        metrics -= set(cls({}).rollup_schema.names)
        return cls(
            {
                name: COUNTER if f"{name}_diff" in columns else SETTING
                for name in metrics
            }
        )

    def _of_kind(self, *kinds: str) -> list[str]:
        return sorted(name for name, kind in self.kinds.items() if kind in kinds)

    @property
    def metrics(self) -> list[str]:
        return sorted(self.kinds)

    @property
    def counters(self) -> list[str]:
        return self._of_kind(COUNTER)

    @property
    def gauges(self) -> list[str]:
        return self._of_kind(GAUGE)

    @property
    def settings(self) -> list[str]:
        return self._of_kind(SETTING)

    @property
    def differenced(self) -> list[str]:
        """Metrics that have delta and rate columns."""
        return self._of_kind(COUNTER, GAUGE)

    @property
    def custom_ids(self) -> list[int]:
        return sorted({parse_custom_id(name) for name in self.kinds} - {None})

    @property
    def snapshot_schema(self) -> StructType:
        return _build_schema({**_SNAPSHOT_FIELDS, **self._values()})

    @property
    def sample_schema(self) -> StructType:
        """Schema of stored samples: deltas and rates. Raw values are stored in the snapshots."""
        rate_fields = {f"{name}_psec": DoubleType() for name in self.differenced}
        return _build_schema(
            {**_POLL_FIELDS, **_INTERVAL_FIELDS, **self._diffs(), **rate_fields}
        )

    @property
    def rollup_schema(self) -> StructType:
        """Schema of stored rollups: values and deltas. Rates are derived on read."""
        bucket_fields = {**_POLL_FIELDS, "end_ts": TimestampType()}
        return _build_schema(
            {**bucket_fields, **_INTERVAL_FIELDS, **self._values(), **self._diffs()}
        )

    def _values(self) -> dict[str, DataType]:
        return {name: metric_type(name) for name in self.metrics}

    def _diffs(self) -> dict[str, DataType]:
        return {f"{name}_diff": LongType() for name in self.differenced}

    def only(self, metrics: Iterable[str]) -> "Catalog":
        """Return a catalog restricted to `metrics`, ignoring unknown names."""
        return Catalog(
            {name: self.kinds[name] for name in metrics if name in self.kinds}
        )
