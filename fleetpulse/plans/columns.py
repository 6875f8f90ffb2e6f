"""Default output columns for queries whose full schema has hundreds of columns."""

# Assembled polls: a subset of metrics covering every input type and parsing rule.
ASSEMBLED_METRICS = """
    aborted_clients concurrent_insert delay_key_write exec_master_log_pos long_query_time
    master_status_file_number master_status_position max_join_size os_cpu_idle os_cpu_nice
    os_cpu_system os_cpu_user os_datadir_mountpoint_usage_percent os_loadavg_millis os_mem_active_kb
    os_mem_free_kb os_mem_total_kb os_page_ins os_page_outs os_root_mountpoint_usage_percent
    os_swap_free_kb os_swap_ins os_swap_outs os_swap_total_kb os_tmpdir_mountpoint_usage_percent
    os_total_cpu_cores query_cache_type questions read_master_log_pos relay_log_pos relay_log_space
    seconds_behind_master slave_open_temp_tables slave_running sync_binlog threads_connected
    updatable_views_with_limit uptime
""".split()

APPENDED_METRICS = [
    name
    for name in ASSEMBLED_METRICS
    if name not in ("os_cpu_nice", "os_swap_total_kb")
]

# Metrics for snapshots built only from status and variable dumps.
DUMPED_METRICS = """
    aborted_clients aborted_connects auto_increment_increment bytes_received bytes_sent com_delete
    com_insert com_select com_update concurrent_insert connections delay_key_write
    innodb_buffer_pool_pages_flushed innodb_buffer_pool_size innodb_os_log_written long_query_time
    max_connections max_join_size opened_table_definitions queries query_cache_type questions
    read_only slave_open_temp_tables slave_running slow_queries sync_binlog table_cache
    table_open_cache threads_connected threads_running updatable_views_with_limit uptime
""".split()

# Metrics for stored snapshots.
STORED_METRICS = """
    aborted_connects bytes_received bytes_sent com_delete com_insert com_select com_update
    connections created_tmp_disk_tables custom_1 custom_2 custom_3_time
    innodb_buffer_pool_pages_flushed innodb_buffer_pool_read_requests innodb_buffer_pool_reads
    innodb_os_log_written innodb_row_lock_current_waits key_reads master_status_file_number
    master_status_position max_connections max_join_size max_used_connections
    opened_table_definitions os_cpu_idle os_cpu_user os_mem_free_kb os_swap_outs queries questions
    relay_log_space seconds_behind_master slow_queries threads_connected threads_running uptime
""".split()

# Counters included in the delta output.
DELTA_COUNTERS = """
    aborted_connects bytes_received bytes_sent com_delete com_insert com_select com_update
    connections created_tmp_disk_tables custom_1 custom_2 custom_3_time
    innodb_buffer_pool_read_requests innodb_buffer_pool_reads innodb_os_log_written
    innodb_row_lock_current_waits key_reads master_status_file_number max_used_connections
    opened_table_definitions os_cpu_idle os_cpu_user os_mem_free_kb os_swap_outs queries questions
    slow_queries uptime
""".split()

# Settings included alongside the counter deltas.
DELTA_SETTINGS = """
    auto_increment_increment innodb_buffer_pool_size long_query_time max_connections max_join_size
    read_only table_cache table_open_cache
""".split()

# Counters and gauges included in the rate output.
RATED_METRICS = """
    aborted_connects bytes_received bytes_sent com_delete com_insert com_select com_update
    connections created_tmp_disk_tables custom_1 custom_2 custom_3_time
    innodb_buffer_pool_pages_flushed innodb_buffer_pool_read_requests innodb_buffer_pool_reads
    innodb_os_log_written innodb_row_lock_current_waits key_reads master_status_file_number
    master_status_position max_used_connections opened_table_definitions os_cpu_idle os_cpu_user
    os_mem_free_kb os_swap_outs queries questions relay_log_space seconds_behind_master slow_queries
    threads_connected threads_running uptime
""".split()

# Metrics for streaming samples, each with a delta and a rate.
STREAMED_METRICS = """
    bytes_sent com_select connections custom_1 custom_2 innodb_buffer_pool_pages_flushed
    innodb_os_log_written master_status_position os_cpu_user os_mem_free_kb queries questions
    relay_log_space seconds_behind_master slow_queries threads_connected threads_running uptime
""".split()

# Metrics for rollups. All except the two settings also have a delta and a rate.
ROLLUP_METRICS = """
    bytes_sent custom_2 innodb_buffer_pool_pages_flushed master_status_position max_connections
    max_join_size os_cpu_user queries questions seconds_behind_master slow_queries threads_connected
    uptime
""".split()

ROLLUP_CHANGES = [
    name for name in ROLLUP_METRICS if name not in ("max_connections", "max_join_size")
]

ROLLUP_COLUMNS = [
    *("end_ts", "id", "ts_diff_seconds", *ROLLUP_METRICS),
    *(f"{name}_diff" for name in ROLLUP_CHANGES),
]

# Columns for the KPI report and the time series derived from it.
HEADLINE_KPIS = """
    uptime_percent innodb_buffer_pool_used_percent innodb_read_hit_percent
    innodb_data_files_writes_psec innodb_estimated_log_mb_written_per_hour mega_bytes_sent_psec
    key_reads_diff key_read_hit_percent com_select_psec questions_psec com_select_percent
    slow_queries_percent open_table_definitions table_cache_use_percent
    opened_table_definitions_psec created_disk_tmp_tables_percent max_connections
    aborted_connections_percent threads_connected_used_percent threads_running relay_log_max_size
    seconds_behind_master seconds_behind_master_psec estimated_slave_catchup_seconds os_loadavg
    os_total_cpu_cores os_cpu_utilization_percent os_mem_used_mb os_datadir_mountpoint_usage_percent
    os_swap_ins_psec os_swap_outs_psec custom_1 custom_4 custom_2_psec custom_3_time
""".split()

MEAN_RATE_KPIS = """
    uptime_percent innodb_buffer_pool_used_percent innodb_read_hit_percent
    innodb_data_files_writes_psec innodb_estimated_log_mb_written_per_hour mega_bytes_sent_psec
    key_reads_diff com_select_psec questions_psec com_select_percent opened_table_definitions_psec
    max_connections threads_running seconds_behind_master seconds_behind_master_psec
    estimated_slave_catchup_seconds os_cpu_utilization_percent custom_2_psec
""".split()

COLLECTED_VALUES = """
    max_connections seconds_behind_master os_datadir_mountpoint_usage_percent custom_6
""".split()
COLLECTED_CHANGES = "questions threads_connected os_cpu_user custom_2".split()

TRAFFIC_METRICS = "questions slow_queries bytes_sent bytes_received".split()

# KPIs to correlate with every rate metric.
CORRELATION_TARGET_KPIS = (
    "os_cpu_utilization_percent slow_queries_percent seconds_behind_master".split()
)
