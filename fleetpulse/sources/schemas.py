"""Declared schemas of the input tables."""

_POLL_KEY_SCHEMA = "source string, ts timestamp"

INPUT_SCHEMAS = {
    "variable_dumps": (
        f"{_POLL_KEY_SCHEMA}, line_no int, dump_kind string, variable_name string, variable_value string"
    ),
    "replication_dumps": (
        f"{_POLL_KEY_SCHEMA}, side string, log_file string, log_position bigint, master_host string, "
        "read_master_log_pos bigint, relay_log_pos bigint, exec_master_log_pos bigint, "
        "relay_log_space bigint, seconds_behind_master bigint"
    ),
    "os_captures": f"{_POLL_KEY_SCHEMA}, file_name string, content string",
    "mount_stats": f"{_POLL_KEY_SCHEMA}, mount string, blocks bigint, bfree bigint, bavail bigint",
    "custom_results": (
        f"{_POLL_KEY_SCHEMA}, custom_id bigint, result_rows array<array<string>>, elapsed_ms bigint"
    ),
    "process_lists": (
        f"{_POLL_KEY_SCHEMA}, process_id bigint, user_name string, client_host string, db_name string, "
        "command string, time_seconds bigint, process_state string, info string"
    ),
    "replica_history": f"{_POLL_KEY_SCHEMA}, master_host string, seconds_behind_master bigint",
    "metric_catalog": "metric string, kind string",
    "alert_rules": (
        "rule_id bigint, enabled boolean, report_condition string, host_condition string, "
        "description string, error_level string, delay_minutes int, repetitive boolean"
    ),
    "custom_queries": (
        "custom_id bigint, enabled boolean, query_text string, description string, "
        "chart_type string, chart_order int"
    ),
    "chart_specs": (
        "chart string, chart_kind string, series array<string>, from_zero boolean, "
        "to_100 boolean, brief_section string, brief_slot int, full_slot int"
    ),
}

# Input tables that together hold the raw poll data.
POLL_TABLES = (
    "variable_dumps replication_dumps os_captures mount_stats custom_results".split()
)
