"""DuckDB SQL equivalents of the `kpis` queries."""

from collections.abc import Iterable

from fleetpulse.catalog import GAUGE, MYSQL_METRIC_KINDS
from fleetpulse.operators import kpis
from fleetpulse.plans.columns import HEADLINE_KPIS, MEAN_RATE_KPIS
from fleetpulse.plans.common_sql import (
    GRAINS,
    bucket,
    differenced,
    format_each,
    round_divide,
    rollups,
    samples,
    seconds,
)
from fleetpulse.plans.common_sql import hundredths_per_second as rate

_MIB = 1048576

# The SQL needs explicit column names, so it assumes the tables report these custom queries.
REPORTED_CUSTOM_IDS = (1, 2, 3, 4, 5)


def _percent_fraction(part: str, total: str) -> tuple[str, int]:
    return round_divide(f"1000::HUGEINT * ({part})", total), 10


def _remaining_percent_fraction(part: str, total: str) -> tuple[str, int]:
    return _percent_fraction(f"{total} - {part}", total)


_TABLE_CACHE = "coalesce(table_cache, 0) + coalesce(table_open_cache, 0)"
_RELAY_SIZE = (
    "CASE max_relay_log_size WHEN 0 THEN max_binlog_size ELSE max_relay_log_size END"
)
_BUSY_TICKS = "os_cpu_user_diff + os_cpu_nice_diff + os_cpu_system_diff"
_POOL = "innodb_buffer_pool"
_LAG_RATE = rate("seconds_behind_master")
_POOL_HITS = f"10000::HUGEINT * ({_POOL}_read_requests_diff - {_POOL}_reads_diff)"
_STATEMENT_TYPES = (
    "select insert insert_select update delete replace set_option commit".split()
)

# Maps each derived KPI to an exact fraction: (integer numerator SQL, denominator).
_DERIVED_KPIS = {
    "uptime_percent": _percent_fraction(
        "uptime_diff - greatest(uptime_diff - ts_diff_seconds, 0)", "ts_diff_seconds"
    ),
    f"{_POOL}_used_percent": _remaining_percent_fraction(
        f"{_POOL}_pages_free", f"{_POOL}_pages_total"
    ),
    f"{_POOL}_pages_dirty_percent": _percent_fraction(
        f"{_POOL}_pages_dirty", f"{_POOL}_pages_total"
    ),
    "key_buffer_used_percent": _remaining_percent_fraction(
        "key_blocks_unused * key_cache_block_size", "key_buffer_size"
    ),
    "table_cache_use_percent": _percent_fraction("open_tables", _TABLE_CACHE),
    "max_connections_used_percent": _percent_fraction(
        "max_used_connections", "max_connections"
    ),
    "thread_cache_used_percent": _percent_fraction(
        "threads_cached", "thread_cache_size"
    ),
    "threads_connected_used_percent": _percent_fraction(
        "threads_connected", "max_connections"
    ),
    "relay_log_space_used_percent": _percent_fraction(
        "relay_log_space", "relay_log_space_limit"
    ),
    "innodb_read_hit_percent": (
        round_divide(_POOL_HITS, f"{_POOL}_read_requests_diff"),
        100,
    ),
    "key_read_hit_percent": _remaining_percent_fraction(
        "key_reads_diff", "key_read_requests_diff"
    ),
    "key_write_hit_percent": _remaining_percent_fraction(
        "key_writes_diff", "key_write_requests_diff"
    ),
    **{
        f"{name}_percent": _percent_fraction(
            f"{name}_diff", "coalesce(queries_diff, questions_diff)"
        )
        for name in [
            *(f"com_{statement}" for statement in _STATEMENT_TYPES),
            "slow_queries",
        ]
    },
    **{
        f"select_{kind}_percent": _percent_fraction(
            f"select_{kind}_diff", "com_select_diff"
        )
        for kind in ("scan", "full_join", "range")
    },
    "table_lock_waited_percent": _percent_fraction(
        "table_locks_waited_diff",
        "table_locks_waited_diff + table_locks_immediate_diff",
    ),
    "created_disk_tmp_tables_percent": _percent_fraction(
        "created_tmp_disk_tables_diff", "created_tmp_tables_diff"
    ),
    "aborted_connections_percent": _percent_fraction(
        "aborted_connects_diff", "connections_diff"
    ),
    "innodb_data_files_writes_psec": (
        " - ".join(rate(f"innodb_{kind}_writes") for kind in ("data", "log", "dblwr")),
        100,
    ),
    "key_read_hits_psec": (f"{rate('key_read_requests')} - {rate('key_reads')}", 100),
    "key_write_hits_psec": (
        f"{rate('key_write_requests')} - {rate('key_writes')}",
        100,
    ),
    "innodb_estimated_log_mb_written_per_hour": (
        round_divide(f"360 * {rate('innodb_os_log_written')}", _MIB),
        10,
    ),
    "mega_bytes_sent_psec": (rate("bytes_sent"), 100 * _MIB),
    "mega_bytes_received_psec": (rate("bytes_received"), 100 * _MIB),
    "relay_log_space_limit_mb": ("relay_log_space_limit", _MIB),
    "relay_log_space_mb": ("relay_log_space", _MIB),
    "table_cache_size": (_TABLE_CACHE, 1),
    "table_definition_cache_size": ("coalesce(table_definition_cache, 0)", 1),
    "open_table_definitions": ("coalesce(open_table_definitions, 0)", 1),
    "opened_table_definitions_psec": (
        f"coalesce({rate('opened_table_definitions')}, 0)",
        100,
    ),
    "relay_log_max_size": (_RELAY_SIZE, 1),
    "relay_log_max_size_mb": (_RELAY_SIZE, _MIB),
    "estimated_slave_catchup_seconds": (
        f"if({_LAG_RATE} < 0, floor(100 * seconds_behind_master / -{_LAG_RATE})::HUGEINT, NULL)",
        1,
    ),
    "os_cpu_utilization_percent": _percent_fraction(
        _BUSY_TICKS, f"{_BUSY_TICKS} + os_cpu_idle_diff"
    ),
    "os_loadavg": (round_divide("os_loadavg_millis", 10), 100),
    **{
        f"os_{name}_mb": (round_divide(f"os_{name}_kb", 100), 10)
        for name in ("mem_total", "mem_free", "mem_active", "swap_total", "swap_free")
    },
    **{
        f"os_{name}_used_mb": (
            round_divide(f"os_{name}_total_kb - os_{name}_free_kb", 100),
            10,
        )
        for name in ("mem", "swap")
    },
}

_REPORTED_KPIS = kpis.get_report_kpis(REPORTED_CUSTOM_IDS)
KPI_NAMES = [kpi.name for kpi in _REPORTED_KPIS]


def get_kpi_fraction(name: str) -> tuple[str, int]:
    """Return the numerator SQL expression and the denominator for a report column."""
    if name in _DERIVED_KPIS:
        return _DERIVED_KPIS[name]
    return (
        (rate(name.removesuffix("_psec")), 100) if name.endswith("_psec") else (name, 1)
    )


def all_grains_sql(table: str = "snapshots") -> str:
    """Build a subquery with all KPI input metrics at sample, hour and day grain."""
    metrics = sorted(kpis.get_required_metrics(_REPORTED_KPIS))
    return f"""(
        SELECT 'sample' AS grain, * FROM {samples(metrics, table)}
        UNION ALL BY NAME
        SELECT * FROM {rollups(metrics, table)}
    )"""


def report(kpi_names: Iterable[str], table: str = "snapshots") -> str:
    kpi_exprs = []
    for name in kpi_names:
        numerator, denominator = get_kpi_fraction(name)
        kpi_exprs.append(
            f"({numerator}){'::BIGINT' if denominator == 1 else f' / {denominator}'} AS {name}"
        )
    return f"""(
        SELECT source, grain, ts, id, ts_diff_seconds, {", ".join(kpi_exprs)} FROM {all_grains_sql(table)}
    )"""


def _kpi_group_sql(kpi_group: Iterable[kpis.Kpi], grain: str) -> str:
    return f"""
        SELECT * EXCLUDE (grain, id, ts_diff_seconds)
        FROM {report(kpi.name for kpi in kpi_group)} WHERE grain = '{grain}'
    """


AVAILABILITY_SQL = f"""
    SELECT * EXCLUDE (grain, id) FROM {report(["uptime_diff", "uptime_percent"])}
    WHERE grain = 'day'
"""
CAPACITY_SQL = _kpi_group_sql(kpis.CAPACITY, "sample")
HIT_RATIOS_SQL = _kpi_group_sql(kpis.HIT_RATIOS, "hour")
STATEMENT_MIX_SQL = _kpi_group_sql(kpis.STATEMENT_MIX, "hour")
EVENT_SHARES_SQL = _kpi_group_sql(kpis.EVENT_SHARES, "day")
NET_RATES_SQL = _kpi_group_sql(kpis.NET_RATES, "sample")
VOLUMES_SQL = _kpi_group_sql(kpis.VOLUMES, "hour")
EFFECTIVE_SETTINGS_SQL = _kpi_group_sql(kpis.EFFECTIVE_SETTINGS, "sample")
REPLICA_CATCHUP_SQL = f"""
    SELECT *, ts + to_seconds(estimated_slave_catchup_seconds) AS eta
    FROM ({_kpi_group_sql(kpis.REPLICA_CATCHUP, "sample")})
"""
CPU_SQL = _kpi_group_sql(kpis.CPU, "hour")
MEMORY_SQL = _kpi_group_sql(kpis.MEMORY, "hour")

KPI_REPORT_SQL = f"SELECT * FROM {report(HEADLINE_KPIS)}"

LATEST_SAMPLE_SQL = f"""
    SELECT * EXCLUDE (grain) FROM {report(HEADLINE_KPIS)}
    WHERE grain = 'sample' QUALIFY ts = max(ts) OVER (PARTITION BY source)
"""


def _mean_rate_report_sql(kpi_names: list[str]) -> str:
    metrics = sorted(
        kpis.get_required_metrics(
            kpi for kpi in _REPORTED_KPIS if kpi.name in kpi_names
        )
    )
    diff_metrics = differenced(metrics)
    diff_exprs = (
        f"s.{name} - if(s.{name} < p.{name} AND {MYSQL_METRIC_KINDS.get(name) != GAUGE}, 0, p.{name})"
        f" AS {name}_diff"
        for name in diff_metrics
    )
    mean_template = round_divide(f"sum({rate('{0}')})", f"count({rate('{0}')})")
    kpi_exprs = []
    for name in kpi_names:
        numerator, denominator = get_kpi_fraction(name)
        for metric in diff_metrics:
            numerator = numerator.replace(rate(metric), f"{metric}_mean")
        kpi_exprs.append(
            f"({numerator}){'::BIGINT' if denominator == 1 else f' / {denominator}'} AS {name}"
        )
    return f"""
        WITH pairs AS (
            SELECT s.*, {seconds("p.ts", "s.ts")} AS ts_diff_seconds, {", ".join(diff_exprs)}
            FROM snapshots s JOIN snapshots p ON p.source = s.source
             AND p.id = s.id - if(s.auto_increment_increment > 1, s.auto_increment_increment, 1)
        ), buckets AS (
            SELECT source, grain, {bucket("ts", "width")} AS ts, min(id) AS id, count(*) AS samples,
                   {format_each(mean_template + " AS {0}_mean", diff_metrics)},
                   sum(ts_diff_seconds)::BIGINT AS ts_diff_seconds,
                   {format_each("max({0}) AS {0}", metrics)},
                   {format_each("sum({0}_diff)::BIGINT AS {0}_diff", diff_metrics)}
            FROM pairs, {GRAINS} GROUP BY 1, 2, 3
        )
        SELECT source, grain, ts, id, samples, ts_diff_seconds, {", ".join(kpi_exprs)} FROM buckets
    """


MEAN_RATE_REPORT_SQL = _mean_rate_report_sql(MEAN_RATE_KPIS)
