"""Host metrics parsed from captured `/proc` files and mount statistics.

Captures are parsed before deduplication, so only numeric values are shuffled, not the raw text.
A capture that cannot be parsed keeps its row, with null metrics.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    rpad,
    transform,
    when,
)

from fleetpulse.functions.text import parse_unsigned_long
from fleetpulse.operators.readings import get_variable_lines

# The fields extracted from each file and their metric names.
CPU_TICKS = ("os_cpu_user", "os_cpu_nice", "os_cpu_system", "os_cpu_idle")
MEMORY_FIELDS = {
    "memtotal": "os_mem_total_kb",
    "memfree": "os_mem_free_kb",
    "active": "os_mem_active_kb",
    "swaptotal": "os_swap_total_kb",
    "swapfree": "os_swap_free_kb",
}
PAGING_FIELDS = {
    "pgpgin": "os_page_ins",
    "pgpgout": "os_page_outs",
    "pswpin": "os_swap_ins",
    "pswpout": "os_swap_outs",
}

# Server variables for the directories whose disk usage is monitored, in addition to the root.
MONITORED_DIRS = ("datadir", "tmpdir")

# Regex fragments. Only a line feed ends a line; any other whitespace separates tokens.
_INLINE_WHITESPACE = r"[^\S\n]"
_FIRST_LINE_START = rf"\A{_INLINE_WHITESPACE}*+"
_ANY_LINE_START = rf"(?dm)^{_INLINE_WHITESPACE}*+"
_NEXT_NUMBER_PATTERN = rf"{_INLINE_WHITESPACE}++(\d{{1,18}})(?!\S)"


@dataclass(frozen=True, eq=False)
class _Parser:
    """The `metrics` expressions for one file type and the intermediate `helpers` columns they use."""

    metrics: dict[str, Column]
    helpers: dict[str, Column] = field(default_factory=dict)


def _extract_matches(pattern: str, group: int) -> Column:
    """Extract a capture group from every matching line, in reverse line order."""
    return reverse(regexp_extract_all("content", lit(pattern), group))


def _get_field_value(name: str, names_col: str, values_col: str) -> Column:
    return parse_unsigned_long(
        expr(f"get({values_col}, int(array_position({names_col}, '{name}')) - 1)")
    )


def _build_stat_parser() -> _Parser:
    pattern = rf"{_FIRST_LINE_START}\S++{_NEXT_NUMBER_PATTERN * len(CPU_TICKS)}"
    metrics = {
        name: regexp_extract("totals", pattern, group).try_cast("bigint")
        for group, name in enumerate(CPU_TICKS, start=1)
    }
    core_count = regexp_count("content", lit(r"(?dm)^cpu\d++(?=\s)")).cast("bigint")
    metrics["os_total_cpu_cores"] = when(col("totals") != "", core_count)
    return _Parser(metrics, {"totals": regexp_extract("content", pattern, 0)})


def _build_loadavg_parser() -> _Parser:
    pattern = rf"{_FIRST_LINE_START}(\d{{1,15}})(?:\.(\d*+))?(?!\S)"
    integer_part = regexp_extract("content", pattern, 1).try_cast("bigint")
    thousandths = rpad(regexp_extract("content", pattern, 2), 3, "0").cast("bigint")
    return _Parser({"os_loadavg_millis": integer_part * 1000 + thousandths})


def _build_meminfo_parser() -> _Parser:
    pattern = rf"{_ANY_LINE_START}(\S++){_NEXT_NUMBER_PATTERN}"
    names = transform(
        _extract_matches(pattern, 1), lambda name: lower(replace(name, lit(":")))
    )
    return _Parser(
        {
            metric: _get_field_value(name, "size_names", "sizes")
            for name, metric in MEMORY_FIELDS.items()
        },
        {"size_names": names, "sizes": _extract_matches(pattern, 2)},
    )


def _build_vmstat_parser() -> _Parser:
    pattern = rf"{_ANY_LINE_START}({'|'.join(PAGING_FIELDS)})(?!\S){_INLINE_WHITESPACE}*+(\S*+)"
    counts = [_get_field_value(name, "count_names", "counts") for name in PAGING_FIELDS]
    is_complete = reduce(operator.and_, map(isnotnull, counts))
    return _Parser(
        {
            metric: when(is_complete, count)
            for metric, count in zip(PAGING_FIELDS.values(), counts)
        },
        {
            "count_names": _extract_matches(pattern, 1),
            "counts": _extract_matches(pattern, 2),
        },
    )


_PARSERS = {
    "stat": _build_stat_parser,
    "loadavg": _build_loadavg_parser,
    "meminfo": _build_meminfo_parser,
    "vmstat": _build_vmstat_parser,
}


def parse_os_metrics(
    captures: DataFrame, file_names: Sequence[str] = tuple(_PARSERS)
) -> DataFrame:
    """Parse the given files in a single scan, returning one row per poll that captured any."""
    helpers, metrics = {}, {}
    for file_name in file_names:
        parser, matches_file = _PARSERS[file_name](), col("file_name") == file_name
        helpers |= {
            name: when(matches_file, value) for name, value in parser.helpers.items()
        }
        metrics |= {
            name: when(matches_file, value) for name, value in parser.metrics.items()
        }
    return (
        captures.filter(col("file_name").isin(*file_names))
        .withColumns(helpers)
        .groupBy("source", "ts")
        .agg(*(F.max(value).alias(name) for name, value in metrics.items()))
    )


def cpu_ticks(captures: DataFrame) -> DataFrame:
    """Parse the first-line CPU ticks and core count from `/proc/stat`; all five are set or none."""
    return parse_os_metrics(captures, ["stat"])


def load_average(captures: DataFrame) -> DataFrame:
    """Parse the one-minute load average from `/proc/loadavg`, truncated to integer thousandths."""
    return parse_os_metrics(captures, ["loadavg"])


def memory_sizes(captures: DataFrame) -> DataFrame:
    """Parse memory and swap sizes from `/proc/meminfo`, using the last valid line per field."""
    return parse_os_metrics(captures, ["meminfo"])


def paging_counters(captures: DataFrame) -> DataFrame:
    """Parse paging and swap counters from `/proc/vmstat`; all four are set or none."""
    return parse_os_metrics(captures, ["vmstat"])


def compute_disk_usage(mounts: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return the path, longest matching mount point and usage percent per poll and `path_role`.

    Blocks reserved for the superuser count neither as used nor as free, as in Unix `df`.
    """
    directories = (
        get_variable_lines(dumps, MONITORED_DIRS)
        .groupBy("source", "ts")
        .agg(
            *(
                expr(
                    f"max_by(raw_value, precedence) FILTER (WHERE name = '{role}') AS {role}"
                )
                for role in MONITORED_DIRS
            )
        )
    )
    used = "(CAST(blocks AS DECIMAL(20, 0)) - bfree)"
    size = f"({used} + bavail)"
    ceil_percent = f"100 * {used} div {size} + if(sign(100 * {used} % {size}) = sign({size}), 1, 0)"
    usage = mounts.groupBy("source", "ts", "mount").agg(
        expr(f"max(if({size} = 0, NULL, {ceil_percent})) AS usage_percent")
    )
    contains_path = (
        "path = mount OR startswith(path, if(mount = '/', mount, mount || '/'))"
    )
    longest_match = f"max_by(struct(mount, usage_percent), length(mount)) FILTER (WHERE {contains_path})"
    return (
        usage.join(directories, ["source", "ts"], "left")
        .withColumn("root", lit("/"))
        .unpivot(usage.columns, ["root", *MONITORED_DIRS], "path_role", "path")
        .groupBy("source", "ts", "path_role", "path")
        .agg(expr(longest_match).alias("deepest"))
        .select("source", "ts", "path_role", "path", "deepest.*")
    )
