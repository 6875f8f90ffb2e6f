"""Fleet-wide configuration: alert rules, custom queries and charts.

Configuration determines the query plan, so it is the only data collected to the driver. Its row
count is validated on load, which also makes it safe to broadcast.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit

MAX_CONFIG_ROWS = 20_000

# Alert levels in ascending order of severity.
ERROR_LEVELS = ("debug", "info", "warning", "error", "critical")

# Maps each custom chart type to the suffix of the report column it plots.
_CHART_TYPE_SUFFIXES = {"value": "", "value_psec": "_psec", "time": "_time"}


@dataclass(frozen=True)
class Rule:
    """An alert rule. Both conditions are Spark SQL expressions; an empty one is always true."""

    rule_id: int
    report_condition: str = ""
    host_condition: str = ""
    description: str | None = None
    error_level: str = "error"
    delay_minutes: int = 0
    repetitive: bool = False
    enabled: bool = True

    @property
    def urgency(self) -> int:
        """Severity rank, where higher is more severe. Unknown levels rank lowest."""
        return (
            ERROR_LEVELS.index(self.error_level)
            if self.error_level in ERROR_LEVELS
            else -1
        )


@dataclass(frozen=True)
class CustomQuery:
    """A user-defined query whose scalar numeric result is stored with every poll."""

    custom_id: int
    query_text: str = ""
    description: str | None = None
    chart_type: str = "value"
    chart_order: int = 0
    enabled: bool = True

    @property
    def series(self) -> str | None:
        """The report column to plot, or None if the query has no chart."""
        suffix = _CHART_TYPE_SUFFIXES.get(self.chart_type)
        return None if suffix is None else f"custom_{self.custom_id}{suffix}"

    @property
    def label(self) -> str | None:
        return (
            None
            if self.description is None
            else f"{self.description} [{self.chart_type}]"
        )


@dataclass(frozen=True)
class Chart:
    """A line chart or heatmap of report columns, with its position in each page layout."""

    chart: str
    series: Sequence[str | None]
    chart_kind: str = "line"
    from_zero: bool = True
    to_100: bool = False
    brief_section: str | None = None
    brief_slot: int | None = None
    full_slot: int | None = None


def collect_config(
    df: DataFrame, config_name: str, max_rows: int = MAX_CONFIG_ROWS
) -> list[Row]:
    """Collect a config table to the driver, raising ValueError if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{config_name}: more than {max_rows} entries")
    return rows


def create_lookup_table(
    spark: SparkSession, entries: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from config entries and mark it for broadcast joins."""
    entries = list(entries)
    if len(entries) > MAX_CONFIG_ROWS:
        raise ValueError(f"a lookup table may have at most {MAX_CONFIG_ROWS} rows")
    parsed_entries = from_json(lit(json.dumps(entries)), f"array<struct<{schema}>>")
    return broadcast(spark.range(0, 1, numPartitions=1).select(inline(parsed_entries)))
