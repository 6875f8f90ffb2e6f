"""Parse status and variable dumps into integer readings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    max_by,
    when,
)

from fleetpulse.catalog import (
    UNSIGNED_SETTINGS,
    Catalog,
    parse_custom_id,
    reported_name,
)
from fleetpulse.functions.text import stripped, text_literal
from fleetpulse.operators.replication import MASTER_METRICS, REPLICA_METRICS

READING_TYPE = "decimal(20,0)"

# Status variables that are never stored.
IGNORED_PREFIXES = ("ssl_", "ndb_")
IGNORED_NAMES = ("last_query_cost", "rpl_status")

# Descriptive server variables that are stored as text.
ATTRIBUTES = ("hostname", "datadir", "tmpdir", "version", "sql_mode")

# Numeric codes for enum strings: shared by all variables, and specific to one variable.
ENUM_VALUES = {
    "off": 0,
    "no": 0,
    "not started": 0,
    "on": 1,
    "yes": 1,
    "started": 1,
    "demand": 2,
}
ENUM_VALUES_BY_NAME = {
    "concurrent_insert": {"never": 0, "auto": 1, "always": 2},
    "delay_key_write": {"all": 2},
}

_IGNORED_NAME_PATTERN = (
    rf"\A(?:{'|'.join(IGNORED_PREFIXES)}|(?:{'|'.join(IGNORED_NAMES)})\z)"
)
_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def is_dumped(metric: str) -> bool:
    """Return whether a metric is sourced from the status and variable dumps."""
    has_other_source = metric.startswith("os_") or metric in (
        *MASTER_METRICS,
        *REPLICA_METRICS,
    )
    return not has_other_source and parse_custom_id(metric) is None


def with_clean_name(dumps: DataFrame, variables: Iterable[str] = ()) -> DataFrame:
    """Add a normalized `name` for non-ignored status lines and `variables`; null otherwise."""
    kind, name = col("dump_kind"), col("_name")
    is_selected = when(kind == "status", ~name.rlike(_IGNORED_NAME_PATTERN)).when(
        kind == "variables", name.isin(list(map(reported_name, variables)))
    )
    normalized_df = dumps.withColumn("_name", lower(stripped("variable_name")))
    return normalized_df.withColumn("name", when(is_selected, name))


def dump_lines(dumps: DataFrame, variables: Iterable[str] = ()) -> DataFrame:
    """Return dump lines with a normalized `name` and a `precedence` for deduplication.

    Ignored status lines and variables not in `variables` are kept with a null name and value, so
    a poll with no selected lines still appears in the output.
    """
    return with_clean_name(dumps, variables).selectExpr(
        "source",
        "ts",
        "name",
        f"line_no + if(dump_kind = 'variables', {2**32}L, 0L) AS precedence",
        "if(name IS NULL, NULL, variable_value) AS raw_value",
    )


def get_status_lines(dumps: DataFrame) -> DataFrame:
    return dump_lines(dumps.filter("dump_kind = 'status'")).filter("name IS NOT NULL")


def get_variable_lines(dumps: DataFrame, names: Iterable[str]) -> DataFrame:
    return dump_lines(dumps.filter("dump_kind = 'variables'"), names).filter(
        "name IS NOT NULL"
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep one value per poll and name, preferring settings to status lines, then the last line."""
    return (
        lines.groupBy("ts", "source", "name")
        .agg(max_by("raw_value", "precedence").alias("raw_value"))
        .select("source", "ts", "name", "raw_value")
    )


def extract_status_values(dumps: DataFrame) -> DataFrame:
    """Return each poll's status variables as text, excluding ignored variables."""
    return deduplicate_lines(get_status_lines(dumps))


def extract_setting_values(dumps: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each poll's catalogued settings and text attributes, with an `is_attribute` flag."""
    attributes = [name for name in ATTRIBUTES if name not in catalog.settings]
    lines = get_variable_lines(dumps, [*catalog.settings, *attributes])
    return deduplicate_lines(lines).select(
        "source",
        "ts",
        "name",
        col("name").isin(attributes).alias("is_attribute"),
        "raw_value",
    )


def _lookup_enum_value(enum_values: dict[str, int], text: Column) -> Column:
    return create_map(*(lit(part) for entry in enum_values.items() for part in entry))[
        text
    ]


def normalize_values(df: DataFrame) -> DataFrame:
    """Parse `raw_value` into an integer `reading` and an `outcome`: 'ok', 'empty' or 'rejected'.

    Fractions are rounded half away from zero.
    """
    text = col("_text")
    variable_enum_lookups = (
        when(col("name") == name, _lookup_enum_value(enum_values, text))
        for name, enum_values in ENUM_VALUES_BY_NAME.items()
    )
    reading = when(text.rlike(_NUMBER_PATTERN), text.try_cast(READING_TYPE)).otherwise(
        coalesce(_lookup_enum_value(ENUM_VALUES, text), *variable_enum_lookups).cast(
            READING_TYPE
        )
    )
    outcome = (
        when(col("reading").isNotNull(), "ok")
        .when(text != "", "rejected")
        .otherwise("empty")
    )
    return (
        df.withColumn("_text", lower(stripped("raw_value")))
        .withColumn("reading", reading)
        .withColumn("outcome", outcome)
        .drop("_text")
    )


def extract_readings(dumps: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one normalized reading per poll and status variable or catalogued setting.

    A poll's excluded lines collapse into a single empty reading with a null name.
    """
    return normalize_values(deduplicate_lines(dump_lines(dumps, catalog.settings)))


def _matches_metric_name(metrics: Iterable[str]) -> Column:
    return expr(
        f"name IN ({', '.join(map(text_literal, ['', *map(reported_name, metrics)]))})"
    )


def _rejection_reason(metrics: Iterable[str]) -> Column:
    is_bigint = _matches_metric_name(sorted(set(metrics) - set(UNSIGNED_SETTINGS)))
    overflows = (
        is_bigint & (col("outcome") == "ok") & col("reading").try_cast("long").isNull()
    )
    reason = when(stripped("raw_value").rlike(_NUMBER_PATTERN), "too_large").otherwise(
        "not_a_number"
    )
    return when((col("outcome") == "rejected") | overflows, reason)


def _quarantine_readings(readings: DataFrame, reason: Column) -> DataFrame:
    flagged_df = readings.select(
        "source", "ts", "name", "raw_value", reason.alias("reason")
    )
    return flagged_df.filter("reason IS NOT NULL")


def get_rejected_readings(
    readings: DataFrame, metrics: Iterable[str] = ()
) -> DataFrame:
    """Return invalid readings with their raw value and a rejection `reason`.

    Includes readings of `metrics` that overflow the metric's column type.
    """
    return _quarantine_readings(readings, _rejection_reason(metrics))


def _unstorable_reason(metrics: Sequence[str]) -> Column:
    is_extra = (col("outcome") == "ok") & ~_matches_metric_name(
        filter(is_dumped, metrics)
    )
    return _rejection_reason(metrics).when(is_extra, "no_column")


def get_unstorable_readings(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return rejected readings, plus valid readings not in `metrics` with reason 'no_column'."""
    return _quarantine_readings(readings, _unstorable_reason(metrics))


def validate_lines(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Normalize the output of `dump_lines` and add a `reason` to unstorable lines.

    As in `deduplicate_lines`, a line with no line number is treated as having a null value.
    """
    masked_df = lines.withColumn("raw_value", expr("nvl2(precedence, raw_value, NULL)"))
    return normalize_values(masked_df).withColumn("reason", _unstorable_reason(metrics))


def get_extra_readings(unstorable_df: DataFrame) -> DataFrame:
    """Return the valid readings from `get_unstorable_readings` as numbers in long format."""
    extra_df = unstorable_df.filter("reason = 'no_column'")
    return normalize_values(extra_df).select("source", "ts", "name", "reading")
