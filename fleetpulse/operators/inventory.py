"""Server inventory: the history of each server's version, host name, directories and SQL mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.catalog import Catalog
from fleetpulse.functions.text import stripped
from fleetpulse.operators.readings import (
    ATTRIBUTES,
    get_variable_lines,
    deduplicate_lines,
)
from fleetpulse.operators.runs import runs, with_previous_run

ATTRIBUTE_KEY = ["source", "name"]


def extract_attribute_readings(dumps: DataFrame, catalog: Catalog) -> DataFrame:
    """Extract each poll's attributes, dropping empty values except `sql_mode`, which may be empty."""
    names = [name for name in ATTRIBUTES if name not in catalog.settings]
    return (
        deduplicate_lines(get_variable_lines(dumps, names))
        .select("source", "ts", "name", stripped("raw_value").alias("attribute_value"))
        .filter("attribute_value <> '' OR attribute_value = '' AND name = 'sql_mode'")
    )


def build_attribute_periods(readings: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods per attribute. Each reading represents `polls` polls."""
    value_runs = runs(readings, ATTRIBUTE_KEY, "attribute_value", {"polls": "sum"})
    next_runs = value_runs.selectExpr(
        *ATTRIBUTE_KEY, "prev_ts AS last_ts", "first_ts AS valid_to"
    )
    return (
        with_previous_run(value_runs, ATTRIBUTE_KEY, previous_value="attribute_value")
        .join(next_runs, [*ATTRIBUTE_KEY, "last_ts"], "left")
        .selectExpr(
            *(
                *ATTRIBUTE_KEY,
                "first_ts AS valid_from",
                "attribute_value",
                "previous_value",
            ),
            *("last_ts AS last_seen", "valid_to", "polls"),
        )
    )


def get_current_attributes(periods: DataFrame) -> DataFrame:
    """Pivot the current values to one row per source, with a column for each attribute."""
    current = periods.filter("valid_to IS NULL").groupBy("source")
    return current.pivot("name", list(ATTRIBUTES)).agg(F.max("attribute_value"))
