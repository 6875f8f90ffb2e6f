"""Custom metrics: results of user-defined queries, validated and cast to integers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, regexp_extract, size, struct, when

from fleetpulse.config import CustomQuery
from fleetpulse.functions.text import stripped

_INTEGER_PART_PATTERN = r"\A(-?\d{1,18})(?:\.\d+)?\z"


def validate_results(results: DataFrame, queries: Iterable[CustomQuery]) -> DataFrame:
    """Return one row per poll and enabled query, with its validation `outcome`, value and run time.

    A valid result is a single numeric or null cell. Fractional values are truncated toward zero.
    """
    enabled_ids = [query.custom_id for query in queries if query.enabled]
    rows = col("result_rows")
    first_row = get(rows, 0)
    cell = get(first_row, 0)
    is_single_cell = (size(rows) == 1) & first_row.isNotNull() & (size(first_row) == 1)
    value = regexp_extract(stripped(cell), _INTEGER_PART_PATTERN, 1).try_cast("bigint")
    outcome = (
        when(rows.isNull(), "failed")
        .when(~is_single_cell, "bad_shape")
        .when(cell.isNotNull() & value.isNull(), "not_number")
        .otherwise("ok")
    )
    is_valid = col("outcome") == "ok"
    result = struct(
        "outcome",
        when(is_valid, value).alias("custom_value"),
        when(is_valid, col("elapsed_ms")).alias("custom_time"),
    )
    return (
        results.filter(col("custom_id").isin(enabled_ids))
        .withColumn("outcome", outcome)
        .groupBy("ts", "source", "custom_id")
        .agg(F.max(result).alias("result"))
        .select("source", "ts", "custom_id", "result.*")
    )


def get_rejected_results(validated_results: DataFrame) -> DataFrame:
    """Return the results that failed validation, with the rejection `reason`."""
    return validated_results.filter("outcome <> 'ok'").selectExpr(
        "source", "ts", "custom_id", "outcome AS reason"
    )


def to_custom_readings(validated_results: DataFrame) -> DataFrame:
    """Convert validated results to readings named `custom_<id>` and `custom_<id>_time`."""
    name_sql = "'custom_' || string(custom_id)"
    return validated_results.selectExpr(
        "source",
        "ts",
        f"stack(2, {name_sql}, custom_value, {name_sql} || '_time', custom_time) AS (name, reading)",
    )


def unpivot_custom_metrics(report: DataFrame, custom_ids: Iterable[int]) -> DataFrame:
    """Unpivot each report row into one row per custom query, with its value, rate and run time."""
    entry_schema = "custom_id: BIGINT, custom_value: BIGINT, custom_psec: DOUBLE, custom_time: BIGINT"
    entries_sql = ", ".join(
        f"CAST(({n}L, `custom_{n}`, `custom_{n}_psec`, `custom_{n}_time`) AS STRUCT<{entry_schema}>)"
        for n in custom_ids
    )
    return report.selectExpr(
        "*", f"inline(CAST(array({entries_sql}) AS ARRAY<STRUCT<{entry_schema}>>))"
    )
