"""Reshape rollups for tools that do not support the wide, column-per-metric format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, expr

from fleetpulse.catalog import Catalog
from fleetpulse.functions.numeric import decimal_divide
from fleetpulse.functions.text import collect_ordered_list, quoted, string_array_literal
from fleetpulse.functions.times import WEEK, period_of
from fleetpulse.operators.charts import MISSING_POINT_CHAR
from fleetpulse.operators.samples import RATE_PLACES, diff_of

_VALUE_TYPE = f"DECIMAL({20 + RATE_PLACES}, {RATE_PLACES})"


def to_long(rollups: DataFrame, catalog: Catalog) -> DataFrame:
    """Unpivot each rollup row into one row per value, delta or rate, without loss of precision.

    Rates use decimal division after the unpivot, so the division is compiled only once.
    """
    diff_cols = [diff_of(metric) for metric in catalog.differenced]
    value_cols = [*map(quoted, catalog.metrics), *diff_cols, *diff_cols]
    names = [
        *catalog.metrics,
        *(
            f"{metric}{suffix}"
            for suffix in ("_diff", "_psec")
            for metric in catalog.differenced
        ),
    ]
    rate = decimal_divide("bigint(amount)", "ts_diff_seconds", RATE_PLACES)
    is_rate = f"position >= {len(value_cols) - len(diff_cols)}"
    return rollups.selectExpr(
        *("source", "ts", "id", "ts_diff_seconds"),
        f"posexplode(array({', '.join(value_cols)})) AS (position, amount)",
    ).selectExpr(
        "source",
        "ts",
        f"{string_array_literal(names)}[position] AS variable_name",
        "id",
        f"if({is_rate}, CAST({rate} AS {_VALUE_TYPE}), CAST(amount AS {_VALUE_TYPE})) AS variable_value",
    )


def build_metric_history(hourly_rollups: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per source and metric, with comma-separated hourly values in time order.

    Values are concatenated in two stages, per week and then per metric. This limits each group
    to one week of a source's rows or to the contents of one output string.
    """
    metric_values = expr(
        f"array({', '.join(f'string({quoted(name)})' for name in catalog.metrics)})"
    )
    weekly_history_sql = f"""
        inline(transform({string_array_literal(catalog.metrics)}, (name, i) -> struct(
            name AS variable_name,
            array_join(transform(rows, row -> row[i]), ',', '{MISSING_POINT_CHAR}') AS piece
        )))
    """
    weekly_df = hourly_rollups.groupBy(
        "source", expr(f"{period_of('ts', WEEK)} AS week")
    ).agg(
        F.min("id").alias("id"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        count("*").alias("hours"),
        collect_ordered_list(metric_values, "ts").alias("rows"),
    )
    return (
        weekly_df.selectExpr("* EXCEPT (rows)", weekly_history_sql)
        .groupBy("source", "variable_name")
        .agg(
            F.min("id").alias("id"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
            F.sum("hours").alias("hours"),
            array_join(collect_ordered_list("piece", "week"), ",").alias("history"),
        )
    )
