"""Schema evolution: align tables with the current set of metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit
from pyspark.sql.types import StructType

from fleetpulse.catalog import (
    COUNTER,
    SNAPSHOT_COLUMNS,
    Catalog,
    column_name,
    custom_columns,
    parse_custom_id,
    reported_name,
)
from fleetpulse.config import CustomQuery
from fleetpulse.functions.text import quoted, string_array_literal
from fleetpulse.operators.readings import with_clean_name
from fleetpulse.session import materialized

# Discovered metrics get a column until a store reaches this limit. The rest are stored in long
# format, so one misbehaving server cannot block the fleet's ingestion or make the schema too wide.
MAX_METRICS = 1_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike with `createDataFrame`, the optimizer knows it is empty."""
    row = lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Conform `df` to `schema`: add missing columns as null, drop extra columns and cast types."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_types = {field.name: field.dataType for field in df.schema}
    if list(input_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    columns = []
    for field in schema:
        name = quoted(field.name)
        if input_types.get(field.name) == field.dataType:
            columns.append(name)
        else:
            value = name if field.name in input_types else "NULL"
            columns.append(
                f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"
            )
    return df.selectExpr(*columns)


def discover_reported_metrics(
    dumps: DataFrame, existing_cols: Iterable[str] = (), max_metrics: int = MAX_METRICS
) -> list[str]:
    """Return reported status names in `existing_cols`, then new ones that fit `max_metrics`.

    Each group is ordered by descending frequency. Raw names are aggregated first, so only distinct
    names are normalized rather than every line.
    """
    known_names = set(map(reported_name, existing_cols))
    raw_name_counts = (
        dumps.filter("dump_kind = 'status'")
        .groupBy("dump_kind", "variable_name")
        .agg(count("*").alias("lines"))
    )
    ranked_rows = (
        with_clean_name(materialized(raw_name_counts))
        .filter(
            col("name").rlike(r"\A[a-z0-9_]+\z") & ~col("name").isin(*SNAPSHOT_COLUMNS)
        )
        .groupBy("name")
        .agg(F.sum("lines").alias("lines"))
        .withColumn(
            "is_new",
            expr(
                f"NOT array_contains({string_array_literal(['', *known_names])}, name)"
            ),
        )
        .orderBy("is_new", desc("lines"), "name")
        .limit(max(max_metrics, len(known_names)))
        .collect()
    )
    new_names = [row.name for row in ranked_rows if row.is_new][
        : max(max_metrics - len(known_names), 0)
    ]
    return [row.name for row in ranked_rows if not row.is_new] + new_names


def wanted_metrics(
    catalog: Catalog,
    reported_names: Iterable[str],
    custom_queries: Iterable[CustomQuery],
) -> Catalog:
    """Extend the catalog with counters for uncatalogued status names and every custom query."""
    extra_metrics = [
        *map(column_name, reported_names),
        *custom_columns(q.custom_id for q in custom_queries),
    ]
    return Catalog({**dict.fromkeys(extra_metrics, COUNTER), **catalog.kinds})


def upgrade_catalog(stored: Catalog, target: Catalog) -> Catalog:
    """Merge `target` into `stored`, dropping only the columns of deleted custom queries."""
    retained_kinds = {
        name: kind
        for name, kind in stored.kinds.items()
        if parse_custom_id(name) is None
    }
    return Catalog({**retained_kinds, **target.kinds})
