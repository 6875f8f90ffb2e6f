"""Read metric history exported as delimited text by individual installations.

Each server's files are under `<folder>/source=<name>/`, with the name URL-encoded if needed. Each
file has a header with `id`, `ts` and that server's metrics, in any order. Timestamps are UTC unless
they specify a time zone. An empty field, `NULL` or `\\N` is read as null. Files may be compressed;
gzip files are not splittable, so each is read by a single task.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    split,
    transform,
    trim,
    try_url_decode,
)
from pyspark.sql.types import StructType

from fleetpulse.catalog import (
    SNAPSHOT_COLUMNS,
    UNSIGNED_SETTINGS,
    column_name,
    metric_type,
)
from fleetpulse.config import collect_config
from fleetpulse.functions.text import quoted, string_array_literal, text_literal
from fleetpulse.operators.schema import empty_frame
from fleetpulse.session import materialized, staged
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.store import PARQUET_OPTIONS
from fleetpulse.sources.tables import REJECTED_LINES

logger = logging.getLogger(__name__)

MISSING_VALUES = ("", "NULL", "\\N")

# Within these limits (about 100 MB each), headers are broadcast to avoid shuffling the lines.
MAX_BROADCAST_BLOCKS = 250_000
MAX_BROADCAST_NAMES = 2_000_000

_BLOCK_KEY = ["_file", "_block"]
_HEADER_PATTERN = r"(?i)^(?=.*\bid\b)(?=.*\bts\b)"
_TIMEZONE_PATTERN = text_literal(r":\d\d(\.\d+)? ?(Z|UTC|[+-]\d\d(:?\d\d)?)$")

_IS_READABLE = f"""
    array_contains({string_array_literal(["", *SNAPSHOT_COLUMNS])}, name)
    OR array_contains({string_array_literal(MISSING_VALUES)}, text)
    OR text RLIKE '^-?[0-9]{{1,20}}$' AND (
        try_cast(text AS BIGINT) IS NOT NULL
        OR array_contains({string_array_literal(UNSIGNED_SETTINGS)}, name)
    )
"""
_REJECTION_REASON = f"""
    CASE WHEN _names IS NULL THEN 'no_header'
         WHEN size(_fields) <> size(_names) THEN 'wrong_field_count'
         WHEN ts IS NULL OR id IS NULL THEN 'bad_key'
         WHEN array_contains(zip_with(_names, _fields, (name, text) -> {_IS_READABLE}), false)
             THEN 'not_a_number' END
"""


@dataclass(frozen=True, eq=False)
class Exports:
    """The `snapshots` parsed from valid lines, and the `rejected` lines with their reasons."""

    snapshots: DataFrame
    rejected: DataFrame


def read_exports(spark: SparkSession, folder: str, delimiter: str = "\t") -> Exports:
    """Read all exports into one table. Metrics missing from a file are null in its rows."""
    if not any(
        name.startswith("source=") for name in FileSystem(spark, folder).names()
    ):
        logger.warning("%s has no folder named source=<name>", folder)
        schemas = ("source string, ts timestamp, id bigint", REJECTED_LINES.columns)
        return Exports(
            *(empty_frame(spark, StructType.fromDDL(ddl)) for ddl in schemas)
        )
    fields = transform(split("_line", re.escape(delimiter)), lambda field: trim(field))
    is_header = lower("value").contains("id") & col("value").rlike(_HEADER_PATTERN)
    lines = (
        spark.read.schema("value string, source string")
        .text(folder)
        .filter("value <> ''")
        .select(
            coalesce(try_url_decode("source"), "source", lit("")).alias("source"),
            col("value").alias("_line"),
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block"),
            is_header.alias("_is_header"),
        )
    )

    # Replicate the header to each file block so that large files can be parsed in parallel.
    headers = materialized(
        lines.selectExpr(*_BLOCK_KEY, "if(_is_header, _line, NULL) AS _line")
        .distinct()
        .groupBy(_BLOCK_KEY)
        .agg(F.max(transform(fields, lambda name: lower(name))).alias("_names"))
        .withColumn("_names", F.max("_names").over(Window.partitionBy("_file")))
        .withColumn("_layout", expr("unhex(sha2(coalesce(to_json(_names), ''), 256))"))
    )
    exported_columns = collect_config(
        headers.select(explode("_names")).distinct(), "exported columns"
    )
    metrics = sorted({name for (name,) in exported_columns} - {"", *SNAPSHOT_COLUMNS})
    lines_with_header = _with_header(lines.filter("NOT _is_header"), headers, metrics)
    parsed = staged(
        _parse_lines(lines_with_header.withColumn("_fields", fields), metrics),
        **PARQUET_OPTIONS,
    )
    rejected = (
        parsed.filter("_reason IS NOT NULL")
        .select("source", "_line", "_reason")
        .distinct()
    )
    return Exports(
        parsed.filter("_reason IS NULL").drop("_reason", "_line"),
        rejected.toDF("source", "line", "reason"),
    )


def _with_header(
    lines: DataFrame, headers: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add each line's header (`_names`) and the field indices of id, ts and `metrics` (`_places`).

    Many files share the same header, so headers are deduplicated before broadcasting.
    """
    indices_expr = f"transform({string_array_literal(['id', 'ts', *metrics])}, n -> array_position(_names, n) - 1)"
    layouts = (
        headers.select("_layout", "_names")
        .distinct()
        .selectExpr("*", f"{indices_expr} AS _places")
    )
    blocks = headers.drop("_names")
    name_count = layouts.count() * (len(metrics) + 2)
    if name_count <= MAX_BROADCAST_NAMES and blocks.count() <= MAX_BROADCAST_BLOCKS:
        return lines.join(broadcast(blocks), _BLOCK_KEY).join(
            broadcast(layouts), "_layout"
        )
    return lines.join(headers.selectExpr("*", f"{indices_expr} AS _places"), _BLOCK_KEY)


def _parse_lines(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse lines into one column per metric. Malformed lines keep their text and a `_reason`."""

    def field_expr(index: int) -> str:
        return f"get(_fields, int(_places[{index}]))"

    ts_with_zone = (
        f"{field_expr(1)} || if({field_expr(1)} RLIKE {_TIMEZONE_PATTERN}, '', 'Z')"
    )
    key_exprs = (
        f"try_cast({field_expr(0)} AS BIGINT) AS id",
        f"try_cast({ts_with_zone} AS TIMESTAMP) AS ts",
    )
    metric_exprs = (
        f"try_cast({field_expr(index)} AS {metric_type(name).simpleString()}) AS {quoted(column_name(name))}"
        for index, name in enumerate(metrics, 2)
    )
    return (
        lines.selectExpr("*", *key_exprs)
        .withColumn("_reason", expr(_REJECTION_REASON))
        .selectExpr(
            "source",
            "ts",
            "id",
            "_reason",
            "nvl2(_reason, _line, NULL) AS _line",
            *metric_exprs,
        )
    )
