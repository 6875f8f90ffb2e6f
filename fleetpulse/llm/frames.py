"""DataFrame helpers for global row indexing and passing input columns through an operator."""

from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from fleetpulse.functions.text import quoted
from fleetpulse.session import staged

# `monotonically_increasing_id` puts the row number in these low bits and the partition id above.
_ROW_BITS = 33

# Broadcast the offset table (two longs per file) up to this many files; shuffle join beyond that.
_MAX_BROADCAST_FILES = 2_000_000

_PASSTHROUGH_PREFIX = "in:"


def with_row_index(rows: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Add a zero-based row index sorted by `order_by`. Collects only one count per partition."""
    sorted_df = staged(
        rows.orderBy(order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (counts.get(p, 0) for p in range(max(counts, default=0))), initial=0
    )
    offset = lit(list(partition_offsets)).cast("array<long>")[partition_id]
    return sorted_df.withColumn(index_col, offset + col(index_col) % 2**_ROW_BITS)


def with_file_order_index(rows: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index in Parquet file order, regardless of Spark's read order.

    This recovers the order of a table that was written sorted, without sorting it again. Input not
    read directly from Parquet is staged first, and filtered input leaves gaps in the index. Only
    one count per file is collected.
    """

    def with_file_metadata(rows: DataFrame) -> DataFrame:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns(
            {"_file": metadata["file_path"], index_col: metadata["row_index"]}
        )

    try:
        indexed_df = with_file_metadata(rows)
    except AnalysisException:
        indexed_df = with_file_metadata(staged(rows))
    counts = (
        indexed_df.groupBy("_file", xxhash64("_file"))
        .agg(F.max(index_col) + 1)
        .collect()
    )
    # Spark zero-pads part file numbers to five digits, so longer names must sort last.
    counts.sort(key=lambda row: (len(row[0]), row[0]))
    file_offsets = list(accumulate((count for _, _, count in counts), initial=0))[:-1]
    columns = {
        "_file": [file_hash for _, file_hash, _ in counts],
        "_before": file_offsets,
    }
    table = pa.table(columns, schema=pa.schema(dict.fromkeys(columns, pa.int64())))
    offsets_df = rows.sparkSession.createDataFrame(table)
    offsets_df = (
        broadcast(offsets_df) if len(counts) <= _MAX_BROADCAST_FILES else offsets_df
    )
    return (
        indexed_df.withColumn("_file", xxhash64("_file"))
        .join(offsets_df, "_file", "left")
        .withColumn(index_col, col("_before") + col(index_col))
        .drop("_file", "_before")
    )


def with_passthrough_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select all input columns, prefixed to avoid name collisions, followed by `columns`."""
    aliases = {
        name: _PASSTHROUGH_PREFIX + quote(name).replace(".", "%2E")
        for name in rows.columns
    }
    return rows.select(
        *(col(quoted(old)).alias(new) for old, new in aliases.items()), *columns
    )


def passthrough_col(name: str) -> Column:
    """Return a passthrough column by its unprefixed name."""
    return col(_PASSTHROUGH_PREFIX + name)


def restore_passthrough_columns(
    rows: DataFrame, *result_cols: str, **computed_cols: Column
) -> DataFrame:
    """Restore passthrough column names and add result columns, replacing any of the same name."""
    columns = {}
    for column in rows.columns:
        if column.startswith(_PASSTHROUGH_PREFIX):
            name = unquote(column.removeprefix(_PASSTHROUGH_PREFIX))
            columns[name.lower()] = col(column).alias(name)
    columns |= {name: col(name) for name in result_cols}
    columns |= {name: column.alias(name) for name, column in computed_cols.items()}
    return rows.select(*columns.values())
