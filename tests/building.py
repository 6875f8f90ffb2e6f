"""Builders for small test tables. Times are whole or fractional seconds after `START`, a Monday."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse import History
from fleetpulse.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86400

FACTS_SCHEMA = "source string, ts timestamp, in_maintenance boolean"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def convert_value(field: pa.Field, value: object) -> object:
        return (
            at(value)
            if pa.types.is_timestamp(field.type) and value is not None
            else value
        )

    records = [
        {
            field.name: convert_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables except snapshots and return the path. Omitted tables are empty."""
    data_dir.mkdir()
    for name, ddl in {**INPUT_SCHEMAS, "host_facts": FACTS_SCHEMA}.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_snapshot_table(metrics: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build snapshots from (source, time, id, *values) rows for the space-separated `metrics`."""
    columns = ["source string, ts timestamp, id bigint, loaded_at timestamp"]
    columns += [f"`{name}` bigint" for name in metrics.split()]
    return make_arrow_table(
        ", ".join(columns), ((*row[:3], row[1], *row[3:]) for row in rows)
    )


def make_history(
    spark: SparkSession, metrics: str, rows: Iterable[Sequence]
) -> History:
    return History.of(spark.createDataFrame(make_snapshot_table(metrics, rows)))


def collect_sorted(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect space-separated `columns` as sorted tuples, with times as seconds after `START`."""
    table = (df.select(*columns.split()) if columns else df).toArrow()

    def normalize_value(value: object) -> object:
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    return sort_rows(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


RANDOM_METRICS = "questions threads_running max_connections"


def random_snapshots(seed: int, count: int = 240) -> list[tuple]:
    """Generate `RANDOM_METRICS` rows with counter resets, nulls, multi-day gaps and source skew."""
    rng = random.Random(seed)
    rows = []
    for source, size in (
        ("busy", count // 2),
        ("Busy", count // 3),
        ("", count // 6),
        ("once", 1),
    ):
        ts, questions, running = rng.randrange(DAY), 0, 0
        for snapshot_id in range(1, size + 1):
            ts += rng.choices([1, 298, 900, 3 * HOUR, 2 * DAY], [5, 50, 25, 18, 2])[0]
            questions = rng.randrange(1000) + (0 if rng.random() < 0.05 else questions)
            running = rng.randrange(10) if rng.random() < 0.25 else running
            values = (questions, running, rng.choices([100, 200], [9, 1])[0])
            values = (None if rng.random() < 0.04 else value for value in values)
            rows.append((source, ts, snapshot_id, *values))
    return rows
