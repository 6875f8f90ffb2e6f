"""Helpers to run DuckDB SQL on Parquet tables and compare results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 0
) -> None:
    """Assert equal rows in any order. Floats may differ by `tolerance`, relative or absolute."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema((field.name, field.type) for field in actual.schema)
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field in schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if tolerance and pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        both_null = pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        mismatches = np.flatnonzero(~(matches | both_null))
        if len(mismatches):
            row = (
                actual.slice(mismatches[0], 1)
                .select(range(min(4, len(schema))))
                .to_pylist()
            )
            raise AssertionError(
                f"{field.name} differs in {len(mismatches)} rows, first at {row}: "
                f"{actual_col[mismatches[0]].as_py()!r} instead of {expected_col[mismatches[0]].as_py()!r}"
            )
