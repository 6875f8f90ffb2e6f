"""Input and output helpers shared by the built-in queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.catalog import parse_custom_id
from fleetpulse.history import History
from fleetpulse.session import create_scratch_dir
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.store import Layout, Store


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the snapshot history with all metrics."""
    return History.of(Inputs(spark, data_dir).table("snapshots"))


def read_reported_history(spark: SparkSession, data_dir: str) -> History:
    """Read the history, dropping columns of deleted custom queries if `custom_queries` exists."""
    inputs = Inputs(spark, data_dir)
    history = read_history(spark, data_dir)
    if not inputs.has("custom_queries"):
        return history
    valid_ids = {None, *(query.custom_id for query in inputs.custom_queries())}
    return history.only(
        name for name in history.catalog.metrics if parse_custom_id(name) in valid_ids
    )


def filter_history(history: History, condition: str) -> History:
    return replace(history, snapshots=history.snapshots.filter(condition))


def open_store(
    inputs: Inputs, folder: str | None = None, layout: Layout = Layout()
) -> Store:
    """Open a store in `folder` or a new scratch directory. An existing store keeps its layout."""
    return Store(
        inputs.spark, folder or create_scratch_dir(inputs.spark, "store"), layout
    )


@contextmanager
def writing(
    inputs: Inputs, folder: str | None = None, layout: Layout = Layout()
) -> Iterator[Store]:
    """Yield a store from `open_store` and commit it if the block exits without an exception."""
    store = open_store(inputs, folder, layout)
    yield store
    store.commit()


def select_output_columns(
    df: DataFrame, columns: Sequence[str], full: bool
) -> DataFrame:
    """Select `columns`, filling missing ones with nulls, or return all columns if `full` is set."""
    existing_columns = set(df.columns)

    def build_select_expr(name: str) -> str:
        data_type = "DOUBLE" if name.endswith("_psec") else "BIGINT"
        return (
            name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
        )

    return df if full else df.selectExpr(*map(build_select_expr, columns))


def add_suffixes(metrics: Sequence[str], *suffixes: str) -> list[str]:
    return [metric + suffix for suffix in suffixes for metric in metrics]
