"""Reconcile stored rows with recomputed rows, writing only the differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetpulse.session import materialized
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import Table


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (removed, added) rows from `old_df` to `new_df`, with the columns of `old_df`."""
    columns = old_df.columns
    signed_df = old_df.selectExpr("*", "-1 AS _vote").union(
        new_df.select(*columns, lit(1))
    )
    changes_df = (
        signed_df.groupBy(columns)
        .agg(F.sum("_vote").alias("_vote"))
        .filter("_vote <> 0")
    )
    changes_df = materialized(changes_df)
    return changes_df.filter("_vote < 0").drop("_vote"), changes_df.filter(
        "_vote > 0"
    ).drop("_vote")


def apply_row_changes(
    store: Store,
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    apart: str = "false",
) -> None:
    """Replace the stored rows `old_df` with `new_df`, skipping unchanged rows."""
    if store.has_files(table):
        removed_df, new_df = diff_rows(old_df, new_df)
        store.delete(table, removed_df, apart)
    store.append(table, new_df, apart)
