"""Detect runs of consecutive equal values (gaps and islands), e.g. a server's master or version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lag, when

from fleetpulse.operators.timeline import with_day
from fleetpulse.session import materialized


def runs(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Return one row per key and run of consecutive equal values in the non-null `value_col`.

    A run spans `first_ts` to `last_ts`, and `prev_ts` is the `last_ts` of the previous run.
    `aggregations` maps columns to the function applied over each run: min, max or sum.

    Runs are first computed per day. Only each day's first and last runs enter the window that
    merges them across midnight, so a busy server does not skew the work onto a single task.
    """
    run_aggregations = {
        "prev_ts": "max",
        "first_ts": "min",
        "last_ts": "max",
        value_col: "max",
        **aggregations,
    }
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in run_aggregations.items()
    ]

    def merge_segments(segments: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge each segment with a null `prev_ts` into the previous one if their values match."""
        window = Window.partitionBy(*key_cols, *partition_cols).orderBy("first_ts")
        continues_run = isnull("prev_ts") & lag(value_col).over(window).eqNullSafe(
            col(value_col)
        )
        prev_ts = coalesce("prev_ts", lag("last_ts").over(window))
        return (
            segments.withColumns(
                {"_opens": ~continues_run, "prev_ts": when(~continues_run, prev_ts)}
            )
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*key_cols, *partition_cols, "_run")
            .agg(*agg_exprs)
        )

    points = with_day(df).selectExpr(
        "*", "ts AS first_ts", "ts AS last_ts", "timestamp(NULL) AS prev_ts"
    )
    last_run_of_day = F.max("_run").over(Window.partitionBy(*key_cols, "_day"))
    daily_runs = merge_segments(points, "_day").withColumn(
        "_at_edge", col("_run").isin(1, last_run_of_day)
    )
    daily_runs = materialized(daily_runs)
    boundary_runs = merge_segments(daily_runs.filter("_at_edge")).drop("_run")
    return materialized(
        boundary_runs.union(
            daily_runs.filter("NOT _at_edge").select(boundary_runs.columns)
        )
    )


def with_previous_run(
    runs_df: DataFrame, key_cols: Sequence[str], **columns: str
) -> DataFrame:
    """Add the previous run's `columns` under the given aliases; null for each key's first run."""
    aliased_cols = (f"{column} AS {alias}" for alias, column in columns.items())
    return runs_df.join(
        runs_df.selectExpr(*key_cols, "last_ts AS prev_ts", *aliased_cols),
        [*key_cols, "prev_ts"],
        "left",
    )
