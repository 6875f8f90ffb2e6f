"""Hourly and daily rollups of samples.

Each sample is assigned entirely to the bucket of its later snapshot. Rollups store maximum values
and summed deltas, which can be re-aggregated. Rates cannot, so they are derived at read time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetpulse.catalog import Catalog
from fleetpulse.functions.numeric import to_fixed_point, rounded_divide
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import DAY, HOUR, floor_to, plus_seconds
from fleetpulse.operators.samples import RATE_UNIT, diff_of, rate_of, with_rates
from fleetpulse.operators.timeline import build_period_index, with_day

GRAINS = ("sample", "hour", "day")
ROLLUP_GRAINS = GRAINS[1:]

_BUCKET_KEY = ("source", "grain", "_bucket AS ts")
_BUCKET_SECONDS = f"CASE grain WHEN 'hour' THEN {HOUR} WHEN 'day' THEN {DAY} END"


def rollup(
    df: DataFrame,
    catalog: Catalog,
    grains: Sequence[str] = ROLLUP_GRAINS,
    group_cols: Sequence[str] = (),
    means: bool = False,
) -> DataFrame:
    """Aggregate samples or finer-grained rollups to one row per source, grain and bucket.

    At grain 'sample', every row is its own bucket. `group_cols` are extra grouping columns kept in
    the output. `means` adds the columns of `mean_rates` and requires samples as input.
    """
    aggregations = {
        "id": "min",
        "ts_diff_seconds": "sum",
        **{quoted(metric): "max" for metric in catalog.metrics},
        **{diff_of(metric): "try_sum" for metric in catalog.differenced},
    }
    agg_exprs, mean_exprs = (
        _mean_rate_columns(catalog.differenced) if means else ([], [])
    )
    agg_exprs += [
        f"{agg_func}({column}) AS {column}" for column, agg_func in aggregations.items()
    ]
    bucket_end = plus_seconds("_bucket", _BUCKET_SECONDS)
    return (
        _group_by_bucket(
            with_rates(df, catalog.differenced) if means else df, grains, *group_cols
        )
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *_BUCKET_KEY,
            f"{bucket_end} AS end_ts",
            *aggregations,
            *group_cols,
            *mean_exprs,
        )
    )


def mean_rates(
    rates: DataFrame, metrics: Sequence[str], grains: Sequence[str] = ROLLUP_GRAINS
) -> DataFrame:
    """Return the mean sample rates per bucket, not weighted by sample duration."""
    agg_exprs, (sample_count_col, *means) = _mean_rate_columns(metrics)
    agg_exprs += ["min(id) AS id", "sum(ts_diff_seconds) AS ts_diff_seconds"]
    return (
        _group_by_bucket(rates, grains)
        .agg(*map(expr, agg_exprs))
        .selectExpr(*_BUCKET_KEY, "id", sample_count_col, "ts_diff_seconds", *means)
    )


def _mean_rate_columns(metrics: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return the aggregate and select expressions for the sample count and mean rates."""
    agg_exprs = ["count(*) AS samples"]
    select_exprs = ["samples"]
    for index, metric in enumerate(metrics):
        rate = rate_of(metric)
        total = f"_total{index}"
        count = f"_count{index}"
        agg_exprs.append(
            f"try_cast(sum({to_fixed_point(rate, RATE_UNIT)}) AS BIGINT) AS {total}"
        )
        agg_exprs.append(f"count({rate}) AS {count}")
        select_exprs.append(
            f"{rounded_divide(total, count, 0)} / {RATE_UNIT} AS {rate}"
        )
    return agg_exprs, select_exprs


def count_samples_per_bucket(
    snapshots: DataFrame, grains: Sequence[str] = ROLLUP_GRAINS
) -> DataFrame:
    """Count samples per bucket without pairing, by excluding each source's first snapshot."""
    is_first_hour = col("ts") == F.min("ts").over(Window.partitionBy("source"))
    hourly_counts = build_period_index(snapshots, HOUR).withColumn(
        "samples", col("snapshots") - is_first_hour.cast("bigint")
    )
    return (
        _group_by_bucket(hourly_counts.filter("samples > 0"), grains)
        .agg(F.sum("samples").alias("samples"))
        .selectExpr(*_BUCKET_KEY, "samples")
    )


def find_missing_buckets(snapshots: DataFrame, rollups: DataFrame) -> DataFrame:
    """Return the hourly and daily buckets that have samples but no row in `rollups`."""
    join_keys = ["source", "grain", "ts"]
    return count_samples_per_bucket(snapshots).join(
        rollups.select(join_keys), join_keys, "anti"
    )


def _group_by_bucket(
    df: DataFrame, grains: Sequence[str], *group_cols: str
) -> GroupedData:
    """Group by bucket for all grains in one pass.

    `_day` is a grouping key so that newly paired samples need no additional shuffle.
    """
    if not set(grains) <= set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {grains}")
    grain_literals = ", ".join(f"'{grain}'" for grain in grains)
    grain = grain_literals if len(grains) == 1 else f"explode(array({grain_literals}))"
    bucket = expr(f"coalesce({floor_to('ts', _BUCKET_SECONDS)}, ts) AS _bucket")
    group_keys = dict.fromkeys(["_day", "source", "grain", *group_cols])
    return (
        with_day(df).selectExpr("*", f"{grain} AS grain").groupBy(*group_keys, bucket)
    )
