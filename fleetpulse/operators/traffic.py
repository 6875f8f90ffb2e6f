"""Fleet-wide hourly traffic and per-server metric correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, timestamp_seconds

from fleetpulse.functions.text import quoted, string_array_literal, text_literal
from fleetpulse.functions.times import HOUR
from fleetpulse.operators.samples import diff_of


def compute_hourly_traffic(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Sum each metric across all sources per UTC hour.

    Polling intervals are irregular, so each delta is prorated over the time since the previous
    poll. Aggregating per source and hour first also provides the source count.
    """
    hours = (
        f"explode(sequence(floor(_start / {HOUR}), ceil(_end / {HOUR}) - 1)) AS _hour"
    )
    overlap = f"least(_end, (_hour + 1) * {HOUR}) - greatest(_start, _hour * {HOUR})"
    stack_args = ", ".join(
        f"{text_literal(metric)}, {diff_of(metric)}" for metric in metrics
    )
    return (
        samples.selectExpr(
            "*", "unix_seconds(prev_ts) AS _start", "unix_seconds(ts) AS _end"
        )
        .filter("_end > _start")
        .selectExpr(
            "source",
            "_start",
            "_end",
            f"stack({len(metrics)}, {stack_args}) AS (metric, diff)",
        )
        .filter("diff IS NOT NULL")
        .selectExpr("*", hours)
        .groupBy("_hour", "metric", "source")
        .agg(
            expr(f"sum({overlap}) AS seconds"),
            expr(f"sum(double(diff) * ({overlap}) / (_end - _start)) AS total"),
        )
        .groupBy(timestamp_seconds(col("_hour") * HOUR).alias("ts"), "metric")
        .agg(
            count("*").alias("sources"),
            F.sum("seconds").alias("covered_seconds"),
            F.sum("total").alias("total"),
            (F.sum("total") / HOUR).alias("total_psec"),
        )
    )


def find_correlations(
    report: DataFrame,
    targets: Sequence[str],
    candidates: Sequence[str],
    min_samples: int = 30,
    min_strength: float = 0.7,
) -> DataFrame:
    """Find candidates with a strong positive or negative Pearson correlation to a target, per source.

    Each pair uses only samples where both values are non-null. Constant series are excluded.
    Moments are partially aggregated per task, so only one row per source and pair is shuffled.
    """

    def posexplode_sql(columns: Sequence[str], pos_alias: str, value_alias: str) -> str:
        values = ", ".join(f"double({quoted(name)})" for name in columns)
        return f"posexplode(array({values})) AS ({pos_alias}, {value_alias})"

    pearson = "try_divide(covar_pop(_x, _y), stddev_pop(_x) * stddev_pop(_y))"
    both_vary = "min(_x) < max(_x) AND min(_y) < max(_y)"
    return (
        report.selectExpr("*", posexplode_sql(targets, "_target", "_y"))
        .filter("_y IS NOT NULL")
        .selectExpr(
            "source", "_target", "_y", posexplode_sql(candidates, "_candidate", "_x")
        )
        .filter("_x IS NOT NULL")
        .groupBy("source", "_target", "_candidate")
        .agg(
            count("*").alias("samples"),
            expr(f"if({both_vary}, {pearson}, NULL) AS correlation"),
        )
        .filter((col("samples") >= min_samples) & (F.abs("correlation") > min_strength))
        .selectExpr(
            "source",
            f"{string_array_literal(targets)}[_target] AS target",
            f"{string_array_literal(candidates)}[_candidate] AS metric",
            "samples",
            "greatest(-1D, least(1D, correlation)) AS correlation",
        )
    )
