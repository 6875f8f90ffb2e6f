"""Fleet-wide analytics: restarts, rankings, percentiles and load anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, percentile_approx, row_number

from fleetpulse.functions.numeric import to_fixed_point
from fleetpulse.functions.times import (
    DAY,
    HOUR,
    WEEK,
    floor_to,
    period_of,
    plus_seconds,
    seconds_between,
)
from fleetpulse.operators.samples import RATE_UNIT
from fleetpulse.operators.timeline import previous, with_previous

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def detect_restarts(snapshots: DataFrame) -> DataFrame:
    """Return polls where the server's uptime is less than the time since the previous poll.

    This also detects restarts during long polling gaps, where uptime may not have decreased.
    """
    valid_uptimes = snapshots.select("source", "ts", "uptime").filter("uptime >= 0")
    poll_pairs = with_previous(valid_uptimes, ["uptime"])
    interval = seconds_between("prev_ts", "ts")
    return poll_pairs.filter(f"uptime < {interval}").selectExpr(
        *("source", "ts", "prev_ts", f"{previous('uptime')} AS prev_uptime"),
        f"{plus_seconds('ts', '-uptime')} AS started_at",
        f"{interval} - uptime AS max_down_seconds",
    )


def rank_busiest_servers(daily_rollups: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top `places` servers by query rate, with their share of all statements.

    `daily_rollups` must include the rate columns.
    """
    daily_rates = daily_rollups.select(
        "source", "ts", "questions_psec", "questions_diff"
    ).filter("questions_psec IS NOT NULL")
    rank_window = Window.partitionBy("ts").orderBy(desc("questions_psec"), "source")
    fleet_totals = daily_rates.groupBy("ts").agg(
        count("*").alias("fleet_sources"),
        F.sum(col("questions_diff").cast("decimal(20,0)"))
        .cast("double")
        .alias("fleet_diff"),
    )
    return (
        daily_rates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(fleet_totals, "ts")
        .selectExpr(
            *(
                "ts",
                "place",
                "source",
                "questions_psec",
                "questions_diff",
                "fleet_sources",
            ),
            "try_divide(100D * questions_diff, fleet_diff) AS fleet_percent",
        )
    )


def compute_daily_percentiles(report: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute approximate daily fleet-wide percentiles of sample KPIs using mergeable sketches."""
    metric_values = report.select(
        expr(f"{floor_to('ts', DAY)} AS ts"),
        *(col(name).cast("double") for name in metrics),
    ).unpivot("ts", list(metrics), "metric", "value")
    percentiles = percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        metric_values.filter("value IS NOT NULL")
        .groupBy("ts", "metric")
        .agg(
            count("*").alias("n"),
            *(
                percentiles[position].alias(name)
                for position, name in enumerate(PERCENTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def detect_weekly_anomalies(
    rates: DataFrame,
    rate_column: str = "questions_psec",
    min_peers: int = 5,
    z_threshold: float = 3,
) -> DataFrame:
    """Return samples whose absolute leave-one-out z-score exceeds `z_threshold`.

    A sample's peers are the other samples with the same source, weekday and hour. Their statistics
    are derived by subtracting the sample from the group totals. The totals are exact decimals:
    with doubles, subtracting a large outlier would cause catastrophic cancellation.
    """
    group_keys = ["source", "hour_of_week"]
    samples = rates.filter(col(rate_column).isNotNull()).selectExpr(
        *("source", "ts", rate_column),
        f"pmod({period_of('ts', HOUR)}, {WEEK // HOUR}) AS hour_of_week",
        f"CAST({to_fixed_point(rate_column, RATE_UNIT)} AS DECIMAL(22, 0)) AS x",
    )
    x_squared = "try_multiply(x, x)"
    group_totals = samples.groupBy(group_keys).agg(
        expr("count(*) - 1 AS peers"),
        expr("sum(x) AS total"),
        expr(
            f"if(count({x_squared}) = count(*), try_sum({x_squared}), NULL) AS squares"
        ),
        expr("sum(power(x, 2)) AS rough_squares"),
    )
    exact_scatter = f"try_subtract(try_multiply(peers, squares - {x_squared}), try_multiply(others, others))"
    approx_scatter = "peers * (rough_squares - power(x, 2)) - power(others, 2)"
    return (
        samples.join(group_totals.filter(col("peers") >= max(min_peers, 2)), group_keys)
        .selectExpr("*", "total - x AS others")
        .selectExpr(
            "*",
            "double(peers * x - others) AS deviation",
            f"coalesce(double({exact_scatter}), {approx_scatter}) AS scatter",
        )
        .filter(
            f"scatter > 0 AND power(deviation, 2) * (peers - 1) > {z_threshold**2}D * peers * scatter"
        )
        .selectExpr(
            *("source", "ts", rate_column, "peers"),
            f"double(others) / ({RATE_UNIT} * peers) AS expected",
            f"sqrt(scatter / peers / (peers - 1)) / {RATE_UNIT} AS spread",
            "deviation / sqrt(scatter * peers / (peers - 1)) AS score",
        )
    )
