"""Capacity planning models, fitted from aggregates so no group is collected into a single task."""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    regr_slope,
    when,
)

from fleetpulse.functions.numeric import to_fixed_point
from fleetpulse.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    timestamp_literal,
    seconds_between,
    weekday_of,
)
from fleetpulse.operators.periods import Periods, filter_by_time_ranges
from fleetpulse.operators.samples import RATE_UNIT
from fleetpulse.operators.timeline import link_periods, previous, with_previous
from fleetpulse.session import materialized

# Growth at or below this threshold, in percent per day, is treated as zero.
MIN_DISK_GROWTH = 0.001

# Input counters for each term of the CPU cost model.
BUSY_COUNTERS = ("os_cpu_user", "os_cpu_nice", "os_cpu_system")
COST_TERMS = {
    "read": ("com_select",),
    "write": ("com_insert", "com_update", "com_delete"),
    "scan": ("select_scan",),
}
TICKS_PER_SECOND = 100
MIN_FIT_SAMPLES = 10

# The terms are considered collinear if the determinant of their correlation matrix is below this.
_MIN_INDEPENDENCE = 1e-12

# Load forecast weighting parameters. A training hour at the same time of day has weight 1.
_HOUR_BANDWIDTH = 0.8
_OTHER_DAY_TYPE_WEIGHT = 0.1
_BASELINE_WEIGHT = 0.02
_SATURDAY = 5


def forecast_disk_full(
    snapshots: DataFrame,
    period_index: DataFrame,
    usage_col: str = "os_datadir_mountpoint_usage_percent",
    lookback_days: int = 10,
) -> DataFrame:
    """Fit a linear trend to each source's recent disk usage and estimate the days until full."""
    periods = Periods.of(
        link_periods(period_index)
        .filter(f"{seconds_between('last_ts', 'ts_latest')} <= {lookback_days * DAY}")
        .selectExpr("source", "ts", "ts_latest", "timestamp(NULL) AS prev_ts")
    )
    usage_df = snapshots.select("source", "ts", usage_col).filter(
        col(usage_col).isNotNull()
    )
    recent_df = (
        periods.pick(filter_by_time_ranges(usage_df, periods.spans))
        .selectExpr("*", f"(unix_micros(ts) - unix_micros(ts_latest)) / {DAY}e6 AS age")
        .filter(col("age") >= -lookback_days)
    )
    slope = when(F.min(usage_col) == F.max(usage_col), 0.0).otherwise(
        regr_slope(usage_col, "age")
    )
    days_left = greatest((100 - col("fitted_percent")) / col("slope_per_day"), lit(0.0))
    return (
        recent_df.groupBy("source")
        .agg(
            count("*").alias("points"),
            slope.alias("slope_per_day"),
            (avg(usage_col) - slope * avg("age")).alias("fitted_percent"),
        )
        .filter("points >= 2")
        .withColumn(
            "days_to_full", when(col("slope_per_day") > MIN_DISK_GROWTH, days_left)
        )
    )


def _determinant(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    minors = (
        f"{e} * {i} - {f} * {h}",
        f"{d} * {i} - {f} * {g}",
        f"{d} * {h} - {e} * {g}",
    )
    return f"({a} * ({minors[0]}) - {b} * ({minors[1]}) + {c} * ({minors[2]}))"


def fit_cpu_cost_model(snapshots: DataFrame) -> DataFrame:
    """Estimate CPU seconds per read, write and scan by least squares, grouped by core count.

    Covariances are computed in one aggregation, and the 3x3 system is solved with Cramer's rule.
    """
    counters = [
        *BUSY_COUNTERS,
        *(name for names in COST_TERMS.values() for name in names),
    ]
    elapsed_seconds = seconds_between("prev_ts", "ts")

    def rate_sql(names: tuple[str, ...]) -> str:
        deltas = (f"double(try_subtract({name}, {previous(name)}))" for name in names)
        return f"({' + '.join(deltas)}) / {elapsed_seconds}"

    def covariance_col(left: str, right: str) -> str:
        return "_".join(["cov", *sorted([left, right])])

    no_counter_reset = " AND ".join(f"{name} >= {previous(name)}" for name in counters)
    observations = (
        with_previous(
            snapshots.select("source", "ts", "os_total_cpu_cores", *counters), counters
        )
        .filter(
            f"{no_counter_reset} AND os_total_cpu_cores IS NOT NULL AND {elapsed_seconds} > 0"
        )
        .selectExpr(
            "os_total_cpu_cores AS cores",
            f"{rate_sql(BUSY_COUNTERS)} / {TICKS_PER_SECOND} AS busy",
            *(f"{rate_sql(names)} AS {term}" for term, names in COST_TERMS.items()),
        )
    )
    terms = list(COST_TERMS)
    moments = observations.groupBy("cores").agg(
        count("*").alias("samples"),
        *(avg(name).alias(f"mean_{name}") for name in ("busy", *terms)),
        *(
            covar_pop(*pair).alias(covariance_col(*pair))
            for pair in combinations_with_replacement(("busy", *terms), 2)
        ),
    )

    def determinant_sql(replaced_term: str | None = None) -> str:
        columns = ["busy" if term == replaced_term else term for term in terms]
        return _determinant(
            [[covariance_col(row, column) for column in columns] for row in terms]
        )

    variance_product = " * ".join(covariance_col(term, term) for term in terms)
    is_solvable = (
        f"samples >= {MIN_FIT_SAMPLES} AND {variance_product} > 0"
        f" AND {determinant_sql()} > {_MIN_INDEPENDENCE} * {variance_product}"
    )
    coefficients = [
        f"if({is_solvable}, {determinant_sql(term)} / {determinant_sql()}, NULL) AS per_{term}"
        for term in terms
    ]
    cost_at_mean = " + ".join(f"per_{term} * mean_{term}" for term in terms)
    explained_variance = " + ".join(
        f"per_{term} * {covariance_col(term, 'busy')}" for term in terms
    )
    residual_variance = f"({covariance_col('busy', 'busy')} - ({explained_variance}))"
    return moments.selectExpr("*", *coefficients).selectExpr(
        *("cores", "samples", f"mean_busy - ({cost_at_mean}) AS intercept"),
        *(f"per_{term}" for term in terms),
        f"sqrt(if({residual_variance} < 0, 0D, {residual_variance})) AS rmse",
    )


def forecast_load(
    hourly_df: DataFrame, train_until: datetime, rate_col: str = "questions_psec"
) -> DataFrame:
    """Forecast hourly `rate_col` from `train_until` on, using only each source's earlier hours.

    The prediction is a weighted mean of training hours at a similar time of day. Hours of the other
    day type (workday or weekend) and hours that cover a long polling gap are down-weighted.
    Averaging square roots limits the influence of a single spike. `baseline`, the unweighted
    training mean, serves as both the fallback and the benchmark.
    """
    features = hourly_df.filter(col(rate_col).isNotNull()).selectExpr(
        *("source", "ts", f"{rate_col} AS actual"),
        f"{hour_of_day('ts')} AS hour",
        f"{weekday_of('ts')} >= {_SATURDAY} AS weekend",
        f"power({HOUR} / greatest(ts_diff_seconds, {HOUR}), 2) AS weight",
    )
    is_training = col("ts") < expr(timestamp_literal(train_until))
    features = materialized(features)
    models = (
        features.filter(is_training)
        .groupBy("source", "weekend", "hour")
        .agg(
            count("*").alias("hours"),
            expr(f"sum({to_fixed_point('actual', RATE_UNIT)}) AS units"),
            F.sum("weight").alias("weight"),
            expr("sum(weight * sqrt(greatest(actual, 0D))) AS roots"),
        )
        .groupBy("source")
        .agg(
            expr(f"sum(units) / (sum(hours) * {RATE_UNIT}) AS baseline"),
            expr(
                "sort_array(collect_list(struct(weekend, hour, weight, roots))) AS cells"
            ),
        )
        .filter("baseline > 0")
    )
    hour_distance = "(12 - abs(abs(cell.hour - hour) - 12))"
    kernel_weight = (
        f"exp(-power({hour_distance} / {_HOUR_BANDWIDTH}D, 2) / 2)"
        f" * if(cell.weekend = weekend, 1D, {_OTHER_DAY_TYPE_WEIGHT}D)"
    )

    def weighted_sum_sql(prior: str, field: str) -> str:
        return f"aggregate(cells, {prior}, (total, cell) -> total + {kernel_weight} * cell.{field})"

    weighted_sqrt_sum = weighted_sum_sql(
        f"{_BASELINE_WEIGHT}D * sqrt(baseline)", "roots"
    )
    total_weight = weighted_sum_sql(f"{_BASELINE_WEIGHT}D", "weight")
    return (
        features.filter(~is_training)
        .join(models, "source")
        .selectExpr(
            "source",
            "ts",
            "actual",
            "baseline",
            f"power({weighted_sqrt_sum} / {total_weight}, 2) AS predicted",
        )
    )
