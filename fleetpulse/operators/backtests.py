"""Backtest alert rules against historical data to help tune them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    zeroifnull,
)

from fleetpulse.config import Rule
from fleetpulse.functions.times import seconds_between
from fleetpulse.operators.alerts import build_rule_table
from fleetpulse.operators.rules import enabled
from fleetpulse.operators.statistics import exact_median
from fleetpulse.session import materialized

TRIAL_DELAY_MINUTES = (0, 5, 10, 15, 30, 60, 120)


def compute_rule_stats(episodes: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Compute episode counts, notification counts and time to resolution per enabled rule."""
    resolution_seconds = F.expr(seconds_between("start_ts", "resolved_ts"))
    episode_durations = materialized(episodes.withColumn("seconds", resolution_seconds))
    count_exprs = {
        "sources": count_distinct("source"),
        "episodes": count("*"),
        "raised": count_if("in_error"),
        "still_open": count_if(isnull("resolved_ts")),
        "notices": F.sum("times_told")
        + F.expr("count_if(in_error AND resolved_ts IS NOT NULL)"),
    }
    totals = episode_durations.groupBy("rule_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        avg("seconds").alias("mean_seconds"),
    )
    return (
        build_rule_table(episodes.sparkSession, enabled(rules))
        .select("rule_id")
        .unionByName(totals, allowMissingColumns=True)
        .unionByName(
            exact_median(episode_durations, "rule_id", "seconds"),
            allowMissingColumns=True,
        )
        .groupBy("rule_id")
        .agg(
            *(zeroifnull(F.max(name)).alias(name) for name in count_exprs),
            F.max("mean_seconds").alias("mean_seconds"),
            F.max("median").alias("median_seconds"),
        )
    )


def backtest_delays(
    episodes: DataFrame,
    rules: Iterable[Rule],
    delays: Iterable[int] = TRIAL_DELAY_MINUTES,
) -> DataFrame:
    """Count the alerts each enabled rule would have raised with its current and candidate delays."""
    candidate_delays = array_union(
        lit(list(delays)).cast("array<int>"), array("own_delay")
    )
    group_keys = ["rule_id", "delay_minutes", "is_current"]

    def explode_delays(df: DataFrame) -> DataFrame:
        df = df.withColumn("delay_minutes", explode(candidate_delays))
        return df.withColumn("is_current", col("delay_minutes") == col("own_delay"))

    enabled_rules = build_rule_table(episodes.sparkSession, enabled(rules))
    enabled_rules = enabled_rules.selectExpr("rule_id", "delay_minutes AS own_delay")
    return (
        explode_delays(
            episodes.select("source", "rule_id", "elapsed_minutes").join(
                enabled_rules, "rule_id"
            )
        )
        .filter("elapsed_minutes >= delay_minutes")
        .unionByName(explode_delays(enabled_rules), allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(count("source").alias("raised"), count_distinct("source").alias("sources"))
    )


def find_correlated_statements(verdicts: DataFrame, statements: DataFrame) -> DataFrame:
    """Find the statement fingerprints (`shape`) seen while each rule fired, for root cause analysis.

    `lift` is a fingerprint's share of the statements seen during the rule's firings, divided by its
    share of all statements seen. A lift well above 1 indicates correlation with the alert.
    """
    total_occurrences = F.sum("sightings")
    # Each occurrence is also counted once under a null `rule_id`, which provides the baseline.
    counts = materialized(
        statements.groupBy("source", "ts", "shape")
        .agg(count("*").alias("sightings"))
        .join(verdicts, ["source", "ts"], "left")
        .selectExpr(
            "*",
            "explode(array_append(coalesce(fired, array()), bigint(NULL))) AS rule_id",
        )
        .groupBy("rule_id", "shape")
        .agg(total_occurrences.alias("sightings"))
    )
    # Safe to broadcast: one row per configured rule, regardless of fleet size.
    totals = counts.groupBy(col("rule_id").alias("_rule_id")).agg(
        total_occurrences.alias("total")
    )
    shares = counts.join(broadcast(totals), F.expr("rule_id <=> _rule_id")).selectExpr(
        "rule_id", "shape", "sightings", "sightings / total AS share"
    )
    baseline = shares.filter("rule_id IS NULL").selectExpr(
        "shape", "share AS overall_share"
    )
    return (
        shares.filter("rule_id IS NOT NULL")
        .join(baseline, "shape")
        .selectExpr(
            "rule_id", "shape", "sightings", "share", "share / overall_share AS lift"
        )
    )
