"""Mix data sources using weights that change over the course of training.

A schedule lists a source's weights at evenly spaced times from the start of training (0) to the end
(1), with linear interpolation. Its integral determines the source's share of the budget, and the
integral up to a given time is the cumulative demand. A document's position is the time at which its
source's cumulative demand reaches it, so sorting by position interleaves the sources as scheduled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exists,
    explode,
    expr,
    greatest,
    ifnull,
    isnan,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fleetpulse.llm.frames import (
    with_passthrough_columns,
    with_row_index,
    restore_passthrough_columns,
)
from fleetpulse.session import staged

# Running totals use 2**12 hash buckets per source, so no task has to process a whole source.
_STRETCH_BITS = 12


@dataclass(frozen=True, eq=False)
class Mix:
    """The per-source targets and ordered sampled rows of a data mixture.

    `sources` has source, members (row count), source_size and target. `copies` has one row each
    time an input row is sampled, with its zero-based `epoch` and `position`, sorted by position.
    """

    sources: DataFrame
    copies: DataFrame


def assign_schedules_round_robin(
    df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources in `df`, in code point order, nulls last."""
    sources_df = with_row_index(
        df.select("source").distinct(), asc_nulls_last("source"), "turn"
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (col("turn") % len(schedules)).cast("int")
    return sources_df.select("source", schedule_array[schedule_index].alias("weights"))


def source_key() -> Column:
    """Encode `source` as a non-null key, so a join and a window can share one shuffle."""
    return ifnull(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "origin"
    )


def _with_cumulative_demand(schedules_df: DataFrame) -> DataFrame:
    """Add `demand`, the cumulative integral at each schedule point, and the mean `weight`."""
    weights = col("weights")
    validated_weights = (
        when(
            exists(
                weights, lambda weight: weight.isNull() | isnan(weight) | (weight < 0)
            ),
            raise_error("weights must be numbers of at least 0"),
        )
        .when(F.size(weights) == 1, concat(weights, weights))
        .when(F.size(weights) > 1, weights)
    )
    demand = aggregate(
        sequence(lit(1), array_size(weights) - 1),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        schedules_df.groupBy(source_key())
        .agg(F.max(weights.cast("array<double>")).alias("weights"))
        .withColumn("weights", validated_weights)
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1) / (array_size(weights) - 1))
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess from sources at their epoch cap."""
    capacity = col("source_size") * float(max_epochs)
    weight = coalesce("weight", lit(0.0))
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        remaining_budget = F.sum(
            budget * col("source_size") - when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.withColumn("target", least(capacity, scale * weight))
        scale = next_scale


def _with_positions(copies_df: DataFrame, demand_fraction: Column) -> DataFrame:
    """Add `position`, the time at which cumulative demand reaches `demand_fraction` of its total.

    The integral is quadratic between two schedule points. It is solved with the form of the
    quadratic formula that stays exact for a constant weight.
    """
    weights, demand, area, step = map(col, ("weights", "demand", "area", "step"))
    remaining_area = area - demand[step]
    start_weight = weights[step]
    slope = weights[step + 1] - weights[step]
    step_fraction = (
        2
        * remaining_area
        / (
            start_weight
            + sqrt(
                greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, lit(0.0)
                )
            )
        )
    )
    return (
        copies_df.withColumn(
            "area", least(demand_fraction, lit(1.0)) * element_at(demand, -1)
        )
        .withColumn("step", F.size(F.filter(demand, lambda x: x < area)) - 1)
        .withColumn("position", (step + step_fraction) / (F.size(weights) - 1))
    )


def mix_sources(
    df: DataFrame,
    size: Column,
    schedules_df: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Mix `df` (doc_id, source), with row sizes `size`, by `schedules_df` (source, weights).

    The total target is `budget` times the input size, with each source capped at `max_epochs` times
    its own size. Each source is read in a pseudorandom order determined by `seed`, for multiple
    epochs if needed. Rows are never split: a row is included if its midpoint is within the target,
    so a source misses its target by at most half a row. Ties on position are broken by the seeded
    order, so results are deterministic.

    Null is treated as a regular source, and duplicate rows count separately. Rows with a null or
    zero size and sources without a schedule are excluded. Empty input produces an empty mix.
    """
    size = ifnull(size.cast("long"), lit(0)).alias("size")
    hashed_df = (
        with_passthrough_columns(df, "doc_id", "source", source_key(), size)
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "size"))
        .withColumn("stretch", shiftright("draw", 64 - _STRETCH_BITS))
    )

    def sum_preceding_sizes(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_keys = ["origin", "stretch"]
    buckets_df = staged(
        hashed_df.groupBy(*bucket_keys, "source")
        .agg(F.sum("size").alias("size"), count("*").alias("members"))
        .withColumn("before", sum_preceding_sizes(["origin"], "stretch"))
    )
    sources_df = buckets_df.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size"), F.sum("members").alias("members")
    )
    sources_df = staged(
        sources_df.join(_with_cumulative_demand(schedules_df), "origin", "left")
    )
    sources_df = _with_targets(sources_df, budget, max_epochs)
    bucket_plans_df = buckets_df.select(*bucket_keys, "before").join(
        sources_df.drop("source"), "origin"
    )

    midpoint, source_size, target = map(col, ("middle", "source_size", "target"))
    num_epochs = when(col("size") > 0, ceil((target - midpoint) / source_size)).cast(
        "int"
    )
    copies_df = (
        hashed_df.join(bucket_plans_df, bucket_keys)
        .withColumn("within", sum_preceding_sizes(bucket_keys, "draw"))
        .withColumn("middle", expr("before + within + size / 2"))
        .withColumn(
            "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
        )
    )
    positioned_df = _with_positions(
        copies_df, (col("epoch") * source_size + midpoint) / target
    )
    return Mix(
        sources_df.select("source", "members", "source_size", "target"),
        restore_passthrough_columns(
            positioned_df.orderBy("position", "draw"), "epoch", "position"
        ),
    )
