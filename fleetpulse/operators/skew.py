"""Salted joins for skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A hot key has more than 1 / _SHARES of all rows, so there are fewer than _SHARES hot keys.
_SHARES = 10_000
_MIN_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `lookup` with one row per key.

    Row counts per key come from the `members` column of `sizes`, which defaults to `lookup`. Rows
    with a hot key are salted by a hash of `salt_by`, and their lookup row is replicated per salt.
    Only the hashes of the hot keys are broadcast (at most 10,000). Null keys never match and are
    also salted. If `sizes` is given, `lookup` may have a few rows per key.
    """
    sizes = lookup if sizes is None else sizes
    total_rows, max_key_rows = sizes.agg(F.sum("members"), F.max("members")).first()
    rows_per_salt = max(_MIN_ROWS_PER_SALT, math.ceil((total_rows or 0) / _SHARES))
    hot_keys = sizes.filter(col("members") > rows_per_salt).groupBy(
        xxhash64(key).alias("_hot")
    )
    hot_keys = broadcast(
        hot_keys.agg(ceil(F.max("members") / rows_per_salt).alias("_salts"))
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        if (max_key_rows or 0) <= rows_per_salt:
            return side.withColumn("_salts", lit(1).cast("long"))
        joined = side.join(hot_keys, xxhash64(key) == col("_hot"), "left")
        return joined.fillna({"_salts": 1}).drop("_hot")

    salt_hash = xxhash64(salt_by)
    salt = when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, "_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    left = with_salt_count(df).withColumn("_salt", salt).drop("_salts")
    right = (
        with_salt_count(lookup.drop("members"))
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")
