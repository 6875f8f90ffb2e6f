"""Settling on keys alone which rows are concerned, so that wide rows need not be shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetpulse.session import materialized

# A key is a source name and a few numbers, so this many make a broadcast of about 50 MB.
MAX_BROADCAST_KEYS = 500_000


def apply_size_hint(keys: DataFrame, count: int) -> DataFrame:
    """`count` keys as the side of a join: none spare the join, and few spare its shuffle."""
    if count == 0:
        return keys.limit(0)
    return broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def count_and_hint(keys: DataFrame) -> DataFrame:
    """`sized` for keys that have yet to be computed, which happens now."""
    keys = materialized(keys)
    return apply_size_hint(keys, keys.count())
