"""Statistics over groups that may be too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

_BAND_WIDTH = 4096


def exact_median(df: DataFrame, key: str, duration_column: str) -> DataFrame:
    """Compute the exact `median` duration per key, averaging the middle two for an even count.

    Spark's built-in `median` holds a group's values in one task's memory. This instead counts rows
    per value and per bucket of values, and sorts only within buckets that contain a middle rank.
    """
    counts = (
        df.filter(col(duration_column).isNotNull())
        .groupBy(key, col(duration_column).alias("value"))
        .count()
        .withColumn("band", floor(col("value") / _BAND_WIDTH))
    )
    contains_median = (
        "through >= (total + 1) div 2 AND through - count < total div 2 + 1"
    )
    median_buckets = (
        counts.groupBy(key, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "through", F.sum("count").over(Window.partitionBy(key).orderBy("band"))
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .filter(contains_median)
        .selectExpr(key, "band", "through - count AS below", "total")
    )
    bucket_window = Window.partitionBy(key, "band").orderBy("value")
    return (
        counts.join(median_buckets, [key, "band"])
        .withColumn("through", col("below") + F.sum("count").over(bucket_window))
        .filter(contains_median)
        .groupBy(key)
        .agg(avg("value").alias("median"))
    )
