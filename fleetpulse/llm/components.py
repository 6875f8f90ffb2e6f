"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    when,
)

from fleetpulse.operators.skew import salted_join
from fleetpulse.session import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in `edges_df` with its `component`, the smallest node reachable from it.

    `edges_df` has columns (high, low) with high > low. Each iteration attaches a node to its
    smallest neighbour, moves its other edges to that neighbour and shortcuts all paths, until only
    stars remain (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). The edge count never grows, and the iteration count is logarithmic in the longest path.
    """
    while True:
        edges_df = staged(edges_df)
        endpoints_df = edges_df.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        agg_exprs = (
            "min(low) AS component",
            "min(low) = max(low) AS in_star",
            "count(*) AS members",
        )
        nodes_df = staged(endpoints_df.groupBy("node").agg(*map(expr, agg_exprs)))
        if not nodes_df.filter("NOT in_star").count():
            return nodes_df.select("node", "component")
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            labels_df = nodes_df.selectExpr(
                f"node AS {endpoint}", f"component AS below_{endpoint}", "members"
            )
            edges_df = salted_join(edges_df, labels_df, endpoint, other_endpoint)
        child_node = when(col("low") == col("below_high"), col("high"))
        new_endpoints = ifnull(child_node, col("below_high")), col("below_low")
        edges_df = edges_df.select(
            greatest(*new_endpoints).alias("high"), least(*new_endpoints).alias("low")
        )
        edges_df = edges_df.filter("high > low")
