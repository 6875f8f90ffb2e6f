"""Join-based graph algorithms.

Each iteration is checkpointed to truncate the query plan and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_add, when

from fleetpulse.operators.skew import salted_join
from fleetpulse.session import materialized


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following `target` to a node with no outgoing edge.

    `edges` has one row per node; any additional columns are summed along the path. In the result,
    `target` is the root where `ended` is true; other paths lead into a cycle. Pointer jumping
    doubles the distance covered per iteration, so a path of length n takes about log2(n)
    iterations. Resolved paths are not extended again, and the rest use a salted join to handle
    skew on shared targets.
    """
    sum_cols = [name for name in edges.columns if name not in ("node", "target")]
    paths = materialized(edges.withColumn("ended", lit(False)))
    unresolved_count = paths.count()
    while unresolved_count:
        next_hops = paths.select("node", struct("target", *sum_cols, "ended"))
        reached_root = col("_next").isNull()
        totals = (
            when(reached_root, col(name))
            .otherwise(try_add(name, f"_next.{name}"))
            .alias(name)
            for name in sum_cols
        )
        paths = materialized(
            _join_node_attributes(
                paths.filter("NOT ended"), next_hops.toDF("target", "_next"), "target"
            )
            .select(
                "node",
                coalesce("_next.target", "target").alias("target"),
                *totals,
                (reached_root | col("_next.ended")).alias("ended"),
            )
            .unionByName(paths.filter("ended"))
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges `a`-`b` to `root`, its component's smallest node.

    Root nodes are omitted from the result. Each iteration links nodes to their smallest neighbour
    and contracts the resulting trees.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        return materialized(ordered.distinct())

    edges = normalize_edges(edges)
    roots = edges.selectExpr("a AS node", "b AS root").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        root_mapping = resolve_roots(parents).selectExpr("node", "target AS root")
        roots = materialized(
            _replace_with_roots(roots, "root", root_mapping).unionByName(root_mapping)
        )
        edges = normalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "a", root_mapping), "b", root_mapping
            )
        )
    return roots


def _replace_with_roots(
    df: DataFrame, node_col: str, root_mapping: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving unmapped nodes unchanged."""
    return (
        _join_node_attributes(df, root_mapping.toDF(node_col, "_root"), node_col)
        .withColumn(node_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _join_node_attributes(df: DataFrame, nodes: DataFrame, join_key: str) -> DataFrame:
    """Left join `nodes` on `join_key`, with salting because the key may be heavily skewed."""
    key_counts = df.groupBy(join_key).agg(count("*").alias("members"))
    return salted_join(df, nodes, join_key, struct(*df.columns), "left", key_counts)
