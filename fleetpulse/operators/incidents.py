"""Group alert episodes into incidents when they overlap on a server or a master-replica pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    when,
)

from fleetpulse.functions.times import day_of
from fleetpulse.operators.graph import connected_components
from fleetpulse.operators.skew import salted_join
from fleetpulse.session import materialized

# A master's replicas are split across salt buckets (the `lane` column), and the master's episodes
# are copied to every bucket.
REPLICAS_PER_SALT = 64
MAX_SALTS = 1024


def assign_incidents(
    episodes: DataFrame, masters: DataFrame, replicas_per_salt: int = REPLICAS_PER_SALT
) -> DataFrame:
    """Assign each episode to an incident, identified by the incident's earliest episode."""
    nodes = materialized(
        episodes.selectExpr(
            "struct(start_ts, source, rule_id) AS node", "source", "end_ts"
        )
    )
    roots = connected_components(
        _build_overlap_edges(
            assign_replication_groups(nodes, masters, replicas_per_salt)
        )
    )
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = materialized(members)
    summaries = members.groupBy("root").agg(
        F.max("end_ts").alias("incident_end"),
        count("*").alias("incident_episodes"),
        count_distinct("source").alias("incident_sources"),
    )
    summaries = materialized(summaries.withColumn("members", col("incident_episodes")))
    return salted_join(members, summaries, "root", "node").selectExpr(
        *("source", "node.rule_id", "node.start_ts"),
        "root.start_ts AS incident_start",
        "root.source AS incident_source",
        "root.rule_id AS incident_rule_id",
        *("incident_end", "incident_episodes", "incident_sources"),
    )


def assign_replication_groups(
    nodes: DataFrame, masters: DataFrame, replicas_per_salt: int
) -> DataFrame:
    """Assign each episode to its server's and its master's group (`family`) for each day it spans.

    Salts are assigned per server, so episodes are joined only once. That join is itself salted to
    handle skew from servers with many episodes.
    """
    replicas = masters.filter("source <> master_host").selectExpr(
        "source", "master_host AS family"
    )
    replicas = materialized(replicas)
    salt_counts = replicas.groupBy("family").agg(
        count("*").alias("members"),
        expr(f"int(least(ceil(count(*) / {replicas_per_salt}), {MAX_SALTS})) AS lanes"),
    )
    episode_counts = nodes.groupBy("source").agg(count("*").alias("members"))
    own_groups = (
        episode_counts.selectExpr(
            "source", "source AS family", "true AS own", "0 AS first_lane"
        )
        .join(
            salt_counts.selectExpr("family", "lanes - 1 AS last_lane"), "family", "left"
        )
        .fillna({"last_lane": 0})
    )
    salt = "pmod(hash(source), lanes)"
    master_groups = salted_join(replicas, salt_counts, "family", "source").selectExpr(
        "source",
        "family",
        "false AS own",
        f"{salt} AS first_lane",
        f"{salt} AS last_lane",
    )
    days = f"explode(sequence({day_of('node.start_ts')}, {day_of('end_ts')})) AS day"
    return (
        salted_join(
            nodes,
            own_groups.unionByName(master_groups),
            "source",
            "node",
            sizes=episode_counts,
        )
        .selectExpr("*", "explode(sequence(first_lane, last_lane)) AS lane")
        .selectExpr("family", "lane", days, "node", "end_ts", "own")
    )


def _build_overlap_edges(grouped_episodes: DataFrame) -> DataFrame:
    """Build at most two edges per row, with the same connectivity as all overlapping pairs.

    In start order, a master episode links to the previous master episode's chain if any episode
    up to and including that one lasts until its start. A replica episode links to the current
    chain if a master episode is still active, and to the next master episode if they overlap.
    """
    window = Window.partitionBy("family", "lane", "day")
    asc_window = window.orderBy("node")
    desc_window = window.orderBy(desc("node"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_master = col("own")
    start = col("node.start_ts")
    is_chain_start = is_master & ~coalesce(col("chain_reach") >= start, lit(False))
    chain_target = when(
        F.max(when(is_master, col("end_ts"))).over(asc_window) >= start, col("head")
    )
    next_target = when(
        ~is_master & (col("end_ts") >= col("next.start_ts")), col("next")
    )
    return (
        grouped_episodes.withColumn(
            "next", F.min(when(is_master, col("node"))).over(desc_window)
        )
        .withColumn("reach", F.max("end_ts").over(asc_window))
        .withColumn(
            "chain_reach", F.max(when(is_master, col("reach"))).over(preceding_window)
        )
        .withColumn("head", F.max(when(is_chain_start, col("node"))).over(asc_window))
        .select(
            col("node").alias("a"), array(chain_target, next_target).alias("partners")
        )
        .selectExpr("a", "explode(partners) AS b")
    )
