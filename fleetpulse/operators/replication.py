"""Replication metrics (log positions and lag), topology resolution and failover detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, substring_index, when

from fleetpulse.functions.text import parse_unsigned_long
from fleetpulse.operators.graph import resolve_roots
from fleetpulse.operators.runs import runs, with_previous_run

MASTER_METRICS = ("master_status_position", "master_status_file_number")
REPLICA_METRICS = (
    "read_master_log_pos",
    "relay_log_pos",
    "exec_master_log_pos",
    "relay_log_space",
    "seconds_behind_master",
)


def extract_replication_metrics(dumps: DataFrame) -> DataFrame:
    """Return one row per poll with master and replica metrics, null where a status is missing."""
    file_number = parse_unsigned_long(substring_index("log_file", ".", -1))
    columns_by_side = {
        "master": dict(zip(MASTER_METRICS, (col("log_position"), file_number))),
        "replica": {name: col(name) for name in REPLICA_METRICS},
    }
    agg_exprs = (
        F.max(when(col("side") == side, column)).alias(name)
        for side, columns in columns_by_side.items()
        for name, column in columns.items()
    )
    return (
        dumps.filter(col("side").isin(*columns_by_side))
        .groupBy("source", "ts")
        .agg(*agg_exprs)
    )


def get_current_masters(dumps: DataFrame) -> DataFrame:
    """Return each replica's latest known `master_host` and its lag at that poll."""
    return (
        dumps.filter("side = 'replica' AND master_host <> ''")
        .groupBy("source")
        .agg(
            max_by("master_host", "ts").alias("master_host"),
            max_by("seconds_behind_master", "ts").alias("seconds_behind_master"),
        )
    )


def resolve_replication_chains(masters: DataFrame) -> DataFrame:
    """Resolve each replica's `root` master, with the `depth` and `total_lag` of the path to it.

    A replica in or downstream of a replication cycle has a null root and is flagged `looped`.
    """
    paths = resolve_roots(
        masters.selectExpr(
            "source AS node",
            "master_host AS target",
            "1 AS depth",
            "seconds_behind_master AS lag",
        )
    )
    chains = paths.selectExpr(
        "node AS source",
        "if(ended, target, NULL) AS root",
        "if(ended, depth, NULL) AS depth",
        "if(ended, lag, NULL) AS total_lag",
        "NOT ended AS looped",
    )
    return masters.select("source", "master_host").join(chains, "source")


def detect_failovers(history: DataFrame) -> DataFrame:
    """Return each change of a replica's master, with the last known lag before and first after.

    Rows without a master host are ignored and do not end a run.
    """
    lag = "if(seconds_behind_master IS NULL, NULL, struct(ts, seconds_behind_master AS lag))"
    polls_with_master = history.filter("master_host <> ''").selectExpr(
        "source", "ts", "master_host", f"{lag} AS first_lag", f"{lag} AS last_lag"
    )
    master_runs = runs(
        polls_with_master,
        ["source"],
        "master_host",
        {"first_lag": "min", "last_lag": "max"},
    )
    return (
        with_previous_run(
            master_runs, ["source"], old_master="master_host", lag_before="last_lag.lag"
        )
        .filter("prev_ts IS NOT NULL")
        .selectExpr(
            *(
                "source",
                "first_ts AS ts",
                "prev_ts",
                "old_master",
                "master_host AS new_master",
            ),
            *("lag_before", "first_lag.lag AS lag_after"),
        )
    )
