"""Analysis of captured process lists: connected clients and running statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
)

from fleetpulse.functions.text import ascii_lower
from fleetpulse.functions.times import date_of

SESSION_KEY = ["ts", "source", "process_id"]

LISTED_FIELDS = (
    *("process_id", "user_name", "client_host", "db_name"),
    *("command", "time_seconds", "process_state", "info"),
)

# 2**14 registers give a standard error of 0.8% in at most 8 kB per sketch.
_SKETCH_BITS = 14


def summarize_processes(processes: DataFrame) -> DataFrame:
    """List each capture's active sessions, longest-running first, and count its sleeping ones.

    Rows are deduplicated first and sleeping sessions are only counted, so the data collected per
    capture is just its listing text, which is bounded by the server's connection limit.
    """
    is_sleeping = col("command") == "Sleep"
    fields = (
        concat(lit(f"{name}="), coalesce(col(name).cast("string"), lit("NULL")))
        for name in LISTED_FIELDS
    )
    # Bitwise negation reverses the sort order of 64-bit integers without overflowing.
    entry = struct(
        isnull("time_seconds"), bitwise_not("time_seconds"), "process_id", "line"
    )
    sleeping_summary = format_string("sleeping sessions: %d", "sleeping_count")
    return (
        processes.select(
            *SESSION_KEY,
            "time_seconds",
            when(~is_sleeping, concat_ws(" | ", *fields)).alias("line"),
        )
        .distinct()
        .groupBy("ts", "source")
        .agg(
            count("line").alias("active_count"),
            count_if(isnull("line")).alias("sleeping_count"),
            F.max(when(isnotnull("line"), col("time_seconds"))).alias(
                "longest_seconds"
            ),
            sort_array(collect_list(when(isnotnull("line"), entry))).alias("active"),
        )
        .select(
            *("source", "ts", "active_count", "sleeping_count", "longest_seconds"),
            array_join(col("active.process_id").cast("array<string>"), ",").alias(
                "active_ids"
            ),
            concat_ws("\n", "active.line", sleeping_summary).alias("listing"),
        )
    )


def estimate_distinct_clients(processes: DataFrame) -> DataFrame:
    """Estimate distinct client hosts per source and `period` (each UTC day, plus 'all').

    One HyperLogLog sketch is built per day, and the daily sketches are merged for the total.
    """
    client = ascii_lower(substring_index("client_host", ":", 1))
    daily_sketches = (
        processes.select(*SESSION_KEY, client.alias("client"))
        .filter("client <> ''")
        .distinct()
        .groupBy("source", expr(f"{date_of('ts')} AS date"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("client", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(date), 'all')) AS period")
        .groupBy("source", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients"),
        )
    )


def normalize_statement(statement: Column) -> Column:
    """Lowercase a statement, collapse whitespace and replace literals or literal lists with `?`."""
    without_literals = regexp_replace(ascii_lower(statement), r"'[^']*+'|\d++", "?")
    single_spaced = trim(regexp_replace(without_literals, r"\s++", " "))
    return regexp_replace(single_spaced, r"\?(?:, \?)++", "?")


def get_running_statements(processes: DataFrame) -> DataFrame:
    """Return each session's normalized running statement as `shape`, deduplicated per capture."""
    running_df = processes.filter("command = 'Query' AND info IS NOT NULL")
    return running_df.select(
        *SESSION_KEY, normalize_statement(col("info")).alias("shape")
    ).distinct()


def find_frequent_statements(processes: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find normalized statements that make up at least `min_percent` of all running statements.

    Counts are exact. Spark partially aggregates within each task, so a hot key causes no skew.
    """
    counts = (
        get_running_statements(processes)
        .groupBy("shape")
        .agg(count("*").alias("sightings"))
    )
    return counts.withColumn("total", counts.agg(F.sum("sightings")).scalar()).filter(
        col("sightings") * 100 >= col("total") * min_percent
    )
