"""Build snapshots from poll readings, with one wide row per server and second."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    expr,
    inline,
    row_number,
    sort_array,
)

from fleetpulse.catalog import metric_type, reported_name
from fleetpulse.config import create_lookup_table
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import (
    WEEK,
    floor_to,
    timestamp_literal,
    plus_seconds,
    seconds_between,
)
from fleetpulse.operators import hosts
from fleetpulse.operators.keys import count_and_hint
from fleetpulse.operators.readings import READING_TYPE, is_dumped
from fleetpulse.operators.replication import extract_replication_metrics
from fleetpulse.operators.timeline import with_row_number, with_source_latest

POLL_KEY = ["source", "ts"]

# Column of an assembled poll that lists the readings that cannot be stored.
UNSTORABLE_COLUMN = "_unstorable"

_UNSTORABLE_READING_TYPE = "STRUCT<name: STRING, raw_value: STRING, reason: STRING>"

# Entries are sorted in descending order, so the first per name has the highest precedence.
_DEDUPLICATED_ENTRIES = """
    filter(entries, (e, i) -> i = 0 OR NOT (
        e.slot <=> entries[i - 1].slot AND e.other_name <=> entries[i - 1].other_name
    ))
"""
_READINGS_BY_SLOT = """
    map_from_entries(transform(filter(winners, e -> e.slot IS NOT NULL), e -> (e.slot, e.reading)))
"""


def extract_host_readings(
    dumps: DataFrame, replication: DataFrame, captures: DataFrame, mounts: DataFrame
) -> DataFrame:
    """Return each poll's replication, OS and disk metrics in long format (`name`, `reading`)."""
    metric_dfs = [
        extract_replication_metrics(replication),
        hosts.parse_os_metrics(captures),
    ]
    disk_readings = hosts.compute_disk_usage(mounts, dumps).selectExpr(
        *POLL_KEY,
        "'os_' || path_role || '_mountpoint_usage_percent' AS name",
        "usage_percent AS reading",
    )
    unpivoted = (df.unpivot(POLL_KEY, None, "name", "reading") for df in metric_dfs)
    return reduce(DataFrame.unionByName, unpivoted, disk_readings)


def assembled(
    dump_readings: DataFrame, metrics: Sequence[str], *extra_readings: DataFrame
) -> DataFrame:
    """Pivot readings to one row per poll in `dump_readings`, with one column per metric.

    `extra_readings` supply the metrics that do not come from the dumps. A metric is null if it is
    unreported or overflows its column type.

    `dump_readings` may also be the output of `validate_lines`. In that case, lines are deduplicated
    by name and precedence within the poll's row, which avoids shuffling individual lines, and
    unstorable readings are listed in `UNSTORABLE_COLUMN`.
    """

    def build_entries(readings: DataFrame, from_dump: bool) -> DataFrame:
        slots = (
            {"name": reported_name(name), "slot": slot}
            for slot, name in enumerate(metrics)
            if is_dumped(name) == from_dump
        )
        slot_lookup = create_lookup_table(
            readings.sparkSession, slots, "name string, slot int"
        )
        required_column = "slot"
        precedence = "0L"
        error = "NULL"
        if "reason" in readings.columns:
            required_column, precedence = "name", "precedence"
            error = "if(reason IS NULL, NULL, struct(name, raw_value, reason))"
        entry = f"""
            if({required_column} IS NULL, NULL, struct(
                slot, if(slot IS NULL, name, NULL) AS other_name, {precedence} AS precedence,
                CAST(reading AS {READING_TYPE}) AS reading, CAST({error} AS {_UNSTORABLE_READING_TYPE}) AS fault
            ))
        """
        return readings.join(slot_lookup, "name", "left").selectExpr(
            *POLL_KEY, f"{entry} AS entry", f"{from_dump} AS from_dump"
        )

    entries = reduce(
        DataFrame.union,
        (build_entries(df, False) for df in extra_readings),
        build_entries(dump_readings, True),
    )
    columns = [
        f"try_cast(readings[{slot}] AS {metric_type(name).simpleString()}) AS {quoted(name)}"
        for slot, name in enumerate(metrics)
    ]
    if "reason" in dump_readings.columns:
        columns.append(
            f"filter(winners.fault, fault -> fault IS NOT NULL) AS {UNSTORABLE_COLUMN}"
        )
    return (
        entries.groupBy("ts", "source")
        .agg(
            bool_or("from_dump").alias("has_dump"),
            sort_array(collect_list("entry"), asc=False).alias("entries"),
        )
        .filter("has_dump")
        .selectExpr(*POLL_KEY, f"{_DEDUPLICATED_ENTRIES} AS winners")
        .selectExpr("*", f"{_READINGS_BY_SLOT} AS readings")
        .selectExpr(*POLL_KEY, *columns)
    )


def extract_unstorable_readings(polls: DataFrame) -> DataFrame:
    """Return the `get_unstorable_readings` rows for polls `assembled` from validated lines."""
    return polls.select(*POLL_KEY, inline(UNSTORABLE_COLUMN))


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Keep the earliest poll's full row per source and second, with its exact time in `poll_ts`."""
    value_columns = [quoted(name) for name in polls.columns if name not in POLL_KEY]
    earliest_first = Window.partitionBy(*POLL_KEY).orderBy("poll_ts")
    return (
        polls.selectExpr(
            "source", f"{floor_to('ts', 1)} AS ts", "ts AS poll_ts", *value_columns
        )
        .withColumn("_rank", row_number().over(earliest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the earliest-loaded snapshot per source and timestamp.

    Keys are counted eagerly, and full rows are shuffled only for duplicate keys.
    """
    counts = snapshots.groupBy(POLL_KEY).count()
    duplicate_keys = count_and_hint(
        counts.filter("count > 1").selectExpr("source AS _source", "ts AS _ts")
    )
    same_key = expr("source <=> _source AND ts <=> _ts")
    rank = row_number().over(Window.partitionBy(*POLL_KEY).orderBy("loaded_at", "id"))
    ranked = snapshots.join(duplicate_keys, same_key, "semi").withColumn("_rank", rank)
    return snapshots.join(duplicate_keys, same_key, "anti").union(
        ranked.filter("_rank = 1").drop("_rank")
    )


def latest_marks(index: DataFrame) -> DataFrame:
    """Return each source's high-water marks (maximum id and timestamp) from the day index."""
    return index.groupBy("source").agg(
        F.max("max_id").alias("id_latest"), F.max("last_ts").alias("ts_latest")
    )


def with_next_ids(new_snapshots: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Assign ids to new snapshots in time order, continuing from each source's `id_latest`."""
    return with_row_number(
        new_snapshots, "id", high_water_marks.selectExpr("source", "id_latest AS base")
    )


def with_shifted_ts(snapshots: DataFrame, index: DataFrame, now: datetime) -> DataFrame:
    """Add `weeks` and `shifted_ts`, which shift each source's history to end just after `now`.

    Shifting by whole weeks preserves each row's weekday and time of day.
    """
    weeks = f"{seconds_between('ts_latest', timestamp_literal(now))} div {WEEK} + 1"
    return (
        with_source_latest(snapshots, index)
        .selectExpr("* EXCEPT (ts_latest)", f"{weeks} AS weeks")
        .selectExpr("*", f"{plus_seconds('ts', f'weeks * {WEEK}')} AS shifted_ts")
    )
