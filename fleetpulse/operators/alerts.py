"""Derive episodes, notifications, the alert board and outbox messages from rule verdicts.

An episode is a run of consecutive samples on which a rule fires. A notification is sent once it
has lasted for the rule's delay, on each later firing if the rule is repetitive, and on resolution.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    trim,
    when,
)

from fleetpulse.config import Rule, create_lookup_table
from fleetpulse.functions.text import collect_ordered_list
from fleetpulse.functions.times import MINUTE, plus_seconds, seconds_between, format_utc
from fleetpulse.operators.timeline import with_day

# Jitter tolerance: a poll up to this many seconds early still counts as a full elapsed minute.
POLL_JITTER_SECONDS = 3

_SEPARATOR = "-" * 40


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a rule lookup table with trimmed text columns."""
    rule_table = create_lookup_table(
        spark,
        ({**vars(rule), "urgency": rule.urgency} for rule in rules),
        "rule_id bigint, report_condition string, host_condition string, description string, "
        "error_level string, urgency int, delay_minutes int, repetitive boolean",
    )
    text_columns = ("report_condition", "host_condition", "description")
    return rule_table.withColumns({name: trim(name) for name in text_columns})


def _explode_firings(verdicts: DataFrame) -> DataFrame:
    # A plain `explode` would make Spark evaluate every condition a second time, in a filter.
    exploded = verdicts.selectExpr(
        "* EXCEPT (fired)", "explode_outer(fired) AS rule_id"
    )
    return exploded.filter("rule_id IS NOT NULL")


def build_firing_log(verdicts: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per firing, with the rule's error level, conditions and description."""
    return enrich_firings(_explode_firings(verdicts), rules)


def enrich_firings(firing_log: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Join rule metadata to logged firings. The metadata is null for deleted rules."""
    return firing_log.join(
        build_rule_table(firing_log.sparkSession, rules), "rule_id", "left"
    ).select(
        *("source", "ts", "rule_id", "id", "error_level"),
        *("report_condition", "host_condition", "description"),
    )


def enrich_pending_alerts(open_episodes: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add rule metadata, elapsed time and notification status to open episodes."""
    return open_episodes.join(
        build_rule_table(open_episodes.sparkSession, rules), "rule_id"
    ).selectExpr(
        *(
            "source",
            "rule_id",
            "error_level",
            "description",
            "report_condition",
            "host_condition",
        ),
        *("delay_minutes", "repetitive", "start_ts", "end_ts"),
        f"{_minutes_since_start('end_ts')} AS elapsed_minutes",
        f"{_minutes_since_start('end_ts')} >= delay_minutes AS in_error",
        *("notified_ts IS NOT NULL AS is_notified", "notified_ts"),
    )


def _minutes_since_start(ts: str) -> str:
    return f"({seconds_between('start_ts', ts)} + {POLL_JITTER_SECONDS}) div {MINUTE}"


def firings(
    verdicts: DataFrame, rules: Iterable[Rule], open_episodes: DataFrame | None = None
) -> DataFrame:
    """Return one row per firing, with its episode state and rule settings.

    `start_ts` is the episode's start and `notice` is 'raised', 'repeat' or null. `resolved_ts` is
    set on an episode's last firing once a later sample has resolved it. `verdicts` is read several
    times and should be materialized.

    `open_episodes` holds unresolved episodes from an earlier check. Each is restored as a single
    `carried` firing at its `end_ts`, which subsequent samples continue or resolve.
    """
    firings_df = _explode_firings(verdicts).withColumn(
        "_known_start", lit(None).cast("timestamp")
    )
    if open_episodes is not None:
        restored_firings = open_episodes.withColumnsRenamed(
            {"end_ts": "ts", "start_ts": "_known_start"}
        )
        firings_df = firings_df.unionByName(restored_firings, allowMissingColumns=True)
    next_verdicts = verdicts.selectExpr(
        "source", "prev_ts AS ts", "ts AS _next_ts", "fired"
    )
    already_raised = (
        f"ts > start_ts AND {_minutes_since_start('prev_ts')} >= delay_minutes"
    )
    notice_sql = f"""
        CASE WHEN carried OR elapsed_minutes < delay_minutes THEN NULL
             WHEN NOT ({already_raised}) THEN 'raised'
             WHEN repetitive THEN 'repeat' END
    """
    return (
        _with_episode_start(firings_df)
        .join(next_verdicts, ["source", "ts"], "left")
        .join(build_rule_table(verdicts.sparkSession, rules), "rule_id")
        .selectExpr(
            "* EXCEPT (_known_start, _next_ts, fired)",
            "_known_start IS NOT NULL AS carried",
            "if(array_contains(fired, rule_id), NULL, _next_ts) AS resolved_ts",
            f"{_minutes_since_start('ts')} AS elapsed_minutes",
        )
        .withColumn("notice", expr(notice_sql))
    )


def _with_episode_start(firings_df: DataFrame) -> DataFrame:
    """Add `start_ts`. A firing continues a run if its `prev_ts` matches the previous firing's `ts`.

    Firings are sessionized per day. The window that propagates start times across midnight reads
    only one summary row per day, avoiding skew when a rule fires constantly on a busy server.
    """
    alert_keys = ["source", "rule_id"]
    intraday_window = Window.partitionBy(*alert_keys, "_day").orderBy("ts")
    run_start = when(lag("ts").over(intraday_window) == col("prev_ts"), None).otherwise(
        coalesce("_known_start", "ts")
    )
    runs = (
        with_day(firings_df)
        .withColumn("_run", run_start)
        .withColumn("_run", last("_run", ignorenulls=True).over(intraday_window))
    )

    cross_day_window = Window.partitionBy(*alert_keys).orderBy("_day")
    prior_days_window = cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
    new_run_start = expr("if(continued AND last_run = first_run, NULL, last_run)")
    continuations = (
        runs.groupBy(*alert_keys, "_day")
        .agg(
            min_by("prev_ts", "ts").alias("first_prev_ts"),
            max_by("_run", "ts").alias("last_run"),
            min_by("_run", "ts").alias("first_run"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "continued", lag("last_ts").over(cross_day_window) == col("first_prev_ts")
        )
        .withColumn(
            "_earlier_start",
            last(new_run_start, ignorenulls=True).over(prior_days_window),
        )
        .filter("continued")
        .select(*alert_keys, "_day", "first_run", "_earlier_start")
    )
    return runs.join(continuations, [*alert_keys, "_day"], "left").selectExpr(
        "* EXCEPT (_day, _run, first_run, _earlier_start)",
        "if(_run = first_run, _earlier_start, _run) AS start_ts",
    )


def aggregate_episodes(firings_df: DataFrame) -> DataFrame:
    """Return one row per episode, flagged `in_error` once it has lasted for the rule's delay."""
    return firings_df.groupBy("source", "rule_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        min_by("id", "ts").alias("start_id"),
        max_by("id", "ts").alias("end_id"),
        count("*").alias("firings"),
        F.max("resolved_ts").alias("resolved_ts"),
        F.max("elapsed_minutes").alias("elapsed_minutes"),
        expr("bool_or(elapsed_minutes >= delay_minutes) AS in_error"),
        count("notice").alias("times_told"),
        expr("max(ts) FILTER (WHERE notice IS NOT NULL) AS notified_ts"),
    )


def get_open_episodes(firings_df: DataFrame) -> DataFrame:
    """Return unresolved episodes, which can be passed to `firings` in a later check."""
    return aggregate_episodes(firings_df).filter("resolved_ts IS NULL")


def notices(firings_df: DataFrame) -> DataFrame:
    """Return one row per 'raised', 'repeat' or 'resolved' notification, at its sample's timestamp."""
    resolved_notice_sql = "if(resolved_ts IS NOT NULL AND elapsed_minutes >= delay_minutes, 'resolved', NULL)"
    title = concat_ws(
        " ", format_string("rule %d", "rule_id"), expr("'- ' || description")
    )
    firing_message = format_string(
        "[%s] %s; firing for %d min, since %s UTC",
        "error_level",
        title,
        "elapsed_minutes",
        expr(format_utc("start_ts")),
    )
    message = when(col("kind") == "resolved", concat(lit("[resolved] "), title))
    return (
        firings_df.selectExpr(
            "* EXCEPT (ts)",
            f"stack(2, ts, notice, resolved_ts, {resolved_notice_sql}) AS (ts, kind)",
        )
        .filter("kind IS NOT NULL")
        .select(
            *(
                "source",
                "rule_id",
                "ts",
                "kind",
                "error_level",
                "start_ts",
                "elapsed_minutes",
            ),
            message.otherwise(firing_message).alias("message"),
        )
    )


def _urgency_sort_order() -> list[Column]:
    return [-col("urgency"), -col("elapsed_minutes"), col("rule_id")]


def build_alert_board(
    open_episodes: DataFrame, rules: Iterable[Rule], sources: DataFrame
) -> DataFrame:
    """Rank each source's open episodes by urgency. A source with none gets a single 'ok' row."""
    in_error = "elapsed_minutes >= delay_minutes"
    due_ts = plus_seconds("start_ts", f"delay_minutes * {MINUTE}L")
    rank_window = Window.partitionBy("source").orderBy(
        expr(in_error).desc(), *_urgency_sort_order()
    )
    ranked_episodes = (
        open_episodes.join(
            build_rule_table(open_episodes.sparkSession, rules), "rule_id"
        )
        .withColumn("elapsed_minutes", expr(_minutes_since_start("end_ts")))
        .withColumn("board_pos", row_number().over(rank_window))
    )
    return (
        sources.select("source")
        .join(ranked_episodes, "source", "left")
        .selectExpr(
            "source",
            "coalesce(board_pos, 1) AS board_pos",
            f"if(rule_id IS NULL, 'ok', if({in_error}, 'in_error', 'awaiting')) AS status",
            *("rule_id", "error_level", "description", "repetitive", "start_ts"),
            *("elapsed_minutes", "notified_ts"),
            f"if({in_error}, NULL, {due_ts}) AS eta",
        )
    )


def digests(
    notices_df: DataFrame,
    rules: Iterable[Rule],
    process_summary: DataFrame,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Group notifications into one message per source and timestamp, open items before resolved.

    The matching row of `process_summary` is attached if any item is open. Each source and
    timestamp in `heartbeats` gets an OK message if it has no notifications.
    """
    item = struct((col("kind") != "resolved").alias("open"), "rule_id", "message")
    grouped_notices = (
        notices_df.drop("error_level")
        .join(build_rule_table(notices_df.sparkSession, rules), "rule_id")
        .groupBy("source", "ts")
        .agg(collect_ordered_list(item, *_urgency_sort_order()).alias("items"))
    )
    if heartbeats is not None:
        grouped_notices = grouped_notices.join(
            heartbeats.select("source", "ts"), ["source", "ts"], "full"
        )
    items = coalesce("items", array())
    open_items = col("open_items")
    resolved_items = col("resolved_items")
    has_open = size(open_items) > 0
    has_resolved = size(resolved_items) > 0

    def format_section(text: Column) -> Column:
        return concat(lit(f"{_SEPARATOR}\n"), text)

    state = when(has_open, "ALERT").when(has_resolved, "RESOLVED").otherwise("OK")
    body = concat_ws(
        "\n",
        when(has_open, array_join(open_items["message"], "\n")),
        when(has_resolved, format_section(array_join(resolved_items["message"], "\n"))),
        when(has_open, format_section(col("listing"))),
        when(~has_open & ~has_resolved, "Nothing to report."),
    )
    return (
        grouped_notices.withColumns(
            {
                "open_items": F.filter(items, lambda entry: entry["open"]),
                "resolved_items": F.filter(items, lambda entry: ~entry["open"]),
            }
        )
        .join(process_summary, ["source", "ts"], "left")
        .select(
            "source",
            "ts",
            size(open_items).cast("bigint").alias("open_count"),
            size(resolved_items).cast("bigint").alias("resolved_count"),
            _concat_rule_ids(open_items).alias("open_rules"),
            _concat_rule_ids(resolved_items).alias("resolved_rules"),
            when(has_open, col("active_count")).alias("active_count"),
            when(has_open, col("sleeping_count")).alias("sleeping_count"),
            format_string(
                "%s: %s at %s UTC", state, "source", expr(format_utc("ts"))
            ).alias("subject"),
            body.alias("body"),
        )
    )


def _concat_rule_ids(items: Column) -> Column:
    return array_join(items["rule_id"].cast("array<string>"), ",")
