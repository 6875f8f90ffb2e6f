"""Queries that run the alert rules over the history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fleetpulse import views
from fleetpulse.functions.times import day_of, timestamp_literal
from fleetpulse.history import build_sample_report
from fleetpulse.jobs import alerts as checks
from fleetpulse.jobs.publish import publish_alert_boards
from fleetpulse.operators import alerts, backtests, processes, rules
from fleetpulse.operators.incidents import assign_incidents
from fleetpulse.operators.replication import get_current_masters
from fleetpulse.plans.common import (
    filter_history,
    open_store,
    read_reported_history,
    writing,
)
from fleetpulse.plans.defaults import LAST_RUN
from fleetpulse.sources.inputs import Inputs
from fleetpulse.sources.tables import ALERT_LOG, NOTICE_OUTBOX, PENDING_ALERTS

# Salt the join by day into 32 buckets, since one server and rule may have very many firings.
_TRIAGE_SQL = f"""
    WITH earlier AS (
        SELECT alert.source, alert.rule_id, count(*) AS firings, max(log.ts) AS last_ts
        FROM (SELECT *, explode(sequence(0L, 31L)) AS lane FROM open_alerts) alert
        JOIN alert_history log ON log.source = alert.source AND log.rule_id = alert.rule_id
            AND pmod({day_of("log.ts")}, 32) = lane AND log.ts < start_ts
        GROUP BY ALL
    )
    SELECT open_alerts.*, ifnull(firings, 0) AS earlier_firings, last_ts AS last_earlier_ts
    FROM open_alerts LEFT JOIN earlier USING (source, rule_id)
"""


def read_watch(spark: SparkSession, data_dir: str) -> checks.AlertContext:
    inputs = Inputs(spark, data_dir)
    history = read_reported_history(spark, data_dir)
    return checks.AlertContext(history, inputs.table("host_facts"), inputs.rules())


def evaluate_rules(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> DataFrame:
    """Evaluate each enabled rule's report condition on all samples, or only on the latest."""
    history = read_reported_history(spark, data_dir)
    enabled_rules = rules.enabled(Inputs(spark, data_dir).rules())
    kpis = rules.get_referenced_kpis(history.kpis, enabled_rules)
    inputs = history.behind(kpis)
    samples = inputs.newest_samples() if latest_only else inputs.samples()
    return rules.evaluate(build_sample_report(samples, kpis), enabled_rules)


def evaluate_guarded_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both the report and host conditions of the rules that have a host condition."""
    context = read_watch(spark, data_dir)
    context = replace(
        context, rules=[rule for rule in context.rules if rule.host_condition.strip()]
    )
    report = build_sample_report(context.inputs.samples(), context.kpis)
    return rules.evaluate_guarded(report, context.facts, context.rules)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every firing of every rule, with the rule's level and text fields."""
    context = read_watch(spark, data_dir)
    return alerts.build_firing_log(context.verdicts(), context.rules)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes: runs of consecutive samples on which a rule fired."""
    episodes = alerts.aggregate_episodes(read_watch(spark, data_dir).firings())
    return episodes.drop("times_told", "notified_ts")


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications: raised after the rule's delay, repeated if configured, and resolved."""
    return alerts.notices(read_watch(spark, data_dir).firings())


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    force_ok: bool = False,
) -> DataFrame:
    """Queue one outbox message per server and check with notifications (all checks if `force_ok`)."""
    inputs = Inputs(spark, data_dir)
    context = read_watch(spark, data_dir)
    notifications = alerts.notices(context.firings())
    ok_checks = context.history.only([]).samples() if force_ok else None
    with writing(inputs, output) as store:
        sessions = inputs.table("process_lists")
        return checks.queue_digests(
            store, notifications, context.rules, sessions, ok_checks
        )


def pending_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each server's board of open alerts, most urgent first, or OK if there are none."""
    context = read_watch(spark, data_dir)
    open_episodes = alerts.get_open_episodes(context.firings())
    with writing(Inputs(spark, data_dir), output) as store:
        return publish_alert_boards(
            store, open_episodes, context.rules, context.history.latest_marks()
        )


def check_alerts(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Run the alert check up to `last_run`, then incrementally, and summarize the stored results."""
    context = read_watch(spark, data_dir)
    initial_context = replace(
        context,
        history=filter_history(context.history, f"ts < {timestamp_literal(last_run)}"),
    )
    store = open_store(Inputs(spark, data_dir))
    for run_context in (initial_context, context):
        checks.check_alerts(store, run_context)
        store.commit()
        store = store.reopened()

    entries = (
        store.read(ALERT_LOG)
        .select("source", "rule_id", "id")
        .unionByName(
            store.read(NOTICE_OUTBOX).drop("start_ts"), allowMissingColumns=True
        )
        .unionByName(store.read(PENDING_ALERTS), allowMissingColumns=True)
    )
    return entries.groupBy("source", "rule_id").agg(
        count("id").alias("firings"),
        count_if(col("kind") == "raised").alias("raised"),
        count_if(col("kind") == "repeat").alias("repeated"),
        count_if(col("kind") == "resolved").alias("resolved"),
        F.max("ts").alias("last_notice_ts"),
        F.max("start_ts").alias("pending_since"),
    )


def alert_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check and store alerts, then query the store's views for each open alert's prior firings."""
    with writing(Inputs(spark, data_dir), output) as store:
        checks.check_alerts(store, read_watch(spark, data_dir))
    views.register_store_views(store, ["alert_history", "open_alerts"])
    return spark.sql(_TRIAGE_SQL)


def alert_rule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule to measure how noisy it is and how long its alerts take to resolve."""
    context = read_watch(spark, data_dir)
    return backtests.compute_rule_stats(
        alerts.aggregate_episodes(context.firings()), context.rules
    )


def alert_delay_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule would have raised with other delays, to help tune noisy rules."""
    context = read_watch(spark, data_dir)
    return backtests.backtest_delays(
        alerts.aggregate_episodes(context.firings()), context.rules
    )


def alert_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement fingerprints seen while each rule fires, with their lift over baseline."""
    statements = processes.get_running_statements(
        Inputs(spark, data_dir).table("process_lists")
    )
    return backtests.find_correlated_statements(
        read_watch(spark, data_dir).verdicts(), statements
    )


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping raised episodes on a server or its replication neighbours into incidents."""
    raised = alerts.aggregate_episodes(read_watch(spark, data_dir).firings()).filter(
        "in_error"
    )
    return assign_incidents(
        raised, get_current_masters(Inputs(spark, data_dir).table("replication_dumps"))
    )


def process_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each process list: active sessions, longest-running first, and the idle count."""
    return processes.summarize_processes(Inputs(spark, data_dir).table("process_lists"))
