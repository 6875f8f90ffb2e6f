"""Alert checks that log firings, track open episodes and queue notices without sending them."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from fleetpulse.config import Rule
from fleetpulse.functions.times import DAY, floor_to
from fleetpulse.history import History, build_sample_report
from fleetpulse.jobs.revisions import diff_rows, apply_row_changes
from fleetpulse.operators import alerts
from fleetpulse.operators.kpis import Kpi
from fleetpulse.operators.periods import (
    Periods,
    TimeRange,
    filter_by_time_ranges,
    collect_time_ranges,
)
from fleetpulse.operators.processes import summarize_processes
from fleetpulse.operators.rules import enabled, get_referenced_kpis, verdicts
from fleetpulse.operators.timeline import link_periods, build_period_index
from fleetpulse.session import materialized
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import (
    ALERT_LOG,
    ALERT_WATERMARKS,
    DIGEST_OUTBOX,
    NOTICE_OUTBOX,
    PENDING_ALERTS,
    WITHDRAWN_NOTICES,
)

# Store property key for the rules of the last check, which the views use to explain alerts.
CHECKED_RULES = "checked_rules"

_EPISODE_KEY = ["source", "rule_id", "start_ts"]


@dataclass(frozen=True, eq=False)
class AlertContext:
    """A history, the alert rules to evaluate against it and the host facts they reference."""

    history: History
    facts: DataFrame
    rules: Sequence[Rule]

    @property
    def kpis(self) -> list[Kpi]:
        return get_referenced_kpis(self.history.kpis, enabled(self.rules))

    @property
    def inputs(self) -> History:
        """The history restricted to the metrics required by the rules."""
        return self.history.behind(self.kpis)

    def verdicts(self) -> DataFrame:
        """Evaluate which rules fire on each sample in the full history."""
        return verdicts(
            build_sample_report(self.inputs.samples(), self.kpis),
            self.facts,
            self.rules,
        )

    def verdicts_in(self, periods: Periods, *extra_columns: str) -> DataFrame:
        """Evaluate the rules within `periods`, preserving the periods' `extra_columns`."""
        report = build_sample_report(
            self.inputs.samples_in(periods), self.kpis, extra_columns
        )
        return verdicts(
            report,
            filter_by_time_ranges(self.facts, periods.spans),
            self.rules,
            extra_columns,
        )

    def firings(self) -> DataFrame:
        """Return every firing in the full history, with its position in its episode."""
        return alerts.firings(materialized(self.verdicts()), self.rules)


@dataclass(frozen=True, eq=False)
class AlertCheckResult:
    """The firings logged, notices queued and samples evaluated by one alert check."""

    firings: DataFrame
    notices: DataFrame
    samples: DataFrame


def check_alerts(
    store: Store,
    context: AlertContext,
    new_snapshots: DataFrame | None = None,
    initial_watermarks: DataFrame | None = None,
) -> AlertCheckResult:
    """Evaluate the samples after each source's watermark, resuming from the pending alerts.

    A source that has never been checked starts after its `ts_latest` in `initial_watermarks`, or
    otherwise at its first sample. Any `new_snapshots` behind the watermark are too late to change
    an episode, but their firings are still logged.
    """
    store.properties[CHECKED_RULES] = list(map(asdict, context.rules))
    watermarks = store.read(ALERT_WATERMARKS)
    if initial_watermarks is not None:
        watermarks = watermarks.join(initial_watermarks, "source", "full").selectExpr(
            "source", "coalesce(checked_ts, ts_latest) AS checked_ts"
        )
    evaluated = materialized(
        _evaluate_unchecked_samples(context, watermarks, new_snapshots)
    )
    current_samples = evaluated.filter("is_current").drop("is_current")
    if evaluated.isEmpty():
        return AlertCheckResult(
            *(store.read_during(table, []) for table in (ALERT_LOG, NOTICE_OUTBOX)),
            current_samples,
        )

    firings = materialized(
        alerts.firings(current_samples, context.rules, store.read(PENDING_ALERTS))
    )
    late_firings = evaluated.filter("NOT is_current").selectExpr(
        "source", "ts", "id", "explode(fired) AS rule_id"
    )
    log_entries = firings.filter("NOT carried").unionByName(
        late_firings, allowMissingColumns=True
    )
    watermark_candidates = watermarks.union(current_samples.select("source", "ts"))
    checked_ts = F.max("checked_ts").alias("checked_ts")
    store.replace(
        ALERT_WATERMARKS, watermark_candidates.groupBy("source").agg(checked_ts)
    )
    store.replace(PENDING_ALERTS, _build_pending_alerts(store, firings))
    return AlertCheckResult(
        store.append(ALERT_LOG, log_entries).rows,
        store.append(NOTICE_OUTBOX, alerts.notices(firings)).rows,
        current_samples,
    )


def _evaluate_unchecked_samples(
    context: AlertContext, watermarks: DataFrame, new_snapshots: DataFrame | None
) -> DataFrame:
    """Evaluate samples after the watermarks (flagged `is_current`) and late-arriving samples."""
    if new_snapshots is None:
        new_snapshots = watermarks.selectExpr(
            "source", "checked_ts AS ts", "0L AS id"
        ).limit(0)
    join_keys = ["source", "ts"]
    days = (
        link_periods(context.history.days())
        .join(watermarks, "source", "left")
        .join(
            build_period_index(new_snapshots).selectExpr(
                *join_keys, "true AS has_arrival"
            ),
            join_keys,
            "left",
        )
        .filter("checked_ts IS NULL OR last_ts > checked_ts OR has_arrival")
        .selectExpr(*join_keys, "prev_ts", "checked_ts AS _checked")
    )
    return (
        context.verdicts_in(Periods.of(days), "_checked")
        .join(
            new_snapshots.selectExpr(*join_keys, "true AS is_arrival"),
            join_keys,
            "left",
        )
        .withColumn("is_current", expr("_checked IS NULL OR ts > _checked"))
        .filter("is_current OR is_arrival")
        .drop("_checked", "is_arrival")
    )


def _build_pending_alerts(store: Store, firings: DataFrame) -> DataFrame:
    """Return the open episodes, keeping the stored `notified_ts` where `firings` has no notice."""
    stored = store.read(PENDING_ALERTS).selectExpr(
        *_EPISODE_KEY, "struct(notified_ts) AS stored"
    )
    pending = alerts.get_open_episodes(firings).join(stored, _EPISODE_KEY, "left")
    return pending.withColumn(
        "notified_ts", coalesce("notified_ts", "stored.notified_ts")
    )


def recheck_alerts(
    store: Store, context: AlertContext, new_snapshots: DataFrame
) -> None:
    """Re-evaluate each source from its earliest new snapshot, so arrival order does not matter.

    Episodes that were open just before that point are restored from the log. From there on, only
    new firings and notices are written, and only invalidated ones are retracted.
    """
    store.properties[CHECKED_RULES] = list(map(asdict, context.rules))
    start_times = new_snapshots.groupBy("source").agg(F.min("ts").alias("_since"))
    affected_days = (
        link_periods(context.history.days())
        .join(start_times, "source")
        .filter("last_ts >= _since")
    )
    days = Periods.of(affected_days.select("source", "ts", "prev_ts", "_since"))
    evaluated = materialized(
        context.verdicts_in(days, "_since").filter("ts >= _since").drop("_since")
    )
    recheck_bounds = evaluated.groupBy(col("source").alias("_source")).agg(
        F.min("prev_ts").alias("_resume_ts"), F.max("ts").alias("checked_ts")
    )

    same_source = expr("source = _source")
    alert_log = store.read_during(ALERT_LOG, days.spans)
    open_episodes = alert_log.join(
        recheck_bounds, same_source & expr("ts = _resume_ts"), "semi"
    ).selectExpr(
        "source", "rule_id", "coalesce(start_ts, ts) AS start_ts", "ts AS end_ts"
    )
    firings = materialized(alerts.firings(evaluated, context.rules, open_episodes))

    def filter_to_recheck_range(df: DataFrame) -> DataFrame:
        recheck_days = days.rows.selectExpr(
            "source AS _source", "ts AS _midnight", "_since"
        )
        in_range = expr(f"{floor_to('ts', DAY)} = _midnight AND ts >= _since")
        return df.join(recheck_days, same_source & in_range, "semi")

    apply_row_changes(
        store,
        ALERT_LOG,
        filter_to_recheck_range(alert_log),
        firings.filter("NOT carried"),
    )
    stale_notices, new_notices = diff_rows(
        filter_to_recheck_range(standing_notices(store, days.spans)),
        alerts.notices(firings),
    )
    store.append(WITHDRAWN_NOTICES, stale_notices)
    store.append(NOTICE_OUTBOX, new_notices)
    for table, updates in (
        (
            PENDING_ALERTS,
            _restore_notified_ts(
                store, materialized(_build_pending_alerts(store, firings))
            ),
        ),
        (ALERT_WATERMARKS, recheck_bounds.withColumnRenamed("_source", "source")),
    ):
        unaffected = store.read(table).join(recheck_bounds, same_source, "anti")
        store.replace(table, unaffected.union(updates.select(unaffected.columns)))


def _restore_notified_ts(store: Store, pending: DataFrame) -> DataFrame:
    """Restore `notified_ts` from the outbox for episodes reopened by a late-arriving snapshot."""
    reopened = pending.filter("in_error AND notified_ts IS NULL AND stored IS NULL")
    if not (time_ranges := collect_time_ranges(reopened, "start_ts", "end_ts")):
        return pending
    last_notified = (
        standing_notices(store, time_ranges)
        .groupBy(_EPISODE_KEY)
        .agg(F.max("ts").alias("told_ts"))
    )
    notified_ts = coalesce("notified_ts", "told_ts")
    return pending.join(last_notified, _EPISODE_KEY, "left").withColumn(
        "notified_ts", notified_ts
    )


def standing_notices(
    store: Store, spans: Sequence[TimeRange] | None = None
) -> DataFrame:
    """Return the outbox notices that have not been withdrawn, optionally limited to `spans`."""
    queued, withdrawn = (
        store.read(table) if spans is None else store.read_during(table, spans)
        for table in (NOTICE_OUTBOX, WITHDRAWN_NOTICES)
    )
    return queued.exceptAll(withdrawn) if store.has_files(WITHDRAWN_NOTICES) else queued


def get_checked_rules(store: Store) -> list[Rule]:
    return [Rule(**rule) for rule in store.properties.get(CHECKED_RULES, [])]


def queue_digests(
    store: Store,
    notices: DataFrame,
    rules: Sequence[Rule],
    processes: DataFrame,
    ok_checks: DataFrame | None = None,
) -> DataFrame:
    """Group notices into outbox digests. Timestamps in `ok_checks` get one even without alerts.

    Only the process lists that will be attached are summarized.
    """
    notices = materialized(notices)
    alert_keys = notices.filter("kind <> 'resolved'").select("source", "ts")
    processes_in_range = filter_by_time_ranges(
        processes, collect_time_ranges(alert_keys)
    )
    process_summaries = summarize_processes(
        processes_in_range.join(alert_keys, ["source", "ts"], "semi")
    )
    return store.upsert(
        DIGEST_OUTBOX, alerts.digests(notices, rules, process_summaries, ok_checks)
    ).rows
