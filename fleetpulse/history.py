"""Fleet snapshot history and the samples, rollups, reports and time series derived from it."""

from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetpulse.catalog import Catalog
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import DAY, HOUR
from fleetpulse.operators import timeline
from fleetpulse.operators.kpis import (
    REPORT_KEY,
    Kpi,
    get_required_metrics,
    report,
    get_report_kpis,
)
from fleetpulse.operators.periods import (
    MAX_BROADCAST_PERIODS,
    Periods,
    filter_by_time_ranges,
    collect_time_ranges,
    find_affected_periods,
)
from fleetpulse.operators.rollups import GRAINS, ROLLUP_GRAINS, rollup
from fleetpulse.operators.samples import (
    ID_STEP_SETTING,
    paired_by_id_step,
    with_diffs,
    with_rates,
)
from fleetpulse.operators.series import (
    HORIZONS,
    downsample,
    compute_weekly_profile,
    filter_to_horizon,
)
from fleetpulse.operators.snapshots import latest_marks
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import DAY_INDEX, ROLLUPS, SNAPSHOTS

# Store property keys for each metric's kind and for whether rollup updates are paused.
METRIC_KINDS = "metric_kinds"
ROLLUPS_PAUSED = "rollups_paused"


@dataclass(frozen=True, eq=False)
class History:
    """Lazy views of a snapshot table with one row per `source` and `ts`.

    The views cover the metrics in `catalog`, so restricting it with `only` prunes columns from
    every scan.

    Each snapshot is paired with the previous one by timestamp or, if `by_id` is set, with the one
    whose id is one step lower. Hourly and daily rates are weighted by sample duration, or are
    unweighted means if `mean_rates` is set. `earlier` holds snapshots that predate the history and
    is used only by `touched_hours` and `samples_in`.
    """

    snapshots: DataFrame
    catalog: Catalog
    _: KW_ONLY
    by_id: bool = False
    mean_rates: bool = False
    earlier: DataFrame | None = None

    @staticmethod
    def of(
        snapshots: DataFrame, by_id: bool = False, mean_rates: bool = False
    ) -> "History":
        """Create a history with metric kinds taken from the MySQL preset."""
        catalog = Catalog.of_columns(snapshots.columns)
        return History(snapshots, catalog, by_id=by_id, mean_rates=mean_rates)

    @property
    def kpis(self) -> list[Kpi]:
        """All report columns: the built-in KPIs and the custom metric KPIs."""
        return get_report_kpis(self.catalog.custom_ids)

    def only(self, metrics: Iterable[str]) -> Self:
        return replace(self, catalog=self.catalog.only(metrics))

    def behind(self, kpis: Iterable[Kpi]) -> Self:
        """Return a copy restricted to the metrics required by `kpis`."""
        return self.only(get_required_metrics(kpis))

    def days(self) -> DataFrame:
        """Return one row per source and day with snapshots; see `timeline.build_period_index`."""
        return timeline.build_period_index(self.snapshots)

    def latest_marks(self) -> DataFrame:
        """Return each source's high watermarks, `id_latest` and `ts_latest`."""
        return latest_marks(self.days())

    def last_days(self, horizon_sql: str) -> Periods:
        """Return each source's days since `horizon_sql`, an expression over its `ts_latest`."""
        days = timeline.link_periods(self.days()).filter(f"last_ts >= {horizon_sql}")
        return Periods.of(days.select("source", "ts", "prev_ts", "ts_latest"))

    def pairs(self, columns: Sequence[str]) -> DataFrame:
        """Return every snapshot that has a predecessor, with the predecessor's `columns`."""
        snapshots = self.snapshots
        if not self.by_id:
            return timeline.with_previous(self._narrowed(snapshots), columns)
        step_columns = ({ID_STEP_SETTING} & set(snapshots.columns)) - set(
            self.catalog.metrics
        )
        return paired_by_id_step(self._narrowed(snapshots, *step_columns), columns)

    def samples(self) -> DataFrame:
        """Return every snapshot that has a predecessor, with the deltas between the two."""
        return with_diffs(self.pairs(self.catalog.differenced), self.catalog)

    def rates(self) -> DataFrame:
        """Return `samples` with the rate of every counter and gauge."""
        return with_rates(self.samples(), self.catalog.differenced)

    def newest_samples(self) -> DataFrame:
        """Return the sample for each source's latest snapshot, pairing only the last day."""
        samples = self.samples_in(self.last_days("ts_latest"))
        return samples.filter("ts = ts_latest").drop("ts_latest")

    def around(self, periods: Periods) -> DataFrame:
        """Return a superset of the snapshots in `periods` and their predecessors."""
        return filter_by_time_ranges(self.snapshots, periods.spans)

    def samples_in(self, periods: Periods) -> DataFrame:
        """Return the `samples` in `periods`, including any extra columns on the periods."""
        if self.by_id:
            period_samples = periods.pick(
                filter_by_time_ranges(self.samples(), periods.spans)
            )
            return period_samples.filter("ts >= _period").drop("_period")
        snapshots = self._narrowed(self._with_earlier(self.around(periods)))
        return with_diffs(
            periods.with_previous(snapshots, self.catalog.differenced), self.catalog
        )

    def touched_hours(self, new_snapshots: DataFrame) -> DataFrame:
        """Return the hours whose samples are affected by `new_snapshots`, as rows for `Periods`.

        The day index limits the search to the affected days, and only key columns are read.
        """
        day_index = self.days()
        if self.earlier is not None:
            day_index = timeline.merge_period_indexes(
                day_index, timeline.build_period_index(self.earlier)
            )
        days = Periods.of(find_affected_periods(day_index, new_snapshots, DAY))
        keys = days.pick(
            self._with_earlier(self.around(days)).select("source", "ts", "id")
        )
        return find_affected_periods(
            timeline.build_period_index(keys, HOUR), new_snapshots, HOUR
        )

    def rollups(self, grains: Sequence[str] = ROLLUP_GRAINS) -> DataFrame:
        """Return hourly and daily rollups, identified by the `grain` column."""
        return rollup(self.samples(), self.catalog, grains, means=self.mean_rates)

    def report(
        self,
        kpis: Sequence[Kpi],
        grains: Sequence[str] = GRAINS,
        keep_columns: Sequence[str] = REPORT_KEY,
    ) -> DataFrame:
        """Build the KPI report for the full history."""
        history = self.behind(kpis)
        rollup_grains = [grain for grain in grains if grain != "sample"]
        dfs = [history.rollups(rollup_grains)] if rollup_grains else []
        if "sample" in grains:
            dfs.append(history.samples().withColumn("grain", lit("sample")))
        return reduce(DataFrame.union, (report(df, kpis, keep_columns) for df in dfs))

    def recent(self, kpis: Sequence[Kpi], grains: Sequence[str] = GRAINS) -> DataFrame:
        """Return `report` within the chart horizons, with `_day`. Only those days are paired."""
        history = self.behind(kpis)
        samples = history.samples_in(
            self.last_days(HORIZONS[max(grains, key=GRAINS.index)])
        )
        if list(grains) == ["sample"]:
            df = samples.withColumn("grain", lit("sample"))
        else:
            df = rollup(
                samples, history.catalog, grains, ["_day", "ts_latest"], self.mean_rates
            )
        return _build_recent_report(df, kpis)

    def series(self, kpis: Sequence[Kpi], grains: Sequence[str] = GRAINS) -> DataFrame:
        """Return chart points: `recent` with samples as ten-minute means, plus `weights`."""
        return downsample(self.recent(kpis, grains), kpis, weights=True)

    def series_and_week(self, kpis: Sequence[Kpi]) -> tuple[DataFrame, DataFrame]:
        """Compute `series` and the weekly profile from the same samples.

        The profile requires pairing the full history, so a query using both shares that shuffle.
        """
        history = self.behind(kpis)
        samples = timeline.with_source_latest(history.samples(), self.days())
        rollups = rollup(
            samples, history.catalog, GRAINS, ["_day", "ts_latest"], self.mean_rates
        )
        points = downsample(_build_recent_report(rollups, kpis), kpis, weights=True)
        return points, compute_weekly_profile(build_sample_report(samples, kpis), kpis)

    def _narrowed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.selectExpr(
            "source", "ts", "id", *map(quoted, [*self.catalog.metrics, *extra_columns])
        )

    def _with_earlier(self, df: DataFrame) -> DataFrame:
        if self.earlier is None:
            return df
        return df.unionByName(self.earlier, allowMissingColumns=True)


@dataclass(frozen=True, eq=False)
class StoredHistory(History):
    """A store-backed history that uses the day index, rollup tables and time range pruning."""

    # Read lazily: opening the table lists all of its files, which incremental jobs never need.
    snapshots: DataFrame = field(
        init=False, default=property(lambda self: self.store.read(SNAPSHOTS))
    )
    store: Store

    @classmethod
    def open(cls, store: Store, by_id: bool = False, mean_rates: bool = False) -> Self:
        """Open the store's history. Reopen it whenever the set of stored metrics changes."""
        catalog = Catalog.of_columns(
            store.schema(SNAPSHOTS).names, store.properties[METRIC_KINDS]
        )
        return cls(catalog, store, by_id=by_id, mean_rates=mean_rates)

    def days(self) -> DataFrame:
        return self.store.read(DAY_INDEX)

    def pairs(self, columns: Sequence[str]) -> DataFrame:
        """Pair snapshots using the day index's predecessors to avoid a second scan and sort."""
        if not self.by_id:
            linked_days = timeline.link_periods(self.days())
            days = Periods.of(linked_days.select("source", "ts", "prev_ts"))
            if days.count <= MAX_BROADCAST_PERIODS:
                return days.with_previous(self._narrowed(self.snapshots), columns)
        return super().pairs(columns)

    def around(self, periods: Periods) -> DataFrame:
        return self.store.read_during(SNAPSHOTS, periods.spans)

    def rollups(self, grains: Sequence[str] = ROLLUP_GRAINS) -> DataFrame:
        return (
            read_rollups(self.store, grains)
            if self._uses_tables
            else super().rollups(grains)
        )

    def recent(self, kpis: Sequence[Kpi], grains: Sequence[str] = GRAINS) -> DataFrame:
        if not self._uses_tables:
            return super().recent(kpis, grains)
        rollup_dfs = [
            self._recent_rollup(grain) for grain in grains if grain != "sample"
        ]
        reports = (
            [_build_recent_report(reduce(DataFrame.union, rollup_dfs), kpis)]
            if rollup_dfs
            else []
        )
        if "sample" in grains:
            reports.append(super().recent(kpis, ["sample"]))
        return reduce(DataFrame.union, reports)

    @property
    def _uses_tables(self) -> bool:
        return has_active_rollups(self.store) and not (self.by_id or self.mean_rates)

    def _recent_rollup(self, grain: str) -> DataFrame:
        watermarks = self.latest_marks().select("source", "ts_latest")
        time_ranges = collect_time_ranges(watermarks, HORIZONS[grain], "ts_latest")
        rollups = _with_grain(
            self.store.read_during(ROLLUPS[grain], time_ranges), grain
        )
        return timeline.with_day(rollups.join(watermarks, "source"))


def _build_recent_report(df: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    return report(filter_to_horizon(df), kpis, (*REPORT_KEY, "_day"))


def _with_grain(df: DataFrame, grain: str) -> DataFrame:
    return df.selectExpr("source", f"'{grain}' AS grain", "* EXCEPT (source)")


def rollups_enabled(store: Store) -> bool:
    return ROLLUPS_PAUSED not in store.properties


def has_active_rollups(store: Store) -> bool:
    """Return whether all rollup tables exist and their updates are enabled."""
    return rollups_enabled(store) and all(map(store.has, ROLLUPS.values()))


def read_rollups(store: Store, grains: Sequence[str] = ROLLUP_GRAINS) -> DataFrame:
    """Union the store's rollup tables, adding a `grain` column to identify each."""
    rollup_dfs = (_with_grain(store.read(ROLLUPS[grain]), grain) for grain in grains)
    return reduce(DataFrame.union, rollup_dfs)


def build_sample_report(
    samples: DataFrame, kpis: Sequence[Kpi], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the KPI report for `samples`, always keeping `prev_ts` to link them for alerting."""
    keep_columns = (*REPORT_KEY, "prev_ts", *extra_columns)
    return report(samples.withColumn("grain", lit("sample")), kpis, keep_columns)
