"""Process selected hours or days per server without running a window over the full history.

The required periods are first identified from a narrow index. Only then are the wide rows read,
and only the rows in those periods are shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, min_by, struct, when

from fleetpulse.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    day_of,
    floor_to,
    plus_seconds,
)
from fleetpulse.operators.timeline import (
    with_lag_columns,
    link_periods,
    build_period_index,
)
from fleetpulse.session import materialized

# A period is a source name and a few timestamps, so this limit caps the broadcast at about 100 MB.
MAX_BROADCAST_PERIODS = 500_000

# The scan filter skips up to this many of the longest gaps between time ranges; the rest are read.
_SKIPPED_GAPS = 15

# An inclusive (start, end) range in microseconds since the epoch.
TimeRange = tuple[int, int]


@dataclass(frozen=True, eq=False)
class Periods:
    """A selection of periods of length `seconds`, which must divide a day evenly.

    `rows` has `source`, the period's start `ts`, and `prev_ts`, the source's last timestamp before
    the period. `spans` holds time ranges covering the periods and their `prev_ts` values.
    """

    rows: DataFrame
    seconds: int
    count: int
    spans: Sequence[TimeRange]

    @classmethod
    def of(cls, rows: DataFrame, seconds: int = DAY) -> Self:
        """Materialize the periods, collecting at most two rows per calendar day to the driver."""
        rows = materialized(rows)
        timestamps = rows.selectExpr(
            "stack(2, 1, ts, 0, prev_ts) AS (own, ts)"
        ).dropna()
        agg_exprs = ("sum(own)", "unix_micros(min(ts))", "unix_micros(max(ts))")
        daily_stats = (
            timestamps.groupBy("own", expr(day_of("ts")))
            .agg(*map(expr, agg_exprs))
            .collect()
        )
        time_ranges = [
            (start, end + is_period * (seconds * MICROS_PER_SECOND - 1))
            for is_period, _, _, start, end in daily_stats
        ]
        return cls(
            rows, seconds, sum(count for _, _, count, _, _ in daily_stats), time_ranges
        )

    def pick(self, rows: DataFrame) -> DataFrame:
        """Select each period's rows and the row preceding it, tagged with that `_period`.

        Any additional period columns are joined onto the selected rows.
        """
        period_lookup = self.rows.selectExpr(
            "* EXCEPT (ts, prev_ts)",
            "ts AS _period",
            "coalesce(prev_ts, ts) AS _from",
            f"explode(array(ts, {floor_to('prev_ts', self.seconds)})) AS _read",
        )
        join_strategy = "broadcast" if self.count <= MAX_BROADCAST_PERIODS else "merge"
        return (
            rows.selectExpr("*", f"{floor_to('ts', self.seconds)} AS _read")
            .join(period_lookup.hint(join_strategy), ["source", "_read"])
            .filter("ts >= _from")
            .drop("_read", "_from")
        )

    def with_previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add lag columns like `timeline.with_previous`, for the rows in these periods only.

        Adjacent periods within a day are merged and keep the first one's additional columns. The
        result stays partitioned by source and day, so rolling it up needs no further shuffle.
        """
        selected_df = (
            self.pick(rows) if self.seconds == DAY else self._pick_stretches(rows)
        )
        tagged_df = selected_df.selectExpr("*", f"{day_of('_period')} AS _day")
        return (
            with_lag_columns(tagged_df, columns, "_day, source")
            .filter("ts >= _period")
            .drop("_period")
        )

    def _pick_stretches(self, rows: DataFrame) -> DataFrame:
        """Like `pick`, but merge adjacent periods. A bulk load yields one per source and day."""
        day_window = f"OVER (PARTITION BY source, {day_of('ts')} ORDER BY ts)"
        is_adjacent = f"{floor_to('prev_ts', self.seconds)} = lag(ts) {day_window}"
        first_period = min_by(struct(*self.rows.drop("source", "ts").columns), "ts")
        days = f"array({floor_to('_period', DAY)}, {floor_to('_from', DAY)})"
        period_lookup = (
            self.rows.selectExpr("*", f"if({is_adjacent}, NULL, ts) AS _start")
            .selectExpr("*", f"max(_start) {day_window} AS _period")
            .groupBy("source", "_period")
            .agg(
                first_period.alias("_first"),
                expr(f"{plus_seconds('max(ts)', self.seconds)} AS _end"),
            )
            .select("source", "_period", "_end", "_first.*")
            .selectExpr("* EXCEPT (prev_ts)", "coalesce(prev_ts, _period) AS _from")
            .selectExpr("*", f"explode(array_distinct({days})) AS _read")
        )
        count = self.count
        if count > MAX_BROADCAST_PERIODS:
            period_lookup = materialized(period_lookup)
            count = period_lookup.filter(f"_read = {floor_to('_period', DAY)}").count()
        join_strategy = "broadcast" if count <= MAX_BROADCAST_PERIODS else "merge"
        return (
            rows.selectExpr("*", f"{floor_to('ts', DAY)} AS _read")
            .join(period_lookup.hint(join_strategy), ["source", "_read"])
            .filter("ts >= _from AND ts < _end")
            .drop("_read", "_from", "_end")
        )


def collect_time_ranges(
    rows: DataFrame, start_col: str = "ts", end_col: str = "ts"
) -> list[TimeRange]:
    """Collect ranges covering each row's `start_col` to `end_col`, at most one per calendar day."""
    bounds = expr(f"unix_micros(min({start_col}))"), expr(
        f"unix_micros(max({end_col}))"
    )
    daily_bounds = rows.groupBy(expr(day_of(end_col))).agg(*bounds)
    return [(start, end) for _, start, end in daily_bounds.collect()]


def filter_by_time_ranges(
    rows: DataFrame, time_ranges: Iterable[TimeRange]
) -> DataFrame:
    """Return a superset of the rows in `time_ranges`, using predicate pushdown on `ts`.

    Ranges at most a day apart are merged into one predicate. Distant ranges stay separate, so a
    server that stopped reporting months ago does not force a scan of everything since.
    """
    time_ranges = sorted(time_ranges)
    if not time_ranges:
        return rows.limit(0)
    starts = [start for start, _ in time_ranges]
    max_ends = list(accumulate((end for _, end in time_ranges), max))
    gaps = sorted((starts[i] - max_ends[i - 1], i) for i in range(1, len(time_ranges)))
    split_indices = sorted(
        i for gap, i in gaps[-_SKIPPED_GAPS:] if gap > DAY * MICROS_PER_SECOND
    )
    predicates = (
        f"ts >= timestamp_micros({starts[lo]}L) AND ts <= timestamp_micros({max_ends[hi - 1]}L)"
        for lo, hi in pairwise([0, *split_indices, len(time_ranges)])
    )
    return rows.filter(" OR ".join(predicates))


def align_time_ranges(
    time_ranges: Iterable[TimeRange], seconds: int
) -> list[TimeRange]:
    """Expand each time range to whole periods of length `seconds`."""
    period_micros = seconds * MICROS_PER_SECOND
    return [
        (start - start % period_micros, end - end % period_micros + period_micros - 1)
        for start, end in time_ranges
    ]


def last_period_predicate(time_ranges: Iterable[TimeRange], seconds: int) -> str:
    """Build a SQL predicate for `ts` in or after the period in which the latest range ends."""
    max_end = max((end for _, end in time_ranges), default=0)
    return f"ts >= {floor_to(f'timestamp_micros({max_end}L)', seconds)}"


def find_affected_periods(
    period_index: DataFrame, new_rows: DataFrame, seconds: int
) -> DataFrame:
    """Find the periods that contain a new row or its successor.

    `period_index` must already include `new_rows`. A period's samples before `_since` are
    unchanged.
    """
    new_rows_index = build_period_index(new_rows, seconds).selectExpr(
        "source", "ts", "first_ts AS first_arrival", "last_ts AS last_arrival"
    )
    prev_arrival = lag("last_arrival").over(Window.partitionBy("source").orderBy("ts"))
    affected_since = coalesce(
        when(prev_arrival == col("prev_ts"), col("ts")), "first_arrival"
    )
    return (
        link_periods(period_index.join(new_rows_index, ["source", "ts"], "left"))
        .select("source", "ts", "prev_ts", affected_since.alias("_since"))
        .filter("_since IS NOT NULL")
    )
