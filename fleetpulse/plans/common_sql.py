"""DuckDB SQL helpers shared by the other `_sql` modules.

The SQL favors simplicity: one window partition per source, and 128-bit integers for all rounding.
It shares no expressions with the Spark code, so the two implementations validate each other.
"""

from collections.abc import Iterable
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from fleetpulse.catalog import GAUGE, MYSQL_METRIC_KINDS, SETTING

WHITESPACE_CHARS = "E' \\t\\n\\r\\f' || chr(11)"


def format_each(template: str, names: Iterable[str]) -> str:
    """Substitute each name for `{0}` in `template` and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMPTZ '{timestamp.isoformat()}'"


def seconds(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) // 1000000)"


def add_seconds(ts: str, offset_seconds: int | str) -> str:
    return f"({ts} + to_microseconds(({offset_seconds})::BIGINT * 1000000))"


def bucket(ts: str, width_seconds: int | str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {width_seconds}) * {width_seconds})"


def round_divide(numerator: str, divisor: int | str) -> str:
    """Return SQL that divides and rounds to the nearest integer, with ties away from zero."""
    n = f"({numerator})::HUGEINT"
    d = f"({divisor})::HUGEINT"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)))"


def hundredths_per_second(metric: str) -> str:
    return round_divide(f"100::HUGEINT * {metric}_diff", "ts_diff_seconds")


def rate_columns(metrics: Iterable[str]) -> str:
    return ", ".join(
        f"{hundredths_per_second(name)} / 100 AS {name}_psec" for name in metrics
    )


def differenced(metrics: Iterable[str]) -> list[str]:
    return [name for name in metrics if MYSQL_METRIC_KINDS.get(name) != SETTING]


def samples(metrics: Iterable[str], table: str = "snapshots") -> str:
    diff_exprs = (
        (
            f"{name} - lag({name}) OVER w AS {name}_diff"
            if MYSQL_METRIC_KINDS.get(name) == GAUGE
            else f"{name} - if({name} < lag({name}) OVER w, 0, lag({name}) OVER w) AS {name}_diff"
        )
        for name in differenced(metrics)
    )
    return f"""(
        SELECT *, lag(ts) OVER w AS prev_ts,
               {seconds("lag(ts) OVER w", "ts")} AS ts_diff_seconds, {", ".join(diff_exprs)}
        FROM {table}
        WINDOW w AS (PARTITION BY source ORDER BY ts)
        QUALIFY prev_ts IS NOT NULL
    )"""


GRAINS = "(VALUES ('hour', 3600), ('day', 86400)) grains(grain, width)"


def rollups(metrics: Iterable[str], table: str = "snapshots") -> str:
    metrics = list(metrics)
    agg_exprs = [f"max({name}) AS {name}" for name in metrics]
    agg_exprs += [
        f"sum({name}_diff)::BIGINT AS {name}_diff" for name in differenced(metrics)
    ]
    return f"""(
        SELECT source, grain, start AS ts, {add_seconds("start", "width")} AS end_ts, min(id) AS id,
               sum(ts_diff_seconds)::BIGINT AS ts_diff_seconds, count(*) AS samples,
               {", ".join(agg_exprs)}
        FROM (SELECT *, {bucket("ts", "width")} AS start FROM {samples(metrics, table)}, {GRAINS})
        GROUP BY source, grain, start, width
    )"""


def unpivot_metrics_sql(table: str = "snapshots") -> str:
    """Return a subquery that unpivots `table` to one row per snapshot and metric."""
    return f"""(
        FROM (
            SELECT source, ts, id, COLUMNS(* EXCLUDE (source, ts, id, loaded_at))::HUGEINT
            FROM {table}
        ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (source, ts, id))))
    )"""


def names_of_kind(kind: str) -> str:
    return (
        "("
        + format_each(
            "'{0}'",
            (name for name in MYSQL_METRIC_KINDS if MYSQL_METRIC_KINDS[name] == kind),
        )
        + ")"
    )
