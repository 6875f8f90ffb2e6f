"""Compute samples: the deltas and per-second rates between two polls of a server."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetpulse.catalog import COUNTER, Catalog
from fleetpulse.functions.numeric import rounded_divide
from fleetpulse.functions.text import quoted
from fleetpulse.functions.times import seconds_between
from fleetpulse.operators.timeline import previous, with_day

RATE_PLACES = 2
RATE_UNIT = 10**RATE_PLACES

# The increment between a server's consecutive ids: its configured value, with a minimum of 1.
ID_STEP_SETTING = "auto_increment_increment"
ID_STEP = f"greatest({ID_STEP_SETTING}, 1L)"


def diff_of(metric: str) -> str:
    return quoted(f"{metric}_diff")


def rate_of(metric: str) -> str:
    return quoted(f"{metric}_psec")


def with_diffs(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert paired snapshots to samples with `ts_diff_seconds` and `<metric>_diff`.

    A counter decrease is treated as a reset after a restart, so the delta is the current value.
    Gauge deltas can be negative. The delta is null if either value is null.
    """
    dropped_cols = {previous(metric) for metric in catalog.differenced}
    columns = [
        quoted(name) for name in pairs.columns if quoted(name) not in dropped_cols
    ]
    columns.append(f"{seconds_between('prev_ts', 'ts')} AS ts_diff_seconds")
    for metric in catalog.differenced:
        current_col = quoted(metric)
        prev_col = previous(metric)
        delta = f"try_subtract({current_col}, {prev_col})"
        if catalog.kinds[metric] == COUNTER:
            delta = f"if({current_col} < {prev_col}, {current_col}, {delta})"
        columns.append(f"{delta} AS {diff_of(metric)}")
    return pairs.selectExpr(*columns)


def with_rates(rows: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Add the per-second rate `<metric>_psec`, rounded to two decimals, unless already present."""
    existing_cols = set(rows.columns)
    rate_exprs = [
        f"{rounded_divide(diff_of(metric), 'ts_diff_seconds', RATE_PLACES)} AS {rate_of(metric)}"
        for metric in metrics
        if f"{metric}_psec" not in existing_cols
    ]
    return rows.selectExpr("*", *rate_exprs)


def paired_by_id_step(snapshots: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pair each snapshot with the one whose id is exactly one step lower.

    A strict alternative to `with_previous`: snapshots are not paired across id gaps. Also adds
    `step` and `prev_id`.
    """
    step = ID_STEP if ID_STEP_SETTING in snapshots.columns else "1L"
    current_df = snapshots.selectExpr(
        "*", f"{step} AS step", f"try_subtract(id, {step}) AS prev_id"
    )
    previous_df = snapshots.selectExpr(
        "source",
        *(f"{quoted(name)} AS {previous(name)}" for name in ("id", "ts", *columns)),
    )
    return with_day(current_df.join(previous_df, ["source", "prev_id"]))
