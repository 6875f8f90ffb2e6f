"""Check rounding against exact fractions and time arithmetic against the standard library."""

import math
from datetime import UTC, datetime
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from fleetpulse.functions import numeric, text, times
from tests.building import START, at, make_df, collect_sorted

BIGINTS = st.integers(-(2**63) + 1, 2**63 - 1)

few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def assert_rounded(
    actual: float | None, numerator: int, divisor: int, scale: int
) -> None:
    if divisor == 0:
        assert actual is None
        return
    unscaled = round_half_away_from_zero(Fraction(numerator * 10**scale, divisor))
    if abs(unscaled) < 2**50:
        assert repr(actual) == repr(unscaled / 10**scale)
    else:
        assert math.isclose(actual, unscaled / 10**scale, rel_tol=1e-15)


@few_large_examples
@given(
    st.lists(
        st.tuples(BIGINTS, st.integers(-(10**11), 10**11)), min_size=40, max_size=80
    )
)
@example([(201, 200), (-201, 200), (1, 200), (-1, 201), (5, 0), (2 * 10**14 + 1, 200)])
def test_division_rounds_half_away_from_zero(spark, pairs):
    df = make_df(spark, "n bigint, d bigint", pairs).selectExpr(
        "*", numeric.rounded_divide("n", "d", 2), numeric.decimal_divide("n", "d", 2)
    )
    for n, d, as_double, as_decimal in df.collect():
        assert_rounded(as_double, n, d, 2)
        assert as_decimal == (
            Fraction(round_half_away_from_zero(Fraction(100 * n, d)), 100)
            if d
            else None
        )


@few_large_examples
@given(st.lists(st.tuples(BIGINTS, BIGINTS), min_size=40, max_size=80))
@example(
    [
        (1, 16),
        (-1, 16),
        (2**58, 2**62),
        (2**58 - 1, 2**62),
        (0, 0),
        (2**63 - 2, 2**63 - 1),
    ]
)
def test_percentages_are_exact_for_all_bigints(spark, pairs):
    df = make_df(spark, "n bigint, d bigint", pairs).selectExpr(
        "*", numeric.percent("n", "d")
    )
    for n, d, percentage in df.collect():
        assert_rounded(percentage, 100 * n, d, 1)


def test_levels_round_half_up_despite_floating_point_inputs(spark):
    triples = [
        [Fraction(base + offset, denominator) for offset in (step, 0, width)]
        for base in (-7, 0, 9987, 123456789)
        for denominator in (10, 100, 300, 100 * 2**20)
        for width in (2, 6, 122)
        for step in range(width + 1)
    ]
    rows = [(n, *map(float, triple)) for n, triple in enumerate(triples)]
    levels_df = make_df(
        spark, "n int, v double, lo double, hi double", rows
    ).selectExpr("n", numeric.level("v", "lo", "hi", 61))
    expected = [
        round_half_away_from_zero(61 * (v - lo) / (hi - lo)) for v, lo, hi in triples
    ]
    assert collect_sorted(levels_df) == list(enumerate(expected))


def test_equal_means_produce_identical_doubles(spark):
    rows = [(1, 0.1), (1, 0.2), (1, 0.3), (1, None), (2, 0.2), (3, None)]
    mean_expr = expr(numeric.exact_mean("v", 10))
    means_df = make_df(spark, "k int, v double", rows).groupBy("k").agg(mean_expr)
    assert collect_sorted(means_df) == [(1, 0.2), (2, 0.2), (3, None)]


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        datetime(2024, 2, 29, 23, 30, tzinfo=UTC),
        # This wall-clock time falls in the session time zone's DST gap.
        datetime(2024, 10, 6, 2, 30, tzinfo=UTC),
    ]
    df = make_df(
        spark, "ts timestamp", [((ts - START).total_seconds(),) for ts in timestamps]
    )
    fields_df = df.selectExpr(
        "ts",
        times.weekday_of("ts"),
        times.hour_of_day("ts"),
        times.format_utc("ts"),
        times.floor_to("ts", times.DAY),
        times.year_before("ts"),
    )
    for ts, (_, weekday, hour, formatted, midnight, year_ago) in zip(
        timestamps, collect_sorted(fields_df)
    ):
        assert (weekday, hour, formatted) == (ts.weekday(), ts.hour, f"{ts:%F %T}")
        assert at(midnight) == ts.replace(hour=0, minute=0, second=0, microsecond=0)
        day = 28 if ts.month == 2 else ts.day
        assert at(year_ago) == ts.replace(year=ts.year - 1, day=day)


def test_text_helpers_modify_only_ascii(spark):
    special_chars = "it's a \\ \n"
    df = make_df(spark, "t string", [("\t\x0b ÀB \r\n",)]).select(
        text.stripped("t"),
        text.ascii_lower(text.stripped("t")),
        expr(text.text_literal(special_chars)),
    )
    assert collect_sorted(df) == [("ÀB ", "Àb ", special_chars)]
