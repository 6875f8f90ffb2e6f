"""Spark SQL expression builders for exact rounding of integer quotients.

Rounding a floating-point quotient gets ties wrong (201 / 200 would give 1.00), and decimal
division is slow when it runs a hundred times per row. These expressions determine the rounding
with 64-bit integer arithmetic before converting to a double.

They are SQL strings because a report has hundreds of them: Spark parses a string in one Py4J
call, while building a `Column` takes several calls per operator.
"""

# The next double above 0.5. Multiplying a count of half units by it moves every tie slightly away
# from zero, so that `rint` rounds half away from zero instead of half to even.
_JUST_OVER_HALF = "0.5000000000000001D"

# Upper bound on the relative error accumulated over a few double-precision operations.
_DOUBLE_TOLERANCE = "1e-15D"


def rounded_divide(
    numerator: str, divisor: str | int, places: int, times: int = 1
) -> str:
    """Return SQL for `times * numerator / divisor`, rounded half away from zero.

    A zero divisor yields null. Intended for divisors below 10**12, like durations and unit sizes.
    """
    scale = 2 * times * 10**places
    fraction = f"{numerator} % {divisor} * {scale} div {divisor}"
    return _round_quotient(numerator, divisor, scale, fraction, places)


def decimal_divide(numerator: str, divisor: str, places: int) -> str:
    """Like `rounded_divide`, but produce a decimal to avoid the precision loss of a double."""
    remainder = f"{numerator} % {divisor}"
    scale = 10**places
    fraction = (
        f"{remainder} * {2 * scale} div {divisor} - {remainder} * {scale} div {divisor}"
    )
    quotient = f"{numerator} div {divisor} + int({fraction}) * {1 / scale:.{places}f}BD"
    return f"if({divisor} = 0, NULL, {quotient})"


def percent(part: str, total: str, places: int = 1) -> str:
    """Return SQL for `100 * part / total`, rounded half away from zero, for any two bigints."""
    scale = 200 * 10**places
    remainder = f"{part} % {total}"
    fraction = (
        f"coalesce(try_multiply({remainder}, {scale}) div {total}, "
        f"CAST({remainder} AS DECIMAL(20, 0)) * {scale} div {total})"
    )
    return _round_quotient(part, total, scale, fraction, places)


def _round_quotient(
    numerator: str, divisor: str | int, scale: int, fraction: str, places: int
) -> str:
    half_units = f"{numerator} div {divisor} * {scale}D + {fraction}"
    return f"if({divisor} = 0, NULL, rint(({half_units}) * {_JUST_OVER_HALF}) / {10**places}D)"


def to_fixed_point(value: str, scale: int) -> str:
    """Return SQL for `value * scale` as an integer-valued double that can be summed exactly."""
    return f"double({value})" if scale == 1 else f"rint({value} * {scale}D)"


def exact_mean(value: str, scale: int) -> str:
    """Return a SQL aggregate for the mean of multiples of `1 / scale`, rounded once at the end.

    Unlike `avg`, it does not depend on row order, and equal means produce identical doubles.
    """
    return f"try_divide(sum({to_fixed_point(value, scale)}), count({value}) * {scale}D)"


def level(value: str, lo: str, hi: str, max_level: int) -> str:
    """Return SQL that min-max scales `value` from [lo, hi] to [0, max_level], rounded half up.

    The result is null if `lo` equals `hi`. The inputs are doubles that approximate simple
    fractions, so a tie can fall just below the midpoint. Adding the maximum possible error before
    rounding corrects for this.
    """
    tolerance = f"greatest(abs({lo}), abs({hi})) * {_DOUBLE_TOLERANCE}"
    return f"int(floor(try_divide({max_level}D * ({value} - {lo} + {tolerance}), {hi} - {lo}) + 0.5D))"
