"""Spark SQL expression builders for UTC time arithmetic.

All calculations use Unix epoch time, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_WEEKDAY = 3


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a Spark SQL timestamp literal."""
    return f"timestamp_micros({epoch_micros(dt)}L)"


def period_of(ts: str, period_seconds: int | str) -> str:
    """Return SQL for the index of the period containing `ts`, counted from the epoch."""
    return f"floor(unix_seconds({ts}) / {period_seconds})"


def day_of(ts: str) -> str:
    return period_of(ts, DAY)


def period_start(period_index: str, period_seconds: int | str) -> str:
    return f"timestamp_seconds({period_index} * {period_seconds})"


def floor_to(ts: str, period_seconds: int | str) -> str:
    """Return SQL that truncates `ts` to the start of its period."""
    return period_start(period_of(ts, period_seconds), period_seconds)


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return SQL for the whole seconds from `start_ts` to `end_ts`, truncated toward zero."""
    return f"((unix_micros({end_ts}) - unix_micros({start_ts})) div 1000000)"


def plus_seconds(ts: str, seconds: int | str) -> str:
    """Return SQL that adds whole seconds to `ts`, yielding null on timestamp overflow."""
    return f"timestamp_micros(try_add(unix_micros({ts}), try_multiply({seconds}, 1000000L)))"


def date_of(ts: str) -> str:
    return f"date_from_unix_date(int({day_of(ts)}))"


def year_before(ts: str) -> str:
    """Return SQL that subtracts one calendar year from `ts`; February 29 maps to February 28."""
    date = date_of(ts)
    return plus_seconds(ts, f"datediff(add_months({date}, -12), {date}) * {DAY}")


def weekday_of(ts: str) -> str:
    """Return SQL for the day of the week, where Monday is 0 and Sunday is 6."""
    return f"int(pmod({day_of(ts)} + {_EPOCH_WEEKDAY}, 7))"


def hour_of_day(ts: str) -> str:
    return f"int(pmod({period_of(ts, HOUR)}, 24))"


def format_utc(ts: str) -> str:
    """Return SQL that formats `ts` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return (
        f"string(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01'))"
    )
