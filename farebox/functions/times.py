"""Time parsing and time arithmetic as Column expressions.

Everything here is built from Spark SQL built-ins so it stays inside
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter time text: date, a space or "T", time, an optional fraction of up to six
# digits, with surrounding white space allowed.
METER_TIME_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meter_time(text: Column | str) -> Column:
    """Read a meter time text as a zone-less wall-clock timestamp.

    Text that does not have the meter layout, and impossible calendar values
    such as 2024-02-30, give NULL instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(METER_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both NTZ or both instants)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes, fractional and unrounded: microseconds / 60,000,000."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def ntz_as_utc_instant(ntz: Column | str) -> Column:
    """Read a wall-clock timestamp as a UTC instant, whatever the session zone."""
    return F.timestamp_micros(micros_between(ntz_literal("1970-01-01 00:00:00"), _col(ntz)))


def utc_instant_as_ntz(instant: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), ntz_literal("1970-01-01 00:00:00"))


def date_start_utc(day: Column | str) -> Column:
    """The instant a calendar date starts at in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86400))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(instant)), 86_400_000_000).cast("int"))


def utc_month_start(instant: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(instant), "month")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def instant_literal(value: dt.datetime | str) -> Column:
    """An instant given as naive UTC text or datetime, as a timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A wall-clock timestamp literal without zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.expr(f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'")
