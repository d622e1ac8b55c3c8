"""Column expressions: day classes, money, time conversions and null-safe keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.schemas import DAY_NAMES, MONTH_NAMES, WEEKDAY_NAMES, WEEKEND_NAMES


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekday(day: Column | str = "the_day") -> Column:
    """True when the day name is exactly a weekday name (case and spaces matter)."""
    return col_or_name(day).isin(*WEEKDAY_NAMES)


def is_weekend(day: Column | str = "the_day") -> Column:
    """True when the day name is exactly Saturday or Sunday."""
    return col_or_name(day).isin(*WEEKEND_NAMES)


def is_known_day(day: Column | str = "the_day") -> Column:
    """True when the day name is one of the seven exact English names."""
    return col_or_name(day).isin(*DAY_NAMES)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC; sub-second digits are dropped."""
    return F.unix_seconds(col_or_name(ts))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC, the exact form of a timestamp."""
    return F.unix_micros(col_or_name(ts))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The inverse of :func:`epoch_seconds`."""
    return F.timestamp_seconds(col_or_name(seconds))


def from_epoch_micros(micros: Column | str) -> Column:
    """The inverse of :func:`epoch_micros`."""
    return F.timestamp_micros(col_or_name(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int")
    )


def utc_day_name(ts: Column | str) -> Column:
    """English weekday name (Monday ... Sunday) of a timestamp's UTC date."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    # weekday() numbers Monday as 0
    return F.element_at(names, F.weekday(utc_date(ts)) + 1)


def utc_month_name(ts: Column | str) -> Column:
    """English month name (January ... December) of a timestamp's UTC date."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(utc_date(ts)))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the whole UTC hour holding a timestamp."""
    micros = epoch_micros(ts)
    hour = F.lit(3_600_000_000)
    return from_epoch_micros(micros - F.pmod(micros, hour))


def money_to_double(c: Column | str) -> Column:
    """Exact decimal money converted to the nearest double, for reporting."""
    return col_or_name(c).cast("double")


def add_or_null(a: Column | str, b: Column | str) -> Column:
    """a + b, NULL when either side is NULL (SQL addition)."""
    return col_or_name(a) + col_or_name(b)


def null_safe_join_condition(left, right, keys: Iterable[str]) -> Column:
    """Equality of every key column, NULL matching NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond
