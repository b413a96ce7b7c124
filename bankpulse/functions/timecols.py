"""UTC time buckets computed from epoch microseconds.

Bucket numbers and their printed bounds come from integer arithmetic on
``unix_micros``, so they never depend on the session time zone, and years past
9999 print in full (Spark's own formatter would prefix them with '+').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def whole_division(value: Column, by: int) -> Column:
    """``value / by`` rounded down, in integer arithmetic (a double would be off in far years)."""
    return F.call_function("div", value - F.pmod(value, F.lit(by)), F.lit(by)).cast("long")


def bucket_number(ts: Column, micros: int) -> Column:
    """Index of the half-open UTC bucket of ``micros`` length holding ``ts``."""
    return whole_division(F.unix_micros(ts), micros)


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC day holding ``ts``."""
    return bucket_number(ts, MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` whatever the session time zone."""
    return F.date_from_unix_date(day_number(ts).cast("int"))


def date_text(date: Column) -> Column:
    """'yyyy-MM-dd' of a date, with years past 9999 written in full."""
    return F.regexp_replace(F.date_format(date, "yyyy-MM-dd"), r"^\+", "")


def micros_text(micros: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (UTC) of an instant given in epoch microseconds."""
    days = whole_division(micros, MICROS_PER_DAY)
    rest = micros - days * F.lit(MICROS_PER_DAY)
    seconds = F.floor(rest / F.lit(MICROS_PER_SECOND)).cast("long")
    hh = F.lpad((seconds / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad(((seconds % 3600) / 60).cast("long").cast("string"), 2, "0")
    ss = F.lpad((seconds % 60).cast("string"), 2, "0")
    return F.concat(date_text(F.date_from_unix_date(days.cast("int"))), F.lit(" "), hh,
                    F.lit(":"), mm, F.lit(":"), ss)


def bucket_start_text(bucket: Column, micros: int) -> Column:
    """Printed start (UTC) of a bucket number of ``micros`` width."""
    return micros_text(bucket * F.lit(micros))


def bucket_end_text(bucket: Column, micros: int) -> Column:
    """Printed end (UTC) of a bucket number of ``micros`` width."""
    return micros_text((bucket + 1) * F.lit(micros))


def day_start_text(day: Column) -> Column:
    """Printed start of a UTC day number; always ends in '00:00:00'."""
    return F.concat(date_text(F.date_from_unix_date(day.cast("int"))), F.lit(" 00:00:00"))


def day_end_text(day: Column) -> Column:
    """Printed end of a UTC day number: the next day's start."""
    return day_start_text(day + 1)


def window_label(start_text: Column, end_text: Column) -> Column:
    """Bracketed window label, e.g. '[2025-03-01 00:00:00, 2025-03-02 00:00:00]'."""
    return F.concat(F.lit("["), start_text, F.lit(", "), end_text, F.lit("]"))
