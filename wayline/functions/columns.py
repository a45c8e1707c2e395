"""Column expressions shared by the marts, checks and summaries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Moscow"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """A UTC ``timestamp_ntz`` shifted to wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))


def local_date(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """The day in ``zone`` of a UTC ``timestamp_ntz``, whatever the session's zone.

    ``from_utc_timestamp`` looks its zone up once, ``convert_timezone`` for every row.
    """
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), col(ts)))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(instant, zone)) / 86_400).cast("int"))


def local_month(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """First day of the local calendar month of a UTC timestamp."""
    return F.trunc(local_date(ts, zone), "month")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, both truncated to the minute."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", col(start)), F.date_trunc("minute", col(end))
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    num = col(numerator).cast("double")
    den = col(denominator).cast("double")
    return F.when(den != 0, num / den)


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; 0, never NULL."""
    return F.count(F.when(condition, F.lit(1)))


def sum_where(condition: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds; NULL if none."""
    return F.sum(F.when(condition, col(value)))


def flag01(condition: Column) -> Column:
    """1 / 0 integer flag that keeps NULL as NULL."""
    return F.when(condition, F.lit(1)).when(~condition, F.lit(0)).cast("int")


def mean_flag(flag: str | Column) -> Column:
    """Mean of a boolean as 1/0, NULLs skipped."""
    return F.avg(col(flag).cast("int").cast("double"))


def positive_part(value: str | Column) -> Column:
    """max(value, 0) that stays NULL on NULL."""
    v = col(value)
    return F.when(v > 0, v).when(v.isNotNull(), F.lit(0).cast("decimal(18,2)"))


def is_blank(value: str | Column) -> Column:
    """Text that is empty or made only of white space."""
    return F.regexp_like(col(value), F.lit(r"^\s*$"))


def key_text(value: str | Column) -> Column:
    return col(value).cast("string")
