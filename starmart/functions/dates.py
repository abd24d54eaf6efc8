"""Calendar parts of instants, always in UTC whatever the session time zone.

Timestamps are instants. Spark's ``year`` or ``to_date`` read them in the
session time zone, so a job would change its answer with a setting. These
helpers work on microseconds since the epoch instead, which is pure integer
arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of an instant in UTC (floor division)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(utc_epoch_day(ts))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_quarter(ts: Column | str) -> Column:
    return F.quarter(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_epoch_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """Year, month and day of a date, as ``year``, ``month``, ``day``."""
    d = _col(d)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


VISIT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc_timestamp(text: Column | str) -> Column:
    """Read a 'yyyy-MM-dd HH:mm:ss' string as a UTC instant; anything else gives null."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(VISIT_TIME_PATTERN), parsed)
