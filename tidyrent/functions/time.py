"""Zone-independent calendar helpers.

Timestamps are instants; the calendar day and month of a rental are taken in
UTC from the instant itself, so results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_wall_time(ts: Column) -> Column:
    """The clock time of an instant in UTC, as a timestamp without zone."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    none = F.lit(0)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(none, none, none, seconds)


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def days_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)


def month_index(d: Column) -> Column:
    """Months since year 0, so month differences are plain subtraction."""
    return F.year(d) * 12 + F.month(d) - 1
