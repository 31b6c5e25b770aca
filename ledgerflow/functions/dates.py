"""Calendar functions for option expiries and trading days.

All are built-in date expressions, so they run inside whole-stage codegen.
Holidays are not considered anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO string, or a Column unchanged."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def third_friday(d: Column) -> Column:
    """Third Friday of the month of ``d`` (always day 15 to 21)."""
    first_friday = F.next_day(F.date_sub(F.trunc(d, "MM"), 1), "FRI")
    return F.date_add(first_friday, 14)


def previous_weekday(d: Column) -> Column:
    """Latest Monday-to-Friday date strictly before ``d``.

    Monday steps back 3 days, Sunday 2, every other day 1.
    """
    dow = F.dayofweek(d)  # 1 = Sunday, 2 = Monday, ... 7 = Saturday
    return F.date_sub(d, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def is_weekday(d: Column) -> Column:
    return F.dayofweek(d).between(2, 6)


def expiry_calendar(spark: SparkSession, as_of, months_ahead: int = 6,
                    start_months: int = 1) -> DataFrame:
    """Monthly expiries to scan, as one ``expiry`` column.

    The anchor is ``as_of`` plus ``start_months`` months.  The third Fridays
    of ``months_ahead + 1`` consecutive months, starting with the anchor's
    month, are kept unless they fall before the anchor, so the calendar has
    ``months_ahead`` or ``months_ahead + 1`` dates.  Its size is fixed by the
    parameters, never by the data.
    """
    anchor = F.add_months(as_date(as_of), start_months)
    month = F.add_months(F.trunc(anchor, "MM"), F.col("id").cast("int"))
    return (spark.range(0, months_ahead + 1)
            .select(third_friday(month).alias("expiry"), anchor.alias("anchor"))
            .where(F.col("expiry") >= F.col("anchor"))
            .select("expiry"))


def in_expiry_calendar(expiry: Column, as_of: Column, months_ahead: int = 6, start_months: int = 1) -> Column:
    """Whether :func:`expiry_calendar` lists ``expiry`` for the date ``as_of``."""
    anchor = F.add_months(as_of, start_months)
    first = F.trunc(anchor, "MM")
    return ((expiry == third_friday(expiry)) & (expiry >= anchor)
            & (F.trunc(expiry, "MM") <= F.add_months(first, months_ahead)))
