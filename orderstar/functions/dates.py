"""The calendar dimension and date keys (``yyyyMMdd`` integers)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last day of the calendar dimension.
CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def _key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(c: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a date or timestamp, time of day ignored.

    NULL for NULL and for dates outside the calendar, which is what a left
    join to the calendar gives; computing it directly avoids the join.
    """
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return F.when(d.between(F.lit(start), F.lit(end)), _key(d))


def outside_calendar(c: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True for a non-NULL date outside the calendar."""
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return d.isNotNull() & ~d.between(F.lit(start), F.lit(end))


def ntz_literal(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall-clock value of ``ts``.

    Parsed from text, so the session time zone never shifts it.
    """
    return F.to_timestamp_ntz(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``.

    DayOfWeek is ISO (Monday 1 to Sunday 7) and weekends are 6 and 7; day
    and month names are the full English names.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(
            "FullDate"
        )
    )
    dow = (F.weekday("FullDate") + 1).cast("int")
    return days.select(
        _key(F.col("FullDate")).alias("DateKey"),
        F.col("FullDate"),
        F.dayofmonth("FullDate").alias("Day"),
        F.date_format("FullDate", "EEEE").alias("DayName"),
        dow.alias("DayOfWeek"),
        F.month("FullDate").alias("Month"),
        F.date_format("FullDate", "MMMM").alias("MonthName"),
        F.quarter("FullDate").alias("Quarter"),
        F.year("FullDate").alias("Year"),
        dow.isin(6, 7).alias("IsWeekend"),
    )


def half_hour(ts: Column) -> Column:
    """Start of the half hour holding ``ts``."""
    base = F.date_trunc("hour", ts)
    return F.when(F.minute(ts) >= 30, base + F.expr("INTERVAL 30 MINUTES")).otherwise(base).cast("timestamp_ntz")
