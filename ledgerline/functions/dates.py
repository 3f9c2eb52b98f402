"""Date expressions: integer date keys, calendar parts, month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Open-ended validity bounds of versioned rows.
BEGINNING_OF_TIME = dt.date(1900, 1, 1)
END_OF_TIME = dt.date(9999, 12, 31)


def date_key(d: Column) -> Column:
    """Date as a ``yyyyMMdd`` integer, computed arithmetically."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = key.cast("int")
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def year_of_key(key: Column) -> Column:
    return F.floor(key.cast("int") / 10000).cast("int")


def month_of_key(key: Column) -> Column:
    return (F.floor(key.cast("int") / 100) % 100).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def weekday_sunday_zero(d: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("smallint")


def duration_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    micros = (F.extract(F.lit("DAY"), span).cast("bigint") * 86_400_000_000 + F.extract(F.lit("HOUR"), span) * 3_600_000_000
              + F.extract(F.lit("MINUTE"), span) * 60_000_000 + (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("bigint"))
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(-F.floor(-micros / 1000)).cast("bigint")


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def month_series(spark: SparkSession, first: dt.date, last: dt.date, name: str = "month_start") -> DataFrame:
    """One row per month start from the month of ``first`` to that of ``last``."""
    months = (last.year * 12 + last.month) - (first.year * 12 + first.month) + 1
    base = dt.date(first.year, first.month, 1)
    return spark.range(months).select(F.add_months(F.lit(base), F.col("id").cast("int")).alias(name))
