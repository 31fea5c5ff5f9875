"""Calendar expressions: date parts and the US federal business-day rules.

The holiday test is a pure column expression, so flagging business days needs
no calendar table, no join and no shuffle: each row is judged on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_only(col: Column | str) -> Column:
    """Date part of a timestamp written as text ('2016-01-01T23:59:00' or with a space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.substring(c, 1, 10))


def _observed(day: Column) -> Column:
    # A fixed-date holiday on a Saturday is observed on Friday, on a Sunday on Monday.
    dow = F.dayofweek(day)
    return (F.when(dow == 7, F.date_sub(day, 1))
             .when(dow == 1, F.date_add(day, 1))
             .otherwise(day))


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
    return F.date_add(first, 7 * (n - 1))


def _last_weekday(year: Column, month: int, last_day: int, weekday: str) -> Column:
    return F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(last_day)), 7), weekday)


def federal_holidays(year: Column) -> Column:
    """Observed US federal holidays of ``year`` as an array of dates.

    Fixed dates: 1 January, 19 June (from 2021), 4 July, 11 November, 25 December,
    moved to Friday or Monday when they fall on a weekend. Floating dates: third
    Monday of January (from 1986) and of February, last Monday of May, first Monday
    of September, second Monday of October, fourth Thursday of November.
    """
    def md(m, d):
        return F.make_date(year, F.lit(m), F.lit(d))

    days = [
        _observed(md(1, 1)),
        F.when(year >= 2021, _observed(md(6, 19))),
        _observed(md(7, 4)),
        _observed(md(11, 11)),
        _observed(md(12, 25)),
        F.when(year >= 1986, _nth_weekday(year, 1, "Mon", 3)),
        _nth_weekday(year, 2, "Mon", 3),
        _last_weekday(year, 5, 31, "Mon"),
        _nth_weekday(year, 9, "Mon", 1),
        _nth_weekday(year, 10, "Mon", 2),
        _nth_weekday(year, 11, "Thu", 4),
    ]
    return F.array_compact(F.array(*days))


def is_business_day(day: Column | str) -> Column:
    """True on weekdays that are not observed federal holidays.

    The next year's holidays are checked too: 1 January on a Saturday is
    observed on 31 December of the year before.
    """
    d = F.col(day) if isinstance(day, str) else day
    y = F.year(d)
    holidays = F.concat(federal_holidays(y), federal_holidays(y + 1))
    return (~F.dayofweek(d).isin(1, 7)) & (~F.array_contains(holidays, d))


def business_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` with a non-business flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    return days.select("day", (~is_business_day("day")).alias("non_business"))
