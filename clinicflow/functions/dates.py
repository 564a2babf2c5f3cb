"""Dates from the calendar dimension's day, month and year parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """True when the three parts are non-NULL and form a Gregorian date."""
    month_ok = year.between(1, 9999) & month.between(1, 12)
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.coalesce(
        F.when(month_ok & day.isNotNull(), day.between(F.lit(1), last)), F.lit(False))


def lenient_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when a part is NULL or the parts form no date."""
    return F.when(is_valid_date(year, month, day), F.make_date(year, month, day))


def strict_date(year: Column, month: Column, day: Column) -> Column:
    """The date; NULL for a NULL part, and an error for an impossible date."""
    return F.make_date(year, month, day)


def month_start(year: Column, month: Column) -> Column:
    """First day of the month, or NULL when a part is NULL or the month is invalid."""
    return F.when(year.between(1, 9999) & month.between(1, 12),
                  F.make_date(year, month, F.lit(1)))


def with_date_role(df: DataFrame, calendar: DataFrame, key: str, prefix: str,
                   how: str = "inner", with_date: bool = False, strict: bool = False) -> DataFrame:
    """Resolve the date key ``key`` into ``<prefix>year``, ``<prefix>month``, ``<prefix>day``.

    ``how='inner'`` drops rows whose key is NULL or unknown, ``'left'`` keeps
    them with NULL parts.  With ``with_date`` a ``<prefix>date`` column is added,
    raising on an impossible date when ``strict`` and NULL otherwise.
    """
    cal = calendar.select(
        F.col("date_id").alias(f"{prefix}_key"),
        F.col("year").alias(f"{prefix}year"), F.col("month").alias(f"{prefix}month"),
        F.col("day").alias(f"{prefix}day"))
    out = df.join(cal, df[key] == cal[f"{prefix}_key"], how).drop(f"{prefix}_key")
    if with_date:
        parts = F.col(f"{prefix}year"), F.col(f"{prefix}month"), F.col(f"{prefix}day")
        out = out.withColumn(f"{prefix}date", strict_date(*parts) if strict else lenient_date(*parts))
    return out


def valid_dates(calendar: DataFrame, name: str = "date") -> DataFrame:
    """``date_id`` with its date, for calendar rows that form a valid date only."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return (calendar.filter(is_valid_date(y, m, d))
            .select("date_id", F.make_date(y, m, d).alias(name)))


def utc_day(moment) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(F.col(moment) if isinstance(moment, str) else moment)
    return F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))


def month_number(day) -> Column:
    """Months counted on from year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def first_of_month(number) -> Column:
    """The first day of a month given by :func:`month_number`."""
    n = F.col(number) if isinstance(number, str) else number
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))
