"""Previous-period values and running period-to-date figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_period(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str],
                    offset: int = 1, name: str | None = None) -> DataFrame:
    """Add the ``value`` of the row ``offset`` places earlier within ``by``.

    Rows are ordered ascending with NULLs last.  Meant for aggregated rows whose
    groups are small (one row per period).
    """
    w = Window.partitionBy(*by).orderBy(*[F.col(o).asc_nulls_last() for o in order])
    return df.withColumn(name or f"prev_{value}", F.lag(value, offset).over(w))


def period_to_date(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str],
                   stats: Sequence[str] = ("sum",), prefix: str = "ytd_") -> DataFrame:
    """Running ``sum`` and/or ``avg`` of ``value`` from the group's first row to the current one.

    The mean covers the non-NULL values seen so far (a running sum over a
    running count), and the sum is NULL while every value so far is NULL.
    """
    w = (Window.partitionBy(*by).orderBy(*[F.col(o).asc_nulls_last() for o in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df
    if "sum" in stats:
        out = out.withColumn(f"{prefix}{value}", F.sum(value).over(w))
    if "avg" in stats:
        s = F.sum(F.col(value).cast("double")).over(w)
        n = F.count(value).over(w)
        out = out.withColumn(f"{prefix}avg_{value}", F.when(n > 0, s / n))
    return out
