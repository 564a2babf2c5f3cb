"""Shares of a total and totals repeated on every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ratios import percent


def attach_totals(df: DataFrame, values: Sequence[str], within: Sequence[str] = (),
                  prefix: str = "total_") -> DataFrame:
    """Add ``<prefix><value>`` = the sum of each value over its ``within`` group.

    Meant for aggregated rows.  Grand totals (no ``within``) are computed by an
    aggregate and joined back as a one-row broadcast, so the rows never gather
    in one partition.
    """
    if within:
        w = Window.partitionBy(*within)
        return df.select("*", *[F.sum(v).over(w).alias(f"{prefix}{v}") for v in values])
    totals = df.agg(*[F.sum(v).alias(f"{prefix}{v}") for v in values])
    return df.crossJoin(F.broadcast(totals))


def share_of_total(df: DataFrame, value: str, within: Sequence[str] = (), scale: int = 2,
                   name: str = "pct") -> DataFrame:
    """Add ``name`` = 100 * value / total of value over ``within``, exactly rounded.

    NULL when the total is 0 or NULL.  Group totals use a window on the
    aggregated rows; the grand total goes through :func:`attach_totals`.
    """
    tmp = f"_total_{value}"
    with_total = attach_totals(df, [value], within, prefix="_total_")
    return with_total.withColumn(name, percent(F.col(value), F.col(tmp), scale)).drop(tmp)
