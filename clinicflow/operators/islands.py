"""Gaps-and-islands: split ordered events into runs separated by long gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_islands(events: DataFrame, by: Sequence[str], day: str, max_gap: int,
                weight: str | None = None, island: str = "island_no") -> DataFrame:
    """Number the runs of ``day`` values within ``by``; a gap over ``max_gap`` days starts a run.

    Events are first reduced to one row per (group, day) with their count, so a
    group's window holds at most one row per calendar day however many events it
    has.  Returns one row per island: ``first``, ``last`` and ``events``.
    """
    counted = events.groupBy(*by, day).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    w = Window.partitionBy(*by).orderBy(day)
    gaps = counted.withColumn("_prev", F.lag(day).over(w)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.datediff(day, "_prev") > max_gap), 1).otherwise(0))
    numbered = gaps.withColumn(
        island, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy(*by, island).agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.sum("_n").alias("events"))
