"""Levels over time, added up from the changes to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changes_of(start: Column, end: Column, **measures: Column) -> Column:
    """Entries ``(time, measures)`` for :func:`levels_over_time`: the measures come at ``start`` and go again at ``end`` (NULL: never)."""
    come = F.struct(start.alias("time"), *[m.alias(n) for n, m in measures.items()])
    go = F.struct(end.alias("time"), *[(-m).alias(n) for n, m in measures.items()])
    return F.when(end.isNull(), F.array(come)).otherwise(F.array(come, go))


def levels_over_time(changes: DataFrame, by: Sequence[str], measures: Sequence[str], last: DataFrame) -> DataFrame:
    """The sum of all changes up to each whole ``time``, from a group's first change to the last time.

    Changes are first summed per group and time, so the running sums see as many rows as there are
    times, however many things change.  ``last`` holds the last time in its single row and column.
    """
    steps = changes.groupBy(*by, "time").agg(*[F.sum(m).alias(m) for m in measures])
    order = Window.partitionBy(*by).orderBy("time")
    end = last.select(F.col(last.columns[0]).alias("_last"))
    levels = steps.withColumns({**{m: F.sum(m).over(order) for m in measures}, "_next": F.lead("time").over(order)})
    levels = levels.crossJoin(F.broadcast(end)).filter(F.col("time") <= F.col("_last"))
    until = F.least(F.coalesce(F.col("_next") - 1, F.col("_last")), F.col("_last"))
    return levels.withColumn("time", F.explode(F.sequence("time", until))).drop("_next", "_last")
