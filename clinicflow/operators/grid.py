"""Zero-filling over every combination of key values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def densify(facts: DataFrame, domains: Sequence[DataFrame], keys: Sequence[str],
            fill: dict[str, object]) -> DataFrame:
    """Every combination of the ``domains`` rows, left-matched to ``facts`` on ``keys``.

    Each domain is a small DataFrame of distinct key values (one or more key
    columns), taken from a size-checked dimension or a span of months; their
    product is the grid, built with broadcast cross joins, so only the grid's
    size (not the facts') matters.  Measures missing from a cell
    become ``fill``.  Matching is plain equality, so a NULL key never matches.
    """
    grid = domains[0]
    for d in domains[1:]:
        grid = grid.crossJoin(F.broadcast(d))
    measures = [c for c in facts.columns if c not in keys]
    renamed = facts.select(*[F.col(k).alias(f"_fk_{k}") for k in keys],
                           *[F.col(m).alias(f"_fm_{m}") for m in measures])
    cond = [grid[k] == renamed[f"_fk_{k}"] for k in keys]
    joined = grid.join(renamed, cond, "left")
    return joined.select(
        *[grid[k] for k in keys],
        *[F.coalesce(F.col(f"_fm_{m}"), F.lit(fill[m])).alias(m) if m in fill
          else F.col(f"_fm_{m}").alias(m) for m in measures])


def month_grid(months: DataFrame, month: str = "month") -> DataFrame:
    """All first-of-month dates from the earliest to the latest in ``months[month]``."""
    bounds = months.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    seq: Column = F.sequence(F.col("lo"), F.col("hi"), F.expr("interval 1 month"))
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(seq).alias(month))
