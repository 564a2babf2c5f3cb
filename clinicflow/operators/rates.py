"""Rates per group and load per resource."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.ratios import percent, safe_ratio


def conditional_rate(df: DataFrame, by: Sequence[str], condition: Column, total: str = "rows",
                     matched: str = "matched", rate: str = "pct", scale: int = 2) -> DataFrame:
    """Rows, rows meeting ``condition`` and their exactly rounded percentage, per group."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(condition, F.lit(False))).alias(matched))
            .withColumn(rate, percent(F.col(matched), F.col(total), scale)))


def load_per_resource(facts: DataFrame, roster: DataFrame, by: str, resource: str,
                      volume: str = "volume", resources: str = "resources",
                      ratio: str = "per_resource", scale: int = 2,
                      extra: Sequence[Column] = ()) -> DataFrame:
    """Fact rows per group divided by the distinct non-NULL ``resource`` values of the roster.

    Both sides are aggregated to one row per group before they meet, so the
    join is between two small results.  ``extra`` adds aggregates on the facts.
    """
    volume_df = facts.groupBy(by).agg(F.count(F.lit(1)).alias(volume), *extra)
    roster_df = roster.groupBy(by).agg(F.count_distinct(resource).alias(resources))
    return (volume_df.join(roster_df, by, "inner")
            .withColumn(ratio, safe_ratio(F.col(volume), F.col(resources), scale)))
