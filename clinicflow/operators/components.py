"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group_id``, the smallest member of its group, from links between columns ``a`` and ``b``.

    Every member points at the smallest member it knows of.  In each turn the larger end of a link
    is replaced by what it points at, so links move towards the smallest member and chains
    shorten by half.  A member with very many links keeps one link to each, and sums stay
    map-side.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    while True:
        # Each member's smallest neighbour; its other neighbours are linked to that one instead.
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").select("a", "b", "low")
        stars = moved.select("a", F.col("low").alias("b")).union(moved.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        # A member that points at another which points further down skips it.
        further = lowest.select(F.col("a").alias("b"), F.col("low").alias("next"))
        stars = stars.join(further, "b", "left").select("a", F.coalesce("next", "b").alias("b"), (F.col("next").isNotNull()).alias("skipped"), F.col("b").alias("old"))
        settled = stars.select("a", "b").union(stars.filter("skipped").select(F.col("old").alias("a"), "b")).distinct().checkpoint()
        if edges.exceptAll(settled).isEmpty() and settled.exceptAll(edges).isEmpty():
            own = edges.select(F.col("b").alias("member"), F.col("b").alias("group_id")).distinct()
            return edges.select(F.col("a").alias("member"), F.col("b").alias("group_id")).union(own)
        edges = settled
