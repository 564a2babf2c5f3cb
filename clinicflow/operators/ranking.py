"""Exact top-n per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank", buckets: int = 64, bucket_of: str | None = None) -> DataFrame:
    """The first ``n`` rows of each ``by`` group under ``order``, numbered 1..n.

    ``order`` must be a total order (end it with a unique column).  Rows are
    first spread over ``buckets`` sub-groups by a hash of ``bucket_of`` (or of
    all columns); each sub-group keeps its own first n, which always contains
    the group's first n, and only those candidates meet in the final ranking.
    A hot group thus never sits in one task whole.
    """
    salt_src = F.col(bucket_of) if bucket_of else F.struct(*df.columns)
    salted = df.withColumn("_b", F.pmod(F.hash(salt_src), F.lit(buckets)))
    w1 = Window.partitionBy(*by, "_b").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n)
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(w2)).filter(F.col(rank) <= n)
            .drop("_b", "_r"))
