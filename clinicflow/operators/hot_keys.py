"""Joins that keep a hot key out of a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_hot(rows: DataFrame, lookup: DataFrame, key: str, share: float = 0.005) -> DataFrame:
    """Left join ``rows`` to ``lookup`` (one row per ``key``), however many rows one key has.

    A lookup that is itself an aggregate by the key is already dealt out by it, and then Spark
    can't split a large partition of the other side.  Keys that hold more than ``share`` of the
    rows, at most ``1 / share`` of them, therefore take their lookup rows by broadcast; the
    others are joined as usual.
    """
    counts = rows.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = [r[0] for r in counts.filter((F.col("count") > share * total) & F.col(key).isNotNull()).collect()]
    if not hot:
        return rows.join(lookup, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    few = F.broadcast(lookup.filter(F.col(key).isin(hot)))
    return rows.filter(is_hot).join(few, key, "left").unionByName(rows.filter(~is_hot).join(lookup, key, "left"))
