"""Running totals within groups, however large a single group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: Sequence[str], size: str, row_id: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows before this one in its group.

    The order is that of a hash of ``row_id``, which must be unique in its group.  Each group is
    dealt into about as many parts as a part has rows, so no task holds a whole group; ``rows``
    is read twice and should be stored.  Groups may be null.
    """
    parts = max(1, int(rows.count() ** 0.5))
    keys = [f"_g{i}" for i in range(len(group))]
    # Nulls are spelled out, since a join drops them.
    rows = rows.withColumns({"_hash": F.xxhash64(*row_id), **{k: F.to_json(F.struct(F.col(g))) for k, g in zip(keys, group, strict=True)}})
    rows = rows.withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_part").agg(F.sum(size).alias("_sum")).select(
        *keys, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_part_start"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_hash", *row_id).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out, F.coalesce(F.sum(size).over(inside), F.lit(0))).join(starts, [*keys, "_part"]).withColumn(
        out, F.col(out) + F.col("_part_start")).drop(*keys, "_part", "_part_start", "_hash")
