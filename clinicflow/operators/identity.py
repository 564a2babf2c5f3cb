"""Dense, partition-independent numbering of rows lacking an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_identity(df: DataFrame, key: str, order_by: str, start: int = 1,
                    buckets: int | None = None) -> DataFrame:
    """Keep supplied ``key`` values; number NULL keys after the largest kept one.

    New ids follow ascending ``order_by`` (which must be unique among those
    rows) with no gaps, whatever the partitioning.  Instead of one global
    ``row_number`` (a single task), rows are range-split by ``order_by`` into
    ``buckets`` (by default one for each million), numbered inside each bucket,
    and shifted by the counts of the buckets before it, which form a small
    broadcast table.
    """
    kept_max = df.agg(F.max(key).alias("_max"))
    todo = df.filter(F.col(key).isNull())
    buckets = buckets or max(8, todo.count() // 1_000_000 + 1)
    # Range buckets on order_by: approximate quantiles of the data, fixed once
    # as a literal list (at most ``buckets - 1`` values) so that every branch
    # of the plan assigns the same bucket to a row.
    probs = [i / buckets for i in range(1, buckets)]
    cut_values = sorted(set(todo.agg(F.percentile_approx(order_by, probs, max(10_000, 10 * buckets))).first()[0] or []))
    if cut_values:
        cuts = F.array(*[F.lit(c) for c in cut_values])
    else:
        cuts = F.array().cast(f"array<{dict(df.dtypes)[order_by]}>")
    bucketed = todo.withColumn("_b", F.size(F.filter(cuts, lambda c: c < F.col(order_by))))
    w = Window.partitionBy("_b").orderBy(order_by)
    numbered = bucketed.withColumn("_rn", F.row_number().over(w))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    base = F.coalesce(F.col("_max"), F.lit(start - 1))
    filled = (numbered.join(F.broadcast(offsets), "_b").crossJoin(F.broadcast(kept_max))
              .withColumn(key, (base + F.col("_off") + F.col("_rn")).cast("long"))
              .drop("_b", "_rn", "_off", "_max"))
    return df.filter(F.col(key).isNotNull()).unionByName(filled.select(df.columns))
