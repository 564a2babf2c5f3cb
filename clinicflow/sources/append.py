"""A checked append sink: a batch is written only if it passes key, NULL and link checks.

The checks run against the batch itself and the rows already stored; a batch
that fails any of them writes nothing.  Check-then-write assumes one writer
per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.storage import try_read


def check_batch(spark: SparkSession, stored_path: str, batch: DataFrame, key: str,
                parents: dict[str, DataFrame]) -> dict[str, int]:
    """Counts of rows breaking each rule: NULL key, repeated key, orphan link."""
    stored = try_read(spark, stored_path)
    keyed = batch.filter(F.col(key).isNotNull())
    in_batch = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    clash = in_batch.filter(F.col("_n") > 1).select(key)
    if stored is not None:
        clash = clash.unionByName(
            in_batch.select(key).join(stored.select(key).distinct(), key, "left_semi")).distinct()
    repeated = keyed.join(clash, key, "left_semi")
    orphan_flags = F.lit(False)
    checked = batch
    for i, (column, keys) in enumerate(parents.items()):
        flag = f"_ok{i}"
        pk = keys.select(F.col(keys.columns[0]).alias("_pk")).distinct().withColumn(flag, F.lit(True))
        checked = checked.join(pk, checked[column] == pk["_pk"], "left").drop("_pk")
        orphan_flags = orphan_flags | (F.col(column).isNotNull() & F.col(flag).isNull())
    counts = checked.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col(key).isNull()).alias("null_keys"),
                         F.count_if(orphan_flags).alias("orphans")).first()
    return {"rows": counts["rows"], "null_keys": counts["null_keys"],
            "repeated_keys": repeated.count(), "orphans": counts["orphans"]}


def append_checked(spark: SparkSession, stored_path: str, batch: DataFrame, key: str,
                   parents: dict[str, DataFrame], batch_no: int = 1) -> DataFrame:
    """Append ``batch`` to ``stored_path`` only if it has no NULL, repeated or orphan key.

    Returns one row: the batch number, its row count, the three fault counts
    and whether it was accepted.
    """
    c = check_batch(spark, stored_path, batch, key, parents)
    accepted = c["null_keys"] == 0 and c["repeated_keys"] == 0 and c["orphans"] == 0
    if accepted:
        batch.write.mode("append").parquet(stored_path)
    return spark.createDataFrame(
        [(batch_no, c["rows"], c["null_keys"], c["repeated_keys"], c["orphans"], accepted)],
        "batch int, rows bigint, null_keys bigint, repeated_keys bigint, orphans bigint, accepted boolean")
