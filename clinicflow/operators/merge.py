"""Keyed upsert of a batch into a stored table, newest version winning.

The stored table is split by a hash bucket of the key.  A batch only rewrites
the buckets its keys fall in, each into a new folder; a small list of folders
by bucket, written last and as a single file, then makes the new version the
current one.  Until that file is in place readers and replays see the version
before, whole: a merge that dies at any moment loses nothing, and merging the
same batch again gives the same table.

Folders of earlier versions stay where they are, so queries that began on them
can finish; removing old ones is left to the storage's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.versions import latest_versions
from clinicflow.sources.storage import bucket_of, try_read

BUCKET = "_bucket"


def _current(spark, path: str) -> tuple[int, dict[int, str], int | None]:
    """The newest version's number, its folder by bucket, and the number of buckets (0, none and None when nothing is stored)."""
    listed = try_read(spark, f"{path}/versions", schema="bucket int, folder string, buckets int, version int")
    if listed is None:
        return 0, {}, None
    last = listed.agg(F.max("version")).first()[0]
    if last is None:
        return 0, {}, None
    rows = listed.filter(F.col("version") == last).collect()
    return last, {r["bucket"]: r["folder"] for r in rows}, rows[0]["buckets"]


def _publish(spark, path: str, version: int, folders: dict[int, str], buckets: int) -> None:
    """Make these folders the current version; a single file, so it is there whole or not at all."""
    rows = spark.createDataFrame([(b, f, buckets) for b, f in sorted(folders.items())], "bucket int, folder string, buckets int")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/versions/version={version}")


def upsert_latest(batch: DataFrame, path: str, key: str, order: str, buckets: int = 64,
                  columns: Sequence[str] | None = None) -> list[int]:
    """Merge ``batch`` into the table at ``path``; return the buckets rewritten.

    ``buckets`` counts only when the table is created; later merges keep its number, since a key
    must stay in its bucket.
    """
    spark = batch.sparkSession
    cols = list(columns or batch.columns)
    version, folders, stored = _current(spark, path)
    buckets = stored or buckets
    touched = sorted(r[0] for r in batch.select(bucket_of(key, buckets).alias(BUCKET)).distinct().collect())
    if not touched:
        return []
    old = read_latest(spark, path, cols, touched)
    rows = batch.select(*cols) if old is None else old.unionByName(batch.select(*cols))
    merged = latest_versions(rows, key, order, cols).withColumn(BUCKET, bucket_of(key, buckets))
    folder = f"{path}/data/{uuid.uuid4().hex}"
    merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
    _publish(spark, path, version + 1, folders | {b: f"{folder}/{BUCKET}={b}" for b in touched}, buckets)
    return touched


def read_latest(spark, path: str, columns: Sequence[str], buckets: Iterable[int] | None = None) -> DataFrame | None:
    """The stored table's current version, or only the given buckets of it (None if nothing is stored)."""
    _, folders, _ = _current(spark, path)
    wanted = [f for b, f in folders.items() if buckets is None or b in set(buckets)]
    return spark.read.parquet(*wanted).select(*columns) if wanted else None
