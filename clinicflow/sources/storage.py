"""Small storage helpers for jobs that keep tables between runs.

Locations come from the caller or from the session's shared checkpoint folder
(``spark.checkpoint.dir``); nothing here writes to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/clinicflow/{purpose}/{uuid.uuid4().hex}"


def try_read(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def bucket_of(col: str, buckets: int):
    """Stable hash bucket of a key column, used to partition keyed tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``, leaving the others in place."""
    (df.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def number_rows(stored: DataFrame, out: str) -> DataFrame:
    """Add ``out``: each row's place, from 0, in a table as read from its files.

    Files count in the order of their names, so the numbers are the same on every read and follow
    the order in which a sorted table was written.
    """
    meta = stored.metadataColumn("_metadata")
    placed = stored.withColumns({"_file": meta["file_path"], "_index": meta["row_index"]})
    start, starts = 0, []
    for file, n in sorted(map(tuple, placed.groupBy("_file").agg(F.max("_index") + 1).collect())):
        starts.append((file, start))
        start += n
    files = stored.sparkSession.createDataFrame(starts, "_file string, _start long")
    return placed.join(F.broadcast(files), "_file").withColumn(out, F.col("_start") + F.col("_index")).drop("_file", "_index", "_start")


def keep_numbered(rows: DataFrame, kept: DataFrame, number: str) -> DataFrame:
    """The rows whose ``number``, as given by ``number_rows``, is among the kept ones.

    The kept numbers are sent to the rows as one bit for each, so no row has to be moved.
    """
    at = F.bitmap_bit_position(number)
    bits = kept.groupBy(F.bitmap_bucket_number(number).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.withColumn("_bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "_bucket").filter(found).select(rows.columns)
