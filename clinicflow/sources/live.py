"""Tables that grow by whole batches: a batch becomes visible in one step, or not at all.

Rows are first written to a folder of their own.  A single file that names the
folder then makes them part of the table.  A job that dies before leaves a folder
that no reader looks at.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.storage import try_read


def append_whole(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path``."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    rows.sparkSession.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{path}/live")


def read_live(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table, or None when nothing was appended yet."""
    live = try_read(spark, f"{path}/live", schema="folder string")
    folders = [r["folder"] for r in live.collect()] if live is not None else []
    return spark.read.parquet(*folders) if folders else None
