"""Latest version of each keyed record in a feed of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``columns`` of the row with the greatest ``order``.

    Done as an aggregate (``max_by``) rather than a ranked window, so each task
    keeps only the newest version per key seen so far and a key with very many
    versions is combined map-side instead of landing whole in one task.  Rows
    tied on (key, order) must be identical, which makes the pick deterministic.
    """
    payload = [c for c in columns if c != key]
    picked = F.max_by(F.struct(*payload), F.col(order)).alias("_v")
    out = df.groupBy(key).agg(picked)
    return out.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])
