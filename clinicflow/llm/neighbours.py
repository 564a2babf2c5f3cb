"""Exact nearest neighbours of a query set by a block matrix join on quantised vectors.

Queries and candidates are dealt into blocks, and every pair of blocks meets in
one tile.  There the vectors are rounded to 8-bit steps, one matrix product
gives all distances, and the rounding errors bound how far each can be off.
Only pairs that may still be among a query's nearest are computed again from the
original numbers; each tile keeps that many per query, and the tiles' short
lists are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of each vector, the size of its step, and the length of what rounding took away."""
    step = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    codes = np.rint(x / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(x - codes * step[:, None], axis=1)


def nearest_in_tile(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, distance) of each query's ``k`` nearest in one tile, exactly."""
    codes, step, lost = quantise(x)
    q_codes, q_step, q_lost = quantise(q)
    # Products of 8-bit codes add up exactly in 32-bit floats below 2 ** 24, which is 1,040 dimensions; beyond, in 64-bit ones.
    kind = np.float32 if x.shape[1] * 127 * 127 < 2 ** 24 else np.float64
    dots = (q_codes.astype(kind) @ codes.astype(kind).T).astype(np.float64)
    size = np.square(codes.astype(np.float64)).sum(axis=1) * step ** 2
    q_size = np.square(q_codes.astype(np.float64)).sum(axis=1) * q_step ** 2
    near = np.sqrt(np.maximum(size[None] + q_size[:, None] - 2 * dots * step[None] * q_step[:, None], 0))
    # The true distance differs from the quantised one by the two rounding errors at most, and by what doubles lose.
    off = lost[None] + q_lost[:, None] + 1e-7 * (np.sqrt(size)[None] + np.sqrt(q_size)[:, None])
    own = query_ids[:, None] == ids[None]
    high = np.where(own, np.inf, near + off)
    limit = np.partition(high, k - 1, axis=1)[:, k - 1] if high.shape[1] > k else np.full(len(q), np.inf)
    for i, query in enumerate(query_ids):
        left = np.flatnonzero((near[i] - off[i] <= limit[i]) & ~own[i])
        exact = np.sqrt(np.square(x[left] - q[i]).sum(axis=1))
        for j in np.lexsort((ids[left], exact))[:k]:
            yield int(query), int(ids[left[j]]), float(exact[j])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding",
                       block: int = 4096, query_block: int = 512) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` nearest by Euclidean distance.

    Both tables have an integer id and an array of numbers; all arrays are equally long.  Rows with a
    null id, a null or zero vector, or a component that is null or not finite take no part, nor does a
    query's own row.  Ties go to the smaller id.  With fewer candidates than ``k`` all are returned.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("x")
        rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("x"))
        return rows.filter(x.isNotNull() & F.col("id").isNotNull() & F.exists(x, lambda v: v != 0)
                           & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))

    checkpoint_dir(vectors.sparkSession)
    candidates, asked = usable(vectors), usable(queries)
    rows, columns = max(1, -(-asked.count() // query_block)), max(1, -(-candidates.count() // block))
    # Every block of one side goes to the tiles of its row or column; the queries are far fewer, so they are copied most.
    left = candidates.withColumn("column", F.pmod(F.xxhash64("id"), F.lit(columns))).withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))).withColumn("side", F.lit(0))
    right = asked.withColumn("row", F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int")).withColumn(
        "column", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long")))).withColumn("side", F.lit(1))

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        x, ids, side = np.stack(pdf["x"].to_numpy()), pdf["id"].to_numpy(), pdf["side"].to_numpy() == 1
        found = nearest_in_tile(ids[~side], x[~side], ids[side], x[side], k) if side.any() and not side.all() else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, set(zip(pdf["score"], pdf["vec_id"], strict=True)))
        return pd.DataFrame({"query_id": pdf["query_id"].iloc[0], "rank": range(1, len(best) + 1), "vec_id": [b[1] for b in best], "score": [b[0] for b in best]})

    found = left.unionByName(right).groupBy("row", "column").applyInPandas(tile, "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
