"""Mixing sources to target weights by merging them in pairs.

A source's documents are laid end to end and cut into blocks of equal volume.
Sources that flow at the rates of their weights until they run out would have
passed a known number of blocks at any time.  Two sources are merged by the times at
which half of each block has passed; the lightest two are merged first, then
the result with the others, until one sequence is left.

Each merge puts a source off its target by half a block at most, and the
next ones pass on only its share of that.  So each source stays less than two
blocks from its exact target however long the corpus is.  A block finds its slot by
arithmetic along its source's merges; only the sources' sizes and weights are on the driver.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.running import running_total
from clinicflow.session import checkpoint_dir

Flow = tuple[np.ndarray, np.ndarray]  # times, and how many blocks have passed by then


class Schedule:
    """The slot of every block of every source: each slot from 0 on has one block."""

    def __init__(self, blocks: Mapping[str, int], weights: Mapping[str, float]):
        self.sources = {k: i for i, k in enumerate(sorted(blocks))}
        # A source without weight still has its place: after the others.
        least = 1e-9 * sum(weights[k] for k in blocks) or 1.0
        rates = [max(weights[k], least) for k in self.sources]
        self.flows: list[Flow] = [(np.array([0, blocks[k] / r]), np.array([0.0, blocks[k]])) for k, r in zip(self.sources, rates, strict=True)]
        self.merges: list[tuple[int, int]] = []
        heap = [(r, i) for i, r in enumerate(rates)]
        heapq.heapify(heap)
        while len(heap) > 1:
            (x, a), (y, b) = heapq.heappop(heap), heapq.heappop(heap)
            times = np.union1d(self.flows[a][0], self.flows[b][0])
            heapq.heappush(heap, (x + y, len(self.flows)))
            self.flows.append((times, np.interp(times, *self.flows[a]) + np.interp(times, *self.flows[b])))
            self.merges.append((a, b))

    def slots(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Slots of blocks, given by their sources' numbers and their own."""
        order = np.argsort(source, kind="stable")
        found, start = np.unique(source[order], return_index=True)
        at = {int(k): (rows, block[rows]) for k, rows in zip(found, np.split(order, start[1:]), strict=True)}
        for node, (a, b) in enumerate(self.merges, len(self.sources)):
            parts = [(rows, place + _passed(place, self.flows[x], self.flows[y], x == b))
                     for x, y in ((a, b), (b, a)) if x in at for rows, place in [at.pop(x)]]
            if parts:
                at[node] = tuple(map(np.concatenate, zip(*parts, strict=True)))
        out = np.zeros(len(block), np.int64)
        for rows, place in at.values():
            out[rows] = place
        return out


def _half(place: np.ndarray, flow: Flow) -> np.ndarray:
    """When half of each block has passed."""
    return np.interp(place + 0.5, flow[1], flow[0])


def _passed(place: np.ndarray, own: Flow, other: Flow, ties: bool) -> np.ndarray:
    """How many blocks of the other flow go before each of these; with ``ties``, so do those of the same time."""
    time, total = _half(place, own), round(other[1][-1])
    before = (lambda n: _half(n, other) <= time) if ties else (lambda n: _half(n, other) < time)
    count = np.interp(time, *other).round().astype(np.int64)
    # Rounding may be off by one; comparing the times themselves gives both flows the same order.
    while (more := (count < total) & before(count)).any():
        count += more
    while (less := (count > 0) & ~before(count - 1)).any():
        count -= less
    return count


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, block: int = 100_000,
                smoothing: float = 0.5, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``block`` and ``slot`` of every document; reading by ``slot`` gives the mix.

    Volume is the text's bytes plus one.  A document belongs to the block where it begins; blocks
    inside a long document stay empty.  ``weights`` are shares of volume by source; a source that
    they lack gets the smallest of them.  Without them a source's weight is its volume to the
    power ``smoothing``.  No document is dropped or repeated.  A null source is a source of its
    own (named by the JSON text ``{}``), and ties follow a hash of the id, which must be unique.
    Weights, and so sources, fit the driver: a few thousand.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"))
    rows = rows.withColumn("_key", F.to_json(F.struct("source"))).checkpoint()
    volumes = {r["_key"]: r["v"] for r in rows.groupBy("_key").agg(F.sum("size").alias("v")).collect()}
    if not volumes:
        return rows.select("doc_id", "source", "size", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot"))
    if weights:
        wanted = {k: weights.get(json.loads(k).get("source"), min(weights.values())) for k in volumes}
    else:
        wanted = {k: v ** smoothing for k, v in volumes.items()}
    schedule = Schedule({k: -(-v // block) for k, v in volumes.items()}, wanted)
    plan = spark.sparkContext.broadcast(schedule)
    placed = running_total(rows, ["_key"], "size", ["doc_id"], "_start").withColumn("block", F.floor(F.col("_start") / block))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            source = pdf["_key"].map(plan.value.sources).to_numpy(np.int64)
            yield pdf.assign(slot=plan.value.slots(source, pdf["block"].to_numpy(np.int64)))[["_key", "block", "slot"]]

    slots = placed.select("_key", "block").distinct().mapInPandas(run, "_key string, block long, slot long")
    return placed.join(slots, ["_key", "block"]).select("doc_id", "source", "size", "block", "slot")
