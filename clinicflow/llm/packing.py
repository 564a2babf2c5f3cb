"""Packing documents into fixed windows by non-negative least squares.

Documents are cut into whole windows and one rest each.  Rests are grouped into
length bins; every shallow combination of bins that fills a window is a column
of a matrix, and non-negative least squares finds how often to repeat each so
that together they use up the histogram of rests.  The repeats are rounded
down, and what is left over is packed greedily, longest first.  The plan
depends on the histogram alone, so its size is bounded by the number of bins
whatever the size of the corpus; Spark numbers the rests and looks each one up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm.running import running_total
from clinicflow.session import checkpoint_dir

# How byte-level encoders split text into the pieces that their merges stay within.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_workers: dict[str, "_Encoder"] = {}


class _Encoder:
    """A worker's byte-level tokenizer.

    The vocabulary numbers its pieces in the order of their merges, so a faster encoder gives the
    same ids; texts that hold the string of a special token go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = list(special)
        # Printable bytes stand for themselves in the vocabulary, the others for code points from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in self.tokenizer.get_vocab().items() if piece not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def window_pieces(documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Cut every document's ids, ``end_id`` last, into whole windows and a rest.

    A row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers) and ``doc_tokens``.  A null text counts as empty: one piece of one id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _workers:
            _workers[tokenizer_path] = _Encoder(tokenizer_path)
        worker = _workers[tokenizer_path]
        for pdf in batches:
            rows = []
            for key, t in zip(pdf["doc_id"], pdf["t"], strict=True):
                ids = worker.ids(t) + end
                n = len(ids) // 4
                rows += [(key, s, min(window, n - s), zlib.crc32(ids[4 * s: 4 * (s + window)]), n) for s in range(0, n, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def combinations(units: int) -> np.ndarray:
    """Every choice of one to three bin sizes that sum to ``units``: a column of counts by size for each."""
    sizes = [(a, b, units - a - b) for a in range(units + 1) for b in range(a, (units - a) // 2 + 1)]
    out = np.zeros((units + 1, len(sizes)))
    for k in range(3):
        np.add.at(out, (np.array(sizes)[:, k], np.arange(len(sizes))), 1)
    return out[1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int | None = None) -> np.ndarray:
    """``x`` >= 0 with the smallest ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps or 3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            x += min(x[low] / (x[low] - best[low] + 1e-300)) * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(bin sizes, repeats) that use up a histogram of pieces exactly.

    ``histogram[i]`` pieces take ``i + 1`` of the ``len(histogram)`` units of a window.  No
    combination exceeds the window; the last ones, from the greedy part, may leave room.
    """
    units, left, plan = len(histogram), np.array(histogram, np.int64), []
    columns = combinations(units)
    repeats = np.floor(non_negative_least_squares(columns, left.astype(float)) + 1e-6).astype(np.int64)
    for c in np.argsort(-repeats):
        need = columns[:, c].astype(np.int64)
        times = min(int(repeats[c]), int((left[need > 0] // need[need > 0]).min()))
        if times > 0:
            plan.append((np.repeat(np.arange(units) + 1, need).tolist(), times))
            left -= times * need
    while left.any():
        take, room = np.zeros_like(left), units
        while (fits := np.flatnonzero((left > take)[:room])).size:
            size = int(fits[-1]) + 1
            n = min(room // size, int(left[size - 1] - take[size - 1]))
            take[size - 1] += n
            room -= n * size
        times = int((left[take > 0] // take[take > 0]).min())
        plan.append((np.repeat(np.arange(units) + 1, take).tolist(), times))
        left -= times * take
    return plan


def pack_pieces(pieces: DataFrame, window: int = 2048, unit: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 or more), the first two together unique,
    and is read several times: store it first.  Rests are counted in units of ``unit`` tokens,
    rounded up; ``window`` is a multiple of it.
    """
    spark, units = pieces.sparkSession, window // unit
    checkpoint_dir(spark)
    bins = pieces.withColumn("_bin", F.ceil(F.col("length") / unit).cast("int"))
    histogram = np.zeros(units, np.int64)
    for r in bins.groupBy("_bin").count().collect():  # at most window / unit rows
        histogram[r["_bin"] - 1] = r["count"]

    # Each slot of a combination takes a range of the numbers that its bin's pieces have.
    taken, base, slots = np.zeros(units, np.int64), 0, []
    for sizes, times in plan_windows(histogram):
        for slot, size in enumerate(sizes):
            first = int(taken[size - 1])
            slots.append((size, first, first + times, base, slot))
            taken[size - 1] += times
        base += times
    plan = spark.createDataFrame(pd.DataFrame(slots, columns=["_bin", "_from", "_to", "_base", "_slot"], dtype="int64"),
                                 "_bin int, _from long, _to long, _base long, _slot long")
    numbered = running_total(bins.withColumn("_one", F.lit(1)), ["_bin"], "_one", ["doc_id", "start"], "_number")
    placed = numbered.alias("p").join(
        F.broadcast(plan).alias("s"), F.expr("p._bin = s._bin and p._number >= s._from and p._number < s._to"),
    ).select("p.*", (F.col("_base") + F.col("_number") - F.col("_from")).alias("sequence_id"), "_slot")
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_bin", "_one", "_number", "_slot")


def pack_in_order(pieces: DataFrame, window: int = 2048, unit: int = 8, stretch: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces so that the sequences follow the documents' order.

    ``doc_id`` numbers the documents in that order.  Every ``stretch`` of numbers fills sequences of
    its own, which count by the mean place of their pieces, after those of the stretch before.
    """
    checkpoint_dir(pieces.sparkSession)
    units = window // unit

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "start"], ignore_index=True)
        size = -(-pdf["length"].to_numpy() // unit)
        slots, base = [], 0  # by size, time in the stretch, sequence and slot
        for turn, (sizes, times) in enumerate(plan_windows(np.bincount(size, minlength=units + 1)[1:])):
            # The repeats of a combination are spread over the stretch, each one's first by a golden section.
            when = (np.arange(times) + turn * 0.6180339887 % 1) / times
            slots += [np.stack([np.full(times, n), when, base + np.arange(times), np.full(times, k)]) for k, n in enumerate(sizes)]
            base += times
        wanted = np.concatenate(slots, axis=1)
        wanted = wanted[:, np.lexsort(wanted[::-1])].astype(np.int64)
        sequence, slot = np.zeros((2, len(pdf)), np.int64)
        rows = np.argsort(size, kind="stable")
        sequence[rows], slot[rows] = wanted[2], wanted[3]
        place = np.bincount(sequence, np.arange(len(pdf))) / np.bincount(sequence)
        pdf["sequence_id"] = np.argsort(np.argsort(place, kind="stable"))[sequence]
        pdf = pdf.iloc[np.lexsort((slot, pdf["sequence_id"]))]
        return pdf.assign(offset=pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", _stretch long"
    packed = pieces.withColumn("_stretch", F.floor(F.col("doc_id") / stretch)).groupBy("_stretch").applyInPandas(
        run, f"{kinds}, sequence_id long, offset long").checkpoint()
    start, starts = 0, []
    for key, n in sorted(map(tuple, packed.groupBy("_stretch").agg(F.max("sequence_id") + 1).collect())):
        starts.append((key, start))
        start += n
    first = pieces.sparkSession.createDataFrame(starts, "_stretch long, _first long")
    return packed.join(F.broadcast(first), "_stretch").withColumn("sequence_id", F.col("sequence_id") + F.col("_first")).drop("_stretch", "_first")


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 2048, doc_id: str = "doc_id", text: str = "text",
                   in_order: bool = False) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    An empty table gives no rows.  Ids of documents must be unique; ties in length are broken by
    a hash of the id.  With ``in_order`` ids are numbers from 0 on, and the sequences follow them.
    """
    checkpoint_dir(documents.sparkSession)
    pieces = window_pieces(documents, tokenizer_path, window, doc_id=doc_id, text=text).checkpoint()
    return pack_in_order(pieces, window) if in_order else pack_pieces(pieces, window)
