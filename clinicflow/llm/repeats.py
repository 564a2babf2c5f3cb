"""Removal of long passages that an earlier document already has, byte by byte.

Sorting every suffix of a corpus would move many times its size.  Instead a cover
sample of suffixes is taken, as in blockwise suffix sorting with difference
covers: every 50-byte string holds at least one sampled position, at the same
distance from its start wherever the string occurs (the position whose next 24
bytes have the smallest hash).  Two strings are then equal if the stretch up to
the sample and the sample's own continuation are.  The samples are dealt into
buckets and sorted one bucket at a time:

1. samples whose first 24 bytes occur in one document only are sorted out;
2. the others are compared with the bytes of the 50-byte strings that they stand for: those in
   which no other sample has a smaller hash.  So each string is looked at once, by the same sample everywhere.

Copies inside some megabytes of documents are settled on the spot, so only one of
them travels, and a passage that a third of all documents share stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm import textblocks as tb

LENGTH = 50  # bytes of a repeated string
GRAM = 24  # bytes that choose and name a sample
REACH = LENGTH - GRAM  # a 50-byte string begins at most this far before its sample
BUCKET = 1 << 23  # bytes of text whose samples one task sorts at a time, however large the corpus
PART = 1 << 23  # bytes of text whose samples are dealt out at a time
SLICE = 1 << 18  # bytes of text that are hashed at a time: the arrays take many times this size
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE, _REACHES = np.arange(REACH + LENGTH) - REACH, np.arange(REACH + 1)
# By the distances from the sample to the nearest and the farthest start of its strings.
_NEEDED = ((_PLACE >= -_REACHES[:, None]) & (_PLACE < LENGTH - _REACHES[:, None, None])) & ((_PLACE < 0) | (_PLACE >= GRAM))


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def samples(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the cover sample in texts laid end to end, the hash of the 24 bytes at each, and the least hash in the 50-byte string at any position.

    The least hash is 0 where the string would cross from one text into the next.
    """
    if len(buf) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    x, width = buf.astype(np.uint64), 1
    while width < 8:
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
        width *= 2
    grams = np.maximum(tb.mix(tb.mix(x[:-16] * _A + x[8:-8]) + x[16:] * _B), np.uint64(1))  # 0 stands for no string
    least = _sliding(grams, REACH + 1, np.minimum)
    # No string crosses from one text into the next.
    inner = off[1:-1]
    cross = np.zeros(len(least) + 1, np.int64)
    np.add.at(cross, np.clip(inner - LENGTH + 1, 0, len(least)), 1)
    np.add.at(cross, np.clip(inner, 0, len(least)), -1)
    least = np.where(np.cumsum(cross[:-1]) > 0, np.uint64(0), least)
    pad = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), REACH + 1, np.maximum) == grams)
    return at, grams[at], least


def _parts(batches: Iterable[pa.RecordBatch], max_bytes: int = PART) -> Iterator[pa.RecordBatch]:
    """The same rows, with at most ``max_bytes`` of text (the second column) at a time unless one text is longer."""
    for batch in batches:
        for row, _, off in tb.slices(batch.column(1), max_bytes):
            yield batch.slice(row, len(off) - 1)


def _split(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, indices) of the keys, dealt by their value."""
    if not len(keys):  # short texts have no samples
        return
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, start = np.unique(bucket[order], return_index=True)
    for b, rows in zip(found, np.split(order, start[1:]), strict=True):
        yield int(b), rows


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What tells the keys of a bucket apart, in four bytes."""
    return (keys // np.uint64(buckets)).astype(np.uint32)


def _classes(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest and the largest document with the same key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[:len(keys)]
    start, which = np.flatnonzero(new), np.cumsum(new) - 1
    low, high = np.empty_like(docs), np.empty_like(docs)
    if len(keys):
        low[order] = np.minimum.reduceat(docs[order], start)[which]
        high[order] = np.maximum.reduceat(docs[order], start)[which]
    return low, high


def _buckets(total: int) -> int:
    """How many buckets the samples of ``total`` bytes of text are dealt into."""
    return max(64, -(-total // BUCKET))


def _joined(pdf: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    """The arrays whose bytes the rows of a bucket hold, end to end."""
    return [np.frombuffer(b"".join(pdf[c]), t) for c, t in kinds.items()]


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    """Rows of a bucket number and byte strings, for Spark."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)], names=list(names))


def _by_document(doc: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(document, its rows) among the given rows."""
    if len(rows):
        rows = rows[np.argsort(doc[rows], kind="stable")]
        docs, start = np.unique(doc[rows], return_index=True)
        yield from zip(docs.tolist(), np.split(rows, start[1:]), strict=True)


def _shared_samples(rows: DataFrame, buckets: int) -> DataFrame:
    """``doc`` and ``grams`` (4 bytes each): the samples whose 24 bytes occur in another document too.

    Four bytes tell the samples of one bucket apart but for one in a thousand, which is then
    looked at in vain.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, keys, docs = batch.column(0).to_numpy(), [], []
            for row, buf, off in tb.slices(batch.column(1), SLICE):
                at, grams, _ = samples(buf, off)
                keys.append(grams)
                docs.append(ids[row + np.searchsorted(off, at, "right") - 1])
            key, doc = np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(docs or [np.zeros(0, np.int64)])
            low, high = _classes(key, doc)
            # A sample that these texts have in two documents is known to be shared: one row of it tells
            # the others, the rest pass through any bucket.
            shared, first = low != high, np.zeros(len(key), bool)
            first[np.unique(key, return_index=True)[1]] = True
            route = np.where(shared & ~first, tb.mix(doc), key)
            short = _short(key, buckets)
            out = [(b, short[r].tobytes(), doc[r].tobytes(), shared[r].tobytes()) for b, r in _split(route, buckets)]
            yield _batch(out, ("bucket", "key", "doc", "shared"))

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        key, doc, shared = _joined(pdf, key=np.uint32, doc=np.int64, shared=bool)
        low, high = _classes(key, doc)
        keep = np.flatnonzero(shared | (low != high))
        return pd.DataFrame([(d, key[r].tobytes()) for d, r in _by_document(doc, keep)], columns=["doc", "grams"])

    dealt = rows.select("doc", "text").mapInArrow(deal, "bucket long, key binary, doc binary, shared binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "doc long, grams binary")


def _starts(at: np.ndarray, keys: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The strings that each sample stands for.  Bit ``i`` set: one begins ``i`` bytes before the sample."""
    starts, least = np.zeros(len(at), np.uint32), np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    for n in range(REACH + 1):
        starts |= (least[at + (REACH - n)] == keys).astype(np.uint32) << np.uint32(n)
    return starts


def _needed(starts: np.ndarray) -> np.ndarray:
    """Which of the bytes around each sample its strings have, but for the sample's own 24."""
    nearest, farthest = (np.frexp(bit.astype(np.float64))[1] - 1 for bit in (starts & -starts, starts))
    return _NEEDED[nearest, farthest]


def _surroundings(starts: np.ndarray, keys: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """A row of bytes around each sample from the needed ones, in which the hash stands for the sample's own 24."""
    around = np.zeros((len(starts), REACH + LENGTH), np.uint8)
    around[_needed(starts)] = needed
    around[:, REACH: REACH + 8] = keys.view(np.uint8).reshape(-1, 8)
    return around


def _seen_before(around: np.ndarray, starts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Of the strings in ``starts``, those that a smaller document has too.

    A string is named by the stretch before the sample and by the sample's own continuation.
    """
    found, onward, back = np.zeros((3, len(doc)), np.uint64)
    scale = np.cumprod(np.full(REACH + 1, _B))
    for n in range(1, REACH + 1):
        back += (around[:, REACH - n] + np.uint64(1)) * scale[n]
    for n in range(GRAM - 1):
        onward = onward * _A + around[:, REACH + n] + np.uint64(1)
    # From the string that begins first to the one that begins at the sample: each has a byte less before it and one more after.
    for n in range(REACH, -1, -1):
        onward = onward * _A + around[:, REACH + LENGTH - n - 1] + np.uint64(1)
        rows = np.flatnonzero((starts >> np.uint64(n)) & np.uint64(1))
        low, _ = _classes(tb.mix(back[rows] * _A + tb.mix(onward[rows])), doc[rows])
        found[rows[low < doc[rows]]] |= np.uint64(1 << n)
        if n:
            back -= (around[:, REACH - n] + np.uint64(1)) * scale[n]
    return found


def _repeated_strings(rows: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """``doc``, ``at`` (with the text's version above 32 bits) and ``starts``: by sample, which 50-byte strings around it a smaller document has."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, grams, parts = batch.column(0).to_numpy(), batch.column(2).to_pylist(), []
            versions = batch.column(3).to_numpy() << 32  # a text has under 2**32 bytes
            for row, buf, off in tb.slices(batch.column(1), SLICE):
                at, key, least = samples(buf, off)
                text = np.searchsorted(off, at, "right") - 1
                wanted = [np.frombuffer(b"".join(g), np.uint32) for g in grams[row: row + len(off) - 1]]
                wanted = np.concatenate(wanted) | np.repeat(np.arange(len(wanted)) << 32, [len(w) for w in wanted])
                keep = np.isin(_short(key, buckets) | (text << 32), wanted)
                at, key, text = at[keep], key[keep], text[keep]
                starts = _starts(at, key, least)
                padded = np.concatenate([np.zeros(REACH, np.uint8), buf, np.zeros(LENGTH, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[at] * _needed(starts)
                parts.append((key, ids[row + text], at - off[text] + versions[row + text], starts, around))
            if parts:
                yield settle(parts)

    def settle(parts: list[tuple]) -> pa.RecordBatch:
        """What these texts have in a smaller document among them with all the same strings around needs no other look."""
        key, doc, at, starts, around = map(np.concatenate, zip(*parts, strict=True))
        whole = tb.mix(key + starts * _B)
        for column in around.T:
            whole = whole * _A + column + np.uint64(1)
        settled = _classes(tb.mix(whole), doc)[0] < doc
        out = []
        for b, r in _split(np.where(settled, tb.mix(doc), key), buckets):
            new = r[~settled[r]]
            out.append((b, *(x.tobytes() for x in (doc[r], at[r], starts[r], settled[r], key[new], around[new][_needed(starts[new])]))))
        return _batch(out, ("bucket", "doc", "at", "starts", "settled", "key", "around"))

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        doc, at, starts, settled, key, around = _joined(
            pdf, doc=np.int64, at=np.int64, starts=np.uint32, settled=bool, key=np.uint64, around=np.uint8)
        starts, new = starts.copy(), ~settled
        starts[new] = _seen_before(_surroundings(starts[new], key, around), starts[new].astype(np.uint64), doc[new])
        return pd.DataFrame([(d, at[r].tobytes(), starts[r].tobytes()) for d, r in _by_document(doc, np.flatnonzero(starts))],
                            columns=["doc", "at", "starts"])

    grams = shared.groupBy("doc").agg(F.collect_list("grams").alias("grams"))
    dealt = rows.join(grams, "doc").select("doc", "text", "grams", "version", *[c for c in rows.columns[2:] if c != "version"]).mapInArrow(
        deal, "bucket long, doc binary, at binary, starts binary, settled binary, key binary, around binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "doc long, at binary, starts binary")


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", as_text: bool = False,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Cut every byte that lies in a 50-byte string which a document with a smaller id also has.

    Returns the documents with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal cut runs) and ``kept``, the
    other bytes joined; with ``as_text`` it is a string without characters that were cut in part.
    Columns named in ``carry`` are returned as well.
    Strings are judged on the whole input, not on what is left of it.  A null text counts as
    empty.  Rows that share an id are cut each by its own text, but none is earlier than the others; those
    without an id stay whole.
    """
    more = [F.struct(*carry).alias("more")] if carry else []
    rows = documents.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"), *more)
    extra = rows.columns[2:]
    # Both joins with the texts take the same rows, so Spark deals these out only once.
    named = rows.filter("doc is not null").withColumn("version", F.lit(0).cast("long"))
    # Places in texts that share an id are told apart by the text's number among them.
    kind_of_text = F.xxhash64("text")
    if not named.groupBy("doc").agg((F.min(kind_of_text) != F.max(kind_of_text)).alias("differ")).filter("differ").isEmpty():
        texts = named.groupBy("doc").agg(F.array_sort(F.collect_set(kind_of_text)).alias("texts")).filter("size(texts) > 1")
        named = named.join(texts, "doc", "left").withColumn(
            "version", F.coalesce(F.array_position("texts", kind_of_text), F.lit(0)).cast("long")).drop("texts")
    total = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = _buckets(total)
    found = _repeated_strings(named, _shared_samples(named, buckets), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            out = []
            for raw, hits, version in zip(batch.column(1).cast(pa.binary()).to_pylist(), *(c.to_pylist() for c in batch.columns[2:4]), strict=True):
                if not hits:
                    out.append((len(raw), 0, 0, raw.decode() if as_text else raw))
                    continue
                at, starts = (np.frombuffer(b"".join(h[c] for h in hits), t) for c, t in (("at", np.int64), ("starts", np.uint32)))
                own = at >> 32 == version
                at, starts = at[own] & 0xFFFFFFFF, starts[own]
                edge = np.zeros(len(raw) + 1, np.int64)
                for n in range(REACH + 1):
                    begin = at[(starts >> np.uint32(n)) & np.uint32(1) == 1] - n
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(raw), int(gone.sum()), runs, kept.decode("utf-8", "ignore") if as_text else kept))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds), *batch.columns[4:]],
                                             names=["doc", "n_bytes", "n_removed", "n_spans", "kept", *extra])

    hits = found.groupBy("doc").agg(F.collect_list(F.struct("at", "starts")).alias("hits"))
    kind = "string" if as_text else "binary"
    nameless = rows.filter("doc is null").withColumns({"hits": F.lit(None).cast(hits.schema["hits"].dataType), "version": F.lit(0).cast("long")})
    columns = ["doc", "text", "hits", "version", *extra]
    carried = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in extra)
    kept = named.join(hits, "doc", "left").select(columns).union(nameless.select(columns)).mapInArrow(
        cut, f"doc long, n_bytes long, n_removed long, n_spans long, kept {kind}{carried}")
    return kept.select(F.col("doc").alias(doc_id), "n_bytes", "n_removed", "n_spans", "kept", *[F.col("more")[c].alias(c) for c in carry])
