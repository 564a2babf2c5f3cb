"""Exact token counts by a two-tier table of pre-token lengths, without shuffling pre-tokens.

A sentencepiece model whose pieces never hold a word mark after other characters
splits text independently between such marks.  The lengths of the most
frequent pre-tokens travel to every worker as one small table; the others are
encoded where they turn up and kept in the worker's own cache.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_SEGMENT = re.compile(f"{MARK}+[^{MARK}]*")
_workers: dict[str, "_Counter"] = {}


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without the first of its word marks."""
    if "  " not in text and MARK not in text and text[-1:] != " " and text[:1] != " ":
        return text.split(" ") if text else []
    return [s[1:] for s in _SEGMENT.findall(MARK + text.replace(" ", MARK))]


class _Counter:
    """One worker process's model and cache of rarer pre-tokens."""

    def __init__(self, model_path: str, cache_size: int):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.cache: dict[str, int] = {}
        self.cache_size = cache_size

    def total(self, keys: list[str]) -> int:
        """Tokens of the given pre-tokens together."""
        if len(self.cache) > self.cache_size:
            self.cache.clear()
        missing = list({k for k in keys if k not in self.cache})
        if missing:
            self.cache.update(zip(missing, lengths(self.model, missing), strict=True))
        return sum(map(self.cache.__getitem__, keys))


def lengths(model: sentencepiece.SentencePieceProcessor, keys: list[str]) -> list[int]:
    """Tokens of each pre-token; the bare word mark is one token of its own."""
    marks = len(model.encode("a ")) - len(model.encode("a"))
    return [len(ids) if key else marks for key, ids in zip(keys, model.encode(keys, num_threads=1), strict=True)]


def check_model(model: sentencepiece.SentencePieceProcessor) -> None:
    """Refuse a model that may join characters across a word mark."""
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces that span words; pre-token lengths don't add up for it")


def frequent_pre_tokens(documents: DataFrame, text: str = "text", size: int = 65_536, per_task: int = 8_192) -> list[str]:
    """The corpus's most frequent pre-tokens, counted over every text.

    Each task sends on only its own ``per_task`` most frequent ones, so the list may lack a
    borderline pre-token: that costs one encoding per worker and never changes a count.
    """
    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for pdf in batches:
            for t in pdf["t"]:
                seen.update(pre_tokens(t))
                if len(seen) > 1_000_000:
                    seen = Counter(dict(seen.most_common(100_000)))
        top = [(k, n) for k, n in seen.most_common(per_task) if n > 1 and len(k) <= 64]
        yield pd.DataFrame(top, columns=["key", "n"]).astype({"key": str, "n": "int64"})

    rows = documents.select(F.col(text).alias("t")).filter("t is not null").mapInPandas(heads, "key string, n long")
    return [r[0] for r in rows.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(size).select("key").collect()]


def count_tokens(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text",
                 cache_size: int = 300_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, as the library encodes it.

    No begin or end tokens are counted; strings that look like special tokens are ordinary text.
    A null text counts as empty: 0 and 0.  Repeated rows each give a row.  ``model_path`` must
    name the same file on every machine.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    check_model(model)
    keys = frequent_pre_tokens(documents, text)
    table = documents.sparkSession.sparkContext.broadcast(dict(zip(keys, lengths(model, keys), strict=True)) if keys else {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if model_path not in _workers:
            _workers[model_path] = _Counter(model_path, cache_size)
        worker, common = _workers[model_path], table.value
        for pdf in batches:
            counts = []
            for t in pdf.pop("t"):
                own = pre_tokens(t)
                found = list(map(common.get, own))
                total = sum(filter(None, found))
                if None in found:
                    total += worker.total([k for k, n in zip(own, found, strict=True) if n is None])
                counts.append(total)
            yield pdf.assign(n_tokens=pd.Series(counts, dtype="int64", index=pdf.index))

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                            F.coalesce(text, F.lit("")).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_tokens long")
