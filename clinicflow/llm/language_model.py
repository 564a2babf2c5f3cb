"""A trigram language model over a corpus, held as Elias-Fano tries, that scores whole texts.

A word's probability after two others blends three counts::

    P(w | u v) = (count(u v w) + BIGRAM * count(v w) + UNIGRAM * P(w)) / (count(u v) + BIGRAM * count(v) + UNIGRAM)

with P(w) from counts plus one.  It adds up to 1 over all words and one unknown
word.  Numerator and denominator need only n-grams that end in one word, ``w``
and ``v``, and every word is predicted once and followed once.  So n-grams are
dealt out by their last word, and each share of them is a trie of its own that
answers for all places in the corpus where its words stand: no table of words or
n-grams is ever sent to every task.  A frequent word is dealt out by the
word before it as well.

A trie goes backwards, from a word to the one before it and the one before that.
Every level has ascending pointers to each node's children, and the children as
an ascending sequence that starts anew above the last one of the node before, so a
word is looked up as the successor of its value relative to its context.  Logarithms of
the smoothed numerators and denominators are stored in 16 bits.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm import textblocks as tb
from clinicflow.llm.elias_fano import Ascending, MappedFile
from clinicflow.sources.storage import scratch_path

BIGRAM, UNIGRAM = 0.003, 10.0
START, END = 1, 2  # stand before the first word and after the last one
CONTEXT = (1 << 31) - 1  # a word is told apart from others in its place before a given one by these bits of its hash
CHUNK_TOKENS = 1 << 21  # n-grams are gathered over so many tokens before they are dealt out
FREQUENT = 1e-5  # share of all tokens from which a word is dealt out by its context: at most 100,000 words

SCORES = {"row": "long", "id": "long", "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


@dataclass
class Totals:
    """What every task knows of the training texts: tokens, distinct tokens, texts, and counts of the most frequent words."""

    tokens: int = 0
    distinct: int = 0
    texts: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def find_frequent(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is among the most frequent ones, and its place there."""
        if not len(self.frequent):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return self.frequent[at] == words, at


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, tokens, bounds of each text's tokens): hashes of the lower-cased words, and an end for each text."""
    for row, buf, off in tb.slices(texts):
        words, bounds = tb.word_hashes(tb.LOWER[buf], off)
        out = np.full(len(words) + len(off) - 1, END, np.int64)
        text = np.repeat(np.arange(len(off) - 1), np.diff(bounds))
        out[np.arange(len(words)) + text] = (words >> np.uint64(1)).astype(np.int64)
        yield row, out, bounds + np.arange(len(off))


def _summed(words: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return [words[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)]


def count_words(documents: DataFrame, text: str, train: str) -> DataFrame:
    """``word`` (its hash), ``uses`` in all texts and ``seen``, those in training texts."""

    def batch_of(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = _summed(*map(np.concatenate, zip(*held, strict=True)))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["word", "uses", "seen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            in_training = batch.column(1).to_numpy(zero_copy_only=False)
            for row, words, bounds in _tokens(batch.column(0)):
                seen = np.repeat(in_training[row: row + len(bounds) - 1], np.diff(bounds)).astype(np.int64)
                held.append(_summed(words, np.ones(len(words), np.int64), seen))
                size += len(held[-1][0])
            if size > CHUNK_TOKENS:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    rows = documents.select(text, train).mapInArrow(run, "word long, uses long, seen long")
    return rows.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("seen").alias("seen"))


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def _nest(columns: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted columns as levels: the last value of each distinct prefix, and how many entries of the next level it has."""
    new, starts = np.zeros(len(columns[0]), bool), []
    for column in columns:
        new[:1] = True
        new[1:] |= column[1:] != column[:-1]
        starts.append(np.flatnonzero(new))
    below = [*starts[1:], np.arange(len(new))]
    return [(c[s], np.diff(np.searchsorted(b, s), append=len(b))) for c, s, b in zip(columns, starts, below, strict=True)]


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _deal(word: np.ndarray, text: np.ndarray, rows: np.ndarray, ids: np.ndarray, shares: int, totals: Totals) -> Iterator[tuple[int, bytes]]:
    """The n-grams of a chunk of texts, packed for each share of the model."""
    one, two = np.full(len(word), START, np.int32), np.full(len(word), START, np.int32)
    for k, before in ((1, one), (2, two)):
        before[k:] = np.where(text[k:] == text[:-k], word[:-k] & CONTEXT, START)
    frequent, _ = totals.find_frequent(word)
    share = _small(tb.mix(word ^ np.where(frequent, one.astype(np.int64) << 31, 0)) % np.uint64(shares))
    by_share = np.argsort(share, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(share, minlength=shares)))
    first = share[by_share[0]]
    for k in np.flatnonzero(np.diff(bounds)):
        part = by_share[bounds[k]: bounds[k + 1]]
        part = part[np.lexsort((two[part], one[part], word[part]))]
        here, place = np.unique(text[part], return_inverse=True)
        (words, ones), (firsts, twos), (seconds, uses) = _nest([word[part], one[part], two[part]])
        ngrams = [words, _small(ones), firsts, _small(twos), seconds, _small(uses), _small(place)]
        texts = {"rows": rows, "ids": ids} if k == first else {}  # which texts these are needs to be told only once
        yield int(k), pickle.dumps((ngrams, _small(here), (rows[here] & 1).astype(np.uint8), texts), protocol=5)


def _trigrams(documents: DataFrame, shares: int, totals: Totals) -> DataFrame:
    """Each chunk's n-grams for each share of the model, from columns text, row and id; a chunk is named by its first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, count = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for share, packed in _deal(*map(np.concatenate, zip(*held, strict=True)), shares, totals):
                columns = [pa.array([share], pa.int32()), pa.array([held[0][2][0]], pa.int64()), pa.array([packed], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["share", "chunk", "packed"])

        for batch in batches:
            rows, ids = (batch.column(i).to_numpy() for i in (1, 2))
            for row, words, bounds in _tokens(batch.column(0)):
                n = len(bounds) - 1
                held.append((words, np.repeat(np.arange(count, count + n, dtype=np.int32), np.diff(bounds)), rows[row: row + n], ids[row: row + n]))
                size, count = size + len(words), count + n
                if size >= CHUNK_TOKENS:
                    yield from flush()
                    held, size, count = [], 0, 0
        if held:
            yield from flush()

    return documents.mapInArrow(run, "share int, chunk long, packed binary")


class Trie:
    """The n-grams that end in one share of the words, with the smoothed parts of their probabilities."""

    def __init__(self, levels: list[np.ndarray], totals: Totals):
        """From the distinct words, how many words stand before each, those words, how many stand
        before each pair, those words, and how often each triple occurs in the training texts."""
        words, firsts, ones, seconds, twos, counts = levels
        file, self.totals = MappedFile(), totals
        self.scale = UNIGRAM / (totals.tokens + totals.distinct + 1)
        self.least = np.log10(self.scale)
        self.step = (np.log10(2 * totals.tokens + 2 * UNIGRAM) - self.least) / 65535

        of_two = np.add.reduceat(counts, _begins(seconds), dtype=np.int64) if len(counts) else counts
        of_one = self._with_frequent(words, np.add.reduceat(of_two, _begins(firsts)) if len(counts) else counts)
        self.words, self.counts = Ascending(words, file), file.keep(of_one)
        self.below = self._codes(BIGRAM * np.repeat(of_one, firsts) + UNIGRAM + of_two, file)
        above = self.scale * (np.repeat(of_one, firsts) + 1) + BIGRAM * of_two
        self.above = [self._codes(above, file), self._codes(np.repeat(above, seconds) + counts, file)]
        del of_two, above
        self.pointers, self.children = [], []
        for values, children in ((ones, firsts), (twos, seconds)):
            ends = np.cumsum(children)
            base = np.cumsum(values[ends - 1] + np.int64(1))  # above it, the next node's children begin
            self.pointers.append(Ascending(np.append(0, ends), file))
            self.children.append(Ascending(np.repeat(np.append(0, base)[:-1], children) + values, file))

    def _with_frequent(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Frequent words are spread over the shares, so their counts come from the totals."""
        frequent, at = self.totals.find_frequent(words)
        return np.where(frequent, self.totals.counts[at], counts) if frequent.any() else counts

    def _codes(self, values: np.ndarray, file: MappedFile) -> np.ndarray:
        return file.keep(np.rint((np.log10(values) - self.least) / self.step).astype(np.uint16))

    def _improve(self, logs: np.ndarray, codes: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Replace the logarithms of what was found on this level."""
        logs[found] = codes[at[found]] * self.step + self.least
        return logs

    def _descend(self, level: int, nodes: np.ndarray, found: np.ndarray, children: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each node, look up as many children as told: their places, and whether they are there."""
        first, end, base = np.zeros((3, len(nodes)), np.int64)
        first[found], end[found] = self.pointers[level][nodes[found]], self.pointers[level][nodes[found] + 1]
        later = np.flatnonzero(first)
        base[later] = self.children[level][first[later] - 1] + 1
        first, end, base = (np.repeat(x, children) for x in (first, end, base))
        return self.children[level].successor(base + values, first, end)

    def look_up(self, words: np.ndarray, ones: np.ndarray, firsts: np.ndarray, twos: np.ndarray,
                seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For nested n-grams: the words' counts, the trigrams' log numerators, and the log denominators after the bigrams."""
        start = np.zeros(len(words), np.int64)
        at, found = self.words.successor(words, start, start + self.words.size)
        counts = start.copy()
        counts[found] = self.counts[at[found]]
        counts = self._with_frequent(words, counts)
        at_one, found_one = self._descend(0, at, found, ones, firsts)
        at_two, found_two = self._descend(1, at_one, found_one, twos, seconds)
        above = self._improve(np.repeat(np.log10(self.scale * (counts + 1)), ones), self.above[0], at_one, found_one)
        below = self._improve(np.repeat(np.log10(BIGRAM * counts + UNIGRAM), ones), self.below, at_one, found_one)
        return counts, self._improve(np.repeat(above, twos), self.above[1], at_two, found_two), below


def _learn(chunks: list[bytes], totals: Totals) -> Trie:
    """The trie of all training n-grams in these chunks, merged over one range of words at a time."""
    parts, merged = [], []
    for chunk in chunks:
        (words, ones, firsts, twos, seconds, uses, place), _, train, _ = pickle.loads(chunk)
        counts = np.add.reduceat(train[place], _begins(uses), dtype=np.int64)
        keep = counts > 0
        parts.append([np.repeat(np.repeat(words, ones), twos)[keep], np.repeat(firsts, twos)[keep], seconds[keep], counts[keep].astype(np.int32)])
    for start in range(0, 1 << 63, 1 << 59):
        ranges = [slice(np.searchsorted(p[0], start), np.searchsorted(p[0], start + (1 << 59) - 1, "right")) for p in parts]
        *columns, counts = (np.concatenate([c[r] for c, r in zip(cs, ranges, strict=True)]) for cs in zip(*parts, strict=True))
        order = np.lexsort(columns[::-1])
        levels = _nest([c[order] for c in columns])
        uses = levels.pop()
        counts = np.add.reduceat(counts[order], _begins(uses[1])) if len(order) else counts
        merged.append([*(x for level in levels for x in level), uses[0], counts])
    del parts
    columns = [np.concatenate(c) for c in zip(*merged, strict=True)]
    return Trie(columns, totals)


def _answers(chunks: list[bytes], totals: Totals) -> Iterator[bytes]:
    """What one share of the model adds to the scores of each chunk's texts."""
    trie = _learn(chunks, totals)
    opening = np.log10((1 + BIGRAM) * totals.texts + UNIGRAM)
    all_words = np.log10(totals.tokens + totals.distinct + 1)
    for chunk in chunks:
        (words, ones, firsts, twos, seconds, uses, place), here, _, texts = pickle.loads(chunk)
        counts, above, below = trie.look_up(words, ones, firsts, twos, seconds)
        # Each word is followed by another, the end of a text by none; instead it settles the context before the first word.
        below[np.repeat(words == END, ones)] = opening
        of_word = np.add.reduceat(np.add.reduceat(uses, _begins(twos), dtype=np.int64), _begins(ones))
        score = np.repeat(above - np.repeat(below, twos), uses)
        base, known = (np.repeat(x, of_word) for x in (np.log10(counts + 1) - all_words, counts > 0))
        whole = [_small(np.bincount(x, minlength=len(here))) for x in (place, place[known])]
        yield pickle.dumps((here, [*whole, np.bincount(place, base), np.bincount(place, score)], texts), protocol=5)


def _add_up(answers: pa.Table) -> pa.Table:
    """One row for each text of a chunk, from the answers of all shares of the model."""
    answers = [pickle.loads(a) for a in answers["packed"].to_pylist()]
    texts = next(texts for *_, texts in answers if texts)
    sums = np.zeros((4, len(texts["rows"])))
    for here, parts, _ in answers:
        for total, part in zip(sums, parts, strict=True):
            total[here] += part
    return pa.table([texts["rows"], texts["ids"], *(s.astype(np.int64) for s in sums[:2]), *sums[2:]], names=list(SCORES))


def score_texts(documents: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text", share_tokens: int = 1 << 22) -> DataFrame:
    """Log10 probability of every whole text under a model of those whose column ``train`` is true.

    Words are lower-cased (A to Z) runs without white space; every text has one end after them, so a
    null or empty one is scored too.  One row per input row, repeated ids included:

    * ``doc_id``, a whole number or null, and ``train`` (null counts as false)
    * ``n_tokens``, and ``n_known`` of them that occur in the training texts, of ``train_tokens``
    * ``base_score``, with every token's own count plus one, whatever stands before it
    * ``score``, by the trigram model of this module

    ``documents`` must give its rows in the same order when a part is read again, as stored tables do.
    ``share_tokens`` sets how many tokens one task answers for.
    """
    columns = documents.select(F.col(text).alias("text"), F.col(doc_id).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"))
    path = scratch_path(documents.sparkSession, "word-counts")
    count_words(columns, "text", "train").write.parquet(path)
    words = documents.sparkSession.read.parquet(path)
    uses, tokens, distinct, texts = words.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0),
        F.coalesce(F.sum(F.when(F.col("word") == END, F.col("seen"))), F.lit(0))).first()
    frequent = words.filter(F.col("uses") > FREQUENT * uses).orderBy("word").select("word", "seen").toArrow()
    totals = Totals(tokens, distinct, texts, frequent["word"].to_numpy(), frequent["seen"].to_numpy())

    # A row's number, with two bits that say whether it has no id and whether it is for training.
    row = F.monotonically_increasing_id() * 4 + F.col("id").isNull().cast("long") * 2 + F.col("train").cast("long")
    dealt = _trigrams(columns.select("text", row.alias("row"), F.coalesce("id", F.lit(0)).alias("id")), max(1, -(-uses // share_tokens)), totals)

    def answer(chunks: pa.Table) -> pa.Table:
        return pa.table({"chunk": chunks["chunk"], "packed": pa.array(_answers(chunks["packed"].to_pylist(), totals), pa.binary())})

    answers = dealt.groupBy("share").applyInArrow(answer, "chunk long, packed binary")
    return answers.groupBy("chunk").applyInArrow(_add_up, ", ".join(f"{c} {t}" for c, t in SCORES.items())).select(
        F.when(F.col("row").bitwiseAND(2) == 0, F.col("id")).alias("doc_id"), (F.col("row") % 2 == 1).alias("train"),
        "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
