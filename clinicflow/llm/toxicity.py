"""Toxicity by a weighted finite-state grammar over clauses.

Two transducers are composed.  The first rewrites words into weighted symbols:
insult, threat, target, negation and reported speech.  The second reads the
symbols of one clause and remembers whether the clause is aimed at someone,
negated or reported; every insult or threat it meets becomes a match of a kind
that depends on that state.  A text's matches, by kind, give its score.

Insults are learned as word stems from labelled texts, so any language the
labels cover works; the small closed classes are listed below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir

# Closed word classes in English, Spanish, German and French.
TARGETS = {"you", "your", "yourself", "he", "she", "they", "him", "them", "tú", "usted", "ustedes", "ellos", "du", "dich", "ihr", "sie", "tu", "toi", "vous", "ils"}
NEGATIONS = {"not", "never", "no", "isn", "aren", "don", "nunca", "jamás", "nicht", "nie", "kein", "keine", "pas", "jamais"}
REPORTS = {"said", "says", "called", "wrote", "quoted", "reported", "dijo", "llamó", "sagte", "nannte", "schrieb", "dit", "écrit", "appelé"}
THREATS = {"kill", "hurt", "stab", "shoot", "strangle", "matar", "mataré", "töten", "umbringen", "tuer", "tuerai"}

CLOSED_WEIGHT = 6.0  # of a listed word, as of a stem that is 400 times likelier in toxic texts

KINDS = ("insult", "insult_at_target", "insult_negated", "insult_reported", "threat_at_target", "threat_negated_or_reported")
# What a match of each kind is worth before any label is seen; the labels shift it as far as they speak.
PRIOR = np.array([-4.0, 3.0, 3.5, 1.5, 1.5, 3.0, 0.5])

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.,;:!?\n]+")
STEM = range(4, 9)


@dataclass
class Grammar:
    """The word transducer's learned stems and the weight of each kind of match."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())

    def symbol(self, word: str) -> tuple[str, float] | None:
        """The word transducer: a word's symbol and weight, by its longest known stem."""
        for n in range(min(len(word), STEM[-1]), STEM[0] - 1, -1):
            if word[:n] in self.stems:
                return "insult", self.stems[word[:n]]
        for name, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
            if word in words:
                return name, CLOSED_WEIGHT
        return None

    def matches(self, symbols: Sequence[tuple[str, float]]) -> Iterator[tuple[int, float]]:
        """The clause transducer: (kind, weight) of every insult and threat among a clause's symbols.

        Negation and reported speech hold from where they stand; a target counts anywhere in the clause.
        """
        aimed = any(s == "target" for s, _ in symbols)
        state = "plain"
        for name, weight in symbols:
            if name in ("negation", "report"):
                state = name
            elif name == "insult":
                yield {"negation": 2, "report": 3}.get(state, int(aimed)), weight
            elif name == "threat" and aimed:
                yield 4 if state == "plain" else 5, weight


class Scorer:
    """Applies a grammar to whole texts, remembering the symbols of words seen before."""

    def __init__(self, grammar: Grammar, cache_size: int = 300_000):
        self.grammar, self.cache_size, self.seen = grammar, cache_size, {}

    def _symbol(self, word: str) -> tuple[str, float] | None:
        if word not in self.seen:
            if len(self.seen) > self.cache_size:
                self.seen.clear()
            self.seen[word] = self.grammar.symbol(word)
        return self.seen[word]

    def features(self, text: str) -> np.ndarray:
        """1, then by kind the logarithm of 1 plus the weight of its matches in all clauses."""
        out = np.zeros(len(KINDS) + 1)
        out[0] = 1
        text = text.lower()
        if any(s and s[0] in ("insult", "threat") for s in map(self._symbol, set(_WORD.findall(text)))):
            for clause in _CLAUSE.split(text):
                for kind, weight in self.grammar.matches([s for s in map(self._symbol, _WORD.findall(clause)) if s]):
                    out[kind + 1] += weight
            out[1:] = np.log1p(out[1:])
        return out

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.grammar.weights)))


def learn_stems(labelled: DataFrame, least_share: float = 0.004, least: int = 8, precision: float = 0.9) -> dict[str, float]:
    """Stems that set toxic texts apart, with their log odds; ``labelled`` has ``text`` and ``toxic``.

    A stem of 4 to 8 letters counts once a text.  It needs to be in ``least_share`` of the toxic
    texts and in ``least`` of them, and, with both labels equally common, to mean a toxic text
    with probability ``precision``.  Of stems that begin alike the shortest such one is taken.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for pdf in batches:
            for text, toxic in zip(pdf["text"], pdf["toxic"], strict=True):
                words = set(_WORD.findall(text.lower()))
                seen[toxic].update({w[:n] for w in words for n in STEM if len(w) >= n})
        yield pd.DataFrame([(s, n, seen[0][s]) for s, n in seen[1].items()], columns=["stem", "toxic", "clean"])
        yield pd.DataFrame([(s, 0, n) for s, n in seen[0].items() if s not in seen[1]], columns=["stem", "toxic", "clean"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    found = (labelled.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter(F.col("toxic") >= max(least, least_share * bad)).withColumn(
                 "odds", ((F.col("toxic") + 0.5) / (bad + 1)) / ((F.col("clean") + 0.5) / (good + 1)))
             .filter(F.col("odds") >= precision / (1 - precision)).collect())
    stems: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(r["stem"][:n] in stems for n in STEM):
            stems[r["stem"]] = float(np.log(r["odds"]))
    return stems


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 0.5, steps: int = 30) -> np.ndarray:
    """Logistic regression of the labels on the kinds of matches, drawn towards the prior weights."""
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - toxic) + pull * (w - PRIOR)
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(w)), slope)
        w = w - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    return w


def learn_grammar(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Grammar:
    """Fit a grammar on at most ``sample_rows`` labelled texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) once
    each.  The sample takes the labels with the smallest hashes of their ids, and only these few
    rows travel to the texts.  Texts that share their longest word count once, so that copies
    don't pass for evidence.  Without toxic rows the prior grammar results.
    """
    checkpoint_dir(documents.sparkSession)
    ids = labels.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "toxic")
    longest = F.array_max(F.transform(F.split("text", r"\s+"), lambda w: F.struct(F.length(w), w)))
    sample = (documents.filter("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")
              .groupBy(longest.alias("_longest"), F.col("toxic").cast("int").alias("toxic"))
              .agg(F.min_by("text", "doc_id").alias("text"))).select("text", "toxic").checkpoint()
    grammar = Grammar(learn_stems(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(grammar)
        for pdf in batches:
            yield pd.DataFrame({"x": [scorer.features(t) for t in pdf["text"]], "toxic": pdf["toxic"]})

    rows = sample.mapInPandas(measure, "x array<double>, toxic int").collect()
    if rows:
        grammar.weights = fit_weights(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return grammar


def score_toxicity(documents: DataFrame, grammar: Grammar, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for every whole text; a null counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(grammar)
        for pdf in batches:
            yield pdf[["doc_id"]].assign(score=[scorer.score(t) for t in pdf["t"]])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
