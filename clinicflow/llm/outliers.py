"""Quality rules: text statistics, and robust multivariate outliers among them.

Fixed rules reject texts that are too short or repeat themselves.  The others
are compared with their own kind: for every language and source a
minimum-covariance-determinant estimate gives centre and spread of the bulk of
the documents, and a document too far from it by Mahalanobis distance goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm import textblocks as tb
from clinicflow.session import checkpoint_dir

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# The compared statistics and the least spread assumed for each: below it, differences are
# ordinary between good texts however alike a source's documents are.
SPREAD = {"word_length": 0.25, "symbols": 0.35, "dup_lines": 0.12, "repeats": 0.08, "log_words": 1.5}


def _count(buf: np.ndarray, off: np.ndarray) -> dict[str, np.ndarray]:
    keep = ~tb.SPACE[buf]
    starts = tb.run_starts(keep, off)
    words, bounds = tb.hash_runs(buf, keep, starts), np.searchsorted(starts, off)
    grams, at = tb.ngrams(words, bounds, 5)
    text = np.repeat(np.arange(len(off) - 1), np.diff(bounds))
    _, same, times = np.unique(grams ^ tb.mix(text[at]), return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    repeated = at[times[same] > 1]
    edge[repeated] += 1
    edge[repeated + 5] -= 1

    in_line = buf != 10
    lines = tb.run_starts(in_line, off)
    worded = np.diff(np.searchsorted(starts, np.append(lines, len(buf)))) > 0
    line_text = np.searchsorted(off, lines, "right") - 1
    kinds = tb.hash_runs(buf, in_line, lines)[worded] ^ tb.mix(line_text[worded])
    first = np.zeros(len(kinds), bool)
    first[np.unique(kinds, return_index=True)[1]] = True
    line_bounds = np.searchsorted(lines[worded], off)
    return {
        "n_words": np.diff(bounds),
        "word_chars": tb.per_text(keep & ((buf & 0xC0) != 0x80), off),
        "n_symbols": tb.per_text(SYMBOLS[buf], off),
        "n_lines": np.diff(line_bounds),
        "n_dup_lines": tb.per_text(~first, line_bounds),
        "n_repeat_words": tb.per_text(np.cumsum(edge[:-1]) > 0, bounds),
    }


def text_statistics(documents: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Counts over every whole text (null: all 0), beside the columns named in ``keep``.

    ``n_words`` and ``word_chars`` (their code points); ``n_symbols`` of ``#*$%&|<>``; ``n_lines``
    with a word and ``n_dup_lines`` of them equal to an earlier one; ``n_repeat_words`` lying in
    five-word windows that occur at least twice in the text.
    """
    rows = documents.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_count(buf, off) for _, buf, off in tb.slices(batch.column(len(keep)))]
            counts = [np.concatenate([p[c] for p in parts] or [np.zeros(0)]).astype(np.int64) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts)], names=[*keep, *COUNTS])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kinds}, " + ", ".join(f"{c} long" for c in COUNTS))


def _chi2_cdf(x: float, k: int) -> float:
    term = total = 1 / math.gamma(k / 2 + 1)
    for n in range(1, 400):
        term *= x / 2 / (k / 2 + n)
        total += term
    return total * (x / 2) ** (k / 2) * math.exp(-x / 2)


def chi2_quantile(p: float, k: int) -> float:
    """The value that a chi-squared variable with ``k`` degrees of freedom stays below with probability ``p``."""
    low, high = 0.0, 40.0 + 10 * k
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, k) < p else (low, mid)
    return low


def _distance(stats: Sequence[str]) -> Column:
    """Squared Mahalanobis distance, by the columns ``centre`` and ``whiten`` (row by row)."""
    p = len(stats)
    apart = [F.col(c) - F.col("centre")[i] for i, c in enumerate(stats)]
    return sum((sum((F.col("whiten")[i * p + j] * apart[j] for j in range(i + 1)), F.lit(0.0)) ** 2
                for i in range(p)), F.lit(0.0))


def robust_distance(rows: DataFrame, groups: Sequence[str], spread: dict[str, float], support: float = 0.75,
                    steps: int = 4, least: int = 200) -> DataFrame:
    """Add ``distance2``: each row's squared robust Mahalanobis distance from its group's bulk.

    ``spread`` names the statistics (doubles, not null) and the least standard deviation of each.
    Concentration starts from medians and quartile ranges; every step keeps the ``support`` share
    of a group nearest to the last estimate and takes mean and covariance anew, over all rows.
    Groups of under ``least`` rows are compared with all rows that share ``groups[0]``, large groups'
    included, and when those are too few too, with all rows; with under ``least`` rows in all, the
    distance is 0.
    A null in a group column is a value like any other.
    """
    checkpoint_dir(rows.sparkSession)
    stats, p = list(spread), len(spread)
    floor = np.diag(np.square(list(spread.values())))
    consistent = support / _chi2_cdf(chi2_quantile(support, p), p + 2)
    fine, coarse = F.to_json(F.struct(*groups)), F.to_json(F.struct(groups[0]))

    sizes = rows.groupBy(fine.alias("_fine"), coarse.alias("_coarse")).agg(F.count("*").alias("_n")).checkpoint()
    wide = sizes.groupBy("_coarse").agg(F.sum("_n").alias("_wide"))
    judged = sizes.join(wide, "_coarse").select("_fine", "_coarse", F.when(F.col("_n") >= least, F.col("_fine"))
                                                .when(F.col("_wide") >= least, F.col("_coarse"))
                                                .otherwise("").alias("_group")).checkpoint()
    # An estimate is made from every row that it covers, also from those that are judged by their own group.
    levels = judged.select("_fine", F.explode(F.array_distinct(F.array("_fine", "_coarse", F.lit("")))).alias("_group"))
    covers = levels.join(judged.select("_group").distinct(), "_group").checkpoint()
    rows = rows.withColumn("_fine", fine).checkpoint()

    def beside(estimate: DataFrame) -> DataFrame:
        """Every row once for each estimate that covers it; rows meet them by their own group, so a wide one is no hot key."""
        found = covers.join(estimate, "_group").groupBy("_fine").agg(F.collect_list(F.struct(*estimate.columns)).alias("_all"))
        return rows.join(found, "_fine").select(*stats, F.inline("_all"))

    def estimates(batches):
        for pdf in batches:
            out = {"_group": [], "centre": [], "whiten": []}
            for group, n, sums, squares in zip(pdf["_group"], pdf["n"], pdf["sums"], pdf["squares"], strict=True):
                centre = np.asarray(sums) / n
                cov = np.asarray(squares).reshape(p, p) / n - np.outer(centre, centre)
                cov = (cov + cov.T) / 2 * consistent
                cov += np.diag(np.maximum(floor.diagonal() - cov.diagonal(), 0)) + 1e-9 * np.eye(p)
                out["_group"].append(group)
                out["centre"].append(centre)
                out["whiten"].append(np.linalg.inv(np.linalg.cholesky(cov)).ravel())
            yield type(pdf)(out)

    quartile = [F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"_{i}") for i, c in enumerate(stats)]
    scale = [F.greatest((F.col(f"_{i}")[2] - F.col(f"_{i}")[0]) / 1.349, F.lit(s)) for i, s in enumerate(spread.values())]
    members = rows.join(covers.groupBy("_fine").agg(F.collect_list("_group").alias("_all")), "_fine").select(*stats, F.explode("_all").alias("_group"))
    now = members.groupBy("_group").agg(F.count("*").alias("n"), *quartile).filter(F.col("n") >= least).select(
        "_group", F.array(*[F.col(f"_{i}")[1] for i in range(p)]).alias("centre"),
        F.array(*[1 / scale[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("whiten")).checkpoint()
    for _ in range(steps):
        limit = beside(now).groupBy("_group").agg(F.percentile_approx(_distance(stats), support).alias("_limit"))
        bulk = beside(now.join(limit, "_group")).filter(_distance(stats) <= F.col("_limit"))
        now = bulk.groupBy("_group").agg(
            F.count("*").alias("n"), F.array(*[F.sum(c) for c in stats]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in stats for b in stats]).alias("squares"),
        ).mapInPandas(estimates, "_group string, centre array<double>, whiten array<double>").checkpoint()
    own = judged.join(now, "_group").select("_fine", "centre", "whiten")
    return rows.join(own, "_fine", "left").withColumn("distance2", F.coalesce(_distance(stats), F.lit(0.0))).drop(
        "_fine", "centre", "whiten")


def judge_quality(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", level: float = 1e-5) -> DataFrame:
    """Statistics, ``base_failed``, ``distance2`` and ``kept`` for every document.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated windows; these don't
    take part in the estimates.  The others are kept unless so large a distance has a
    probability under ``level`` among normal documents.  Repeated documents count each time.
    """
    n = F.greatest("n_words", F.lit(1))
    counts = text_statistics(documents.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
                                              F.col(source).alias("source"), F.col(text).alias("text")),
                             keep=("doc_id", "lang", "source"))
    checkpoint_dir(documents.sparkSession)
    rows = counts.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        # Few words say little about a text's mean word length: 50 average words are added.
        "word_length": (F.col("word_chars") + 250) / (F.col("n_words") + 50),
        "symbols": F.log1p(100 * F.col("n_symbols") / n),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / n,
        "log_words": F.log(n),
    }).checkpoint()
    judged = robust_distance(rows.filter("not base_failed"), ("lang", "source"), SPREAD)
    failed = rows.filter("base_failed").withColumn("distance2", F.lit(None).cast("double"))
    limit = chi2_quantile(1 - level, len(SPREAD))
    return judged.unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= limit))
