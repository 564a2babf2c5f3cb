"""Fill-in-the-middle samples, the Merkle manifest and language-model scores, held against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import infill, language_model, manifest
from clinicflow.llm.elias_fano import Ascending, MappedFile

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infill_cuts_at_lines_and_restores_the_text(spark):
    texts = [None, "", "a", "\n", "a\nb", "é\n\n😀x\nz\n", "a\r\nb\n", "has <M> x\n", "$1 \\ <P\nS>\n<" * 3, "ab\n" * 200_000, "x" * 300_000]
    texts += ["".join(f"line {j}\n" for j in range(i)) for i in range(40)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = infill.fill_in_middle(df).withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = sha(f"7:{r['doc_id']}")
        draws = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        if not text or "<M>" in text:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["again"]) == (len(lines), *expected, text)


def test_infill_without_rows_ids_or_changes(spark):
    df = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), (1, "c")], "doc_id long, text string")
    assert infill.fill_in_middle(df.limit(0)).count() == 0
    assert len({tuple(r) for r in infill.fill_in_middle(df.filter("doc_id IS NULL")).collect()}) == 1
    assert {r["form"] for r in infill.fill_in_middle(df, percent=0).collect()} == {"plain"}


def plain_tree(digests):
    """The root of a list of digests, and for each the digests of its siblings from the bottom up."""
    siblings, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 8)
        for start in runs:
            for j in range(start, min(start + 8, len(digests))):
                others = digests[start:j] + digests[j + 1: start + 8]
                for leaf in below[j]:
                    siblings[leaf] += others
        below = [sum(below[s: s + 8], []) for s in runs]
        digests = [sha("".join(digests[s: s + 8])) for s in runs]
    return digests[0], siblings


@pytest.mark.parametrize("size", [0, 1, 8, 2500])
def test_manifest_matches_a_tree_built_at_once(spark, size):
    rng = random.Random(size)
    rows = [(i, rng.choice(["en", "de", None, "", "é"]) if i % 3 else "en", rng.choice([None, "", "é", "abc"])) for i in rng.sample(range(10**6), size)]
    if size > 8:
        rows += [(None, "en", "no id"), (None, None, None), (7, "en", "same"), (7, "en", "same"), (7, "en", "other"), (1, "zz", "alone")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    df = df.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    lefts, rights = F.col("lefts"), F.col("rights")
    found = manifest.add_witnesses(df, "lang", "doc_id", "leaf", height=2).withColumns({
        "folded": manifest.folded(F.col("leaf"), lefts, rights), "changed": manifest.folded(F.sha2("leaf", 256), lefts, rights),
        "proof": manifest.proof_digest(lefts, rights)}).collect()

    def spelled(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((-1 if doc_id is None else doc_id, sha(spelled(doc_id) + spelled(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(groups[lang])]) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order]) if rows else (None, [])
    expected = [
        (leaf, trees[lang][0], root, root, sha("".join(own + top)))
        for lang, top in zip(order, tops, strict=True) for (_, leaf), own in zip(sorted(groups[lang]), trees[lang][1], strict=True)]
    assert sorted((r["leaf"], r["subroot"], r["root"], r["folded"], r["proof"]) for r in found) == sorted(expected)
    assert all(r["changed"] != r["root"] for r in found)


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (1, 2**63 - 1), (1000, 10), (1000, 2**40), (100_000, 2**63 - 1)])
def test_ascending_numbers_are_found_again(size, top):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, top, size))
    coded = Ascending(values, MappedFile())
    assert (coded[np.arange(size)] == values).all()
    wanted = np.concatenate([values[:2000], rng.integers(0, top, 2000), [0, top]])
    first = np.zeros(len(wanted), np.int64)
    place, equal = coded.successor(wanted, first, first + size)
    assert (place == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()


def plain_scores(rows):
    """Known tokens, base score and trigram score of each row, from counts in dictionaries."""
    texts = [["^", "^", *WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), "$"] for _, text, _ in rows]
    one, two, three, after_one, after_two = (Counter() for _ in range(5))
    for (_, _, train), words in zip(rows, texts, strict=True):
        for a, b, c in zip(words, words[1:], words[2:], strict=False):
            if train:
                one[c] += 1
                two[b, c] += 1
                three[a, b, c] += 1
                after_one[b] += 1
                after_two[a, b] += 1
    total = sum(one.values())
    out = []
    for (doc_id, _, train), words in zip(rows, texts, strict=True):
        base = score = 0
        for a, b, c in zip(words, words[1:], words[2:], strict=False):
            p = (one[c] + 1) / (total + len(one) + 1)
            base += math.log10(p)
            score += math.log10((three[a, b, c] + language_model.BIGRAM * two[b, c] + language_model.UNIGRAM * p)
                                / (after_two[a, b] + language_model.BIGRAM * after_one[b] + language_model.UNIGRAM))
        out.append((str(doc_id), bool(train), len(words) - 2, sum(one[w] > 0 for w in words[2:]), total, base, score))
    return sorted(out)


@pytest.mark.parametrize("share_tokens", [1 << 23, 4000])
def test_scores_match_counts_in_dictionaries(spark, share_tokens, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 0.01)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "The", "THE", "the"]
    rows = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 200))) + "\n", rng.choice([True, True, False, None])) for i in range(300)]
    rows += [(1000, None, True), (1001, "", False), rows[3], (None, "the the the", True), (None, "W1 zebra", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    found = sorted((str(r[0]), *r[1:]) for r in language_model.score_texts(df, "train", share_tokens=share_tokens).collect())
    for one, other in zip(found, plain_scores(rows), strict=True):
        assert one[:5] == other[:5] and one[5:] == pytest.approx(other[5:], abs=2e-4 * other[2])


@pytest.mark.parametrize("rows", [[], [(1, None, False)], [(1, "a a a b", True)], [(1, "a", False), (2, None, None)]])
def test_scores_of_few_texts(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = [(str(r[0]), *r[1:]) for r in language_model.score_texts(df, "train").collect()]
    assert [f[:5] for f in sorted(found)] == [p[:5] for p in plain_scores(rows)]
    assert [f[6] for f in sorted(found)] == pytest.approx([p[6] for p in plain_scores(rows)], abs=1e-3)
