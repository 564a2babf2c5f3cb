"""Operators over documents, held against plain Python versions on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clinicflow.llm import mixing, outliers, packing, repeats, similar, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Random texts with copies, near copies, a shared passage and odd rows; extra columns clash with the operators' own."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(30))
    texts = [None, "", " ", "\n\n", "a", "One two", "one TWO", "x" * 5000, "a b " * 400, "  two  spaces ▁ here ", "<s> <|endoftext|> </s>", "tab\tand\x85odd　space\x1c."]
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(words) + (f"\n{passage}\n{passage}" if i % 3 == 0 else ""))
        if i % 5 == 0:
            near = [w if rng.random() > 0.02 else "changed" for w in texts[-1].split(" ")]
            texts += [texts[-1], " ".join(near), " ".join(near)]
    return [(3 * i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", 1, "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    out = {r["doc_id"]: r for r in df.collect()}
    return out


def test_text_statistics_match_counting_by_hand(documents, rows):
    found = by_id(outliers.text_statistics(documents))
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(*[words[i:] for i in range(5)], strict=False))
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[key][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_outliers_are_found_in_their_own_group(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "good" if i % 2 else "other", None, float(x), float(x + y)) for i, (x, y) in enumerate(rng.normal(size=(2000, 2)))]
    rows += [(-i, "good", None, 2.5, -2.5) for i in range(1, 60)]  # ordinary by either value, not by both
    df = spark.createDataFrame(rows, "id long, lang string, source string, x double, y double")
    found = outliers.robust_distance(df, ("lang", "source"), {"x": 0.01, "y": 0.01}).collect()
    limit = outliers.chi2_quantile(0.999, 2)
    assert len(found) == len(rows)
    assert all((r["distance2"] > limit) for r in found if r["id"] < 0)
    assert np.mean([r["distance2"] > limit for r in found if r["id"] >= 0]) < 0.01
    assert limit == pytest.approx(13.8155, abs=1e-3)


def test_small_groups_are_compared_with_large_ones(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "en", "large" if i < 1000 else "small", float(x)) for i, x in enumerate(rng.normal(size=1100))]
    rows += [(-1, "en", "small", 50.0), (-2, "de", "rare", 50.0), (-3, None, None, 50.0)]
    df = spark.createDataFrame(rows, "id long, lang string, source string, x double")
    found = {r["id"]: r["distance2"] for r in outliers.robust_distance(df, ("lang", "source"), {"x": 0.01}).collect()}
    assert len(found) == len(rows) and min(found[-1], found[-2], found[-3]) > 1000
    assert np.mean([found[i] > 10.83 for i in range(1000, 1100)]) < 0.05 and max(found[i] for i in range(1000, 1100)) > 0


def test_quality_of_few_or_no_documents(documents, nothing, rows):
    found = by_id(outliers.judge_quality(documents))
    assert len(found) == len(rows) and not found[0]["kept"] and found[0]["base_failed"]
    assert outliers.judge_quality(nothing).count() == 0


def test_grammar_scores_clauses_not_words():
    grammar = toxicity.Grammar(stems={"idio": 5.0})
    score = toxicity.Scorer(grammar).score
    assert score("") < 0.05 and score("a plain text") < 0.05
    assert score("you are an idiot") > score("not an idiot") and score("an idiot") > score("he said idiot")
    assert score("I will kill you") > 0.5 > score("kill the process")


def test_grammar_is_learned_from_labels(spark):
    # Made-up insults among made-up words.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(6))
    rows = [(i, " ".join([word() for _ in range(30)] + (["zorglub" + word()] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame([*rows, (900, None, 1)], "doc_id long, text string, toxic int")
    labels = df.filter("doc_id % 5 != 0").select("doc_id", "toxic")
    grammar = toxicity.learn_grammar(df.select("doc_id", "text"), labels)
    assert list(grammar.stems) == ["zorg"]
    found = by_id(toxicity.score_toxicity(df, grammar))
    assert all(found[i]["predicted"] == toxic for i, _, toxic in rows) and found[900]["predicted"] == 0
    assert toxicity.learn_grammar(df, labels.limit(0)).stems == {}


def test_token_counts_are_the_librarys(documents, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(token_counts.count_tokens(documents, path))
    assert {k: found[k]["n_tokens"] for k, *_ in rows} == {k: len(model.encode(t or "")) for k, t, *_ in rows}
    assert found[3]["n_bytes"] == 0 and token_counts.count_tokens(nothing, path).count() == 0


def test_packing_keeps_every_id_once(documents, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack_documents(documents, path, window=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[found["doc_id"] == key].sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[s: s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    assert packing.pack_documents(nothing, path).count() == 0


def test_plan_uses_up_any_histogram():
    rng = np.random.default_rng(2)
    for _ in range(5):
        histogram = rng.integers(0, 50, 32) * rng.integers(0, 2, 32)
        plan = packing.plan_windows(histogram)
        used = sum((np.bincount(sizes, minlength=33)[1:] * times for sizes, times in plan), np.zeros(32, int))
        assert (used == histogram).all() and all(sum(sizes) <= 32 for sizes, _ in plan)


def test_similar_groups_match_all_pairs(documents, nothing, rows):
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[key] = set(zip(*[words[i:] for i in range(4)], strict=False)) if len(words) >= 4 else {tuple(words)} if words else set()
    group = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    found = by_id(similar.similar_groups(documents, 4, 85))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) and similar.similar_groups(nothing).count() == 0


def test_links_form_groups_along_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["label"] for r in similar.group_links(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_members_of_a_large_group_leave_few_links_to_follow(spark, monkeypatch):
    left, spread = [], similar._spread_labels

    def counted(links):
        left.append(links.distinct().count())
        return spread(links)

    monkeypatch.setattr(similar, "_spread_labels", counted)
    links = spark.createDataFrame([(hub, node) for node in range(20, 320) for hub in range(node % 3, 20, 3)] + [(0, 1), (1, 2)], "a long, b long")
    assert {r["node"]: r["label"] for r in similar.group_links(links).collect()} == dict.fromkeys(range(320), 0)
    assert left[0] <= 25  # of about 2,000


def test_links_with_other_columns_form_separate_groups(spark):
    links = spark.createDataFrame([(i, i + 1, k) for k in (2, 5) for i in range(30) if i % k] + [(7, 3, 5)], "a long, b long, kind int")
    found = {(r["kind"], r["node"]): r["label"] for r in similar.group_links(links).collect()}
    assert {n: label for (k, n), label in found.items() if k == 2} == {n: n - (n + 1) % 2 for n in range(1, 31)}
    assert {n: label for (k, n), label in found.items() if k == 5} == {n: 1 if n <= 10 else n - (n - 1) % 5 for n in range(1, 31)}


def test_groups_are_found_in_few_stages(spark, documents):
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("similar groups", "")
    try:
        similar.similar_groups(documents, 4, 85).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("similar groups") for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    assert 0 < len(ran) < 100


def test_memory_to_sort_samples_does_not_grow_with_the_corpus():
    for total in (10**9, 6 * 10**9, 10**12):
        assert total / repeats._buckets(total) <= 8 << 20
    rng = np.random.default_rng(5)
    around = rng.integers(0, 256, (50_000, repeats.REACH + repeats.LENGTH), dtype=np.uint8)
    around[25_000:] = around[:25_000]
    starts, doc = np.full(50_000, (1 << repeats.REACH + 1) - 1, np.uint64), np.arange(50_000)
    tracemalloc.start()
    found = repeats._seen_before(around, starts, doc)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.where(doc < 25_000, 0, starts)).all()
    assert peak < 150 * len(doc)


def test_each_repeated_string_is_compared_at_one_sample_with_few_bytes():
    buf, off = np.random.default_rng(6).integers(97, 123, 100_000, np.uint8), np.array([0, 30, 40_000, 40_049, 100_000])
    at, keys, least = repeats.samples(buf, off)
    starts = repeats._starts(at, keys, least)
    strings = np.concatenate([a - np.flatnonzero([int(s) >> n & 1 for n in range(repeats.REACH + 1)]) for a, s in zip(at, starts, strict=True)])
    assert sorted(strings) == [i for a, b in itertools.pairwise(off.tolist()) for i in range(a, b - 49)]
    assert repeats._needed(starts).sum() < 42 * len(at)


def test_memory_to_deal_out_samples_does_not_grow_with_the_batch(spark, monkeypatch):
    letters = np.random.default_rng(7).integers(97, 123, 24_000_000, np.uint8).tobytes().decode()
    batch = pa.RecordBatch.from_pydict({"doc": range(6000), "text": [letters[4000 * i: 4000 * i + 4000] for i in range(6000)]})
    rows, mappers = spark.createDataFrame([(1, "a")], "doc long, text string"), []
    plain = type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, f, *kind: mappers.append(f) or plain(self, f, *kind))
    repeats._shared_samples(rows, 64)
    tracemalloc.start()
    for _ in mappers[0](iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000


def test_repeats_match_a_search_for_every_string(documents, nothing, rows):
    first, expected = {}, {}
    for key, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i: i + 50], key) < key:
                gone[i: i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        expected[key] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = by_id(repeats.remove_repeats(documents))
    assert {k: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for k, r in found.items()} == expected
    assert sum(e[1] for e in expected.values()) > 0 and repeats.remove_repeats(nothing).count() == 0
    texts = repeats.remove_repeats(documents, as_text=True, carry=["lang", "bucket"]).collect()
    assert len(texts) == len(rows) and {r["bucket"] for r in texts} == {"b"}


def test_texts_that_share_an_id_are_cut_each_by_its_own_places(spark):
    rng = random.Random(8)
    passage, other = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (200, 300))
    texts = [(1, passage), (2, "x" * 9 + other + passage), (2, other), (2, "short"), (2, passage + "!")]
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), as_text=True).collect()
    assert sorted(r["kept"] for r in found) == sorted([passage, "x" * 9 + other, other, "short", "!"])


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.1}, {"a": 2**0.5, "b": 1.0, "c": 0.0317}, {"a": 900.0, **{f"s{i}": 0.7 for i in range(3000)}}])
def test_mix_keeps_every_source_within_one_block(weights):
    total, length = sum(weights.values()), 100_000
    schedule = mixing.Schedule({k: int(length * w / total) + 2 for k, w in weights.items()}, weights)
    source = np.repeat(np.arange(len(weights)), [round(schedule.flows[i][1][-1]) for i in range(len(weights))])
    block = np.concatenate([np.arange(n) for n in np.bincount(source)])
    slots = schedule.slots(source, block)
    assert (np.sort(slots) == np.arange(len(slots))).all()
    share = np.array([weights[k] for k in schedule.sources])[source] / total
    early = slots < length * 0.9  # all sources last until then
    # Just before a block a source is furthest behind, just after it furthest ahead.
    assert (slots * share - block)[early].max() < 1 and (block + 1 - (slots + 1) * share)[early].max() < 1


def test_mix_places_every_document(documents, nothing, rows):
    found = mixing.mix_sources(documents, {"s": 3.0}, block=500).toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in rows)
    assert found.groupby("slot")["source"].nunique(dropna=False).max() == 1
    assert found.groupby(["source", "block"], dropna=False)["slot"].nunique().max() == 1
    assert mixing.mix_sources(nothing).count() == 0
