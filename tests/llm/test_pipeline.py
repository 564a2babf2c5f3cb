"""The corpus pipeline's stages on small made-up documents."""

import random

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from clinicflow.llm import packing
from clinicflow.sources.storage import keep_numbered, number_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, words=60):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


@pytest.fixture()
def stored(spark, scratch_dir):
    def store(rows, name="documents"):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        return spark.read.parquet(f"{scratch_dir}/{name}.parquet")
    return store


def test_every_stage_keeps_rows_without_an_id_and_repeated_rows_apart(spark, stored):
    rng = random.Random(4)
    plain = [(i, made_up_text(rng), "en", "s", 0) for i in range(20)]
    nameless = [(None, made_up_text(rng), None, None, None) for _ in range(3)]
    same_id = [(50, made_up_text(rng), "en", "s", 0) for _ in range(2)]
    rejected = [(50, "short", "en", "s", 0), (None, "short", "en", "s", 0)]
    whole = sorted(r[1] for r in plain + nameless + same_id)
    docs = stored(plain + nameless + same_id + rejected + [plain[0]] * 3 + [nameless[0]])
    found = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        result = stage(spark, docs, "")
        docs = stored(result.collect(), name)
        found[name] = sorted(r["text"] for r in docs.collect())
    assert found["quality_rules"] == sorted(whole + [plain[0][1]] * 3 + [nameless[0][1]])
    assert found["near_duplicates"] == found["repeated_passages"] == found["source_mix"] == whole


def test_rows_are_kept_by_their_number_without_being_moved(spark, stored):
    rows = number_rows(stored([(i, "a", "en", "s", 1) for i in range(70_000)]), "_row")
    numbers = {0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 40_000, 65_536, 65_537, 69_999}
    kept = keep_numbered(rows, spark.createDataFrame([(n,) for n in numbers], "_row long"), "_row")
    assert kept.columns == rows.columns and sorted(r["_row"] for r in kept.collect()) == sorted(numbers)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()


def test_mixing_returns_repeated_rows_once_each(spark, stored):
    docs = stored([(1, "a text", "en", "s", 6)] * 3 + [(None, "b", "en", None, 1)] * 2)
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == 5


def test_passages_are_cut_from_documents_without_an_id(spark, stored):
    rng = random.Random(5)
    passage = made_up_text(rng)
    docs = stored([(7, passage, "en", "s", 0), (None, f"own words {passage}", "en", "s", 0)])
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()} == {7: passage, None: "own words "}


def test_sequences_follow_the_stored_order(spark, stored):
    rng = random.Random(6)
    docs = stored([(rng.randrange(10**9), made_up_text(rng, rng.randint(5, 300)), "en", "s", 0) for _ in range(300)] + [(None, "a", None, None, 1)] * 2)
    place = {r["doc_id"]: r["place"] for r in number_rows(docs, "place").collect()}
    found = corpus_pipeline.pack(spark, docs, "").toPandas()
    assert len(found) >= 302 and found["doc_id"].isna().sum() == 2
    known = found.dropna(subset="doc_id")
    assert known["doc_id"].map(place).corr(known["sequence_id"]) > 0.5


def test_stretches_are_packed_one_after_another(spark):
    rng = random.Random(7)
    pieces = spark.createDataFrame([(i, 0, rng.randint(1, 64)) for i in range(500)], "doc_id long, start long, length long")
    found = packing.pack_in_order(pieces, window=64, stretch=100).toPandas()
    assert sorted(found["doc_id"]) == list(range(500)) and set(found["sequence_id"]) == set(range(found["sequence_id"].max() + 1))
    ranges = found.groupby(found["doc_id"] // 100)["sequence_id"].agg(["min", "max"])
    assert (ranges["min"].to_numpy()[1:] == ranges["max"].to_numpy()[:-1] + 1).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64


def test_other_columns_may_have_any_name(spark, stored, scratch_dir):
    rng = random.Random(9)
    docs = stored([(i, made_up_text(rng), "en", "s", 0) for i in range(12)])
    names = ["slot", "kept", "n_bytes", "n_removed", "n_spans", "node", "size", "label"]
    docs = docs.select("*", *[(F.col("doc_id") * 2).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs.write.parquet(f"{scratch_dir}/before_{name}.parquet")
        docs = stage(spark, spark.read.parquet(f"{scratch_dir}/before_{name}.parquet"), "")
    rows = docs.collect()
    assert len(rows) == 12 and all(r[n] == 2 * r["doc_id"] for r in rows for n in names)
