"""The corpus operators applied to the tables of one folder; each takes (spark, folder)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import (
    infill, language_model, manifest, mixing, neighbours, outliers, packing, page_text, repeats, similar, token_counts, toxicity)
from clinicflow.llm.sample_pages import labelled_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, with the counts behind it."""
    return outliers.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a grammar learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    grammar = toxicity.learn_grammar(documents, labels)
    return toxicity.score_toxicity(documents, grammar).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over a window of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), model).withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that evens out the sources."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages"), page_text.train(labelled_pages()))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are cut."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 85 percent of four-word shingles in common."""
    return similar.similar_groups(_table(spark, folder, "documents"), words=4, percent=85)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix, as digests of the new text and of the one restored from it."""
    out = infill.fill_in_middle(_table(spark, folder, "documents"))
    again = infill.restored(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(again, 256).alias("restored_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of six sevenths of them."""
    train = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scored = language_model.score_texts(_table(spark, folder, "documents").withColumn("_train", train), "_train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree over all, and whether its proof holds.

    A third of the documents are checked with their capitals lowered, to show that a change is found.
    """
    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = _table(spark, folder, "documents").select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lowered)).alias("changed"))
    rows = manifest.add_witnesses(leaves, "lang", "doc_id", "leaf")
    lefts, rights = F.col("lefts"), F.col("rights")
    rows = rows.withColumn("folded_root", manifest.folded(F.coalesce("changed", "leaf"), lefts, rights))
    return rows.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(lefts, rights).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
