"""From raw documents to packed training sequences, in five stages.

Quality rules drop outliers, near copies leave one document of each group,
passages that an earlier document has are cut, the sources are interleaved to
their target weights, and the texts are packed into windows of tokens.

Each stage takes (spark, docs, folder) and returns what it keeps; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import mixing, outliers, packing, repeats, similar
from clinicflow.sources.storage import keep_numbered, number_rows, scratch_path


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = number_rows(docs, "_row")
    rejected = outliers.judge_quality(rows, doc_id="_row").filter("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Of rows that share this id one stays; a row without an id stays only if its whole group has none.
    """
    rows = number_rows(docs, "_row")
    groups = similar.similar_groups(rows, doc_id="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return keep_numbered(rows, first, "_row").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    Documents without an id come after all others, in stored order.
    """
    last, nameless = docs.agg(F.max("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
    rows = docs.withColumn("_order", F.col("doc_id"))
    if nameless:
        after = F.try_add(F.lit(last or 0).cast("long"), F.col("_row") + 1)
        rows = number_rows(docs, "_row").withColumn("_order", F.coalesce("doc_id", after))
    # Other columns travel in one, so that none clashes with what the operator adds.
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    rows = rows.withColumn("_others", F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]))
    kept = repeats.remove_repeats(rows, doc_id="_order", as_text=True, carry=["_others"]).filter("kept != ''")
    values = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")} | {c: F.col(f"_others.c{i}") for i, c in enumerate(others)}
    return kept.select([values[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, stored in the order in which the sources keep to their target weights."""
    rows = number_rows(docs, "_row")
    slots = mixing.mix_sources(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), F.col("slot").alias("_slot"))
    return rows.join(slots, "_row").repartitionByRange("_slot", "_row").sortWithinPartitions("_slot", "_row").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2,048 tokens, which follow the stored order."""
    rows = number_rows(docs, "_row")
    packed = packing.pack_documents(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), doc_id="_row", in_order=True)
    columns = ["doc_id", *packed.columns[1:]]
    return packed.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row").select(columns)


STAGES = [
    ("quality_rules", drop_outliers),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
