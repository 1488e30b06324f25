"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is written before the next
stage reads it, so a lost executor costs no more than the stage it was lost in. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import linked_documents
from tessera.llm.quality_votes import rated_quality
from tessera.llm.segmentation import default_model, segmented
from tessera.llm.source_mixing import mixed_sources
from tessera.llm.substring_dedup import remove_recurring
from tessera.llm.tables import read, row_key, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality votes reject."""
    return rated_quality(docs).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = linked_documents(docs).groupBy(F.coalesce("component_id", "row_key").alias("group")).agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
    keyed = docs.select(row_key("doc_id", "text").alias("row_key"), *COLUMNS)
    return keyed.join(first.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(COLUMNS)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that recur in the corpus; documents of nothing else go."""
    clean = remove_recurring(docs).where("n_words > n_removed")
    return clean.withColumn("text", F.col("clean_text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that they weigh more in the mixture; none is left out."""
    return mixed_sources(docs, repeats=1.5).withColumn("_copy", F.expr("explode(sequence(1, copies))")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as piece ids."""
    return segmented(docs, default_model())


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", remove_passages),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder and return the encoded corpus."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
