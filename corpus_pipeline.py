"""Prepare a corpus for training: filter, de-duplicate, decontaminate and encode, one stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, decontamination, jaccard, substrings, toxicity
from tillstar.llm.jobs import TOKENIZER_FILE
from tillstar.llm.storage import saved


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, document): each whole row beside its text and a key.

    The key tells rows apart that share an id or have none; only repeated rows
    have the same.  No column name of ``docs`` can clash with a stage's own.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learnt from the folder's labels, scores under 0.5.

    NULL and empty texts are scored like others; repeated rows stay or go together.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    keyed = _keyed(docs)
    toxic = toxicity.score_toxicity(keyed.select("doc_id", "text"), model).where("score >= 0.5").select("doc_id")
    return keyed.select("doc_id", "document").join(toxic, "doc_id", "left_anti").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of similar documents; a NULL id comes last.

    Repeated rows are similar.  NULL texts and texts without words are similar to nothing but their repeated rows.
    """
    keyed = _keyed(docs)
    groups = jaccard.similar_documents(keyed.select("doc_id", "text")).select("doc_id", "component_id").distinct()
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    ids = keyed.select("doc_id", F.col("document.doc_id").alias("id")).distinct()
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    return keyed.select("doc_id", "document").dropDuplicates(["doc_id"]).join(first.select("doc_id"), "doc_id", "left_semi").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; texts without one stay as they are, NULL and empty ones too, emptied ones go."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("others"))
    cut = substrings.remove_repeats(rows, carry=("text", "others")).where("n_removed = 0 OR kept != ''")
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in others:
        new["n_chars"] = F.when(changed, F.length("kept").cast("bigint")).otherwise(F.col("others.n_chars"))
    return cut.select(*(new[c].alias(c) if c in new else F.col(f"others.`{c}`") for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage; NULL and empty texts hold none."""
    keyed = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.select("doc_id", "document").join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (``doc_id``, ``ids``, ``n_tokens``)."""
    pairs = bpe.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return bpe.encode_texts(docs, pairs).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
