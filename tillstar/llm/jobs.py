"""Corpus jobs over a folder of tables: each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import archive, bpe, decontamination, jaccard, language, quality, resampling, scoring, sharding, substrings, toxicity, vectors
from tillstar.llm.words import in_fold
from tillstar.operators.keys import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to keep."""
    docs = _table(spark, tables, "documents")
    forest = quality.fit_quality(docs, _table(spark, tables, "labels"))
    return quality.apply_quality(docs, forest)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, tables, "documents")
    model = language.fit_languages(docs, ~in_fold("doc_id", 3, 1))
    return language.identify_languages(docs, model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in a new folder beside the checkpoints, then rebuild and check every record."""
    path = f"{ensure_checkpoint_dir(spark)}/page-archive-{uuid.uuid4().hex}"
    archive.write_archive(_table(spark, tables, "pages"), path)
    return archive.whole_records(archive.read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both."""
    pairs = bpe.BytePairs(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    coded = bpe.decode_ids(bpe.encode_texts(_table(spark, tables, "documents"), pairs), pairs)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents out to 24 contiguous shards of nearly equal bytes."""
    shards = sharding.balanced_shards(_table(spark, tables, "documents"), 24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under models learnt from four fifths of them."""
    held_out = in_fold("doc_id", 5, 1)
    return scoring.score_texts(_table(spark, tables, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = _table(spark, tables, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity(docs, _table(spark, tables, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove runs of 35 words that occur twice or more from all documents; report what is left."""
    return substrings.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by 5-word shingles with a Jaccard similarity of 0.75 or more."""
    return jaccard.similar_documents(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of the longer documents, preferring words that the benchmark uses more than the corpus."""
    return resampling.resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), percent=10)


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and mark one of each group to keep."""
    return vectors.similar_vectors(_table(spark, tables, "embeddings"), 0.95)
