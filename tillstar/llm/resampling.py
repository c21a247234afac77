"""Resampling of documents towards a target collection by the importance of their word runs.

Texts become plain lower-case words with single spaces between them.  A
regular expression then scans each text with overlapping matches, so every run
of words is a span of the text and its CRC-32 is taken there.  The checksums
fall into buckets; a bucket that the target uses more often than the corpus
gains weight.  A document is drawn by its summed gains and a random number
that depends only on its id, so a draw can be repeated.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import saved
from tillstar.llm.words import TextSlice, map_texts
from tillstar.operators.keys import global_positions

BUCKETS = 10_000  # at most 65,536: a bucket is stored in two bytes

# ASCII letters in lower case, digits and all bytes of other characters stay; what separates words becomes a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def run_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` whole words; with overlapping matches, every run of ``n`` words of a text."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def run_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run that a pattern matches."""
    words = text.translate(_PLAIN).split()
    plain = b" ".join(words)
    found = [crc32(m[0]) % buckets for p in patterns for m in p.finditer(plain, overlapped=True)]
    return len(words), np.array(found, dtype=np.uint16)


def hashed_runs(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, runs): the buckets of all runs of 1 to ``longest`` words, two bytes each."""
    patterns = [run_pattern(n) for n in range(1, longest + 1)]

    def scan(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        data, bounds = part.data.tobytes(), part.bounds.tolist()
        found = [run_buckets(data[a:b], patterns, buckets) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return {
            "doc_id": rows.column("doc_id"),
            "n_words": [n for n, _ in found],
            "n_features": [len(r) for _, r in found],
            "runs": [r.tobytes() for _, r in found],
        }

    return map_texts(texts, scan, "doc_id bigint, n_words bigint, n_features bigint, runs binary")


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Runs in each bucket.  Every task sums its own first; the result has one entry per bucket."""

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch.column("runs"):
                total += np.bincount(np.frombuffer(row.as_py(), np.uint16), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = runs.select("runs").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        dtype=np.int64,
    )


def _luck(seed: str) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the id, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those like the target first.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``; ``rank`` counts the drawn ones from 1 and is NULL
    for the rest.  Equal scores are drawn by smaller ``doc_id``, a NULL id
    last.  A NULL or empty text has no features, weighs 0 and is never drawn.
    Repeated rows are drawn each by itself.  With an empty target all
    documents are weighed against equal shares; an empty corpus gives no rows.
    """
    runs = saved(hashed_runs(docs.select("doc_id", "text"), longest, buckets))
    wanted = hashed_runs(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))

    def weigh(batches):
        for batch in batches:
            weights = [int(gains[np.frombuffer(r.as_py(), np.uint16)].sum()) for r in batch.column("runs")]
            columns = [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    weighed = runs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = saved(weighed.withColumn("score", F.col("weight") + _luck(seed)).withColumn("row", F.monotonically_increasing_id()))
    enough = F.col("n_words") >= least_words
    quota = scored.where(enough).count() * percent // 100
    ranked = global_positions(scored.where(enough), [F.desc("score"), F.asc_nulls_last("doc_id"), "row"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    every = ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))
    return every.select("doc_id", "n_features", "weight", "score", "rank")
