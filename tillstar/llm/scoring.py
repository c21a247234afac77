"""Language-model scores of documents, by a context tree and by plain word counts.

Both models are one table of counts: runs of bytes (keys from 0 up) and words
(negative keys).  The table grows with the corpus and is never broadcast.
Documents are dealt out to blocks of bounded size; each block asks for the
keys that occur in it and is scored beside the answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.context_tree import SPLIT, gram_log_probabilities, part_summary, text_grams, top_of_tree
from tillstar.llm.storage import saved
from tillstar.llm.words import TextSlice, rows_of, span_hashes, text_slices

DEPTH = 5  # context bytes of the deepest estimates
BLOCK_BYTES = 16_000_000  # text scored together
SLICE_BYTES = 500_000  # text whose grams are formed at a time; each byte takes about 50 bytes meanwhile
GROUP_GRAMS = 200_000  # tree leaves evaluated together
_PENDING = 3_000_000  # entries gathered by a task before it merges them
_WORD_FLAG = np.uint64(1 << 63)


def _keys(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram keys and word keys of some texts, each with the bounds of every text; a zero byte ends a text."""
    starts, ends, first_word = part.words()
    words = span_hashes(part.data, starts, ends, lower=True) | _WORD_FLAG
    bounds = part.bounds + np.arange(len(part.bounds))
    grams = text_grams(np.insert(part.data, part.bounds[1:], 0), bounds, DEPTH)
    return grams, bounds, words, first_word


def keyed_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text column, each with its keys and their bounds, in memory that does not grow with the column."""
    for part in text_slices(texts, SLICE_BYTES):
        yield part, *_keys(part)


class _Tally:
    """Counts by key, merged now and then to stay small."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counted: np.ndarray) -> None:
        """Add one for each entry of ``keys`` where ``counted`` holds, and nothing elsewhere."""
        for chosen, unit in ((keys[counted], 1), (keys[~counted], 0)):
            distinct, n = np.unique(chosen, return_counts=True)
            self.parts.append((distinct, n * unit))
            self.size += len(distinct)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        counts = np.concatenate([n for _, n in self.parts] or [np.zeros(0, np.int64)])[order]
        merged = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.parts, self.size = [merged], len(first)
        return merged


def key_counts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(key, n): every key of every document, counted in the documents to learn from."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for part, grams, bounds, words, first_word in keyed_slices(batch.column("text")):
                learnt = np.asarray(batch.column("learnt").slice(part.first_row, part.rows).to_numpy(zero_copy_only=False), bool)
                tally.add(grams, np.repeat(learnt, np.diff(bounds)))
                tally.add(words, np.repeat(learnt, np.diff(first_word)))
                if tally.size > _PENDING and len(tally.merge()[0]) > _PENDING // 2:
                    yield batch_of(*tally.merge())
                    tally = _Tally()
        yield batch_of(*tally.merge())

    found = docs.select("text", F.coalesce(learn_from, F.lit(False)).alias("learnt")).mapInArrow(run, "key bigint, n bigint")
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def gram_scores(grams: DataFrame) -> DataFrame:
    """(key, value): log10 probability of each gram's last byte under the context tree."""
    nearest = F.shiftright("key", 8 * (DEPTH + 1 - SPLIT))  # the context bytes next to the coded one
    groups = math.ceil(grams.count() / GROUP_GRAMS) + 7
    grouped = grams.withColumn("part", F.pmod(F.xxhash64(nearest), F.lit(groups))).groupBy("part")
    columns = lambda t: (t["key"].to_numpy().view(np.uint64), t["n"].to_numpy().astype(float))

    def summarise(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("cell", "n0", "n1", "weighted"), part_summary(*columns(table), DEPTH), strict=True)))

    # One row per last byte and bits so far: 65,280 at most.
    top_rows = (
        grouped.applyInArrow(summarise, "cell bigint, n0 double, n1 double, weighted double")
        .groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "weighted"))).toPandas()
    )
    top = top_of_tree(*(top_rows[c].to_numpy() for c in ("cell", "n0", "n1", "weighted")))

    def evaluate(table: pa.Table) -> pa.Table:
        return pa.table({"key": table["key"], "value": gram_log_probabilities(*columns(table), DEPTH, top)})

    return grouped.applyInArrow(evaluate, "key bigint, value double")


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every document under both models, learnt from the rows where ``learn_from`` holds.

    Columns: ``doc_id``; ``n_tokens`` (words and one end); ``n_known`` of them
    met in training; ``train_tokens``; ``base_score``, the log10 probability by
    word counts; ``score``, that by the context tree, the end of the text
    included; and ``bits_per_byte``, its code length.  A NULL text counts as
    empty.  Repeated rows are scored alike; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if("learnt").alias("ends")).first()
    counts = saved(key_counts(docs, F.col("learnt")))
    words = counts.where("key < 0")
    known = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    train_tokens = known["n"] + size["ends"]
    spread = train_tokens + 0.5 * (known["distinct"] + (size["ends"] > 0) + 1)
    end_score = math.log10((size["ends"] + 0.5) / spread)

    model = gram_scores(counts.where("key >= 0")).withColumn("known", F.lit(True)).unionByName(
        words.select("key", F.log10((F.col("n") + 0.5) / F.lit(spread)).alias("value"), (F.col("n") > 0).alias("known"))
    )
    blocks = max(1, math.ceil((size["bytes"] or 0) / BLOCK_BYTES))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))

    def ask(table: pa.Table) -> pa.Table:
        tally = _Tally()
        for _, grams, _, words, _ in keyed_slices(table["text"]):
            tally.add(grams, np.zeros(len(grams), bool))
            tally.add(words, np.zeros(len(words), bool))
            if tally.size > _PENDING:
                tally.merge()
        keys = tally.merge()[0].view(np.int64)
        return pa.table({"block": np.full(len(keys), table["block"][0].as_py(), np.int32), "key": keys})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        places = pd.Index(answers["key"].to_numpy())
        values, is_known = answers["value"].to_numpy(), answers["known"].to_numpy()
        out = []
        for part, grams, bounds, words, first_word in keyed_slices(texts["text"]):
            at = places.get_indexer(words.view(np.int64))
            owner = rows_of(first_word)
            total = np.bincount(rows_of(bounds), values[places.get_indexer(grams.view(np.int64))], part.rows)
            out.append(pa.table({
                "doc_id": texts["doc_id"].slice(part.first_row, part.rows),
                "n_tokens": np.diff(first_word) + 1,
                "n_known": np.bincount(owner, is_known[at], part.rows).astype(np.int64) + (size["ends"] > 0),
                "base_score": np.bincount(owner, values[at], part.rows) + end_score,
                "score": total,
                "bits_per_byte": -total / math.log10(2) / np.diff(bounds),
            }))
        return pa.concat_tables(out)

    # Keys arrive sorted. With the value before them, their equal upper bytes and all that follows compress as one run.
    asked = dealt.groupBy("block").applyInArrow(ask, "block int, key bigint")
    answers = asked.join(model, "key").select("value", "key", "block", "known")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
