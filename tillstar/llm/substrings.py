"""Removal of passages that repeat anywhere in the corpus, found by doubling window lengths.

A repeated window of ``length`` words holds repeated windows of half that
length.  So half-length windows are compared first, and not all of them: each
full window names the ones with the smallest hash inside it, which every copy
of the passage names too.  Only full windows around a half that occurs
elsewhere are extended to the whole length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.words import TextSlice, map_texts, mix, span_hashes, window_hashes

WINDOW = 35

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACES = "hash bigint, row bigint, pos int, n int"


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    if len(x) < width:
        return x[:0]
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :])


class _Halves:
    """The half-length windows of some texts, and which of them stand for each full window."""

    def __init__(self, part: TextSlice, length: int):
        starts, ends, self.first_word = part.words()
        self.words = span_hashes(part.data, starts, ends)
        self.half = (length + 1) // 2
        self.inner = length - self.half + 1
        self.hashes = window_hashes(self.words, self.half)
        self.least = _slide(self.hashes, self.inner, np.minimum)
        self.owner = np.repeat(np.arange(part.rows), np.diff(self.first_word))
        self.whole = self.owner[: len(self.least)] == self.owner[length - 1 :] if len(self.least) else np.zeros(0, bool)

    def named(self) -> np.ndarray:
        """Starts of the halves that have the smallest hash of some full window of their text."""
        if not len(self.least):
            return np.zeros(0, int)
        edge = np.zeros(self.inner - 1, np.uint64)
        asked = _slide(np.concatenate([edge, np.where(self.whole, self.least, np.uint64(0)), edge]), self.inner, np.maximum)
        return np.flatnonzero((asked == self.hashes) & (asked > 0))

    def around(self, halves: np.ndarray) -> np.ndarray:
        """Starts of the full windows that are named by one of ``halves``."""
        left = np.full(len(self.hashes), _LAST)
        left[halves] = self.hashes[halves]
        return np.flatnonzero(self.whole & (_slide(left, self.inner, np.minimum) == self.least)) if len(self.least) else halves[:0]


def _places(hashes: np.ndarray, rows: np.ndarray, pos: np.ndarray) -> dict[str, np.ndarray]:
    """One open entry for each hash of the slice, with its count up to 2.

    Further copies within the slice are known to repeat; they travel under
    keys of their own, so a passage in a third of all documents does not
    gather in one task.
    """
    _, first, member, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    n = np.minimum(counts[member], 2)
    keys = mix(rows.view(np.uint64) + pos.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys[first] = hashes[first]
    return {"hash": keys.view(np.int64), "row": rows, "pos": pos.astype(np.int32), "n": n.astype(np.int32)}


def _repeated(places: DataFrame) -> DataFrame:
    """(row, starts) of the entries whose hash occurs at least twice in the corpus."""
    total = F.sum("n").over(Window.partitionBy("hash"))
    return places.withColumn("total", total).where("total > 1").groupBy("row").agg(F.collect_list("pos").alias("starts"))


def _column(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows.column(name).to_numpy(zero_copy_only=False)


def remove_repeats(docs: DataFrame, length: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop every word covered by a run of ``length`` words that also starts anywhere else.

    Runs are judged on the texts as given, and all copies go, the first one
    included.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.  A NULL, empty or short text loses nothing; repeated
    rows are copies of each other.  An empty table gives no rows.  ``carry`` names further
    columns of ``docs``, or its ``text``, to pass through.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), *(c for c in carry if c != "text"))

    def name_halves(part: TextSlice, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        found = _Halves(part, length)
        at = found.named()
        owner = found.owner[at]
        return _places(found.hashes[at], _column(rows, "row")[owner], at - found.first_word[owner])

    def extend(part: TextSlice, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        found = _Halves(part, length)
        starts = rows.column("starts")
        per_text = starts.value_lengths().to_numpy(zero_copy_only=False)
        halves = np.asarray(starts.flatten()) + np.repeat(found.first_word[:-1], per_text)
        at = found.around(halves)
        owner = found.owner[at]
        hashes = window_hashes(found.words, length, seed=length)
        return _places(hashes[at], _column(rows, "row")[owner], at - found.first_word[owner])

    def cut(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        first, last, first_word = part.words()
        starts = rows.column("starts")
        per_text = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at = np.asarray(starts.flatten(), dtype=np.int64) + np.repeat(first_word[:-1], per_text)
        cover = np.bincount(at, minlength=len(first) + 1) - np.bincount(at + length, minlength=len(first) + 1)[: len(first) + 1]
        stays = np.cumsum(cover)[:-1] == 0
        data = part.data.tobytes()
        kept = []
        for a, b in zip(first_word[:-1], first_word[1:], strict=True):
            words = a + np.flatnonzero(stays[a:b])
            kept.append(b" ".join([data[i:j] for i, j in zip(first[words].tolist(), last[words].tolist(), strict=True)]).decode())
        removed = np.concatenate([[0], np.cumsum(~stays)])[first_word]
        return {"doc_id": rows.column("doc_id"), "n_words": np.diff(first_word), "n_removed": np.diff(removed), "kept": kept} | {c: rows.column(c) for c in carry}

    halves = _repeated(map_texts(texts, name_halves, _PLACES))
    windows = _repeated(map_texts(texts.join(halves, "row"), extend, _PLACES))
    schema = StructType.fromDDL("doc_id bigint, n_words bigint, n_removed bigint, kept string")
    schema = StructType([*schema, *(docs.schema[c] for c in carry)])
    return map_texts(texts.join(windows, "row", "left"), cut, schema)
