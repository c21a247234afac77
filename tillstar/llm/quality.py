"""Quality rules: document statistics, fixed limits, and boosted trees learnt from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.boosting import Forest, fit_forest
from tillstar.llm.words import TextSlice, group_ids, map_texts, rows_of, span_hashes, window_hashes

MAX_TRAINING_ROWS = 10_000  # labelled documents that the trees are fitted to
KEEP_FROM = 0.5  # least predicted probability of good quality
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_MARK = np.isin(np.arange(256), list(b"!?.,;:"))

#: Feature names and how the quality score may move as each grows.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "marks_per_word": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
}

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(part: TextSlice) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts per text, and the feature matrix of the trees."""
    data, bounds, n = part.data, part.bounds, part.rows
    starts, ends, first_word = part.words()
    words = np.diff(first_word)
    owner = rows_of(first_word)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[bounds])

    chars = (data & 0xC0) != 0x80
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    hashes = span_hashes(data, starts, ends)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(data) else line_ends
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    once, _ = group_ids(span_hashes(data, line_starts, line_ends), line_owner)
    lines = np.bincount(line_owner, minlength=n)
    duplicate_lines = lines - np.bincount(line_owner[once], minlength=n)

    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    _, member = group_ids(windows[inside], owner[inside])
    twice = inside[np.bincount(member)[member] > 1] if len(inside) else inside
    cover = np.bincount(twice, minlength=len(starts) + 1) - np.bincount(twice + REPEAT_WINDOW, minlength=len(starts) + 1)
    repeated = np.bincount(owner, np.cumsum(cover)[: len(starts)] > 0, n).astype(np.int64)

    distinct = np.bincount(owner[group_ids(hashes, owner)[0]], minlength=n)
    counts = {
        "n_words": words,
        "word_chars": total(chars & ~blank),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": repeated,
    }
    some, letters = np.maximum(words, 1), np.maximum(counts["word_chars"], 1)
    features = np.column_stack([
        np.log1p(words), counts["word_chars"] / some, counts["n_symbols"] / some, duplicate_lines / np.maximum(lines, 1),
        repeated / some, total(_UPPER[data]) / letters, total(_DIGIT[data]) / letters, total(_MARK[data]) / some,
        words / np.maximum(lines, 1), distinct / some,
    ])
    return counts, features


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit the trees to at most ``MAX_TRAINING_ROWS`` labelled documents, picked by a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_y"))
    picked = known.orderBy(F.xxhash64("_id"), "_id", "_y").limit(MAX_TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "_y")

    def measure(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        return {"x": list(text_statistics(part)[1]), "y": rows.column("_y")}

    found = map_texts(texts, measure, "x array<double>, y int").toPandas()
    x = np.array(found["x"].tolist()).reshape(-1, len(FEATURES))
    return fit_forest(x, found["y"].to_numpy(dtype=float), np.array(list(FEATURES.values())))


def apply_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Statistics and verdict for each document: ``base_failed``, ``score`` (0 to 1) and ``kept``.

    The fixed limits drop texts under ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows; the
    trees judge the rest.  A NULL or empty text has no words and is dropped.
    """

    def judge(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        counts, features = text_statistics(part)
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        score = forest.scores(features)
        return {"doc_id": rows.column("doc_id"), **counts, "base_failed": failed, "kept": ~failed & (score >= KEEP_FROM), "score": score}

    columns = ", ".join(f"{c} bigint" for c in ["doc_id", *STATISTICS])
    return map_texts(docs.select("doc_id", "text"), judge, f"{columns}, base_failed boolean, kept boolean, score double")
