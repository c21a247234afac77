"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit reads a
text's byte n-grams; the language whose codeword costs the least loss, each
bit weighted by how reliable its classifier is, wins.  When the runner-up
costs nearly as little the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import TextSlice, map_texts, mix

ROWS_PER_LANGUAGE = 500  # training texts of each language
PARTS = 64  # parts of a language from which training texts are picked first
BUCKETS = 2048  # hashed n-grams
AMBIGUOUS_BELOW = 0.6  # score under which a prediction is flagged
UNKNOWN = "und"

_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLD[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20  # every ASCII non-letter


def ngram_shares(part: TextSlice) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed 2- and 3-byte runs."""
    data = _FOLD[part.data].astype(np.uint64)
    row = np.repeat(np.arange(part.rows), np.diff(part.bounds)) * BUCKETS
    counts = np.zeros(part.rows * BUCKETS)
    run = data
    for size in (2, 3):
        run = (run[:-1] << np.uint64(8)) | data[size - 1 :]
        whole = row[size - 1 :] == row[: len(run)]
        bucket = (mix(run + np.uint64(size << 32)) % np.uint64(BUCKETS)).astype(np.int64)
        counts += np.bincount((bucket + row[: len(run)])[whole], minlength=len(counts))
    counts = counts.reshape(part.rows, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(classes: int, most: int = 31) -> np.ndarray:
    """A row of +1/-1 bits per class: every way to part the classes in two, or ``most`` random ways."""
    if classes < 2:
        return np.ones((classes, 1))
    ways = 2 ** (classes - 1) - 1
    if ways <= most:
        return np.array([[1 if c == 0 or (way >> (c - 1)) & 1 == 0 else -1 for way in range(1, ways + 1)] for c in range(classes)])
    rng = np.random.default_rng(7)
    while True:
        bits = rng.choice([-1, 1], size=(classes, most))
        if len(np.unique(bits, axis=0)) == classes and (abs(bits.sum(axis=0)) < classes).all():
            return bits


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # n-gram x bit
    offsets: np.ndarray
    trust: np.ndarray  # language x bit, rows sum to 1

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Text x language, from the weighted logistic losses of all codewords."""
        margins = x @ self.weights + self.offsets
        losses = np.stack([np.logaddexp(0, -margins * code) @ trust for code, trust in zip(self.codes, self.trust, strict=True)], axis=1)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return shares / shares.sum(axis=1, keepdims=True)


def fit_codes(x: np.ndarray, languages: np.ndarray, steps: int = 400, rate: float = 3.0) -> LanguageModel:
    """Fit one logistic classifier per code bit by momentum descent on all rows."""
    names = sorted(set(languages.tolist()))
    if not names:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((0, 1)))
    codes = codewords(len(names))
    truth = codes[np.searchsorted(names, languages)]
    weights, offsets = np.zeros((x.shape[1], codes.shape[1])), np.zeros(codes.shape[1])
    speed, speed0 = np.zeros_like(weights), np.zeros_like(offsets)
    for _ in range(steps if len(names) > 1 else 0):
        pull = truth / (1 + np.exp(np.clip(truth * (x @ weights + offsets), -50, 50)))
        speed = 0.9 * speed + x.T @ pull / len(x) - 1e-5 * weights
        speed0 = 0.9 * speed0 + pull.mean(axis=0)
        weights, offsets = weights + rate * speed, offsets + rate * speed0
    right = truth * (x @ weights + offsets) > 0
    member = np.array([languages == name for name in names], dtype=float)
    trust = (member @ right + 1) / (member.sum(axis=1, keepdims=True) + 2)
    return LanguageModel(names, codes, weights, offsets, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def fit_languages(docs: DataFrame, learn_from: Column) -> LanguageModel:
    """Fit to at most ``ROWS_PER_LANGUAGE`` texts of each language among the rows where ``learn_from`` holds."""
    picked = docs.where(learn_from & F.col("lang").isNotNull()).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"))
    # The first window runs within parts of each language, so the second stays small however common a language is.
    for part in (F.pmod(F.xxhash64("_id"), F.lit(PARTS)), F.lit(0)):
        first = Window.partitionBy("_lang", part).orderBy(F.xxhash64("_id"), "_id")
        picked = picked.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= ROWS_PER_LANGUAGE).drop("_n")
    same = (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang"))
    # The ids are no more than the texts that the fit gathers anyway, so they are sent to the documents.
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(picked.distinct()), same).select("text", "_lang")

    def measure(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        return {"x": list(ngram_shares(part)), "lang": rows.column("_lang")}

    found = map_texts(texts, measure, "x array<float>, lang string").toPandas()
    x = np.array(found["x"].tolist(), dtype=np.float32).reshape(-1, BUCKETS)
    return fit_codes(x, found["lang"].to_numpy(dtype=object).astype(str))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each document: ``lang_pred``, its probability ``score`` and the flag ``ambiguous``.

    A NULL text, or one without a letter, has language ``und`` and score 0;
    so has every text when the model knows no language.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def identify(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        lettered = np.array([has_letter(t.as_py()) for t in rows.column("text")], dtype=bool) & bool(model.languages)
        best, score = np.full(part.rows, len(model.languages)), np.zeros(part.rows)
        if model.languages:
            shares = model.probabilities(ngram_shares(part))
            best = np.where(lettered, shares.argmax(axis=1), best)
            score = np.where(lettered, shares.max(axis=1), 0.0)
        return {"doc_id": rows.column("doc_id"), "lang_pred": names[best], "score": score, "ambiguous": score < AMBIGUOUS_BELOW}

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return map_texts(docs.select("doc_id", "text"), identify, schema)
