"""Toxicity of whole documents: the worst of all overlapping windows, scored by a recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import recurrent
from tillstar.llm.recurrent import BUCKETS, FILLER, UNKNOWN
from tillstar.llm.words import TextSlice, map_texts, rows_of, span_hashes

WINDOW, STEP = 32, 24  # words in a window, and from one window's start to the next
WINDOWS_AT_ONCE = 1024  # keeps the network's states in the processor's cache
MAX_PER_CLASS = 2_000  # labelled documents of each class that the network is fitted to
MAX_WINDOWS = 6_000  # training windows of each class
RARE_BELOW = 3  # training documents that a word or word start must occur in to have a vector


@dataclass
class ToxicityModel:
    network: recurrent.Params
    known: np.ndarray  # buckets that have a vector
    shift: float  # taken off every logit, so that 0.5 parts the classes best; a false alarm weighs three misses


def word_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its first 3, 5 and 7 bytes, and each text's first word."""
    starts, ends, first_word = part.words()
    cuts = np.stack([ends, *(np.minimum(starts + n, ends) for n in (3, 5, 7))])
    hashes = span_hashes(part.data, starts, cuts, lower=True)
    return (hashes % np.uint64(BUCKETS - 2)).astype(np.int32).T + 2, first_word


def text_windows(first_word: np.ndarray, filler: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows (place x window) and the text of each; an empty text has one."""
    counts = np.maximum(1, -(-(np.diff(first_word) - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    words = first_word[owner] + place * STEP + np.arange(WINDOW)[:, None]
    return np.where(words < first_word[owner + 1], words, filler), owner


def _document_logits(model: ToxicityModel, features: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    kept = np.where(model.known[features], features, UNKNOWN)
    inputs = recurrent.word_inputs(model.network, kept)
    windows, owner = text_windows(first_word, len(features))
    worst = np.full(len(first_word) - 1, -np.inf)
    for at in range(0, len(owner), WINDOWS_AT_ONCE):
        some = slice(at, at + WINDOWS_AT_ONCE)
        np.maximum.at(worst, owner[some], recurrent.window_logits(model.network, inputs, windows[:, some]))
    return worst - model.shift


def fit_network(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit to texts, each given as the features of its words, and their 0/1 labels.

    Labels belong to whole texts, so windows are chosen first: how much more
    often each feature occurs in toxic texts tells which windows of a toxic
    text are to blame; of clean texts the most suspicious windows and an even
    spread of others are taken.  Every fourth text is kept out of the fit and
    places the threshold.
    """
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, labels, strict=True):
        seen[int(label), np.unique(words)] += 1
    known = seen.sum(axis=0) >= RARE_BELOW
    known[: FILLER + 1] = False
    model = ToxicityModel(recurrent.new_network(), known, 0.0)
    if len(np.unique(labels)) < 2:
        model.shift = 10.0 if not labels.any() else -10.0
        return model
    totals = np.bincount(labels.astype(int), minlength=2)
    rates = (seen + 0.5) / (totals[:, None] + 1)
    suspicion = np.where(known, np.log(rates[1] / rates[0]), -10.0)
    chosen: dict[int, list[np.ndarray]] = {0: [], 1: []}
    each = {c: max(1, MAX_WINDOWS // max(1, int(totals[c]))) for c in (0, 1)}
    for i, (words, label) in enumerate(zip(texts, labels.astype(int), strict=True)):
        if i % 4 == 3:
            continue
        padded = np.concatenate([words, np.full((1, recurrent.FEATURES), FILLER, words.dtype)])
        windows, _ = text_windows(np.array([0, len(words)]), len(words))
        blame = np.append(suspicion[words].max(axis=1) if len(words) else [], -10.0)[windows].max(axis=0)
        worst = np.argsort(-blame, kind="stable")[: each[label]]
        if label:
            worst = worst[blame[worst] >= min(blame.max(), 2.0)]
        else:
            worst = np.union1d(worst[: -(-each[0] // 2)], np.linspace(0, len(blame) - 1, each[0] // 2 + 1).astype(int))
        chosen[label].append(padded[windows[:, worst]])
    toxic, clean = (np.concatenate(chosen[c], axis=1) for c in (1, 0))
    features = np.concatenate([toxic, clean], axis=1)
    features = np.where(known[features] | (features == FILLER), features, UNKNOWN)
    truth = np.repeat([1.0, 0.0], [toxic.shape[1], clean.shape[1]]).astype(np.float32)
    recurrent.train(model.network, features, truth)

    checked = np.array([_document_logits(model, w, np.array([0, len(w)]))[0] for w in texts[3::4]])
    held = labels[3::4]
    if len(np.unique(held)) == 2:
        cuts = np.unique(checked)
        cuts = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]])
        wrong = np.array([np.mean(checked[held == 1] < c) + 3 * np.mean(checked[held == 0] >= c) for c in cuts])
        model.shift = float(np.median(cuts[wrong == wrong.min()]))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> ToxicityModel:
    """Fit to at most ``MAX_PER_CLASS`` labelled documents of each class, picked by a hash of their ids.

    ``learn_from`` is a condition on ``labels``.
    """
    known = labels.where(learn_from & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_y")
    )
    order = [F.xxhash64("_id"), F.col("_id")]
    picked = known.where("_y = 1").orderBy(*order).limit(MAX_PER_CLASS).union(
        known.where("_y = 0").orderBy(*order).limit(MAX_PER_CLASS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "_y", "_id")

    def measure(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        features, first_word = word_features(part)
        each = [features[a:b].tobytes() for a, b in zip(first_word[:-1], first_word[1:], strict=True)]
        return {"words": each, "y": rows.column("_y"), "id": rows.column("_id")}

    found = map_texts(texts, measure, "words binary, y int, id bigint").toPandas().sort_values("id", kind="stable")
    words = [np.frombuffer(w, np.int32).reshape(-1, recurrent.FEATURES) for w in found["words"]]
    return fit_network(words, found["y"].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document; NULL counts as empty text."""

    def score(part: TextSlice, rows: pa.RecordBatch) -> dict[str, object]:
        logits = _document_logits(model, *word_features(part))
        return {"doc_id": rows.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(logits, -30, 30)))}

    return map_texts(docs.select("doc_id", "text"), score, "doc_id bigint, score double")
