"""Importance resampling against plain Python on small made-up documents."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tillstar.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def features(text, longest, buckets):
    w = WORD.findall((text or "").translate(A_TO_Z))
    runs = [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    return len(w), [crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, percent, longest, buckets, least_words, seed):
    found = [(i, *features(t, longest, buckets)) for i, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x, longest, buckets)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append([n, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    drawn = sorted((r for r in rows if r[0] >= least_words), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    for rank, row in enumerate(drawn[: percent * len(drawn) // 100], 1):
        row[5] = rank
    return Counter(tuple(r[1:]) for r in rows)


def test_draw_equals_plain_python(spark, corpus):
    rows, docs = corpus
    target = [rows[9][1], None, "Größe, ÄRGER! 12-34 w1 w2"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        got = resampling.resample(docs, items, percent=50, longest=longest, buckets=buckets, least_words=5, seed="x")
        assert Counter(map(tuple, got.collect())) == expected([r[:2] for r in rows], target, 50, longest, buckets, 5, "x")


def test_empty_corpus_and_empty_target(corpus):
    rows, docs = corpus
    assert resampling.resample(docs.limit(0), docs).count() == 0
    drawn = resampling.resample(docs, docs.limit(0), percent=100, least_words=1).where("rank IS NOT NULL").count()
    assert drawn == sum(features(r[1], 1, 10)[0] > 0 for r in rows)


def test_a_very_long_text_without_separators_is_one_word():
    n, found = resampling.run_buckets(b"x" * 3_000_000, [resampling.run_pattern(1), resampling.run_pattern(2)], 100)
    assert n == 1 and np.array_equal(found, [crc32(b"x" * 3_000_000) % 100])
