"""Scores, statistics, leaks, digests and shards against plain Python on small made-up documents."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillstar.llm import archive, decontamination, quality, scoring, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


class PlainTree:
    """Context-tree weighting by direct recursion over counts of bits after contexts."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.longer = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, byte in self.steps(text):
                for bit in range(8):
                    so_far = (bit, byte >> (8 - bit))
                    for d in range(depth + 1):
                        self.counts[so_far, context[:d]][byte >> (7 - bit) & 1] += 1
                        if d:
                            self.longer[so_far, context[: d - 1]].add(context[:d])

    def steps(self, text):
        data = bytes(self.depth) + (text or "").encode() + b"\0"
        return [(data[i - self.depth : i][::-1], data[i]) for i in range(self.depth, len(data))]

    def own(self, node):
        n0, n1 = self.counts[node]
        return math.exp(math.lgamma(n0 + 0.5) + math.lgamma(n1 + 0.5) - math.lgamma(n0 + n1 + 1)) / math.pi

    def weighted(self, node):
        if len(node[1]) == self.depth:
            return self.own(node)
        return (self.own(node) + math.prod(self.weighted((node[0], c)) for c in self.longer[node])) / 2

    def log10(self, text):
        total = 0.0
        for context, byte in self.steps(text):
            for bit in range(8):
                left, one, estimate = 1.0, 0.0, 0.5
                for d in range(self.depth + 1):
                    node = ((bit, byte >> (8 - bit)), context[:d])
                    n0, n1 = self.counts[node]
                    estimate = (n1 + 0.5) / (n0 + n1 + 1) if n0 + n1 else estimate
                    share = self.own(node) / 2 / self.weighted(node) if d < self.depth else 1.0
                    one, left = one + left * share * estimate, left * (1 - share)
                total += math.log10(one if byte >> (7 - bit) & 1 else 1 - one)
        return total


def test_scores_equal_plain_models(spark):
    rows = [(0, "abcab ab"), (1, "ab b"), (2, "cab AB new"), (3, None), (4, "é ab\n"), (6, "ab b"), (None, "b")]
    learnt = [text for i, text in rows if i is not None and i != 2]
    tree = PlainTree(learnt, scoring.DEPTH)
    counts = Counter(w.lower() for text in learnt for w in words(text)) + Counter({None: len(learnt)})
    spread = counts.total() + 0.5 * (len(counts) + 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") != 2).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        tokens = [w.lower() for w in words(text)] + [None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), counts.total())
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / spread) for t in tokens), abs=1e-9)
        assert got[i].score == pytest.approx(tree.log10(text), abs=1e-6)
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_score_answers_are_laid_out_to_compress_well(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c")], "doc_id bigint, text string")
    plan = scoring.score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "Project [block, value, key, block, known]" in re.sub(r"#\d+L?", "", plan)


def test_statistics_equal_plain_counts(spark, corpus):
    rows, docs = corpus
    more = [(50, "a b\nc\n \na b\nc \nc\n#1 <x> &"), (51, "one two three four five six seven eight " * 3 + "nine"), (52, "ü é | ü")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    want = Counter()
    for i, text in [r[:2] for r in rows] + more:
        w = words(text)
        runs = Counter(tuple(w[j : j + 8]) for j in range(len(w) - 7))
        repeated = {j + k for j in range(len(w) - 7) if runs[tuple(w[j : j + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[i, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), len(w) < 20 or 100 * len(repeated) > 30 * len(w)] += 1
    labels = spark.createDataFrame([(0, 1), (10, 0)], "doc_id bigint, quality int")
    forest = quality.fit_quality(docs, labels)
    got = quality.apply_quality(docs, forest).select("doc_id", *quality.STATISTICS, "base_failed")
    assert Counter(map(tuple, got.collect())) == want
    assert quality.apply_quality(docs.limit(0), forest).count() == 0


def test_leaks_equal_brute_force(spark, corpus):
    rows, docs = corpus
    passage = rows[9][1].split()[30:70]
    changed = [*passage[:20], "changed", *passage[21:]]
    items = [
        (1, " ".join(passage)), (2, " ".join(changed)), (3, "Two three four five six one"), (4, rows[10][1] + " and ten more words that no text here holds so"),
        (5, "no id here at all today"), (6, "four words are few"), (7, None), (8, ""),
    ]
    want = set()
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    for doc, text, *_ in rows:
        w = words((text or "").lower())
        for item, wanted in items:
            asked = words((wanted or "").lower())
            found = []
            for start in range(max(1, len(w) - len(asked) + 1)):
                a, b = shingles(w[start : start + len(asked)]), shingles(asked)
                if a and b:
                    found.append(((a & b).total() / (a | b).total(), -start))
            if found and max(found)[0] >= 0.75:
                want.add((doc, item, round(max(found)[0], 9), -max(found)[1]))
    assert {item for _, item, *_ in want} == {1, 2, 3, 4, 5}
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9), r.start) for r in got} == want and len(got) == len(want)
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_archive_digests_and_headers(spark, tmp_path):
    pages = {1: "<p>one</p>", 2: "<p>one</p>", 3: "", 4: "ü" * 3000}
    archive.write_archive(spark.createDataFrame([(i, f"u{i}", t) for i, t in pages.items()], "page_id bigint, url string, html string"), str(tmp_path / "a"))
    got = archive.whole_records(archive.read_archive(spark, str(tmp_path / "a"))).collect()
    assert {r.page_id: r.payload_digest for r in got} == {i: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for i, t in pages.items()}
    for r in got:
        names = [line.partition(":")[0] for line in r.header.split("\r\n")[1:] if line]
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(names) and len(names) == len(set(names))
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.header)
        assert ("WARC-Profile" in names) == (r.record_type == "revisit")


def test_shard_sizes_and_checksums(corpus):
    rows, docs = corpus
    want = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter(map(tuple, sharding.balanced_shards(docs, 3).select("doc_id", "size", "text_crc32").collect())) == want
    assert sharding.balanced_shards(docs.limit(0), 3).count() == 0
