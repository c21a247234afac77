"""The corpus operators against plain Python on small made-up documents."""

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillstar.llm import archive, boosting, bpe, decontamination, jaccard, language, quality, recurrent, scoring, sharding, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_similar_documents_equal_brute_force(corpus):
    rows, docs = corpus
    sets = []
    for i, text, *_ in rows:
        w = words((text or "").lower())
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [r[0] for r in rows]
    least = {g: min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for i, s, g in zip(ids, sets, group))
    assert Counter(map(tuple, jaccard.similar_documents(docs).collect())) == want
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_repeated_runs_equal_brute_force(corpus):
    rows, docs = corpus
    split = [words(r[1]) for r in rows]
    runs = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for (doc, *_), w in zip(rows, split):
        gone = {i + k for i in range(len(w) - 34) if runs[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, substrings.remove_repeats(docs).collect())) == want


def test_leaks_are_found_and_clean_documents_left(spark, corpus):
    rows, docs = corpus
    item = rows[9][1].split()[30:70]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "nobody wrote these words in any text"), (3, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_leaks(docs, items).collect()} == {(8, 1, 1.0), (9, 1, 1.0)}


def test_tokens_equal_the_tokenizers_library(corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pairs, library = bpe.BytePairs(path), tokenizers.Tokenizer.from_file(path)
    rows, docs = corpus
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in bpe.decode_ids(bpe.encode_texts(docs, pairs), pairs).collect())
    assert got == Counter((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids), r[1] or "") for r in rows)


def test_shards_are_contiguous_and_balanced(corpus):
    rows, docs = corpus
    got = sharding.balanced_shards(docs, 3).collect()
    assert len(got) == len(rows)
    by_shard = {s: [r for r in got if r.shard == s] for s in {r.shard for r in got}}
    assert all(sorted(r.slot for r in group) == list(range(len(group))) for group in by_shard.values())
    sizes = [sum(r["size"] for r in group) for group in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)


def test_archive_gives_every_record_back(spark, tmp_path):
    rows = [(3, "u3", "same"), (1, "u1", "same"), (2, "u2", None), (4, None, ""), (5, "u5", "ü")]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    got = {r.page_id: r for r in archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to, bytes(r.payload).decode()) for i, r in got.items()} == {
        1: ("response", None, "same"), 2: ("response", None, ""), 3: ("revisit", 1, "same"), 4: ("revisit", 2, ""), 5: ("response", None, "ü")
    }
    assert bytes(got[1].record).endswith(b"\r\n\r\nsame\r\n\r\n")


@pytest.mark.parametrize("old, new", [("sha1:", "sha1:A"), ("Content-Length: ", "Content-Length: 1")])
def test_archive_stops_at_a_header_that_does_not_fit_its_payload(spark, tmp_path, old, new):
    # The headers are damaged on purpose.
    path = str(tmp_path / "a")
    archive.write_archive(spark.createDataFrame([(1, "u", "text"), (2, "u", "text")], "page_id bigint, url string, html string"), path)
    read = lambda folder: archive.whole_records(archive.read_archive(spark, folder)).select("page_id", "payload_digest")
    assert read(path).count() == 2 and len(read(path).collect()) == 2
    damaged = str(tmp_path / "b")
    spark.read.parquet(f"{path}/payloads").write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{path}/records").withColumn("header", F.replace("header", F.lit(old), F.lit(new))).write.parquet(f"{damaged}/records")
    with pytest.raises(Exception, match="header"):
        read(damaged).collect()


def test_scores_are_finite_and_learn(corpus):
    rows, docs = corpus
    got = scoring.score_texts(docs, F.col("doc_id") != 2).collect()
    assert len(got) == len(rows) and all(r.score < 0 and r.n_tokens >= 1 for r in got)
    copy = next(r for r in got if r.doc_id == 2)
    assert copy.n_known == copy.n_tokens and copy.bits_per_byte < 3


def test_boosted_trees_obey_their_direction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 2))
    y = (x[:, 0] + 0.3 * rng.normal(size=2000) > 0).astype(float)
    forest = boosting.fit_forest(x, y, np.array([1, 0]))
    grid = np.column_stack([np.linspace(-3, 3, 200), np.zeros(200)])
    assert (np.diff(forest.scores(grid)) >= -1e-12).all() and ((forest.scores(x) > 0.5) == y).mean() > 0.9


def test_languages_and_quality_on_odd_rows(spark, corpus):
    _, docs = corpus
    learn = spark.createDataFrame([(i, t, lang) for i in range(20) for t, lang in ((f"the cat and the dog {i}", "en"), (f"der hund und die katze {i}", "de"))], "doc_id bigint, text string, lang string")
    model = language.fit_languages(learn, F.lit(True))
    asked = spark.createDataFrame([(1, "the dog and the cat"), (2, "die katze und der hund"), (3, None), (4, "12 !")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    labels = spark.createDataFrame([(0, 1), (10, 0)], "doc_id bigint, quality int")
    got = quality.apply_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 20)


def test_network_gradients_match_differences():
    net = {k: v.astype(float) for k, v in recurrent.new_network().items()}
    rng = np.random.default_rng(0)
    features, labels = rng.integers(2, 50, (6, 5, 4)), np.array([1, 0, 1, 0, 1.0])
    _, grads = recurrent.gradients(net, features, labels)
    for name in ("in_f", "in_b", "rec_f", "rec_b", "focus", "out"):
        at, step = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape), 1e-3
        net[name][at] += step
        high = recurrent.gradients(net, features, labels)[0]
        net[name][at] -= 2 * step
        low = recurrent.gradients(net, features, labels)[0]
        net[name][at] += step
        assert (high - low) / (2 * step) == pytest.approx(grads[name][at], rel=0.01)


def test_toxic_words_are_learnt(spark):
    # Made-up insults: every toxic text holds the word "blarg".
    texts = [(i, " ".join(f"w{(i * 13 + k * k) % 97}" for k in range(60)) + (" blarg blarg" if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.95 and 0 <= scores[900] < 0.5


def test_long_lists_give_the_same_groups(spark, monkeypatch):
    # Copies of one made-up text with some words changed: some are similar to others, most are not.
    random = np.random.default_rng(3)
    texts = []
    for _ in range(60):
        text = [f"w{i}" for i in range(120)]
        for at in random.choice(120, random.integers(0, 6), replace=False):
            text[at] = f"x{random.integers(1000)}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    for name, value in (("LONG_LIST", 2), ("LIST_PART", 7), ("COMPARE_ALL", 1)):
        monkeypatch.setattr(jaccard, name, value)
    assert {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()} == dict(enumerate(group))


def test_long_lists_yield_fewer_links_than_sets():
    # All sets are similar to each other, but for the last two, which are similar to one another only.
    sets = [np.setdiff1d(np.arange(400, dtype=np.uint64), np.uint64(i)) for i in range(50)]
    sets += [np.arange(1000, 1300, dtype=np.uint64), np.arange(1001, 1300, dtype=np.uint64)]
    node = np.arange(100, 152)
    a, b = jaccard.joining_links(node, node, np.zeros(52, np.int64), sets)
    group = {n: n for n in node.tolist()}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        group = {n: group[x] if g == group[y] else g for n, g in group.items()}
    assert len(a) == 50
    assert len({group[n] for n in range(100, 150)}) == 1 and group[150] == group[151] != group[100]


def test_keys_of_many_texts_are_formed_in_little_memory():
    texts = pa.array([f"w{i} " * 200 for i in range(4000)])
    next(scoring.keyed_slices(texts))
    tracemalloc.start()
    try:
        rows = sum(part.rows for part, *_ in scoring.keyed_slices(texts))
        assert rows == 4000 and tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
