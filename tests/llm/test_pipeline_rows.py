"""Every stage of the corpus pipeline on repeated rows, rows without an id and an id shared by different texts."""

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline


def prose(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


A, B, C, PASSAGE = prose("a", 80), prose("b", 80), prose("c", 80), prose("p", 20)


def left(stage, spark, rows, folder=""):
    docs = stage(spark, spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"), str(folder))
    assert docs.columns == ["doc_id", "text", "n_chars"]
    return Counter((r.doc_id, r.text) for r in docs.collect())


def sized(*rows):
    return [(i, text, len(text or "")) for i, text in rows]


def test_one_row_of_each_group_stays_and_keeps_its_text(spark):
    rows = sized((3, A), (3, A), (None, A), (4, A), (None, B), (None, B), (4, C), (5, None), (5, None), (6, None), (7, "short"), (7, "short"))
    want = Counter([(3, A), (None, B), (4, C), (5, None), (6, None), (7, "short")])
    assert left(pipeline.keep_one_of_similar, spark, rows) == want
    assert left(pipeline.cut_repeats, spark, sized(*want)) == want


def test_repeated_passages_go_from_the_rows_that_hold_them(spark):
    shared = prose("s", 40)
    rows = sized((1, f"one {shared}"), (1, B), (None, f"two {shared}"), (None, C), (2, "short"), (2, "short"))
    want = Counter({(1, "one"): 1, (1, B): 1, (None, "two"): 1, (None, C): 1, (2, "short"): 2})
    assert left(pipeline.cut_repeats, spark, rows) == want


def test_columns_with_any_name_stay_and_empty_tables_pass(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    schema = "doc_id bigint, text string, _row string, _kept int, others string, document string, row int, `a b` string, n int"
    rows = [(1, A, "r", 1, "o", "d", 2, "x", 3), (2, f"{B} {B}", "r", 1, "o", "d", 2, "x", 3), (3, None, None, None, None, None, None, None, None)]
    cut = [rows[0], rows[2]]
    for stage, want in ((pipeline.keep_one_of_similar, rows), (pipeline.cut_repeats, cut), (pipeline.drop_leaks, rows)):
        docs = stage(spark, spark.createDataFrame(rows, schema), str(tmp_path))
        assert sorted(map(tuple, docs.collect())) == want and docs.columns[2:5] == ["_row", "_kept", "others"]
        assert stage(spark, spark.createDataFrame([], schema), str(tmp_path)).count() == 0


def test_leaks_go_by_row(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"before {PASSAGE} after"
    rows = sized((None, leak), (None, B), (4, leak), (4, leak), (4, C), (5, A), (5, A))
    assert left(pipeline.drop_leaks, spark, rows, tmp_path) == Counter({(None, B): 1, (4, C): 1, (5, A): 2})


def test_toxic_texts_go_by_row(spark, tmp_path):
    # Made-up insults: every toxic text holds the word "blarg".
    texts = [" ".join(f"w{(i * 13 + k * k) % 97}" for k in range(60)) + (" blarg blarg" if i % 3 == 0 else "") for i in range(206)]
    labels = [(i, int(i % 3 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(None, texts[201]), (None, texts[202]), (900, texts[204]), (900, texts[204]), (900, texts[203]), (900, texts[203])]
    got = left(pipeline.drop_toxic, spark, sized(*enumerate(texts[:200]), *odd), tmp_path)
    assert {row: n for row, n in got.items() if row[0] in (None, 900)} == {(None, texts[202]): 1, (900, texts[203]): 2}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer's file")
def test_every_row_is_encoded(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_tokens > 0) for r in pipeline.encode(spark, docs, "").collect())
    assert got == Counter({(None, True): 1, (1, True): 2, (1, False): 1})
