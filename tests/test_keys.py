import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators import keys


def test_dense_keys_follow_the_key_order_under_any_partitioning(spark):
    ids = random.Random(3).sample(range(1, 10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for parts in (1, 7, 32):
        got = keys.dense_keys(df.repartition(parts), "id", "k", rows=len(ids))
        # force several ranges on a small table
        keyed = {r.id: r.k for r in got.collect()}
        assert sorted(keyed.values()) == list(range(1, len(ids) + 1))
        assert [keyed[i] for i in sorted(ids)] == list(range(1, len(ids) + 1))


def test_dense_keys_with_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 100)
    ids = list(range(10, 20000, 7))
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(5)
    got = {r.id: r.k for r in keys.dense_keys(df, "id", "k", rows=len(ids)).collect()}
    assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


def test_global_positions_and_exact_ntile_match_spark_ntile(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0])) for i in range(1, 302)]
    df = spark.createDataFrame(rows, "k bigint, v double").repartition(6)
    order = [F.col("v").desc_nulls_first(), F.col("k").asc()]
    ours = {r.k: r.t for r in keys.exact_ntile(df, order, 3, "t").collect()}
    ref = {r.k: r.t for r in df.select("k", F.ntile(3).over(Window.orderBy(*order)).alias("t")).collect()}
    assert ours == ref


def test_tiles_for_small_counts(spark):
    for n in range(1, 12):
        df = spark.createDataFrame([(i,) for i in range(n)], "k bigint")
        ours = [r.t for r in keys.exact_ntile(df, [F.col("k")], 3, "t").orderBy("k").collect()]
        ref = [r.t for r in df.select(F.ntile(3).over(Window.orderBy("k")).alias("t")).collect()]
        assert ours == ref


def test_running_max_before_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 50)
    rng = random.Random(11)
    rows = [(s, rng.randint(0, 1000)) for s in rng.sample(range(1, 100000), 700)]
    df = spark.createDataFrame(rows, "seq bigint, v int").repartition(4)
    got = {r.seq: r.m for r in keys.running_max_before(df, "seq", "v", "m").collect()}
    best = None
    for seq, v in sorted(rows):
        assert got[seq] == best
        best = v if best is None else max(best, v)
