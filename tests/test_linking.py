import random

from pyspark.sql import functions as F

from tillstar.operators import linking


def test_skew_split_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(2)
    # a third of the rows share key 7; some keys have no lookup row
    keys = [7] * 3000 + [rng.randint(1, 2000) for _ in range(6000)] + [None] * 50
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id bigint, k bigint").repartition(8)
    lookup = spark.createDataFrame([(k, f"v{k}") for k in range(1, 1500)], "k bigint, v string")
    for how in ("left", "inner"):
        ours = linking.skew_split_join(big, lookup, "k", how, max_keys=100)
        ref = big.join(lookup, "k", how)
        assert ours.count() == ref.count()
        assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(3000)] + [(i,) for i in range(10, 2000)], "k bigint")
    hot = {r.k for r in linking.hot_keys(df, "k", df.count(), max_keys=100).collect()}
    assert hot == {0, 1, 2}


def test_lookup_join_uses_the_split_path_beyond_the_limit(spark):
    big = spark.createDataFrame([(i, i % 5) for i in range(500)], "id bigint, k bigint")
    lookup = spark.createDataFrame([(k, k * 10) for k in range(4)], "k bigint, v bigint")
    out = linking.lookup_join(big, lookup, "k", "left", rows=4, limit=0)
    assert out.count() == 500
    assert out.where(F.col("v").isNull()).count() == 100


def test_a_large_lookup_reads_the_joined_rows_once(spark):
    big = spark.range(500).withColumn("k", F.col("id") % 5)
    lookup = spark.createDataFrame([(k, k * 10) for k in range(4)], "k bigint, v bigint")
    out = linking.lookup_join(big, lookup, "k", "left", rows=4, limit=0)
    assert out._jdf.queryExecution().analyzed().toString().count("Range (0, 500") == 1
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        split = linking.lookup_join(big, lookup, "k", "left", rows=4, limit=0)
        assert sorted(split.collect()) == sorted(out.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def test_chunked_pairs_of_large_baskets_equal_the_plain_self_join(spark):
    from tillstar.plans import reports

    rng = random.Random(9)
    rows = [(1, p) for p in range(1, 120)]  # one large basket
    rows += [(o, p) for o in range(2, 60) for p in rng.sample(range(1, 200), rng.randint(1, 8))]
    basket = spark.createDataFrame(rows, "order_id bigint, product_key bigint").repartition(4)
    ours = reports.pair_counts(basket, hot_products=50)
    a = basket.select("order_id", F.col("product_key").alias("key_a"))
    b = basket.select("order_id", F.col("product_key").alias("key_b"))
    ref = a.join(b, "order_id").where("key_a < key_b").groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("pair_count"))
    assert ours.count() == ref.count()
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0
