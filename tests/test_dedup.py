"""First copies of repeated keys, on rows made up here."""

import random

from pyspark.sql import functions as F

from tillstar.operators import dedup
from tillstar.plans import silver


def test_first_copies_equal_keep_first(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(rng.choice([None, "", "a", *map(str, range(60))]), rng.randint(1, 40), rng.randint(1, 3)) for _ in range(150)]
    df = spark.createDataFrame(rows + rows[:20], "k string, load_seq bigint, v int").repartition(5)
    first = {}
    for key, seq, _ in rows:
        first[key] = min(seq, first.get(key, seq))
    for limit in (dedup.REPEATED_KEYS, 0):
        monkeypatch.setattr(dedup, "REPEATED_KEYS", limit)
        got = dedup.first_copies(df, "k").collect()
        assert len(got) == len(first) and {r.k: r.load_seq for r in got} == first
        assert all((r.k, r.load_seq, r.v) in rows for r in got)


def test_order_lines_without_copies_are_not_shuffled(spark):
    rows = [(str(i), "1", "Tea", "1", "2.50", i) for i in range(200)] + [("7", "1", "Tea", "9", "2.50", 900)]
    raw = spark.createDataFrame(rows, "item string, order_nr string, product string, qty string, price string, load_seq bigint")
    placed = raw.repartition(4, "load_seq").withColumn("part", F.spark_partition_id()).checkpoint()
    kept = silver.kept_items(placed).withColumn("now", F.spark_partition_id())
    assert kept.count() == 200
    assert kept.where("part != now AND item != '7'").count() == 0
