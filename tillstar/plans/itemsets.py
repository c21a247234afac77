"""Frequent product sets of size one to three, found level by level (Apriori).

A set can only be in ``min_orders`` baskets if all its subsets are, so pairs
are formed only from frequent products and triples only from baskets'
frequent pairs that share their first product.  Every count is exact and no
qualifying set is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.reports import basket_pairs, baskets
from tillstar.plans.star_sql import sales_query


def frequent_product_sets(fact: DataFrame, min_orders: int = 50) -> DataFrame:
    """Sets of 1-3 distinct product keys held together by at least ``min_orders`` active baskets."""
    basket = baskets(fact)
    singles = basket.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )
    kept = basket.join(singles.select("product_key"), "product_key", "left_semi")

    pair_rows = basket_pairs(kept, ["order_id"]).select(
        "order_id", F.col("key_a").alias("p1"), F.col("key_b").alias("p2")
    )
    pairs = pair_rows.groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )

    frequent_pair_rows = pair_rows.join(pairs.select("p1", "p2"), ["p1", "p2"], "left_semi")
    x = frequent_pair_rows.select("order_id", "p1", "p2")
    y = frequent_pair_rows.select("order_id", "p1", F.col("p2").alias("p3"))
    triple_rows = x.join(y, ["order_id", "p1"]).where(F.col("p2") < F.col("p3"))
    triple_rows = triple_rows.join(
        pairs.select(F.col("p1").alias("p2"), F.col("p2").alias("p3")), ["p2", "p3"], "left_semi"
    )
    triples = triple_rows.groupBy("p1", "p2", "p3").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )

    def shaped(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(
            F.array(*[F.col(c).cast("bigint") for c in cols]).alias("products"),
            F.lit(len(cols)).cast("int").alias("set_size"),
            F.col("orders").cast("bigint"),
        )

    return (
        shaped(singles.withColumnRenamed("product_key", "p1"), ["p1"])
        .unionByName(shaped(pairs, ["p1", "p2"]))
        .unionByName(shaped(triples, ["p1", "p2", "p3"]))
    )


FREQUENT_PRODUCT_SETS_SQL = sales_query(
    """
SELECT [product_key] AS products, 1 AS set_size, count(*) AS orders FROM basket GROUP BY product_key HAVING count(*) >= 50
UNION ALL
SELECT [a.product_key, b.product_key], 2, count(*) FROM basket a JOIN basket b
  ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key HAVING count(*) >= 50
UNION ALL
SELECT [a.product_key, b.product_key, c.product_key], 3, count(*) FROM basket a
  JOIN basket b ON a.order_id = b.order_id AND a.product_key < b.product_key
  JOIN basket c ON b.order_id = c.order_id AND b.product_key < c.product_key
GROUP BY a.product_key, b.product_key, c.product_key HAVING count(*) >= 50""",
    "basket AS (SELECT DISTINCT order_id, CAST(product_key AS BIGINT) AS product_key FROM active WHERE product_key IS NOT NULL)",
)
