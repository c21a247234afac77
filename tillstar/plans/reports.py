"""The sales reports over the star schema.

An *active* sale is a fact row whose order status is neither NULL nor
'cancelled' (a returned order counts).  Time windows are anchored at the
latest dated fact row, whatever its status, never at today's date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers
from tillstar.operators.keys import exact_ntile
from tillstar.operators.linking import sized_broadcast
from tillstar.operators.ranking import top_k_per_group
from tillstar.plans.star_sql import sales_query

REVENUE = "decimal(20,2)"


def active(fact: DataFrame) -> DataFrame:
    """Fact rows of sales: status not NULL and not 'cancelled'."""
    return fact.where(F.col("order_status") != "cancelled")


def with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Attach full_date, year, quarter, month and month_start; rows without a date_key drop out.

    The calendar holds one row per day of the order span; it is broadcast
    when its measured size allows.
    """
    cal = dim_date.select(
        "date_key", "full_date", "year", "quarter", "month", dates.month_start("full_date").alias("month_start")
    )
    return fact.join(sized_broadcast(cal), "date_key")


def anchor_date(fact: DataFrame, dim_date: DataFrame) -> dt.date | None:
    """Latest full_date of any fact row with a date, whatever its status.

    date_key grows with full_date, so this is one aggregate over the key
    column of the fact, then one calendar lookup.
    """
    top = fact.agg(F.max("date_key").alias("k")).first()["k"]
    if top is None:
        return None
    return dim_date.where(F.col("date_key") == F.lit(top)).first()["full_date"]


def date_key_range(dim_date: DataFrame, first: dt.date, last: dt.date | None = None) -> Column:
    """Filter on the fact's date_key for full_date in [first, last] (``last`` open when None).

    date_key grows with full_date without gaps, so the window is one key
    range: a literal predicate the Parquet scan of the fact can push down.
    """
    days = dim_date.where(F.col("full_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("full_date") <= F.lit(last))
    lo, hi = days.agg(F.min("date_key"), F.max("date_key")).first()
    if lo is None:
        return F.lit(False)
    return F.col("date_key").between(F.lit(lo), F.lit(hi))


def revenue_sum(c: str = "line_total") -> Column:
    return F.sum(c).cast(REVENUE)


def revenue_over_time(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Active revenue per calendar month with a dated sale, in month order."""
    return (
        with_calendar(active(fact), dim_date)
        .groupBy("year", "quarter", "month", "month_start")
        .agg(revenue_sum().alias("revenue"))
        .orderBy("month_start")
    )


def top_products_by_region(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_store: DataFrame, k: int = 5
) -> DataFrame:
    """Top ``k`` product titles per store region by active revenue in the quarter before the anchor's.

    Ties share a rank (gaps after), so a region can list more than ``k`` rows;
    a NULL revenue ranks first.
    """
    anchor = anchor_date(fact, dim_date)
    schema = "region string, product_title string, revenue decimal(20,2)"
    if anchor is None:
        return fact.sparkSession.createDataFrame([], schema)
    this_q = dt.date(anchor.year, 3 * ((anchor.month - 1) // 3) + 1, 1)
    prev_q = dt.date(this_q.year - 1, 10, 1) if this_q.month == 1 else dt.date(this_q.year, this_q.month - 3, 1)
    rows = active(fact).where(date_key_range(dim_date, prev_q, this_q - dt.timedelta(days=1)))
    rows = rows.join(sized_broadcast(dim_product.select("product_key", "product_title")), "product_key")
    rows = rows.join(sized_broadcast(dim_store.select("store_key", "region")), "store_key")
    summed = rows.groupBy("region", "product_title").agg(revenue_sum().alias("revenue"))
    top = top_k_per_group(summed, ["region"], [F.col("revenue").desc_nulls_first()], k, "rank")
    return top.select("region", "product_title", numbers.round_amount("revenue").cast(REVENUE).alias("revenue")).orderBy(
        "region", F.col("revenue").desc_nulls_first(), "product_title"
    )


SEGMENT_LABELS = ["High Value", "Mid Value", "Low Value"]


def customer_value_segments(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, months: int = 12, tiles: int = 3
) -> DataFrame:
    """Active revenue per customer over the trailing ``months`` (bound included), cut into equal-count tiers.

    Customers are ordered by revenue descending, NULL first, then by key;
    tier sizes differ by at most one and the first tiers take the remainder.
    """
    anchor = anchor_date(fact, dim_date)
    schema = "customer_key bigint, full_name string, total_revenue decimal(20,2), segment string"
    if anchor is None:
        return fact.sparkSession.createDataFrame([], schema)
    lower = fact.sparkSession.range(1).select(F.add_months(F.lit(anchor), -months)).first()[0]
    rows = active(fact).where(F.col("customer_key").isNotNull() & date_key_range(dim_date, lower))
    totals = rows.groupBy("customer_key").agg(revenue_sum().alias("total_revenue"))
    tiled = exact_ntile(
        totals, [F.col("total_revenue").desc_nulls_first(), F.col("customer_key").asc()], tiles, "_tile"
    )
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS])
    named = tiled.join(dim_customer.select("customer_key", "full_name"), "customer_key")
    return named.select(
        "customer_key",
        "full_name",
        numbers.round_amount("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.element_at(labels, F.col("_tile")).alias("segment"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "customer_key")


def baskets(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, product_key) of active rows with a product.

    Hash-partitioned by order_id before the distinct, so the pair self-join
    that follows needs no further shuffle.
    """
    return (
        active(fact)
        .where(F.col("product_key").isNotNull())
        .select("order_id", "product_key")
        .repartition("order_id")
        .distinct()
    )


HOT_BASKET_PRODUCTS = 1_000
BASKET_CHUNKS = 16


def _pair_rows(lists: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs within each basket's list of products (``_products``), without a join."""
    firsts = lists.select(*keys, "_products", F.explode("_products").alias("key_a"))
    return firsts.select(*keys, "key_a", F.explode(F.filter("_products", lambda p: p > F.col("key_a"))).alias("key_b"))


def _chunked_pair_rows(basket: DataFrame, keys: list[str], chunks: int) -> DataFrame:
    """Pairs of large baskets, spread over ``chunks * (chunks + 1) / 2`` join keys per basket.

    Products are hashed into chunks; chunk pair (lo, hi) with lo <= hi joins
    the products of chunk lo with those of chunk hi, so each unordered pair
    is formed in exactly one chunk pair and no task holds a whole basket.
    """
    c = F.pmod(F.xxhash64("product_key"), F.lit(chunks)).cast("int")
    tagged = basket.withColumn("_c", c)
    upper = F.sequence(F.col("_c"), F.lit(chunks - 1))
    lower = F.sequence(F.lit(0), F.col("_c"))
    a = tagged.select(*keys, F.col("_c").alias("_lo"), F.explode(upper).alias("_hi"), F.col("product_key").alias("p"))
    b = tagged.select(*keys, F.explode(lower).alias("_lo"), F.col("_c").alias("_hi"), F.col("product_key").alias("q"))
    joined = a.join(b, [*keys, "_lo", "_hi"])
    same_chunk = F.col("_lo") == F.col("_hi")
    kept = joined.where((same_chunk & (F.col("p") < F.col("q"))) | (~same_chunk & (F.col("p") != F.col("q"))))
    return kept.select(*keys, F.least("p", "q").alias("key_a"), F.greatest("p", "q").alias("key_b"))


def pair_counts(basket: DataFrame, extra_keys: list[str] | None = None, hot_products: int | None = None) -> DataFrame:
    """Orders holding each product pair (product_key a < b), counted on keys.

    The inputs are distinct products per order, so an order with k products
    yields k(k-1)/2 pairs, bounded by the catalogue size rather than by its
    number of lines.  Orders with more than ``hot_products`` products have
    their pairs formed chunk pair by chunk pair, in parallel.
    """
    pairs = basket_pairs(basket, ["order_id", *(extra_keys or [])], hot_products)
    return pairs.groupBy(*(extra_keys or []), "key_a", "key_b").agg(F.count(F.lit(1)).alias("pair_count"))


def basket_pairs(basket: DataFrame, keys: list[str], hot_products: int | None = None) -> DataFrame:
    """One row (keys, key_a, key_b) per basket and product pair with key_a < key_b.

    Baskets with more than ``hot_products`` products (default
    ``HOT_BASKET_PRODUCTS``) are paired chunk pair by chunk pair.
    """
    limit = HOT_BASKET_PRODUCTS if hot_products is None else hot_products
    lists = basket.dropna(subset=keys).groupBy(*keys).agg(F.collect_list("product_key").alias("_products"))
    large = lists.where(F.size("_products") > limit).select(*keys, F.explode("_products").alias("product_key"))
    small = lists.where(F.size("_products").between(2, limit))
    return _pair_rows(small, keys).unionByName(_chunked_pair_rows(large, keys, BASKET_CHUNKS))


def titled_pairs(counts: DataFrame, dim_product: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Pair counts re-grouped by the two product titles (products may share a title)."""
    titles = dim_product.select("product_key", "product_title")
    ta = titles.select(F.col("product_key").alias("key_a"), F.col("product_title").alias("product_a"))
    tb = titles.select(F.col("product_key").alias("key_b"), F.col("product_title").alias("product_b"))
    named = counts.join(sized_broadcast(ta), "key_a").join(sized_broadcast(tb), "key_b")
    return named.groupBy(*(extra_keys or []), "product_a", "product_b").agg(
        F.sum("pair_count").cast("bigint").alias("pair_count")
    )


def top_product_pairs(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` title pairs most often bought in the same active order, over all time."""
    named = titled_pairs(pair_counts(baskets(fact)), dim_product)
    return named.orderBy(F.col("pair_count").desc(), "product_a", "product_b").limit(k)


def customer_quarter_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct (year, quarter) with active dated sales per customer_key."""
    rows = with_calendar(active(fact).where(F.col("customer_key").isNotNull()), dim_date)
    return rows.groupBy("customer_key").agg(
        F.count_distinct(dates.quarter_code("year", "quarter")).alias("num_quarters")
    )


def multi_quarter_customer_share(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers active in more than one calendar quarter, out of customers with any active dated sale."""
    q = customer_quarter_counts(fact, dim_date)
    return q.agg(
        F.count_if(F.col("num_quarters") > 1).cast("bigint").alias("multi_quarter"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).select("multi_quarter", "total", numbers.percent("multi_quarter", "total").alias("pct_multi_quarter"))


# --- the same reports stated in DuckDB SQL over the raw tables, for checking ---

REVENUE_OVER_TIME_SQL = sales_query(
    """
SELECT year, quarter, month, month_start, CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
FROM active WHERE date_key IS NOT NULL
GROUP BY year, quarter, month, month_start ORDER BY month_start"""
)
