"""Further sales analyses over the star schema: breakdowns, cohorts, rankings and growth.

All of them start from active fact rows (``reports.active``).  Each has its
statement in DuckDB SQL beside it (``*_SQL``), an independent check used by
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers
from tillstar.operators.linking import lookup_join, sized_broadcast
from tillstar.operators.ranking import dense_rank_in_group, first_k_per_group, top_k_per_group
from tillstar.plans.reports import (
    REVENUE,
    active,
    anchor_date,
    baskets,
    customer_quarter_counts,
    pair_counts,
    revenue_over_time,
    revenue_sum,
    titled_pairs,
    with_calendar,
)
from tillstar.plans.star_sql import sales_query, star_query


def _dim(df: DataFrame, *cols: str) -> DataFrame:
    return sized_broadcast(df.select(*cols))


def _with_customer(rows: DataFrame, dim_customer: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """Attach customer columns; beyond the broadcast limit, hot customers (key accounts) are split off."""
    return lookup_join(rows, dim_customer.select("customer_key", *cols), "customer_key", how)


# --- revenue breakdowns -------------------------------------------------------


def revenue_by_category_quarter(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Active revenue and units per product category (NULL a group) and calendar quarter."""
    rows = with_calendar(active(fact), dim_date).join(_dim(dim_product, "product_key", "category"), "product_key")
    return rows.groupBy("category", "year", "quarter").agg(
        revenue_sum().alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )


REVENUE_BY_CATEGORY_QUARTER_SQL = sales_query("""
SELECT p.category, a.year, a.quarter, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(a.quantity) AS BIGINT) AS units
FROM active a JOIN dim_product p ON a.product_key = p.product_key
WHERE a.date_key IS NOT NULL GROUP BY 1, 2, 3""")


def revenue_by_region_month(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Active revenue and line count per store region and month."""
    rows = with_calendar(active(fact), dim_date).join(_dim(dim_store, "store_key", "region"), "store_key")
    return rows.groupBy("region", "month_start").agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )


REVENUE_BY_REGION_MONTH_SQL = sales_query("""
SELECT s.region, a.month_start, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM active a JOIN dim_store s ON a.store_key = s.store_key
WHERE a.date_key IS NOT NULL GROUP BY 1, 2""")


def revenue_by_store_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Active revenue, orders and lines per store (NULL store a group) and month."""
    rows = with_calendar(active(fact), dim_date)
    return rows.groupBy("store_key", "month_start").agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


REVENUE_BY_STORE_MONTH_SQL = sales_query("""
SELECT store_key, month_start, CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM active WHERE date_key IS NOT NULL GROUP BY 1, 2""")


def product_margin_by_category(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per category and month, over lines with price and cost."""
    rows = with_calendar(active(fact), dim_date).join(
        _dim(dim_product, "product_key", "category", "unit_cost"), "product_key"
    )
    rows = rows.where(F.col("line_total").isNotNull() & F.col("unit_cost").isNotNull())
    summed = rows.groupBy("category", "month_start").agg(
        F.sum("line_total").cast(REVENUE).alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_cost")).cast("decimal(22,2)").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(23,2)")
    return summed.select(
        "category",
        "month_start",
        "revenue",
        "cost",
        margin.alias("margin"),
        numbers.percent(margin, F.col("revenue")).alias("margin_pct"),
    )


PRODUCT_MARGIN_BY_CATEGORY_SQL = sales_query("""
SELECT category, month_start, revenue, cost, CAST(revenue - cost AS DECIMAL(23,2)) AS margin,
       CAST(round(100.0 * (revenue - cost) / NULLIF(revenue, 0), 2) AS DECIMAL(27,2)) AS margin_pct
FROM (SELECT p.category, a.month_start, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue,
             CAST(sum(a.quantity * p.unit_cost) AS DECIMAL(22,2)) AS cost
      FROM active a JOIN dim_product p ON a.product_key = p.product_key
      WHERE a.date_key IS NOT NULL AND a.line_total IS NOT NULL AND p.unit_cost IS NOT NULL
      GROUP BY 1, 2)""")


def revenue_pivot_customer_type(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly active revenue pivoted into exactly 'Business', exactly 'Private' and everything else."""
    rows = _with_customer(with_calendar(active(fact), dim_date), dim_customer, "customer_type", how="left")
    kind = (
        F.when(F.col("customer_type") == "Business", "business")
        .when(F.col("customer_type") == "Private", "private")
        .otherwise("other")
    )
    pivoted = rows.withColumn("kind", kind).groupBy("month_start").pivot("kind", ["business", "private", "other"]).agg(
        F.sum("line_total").cast(REVENUE)
    )
    return pivoted.select("month_start", "business", "private", "other")


REVENUE_PIVOT_CUSTOMER_TYPE_SQL = sales_query("""
SELECT a.month_start,
  CAST(sum(a.line_total) FILTER (WHERE c.customer_type = 'Business') AS DECIMAL(20,2)) AS business,
  CAST(sum(a.line_total) FILTER (WHERE c.customer_type = 'Private') AS DECIMAL(20,2)) AS private,
  CAST(sum(a.line_total) FILTER (WHERE c.customer_type IS NULL OR c.customer_type NOT IN ('Business', 'Private'))
       AS DECIMAL(20,2)) AS other
FROM active a LEFT JOIN dim_customer c ON a.customer_key = c.customer_key
WHERE a.date_key IS NOT NULL GROUP BY 1""")


def revenue_rollup_region_store(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Active revenue per year, with subtotals per region and store and a grand total."""
    rows = with_calendar(active(fact), dim_date).join(
        _dim(dim_store, "store_key", "region", "store_title"), "store_key"
    )
    rolled = rows.rollup("year", "region", "store_key", "store_title").agg(
        revenue_sum().alias("revenue"),
        F.grouping("year").alias("g_year"),
        F.grouping("region").alias("g_region"),
        F.grouping("store_key").alias("g_store"),
        F.grouping("store_title").alias("g_title"),
    )
    # (year, region, store_key) without the title repeats the store rows: drop it.
    rolled = rolled.where(~((F.col("g_store") == 0) & (F.col("g_title") == 1)))
    level = (
        F.when(F.col("g_store") == 0, "store")
        .when(F.col("g_region") == 0, "region")
        .when(F.col("g_year") == 0, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "region", "store_key", "store_title", "revenue")


REVENUE_ROLLUP_REGION_STORE_SQL = sales_query("""
SELECT CASE WHEN grouping(s.store_key) = 0 THEN 'store' WHEN grouping(s.region) = 0 THEN 'region'
            WHEN grouping(a.year) = 0 THEN 'year' ELSE 'total' END AS level,
       a.year, s.region, s.store_key, s.store_title, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue
FROM active a JOIN dim_store s ON a.store_key = s.store_key
WHERE a.date_key IS NOT NULL
GROUP BY GROUPING SETS ((a.year, s.region, s.store_key, s.store_title), (a.year, s.region), (a.year), ())""")


def running_revenue_by_year(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly active revenue with its running total within the calendar year (at most 12 rows per window)."""
    monthly = revenue_over_time(fact, dim_date)
    w = Window.partitionBy("year").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month_start", "revenue", F.sum("revenue").over(w).cast("decimal(30,2)").alias("ytd_revenue")
    ).orderBy("month_start")


RUNNING_REVENUE_BY_YEAR_SQL = sales_query("""
SELECT month_start, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,2))
         AS ytd_revenue
FROM (SELECT year, month_start, CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
      FROM active WHERE date_key IS NOT NULL GROUP BY 1, 2)""")


def month_over_month_growth(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Each region's monthly revenue against the immediately preceding calendar month."""
    monthly = revenue_by_region_month(fact, dim_date, dim_store)
    prev = monthly.select(
        "region",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(prev, ["region", "month_start"], "left")
    growth = numbers.percent(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), "decimal(38,2)")
    return joined.select("region", "month_start", "revenue", "prev_revenue", growth.alias("growth_pct"))


MONTH_OVER_MONTH_GROWTH_SQL = sales_query("""
SELECT m.region, m.month_start, m.revenue, p.revenue AS prev_revenue,
       CAST(round(100.0 * (m.revenue - p.revenue) / NULLIF(p.revenue, 0), 2) AS DECIMAL(38,2)) AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON m.region IS NOT DISTINCT FROM p.region AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)""",
    """monthly AS (
  SELECT s.region, a.month_start, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue
  FROM active a JOIN dim_store s ON a.store_key = s.store_key WHERE a.date_key IS NOT NULL GROUP BY 1, 2)""")


# --- products -------------------------------------------------------------------


def top_products_by_region_per_quarter(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_store: DataFrame, k: int = 5
) -> DataFrame:
    """Top ``k`` product titles per region in every calendar quarter, ties included."""
    rows = with_calendar(active(fact), dim_date)
    rows = rows.join(_dim(dim_product, "product_key", "product_title"), "product_key")
    rows = rows.join(_dim(dim_store, "store_key", "region"), "store_key")
    summed = rows.groupBy("year", "quarter", "region", "product_title").agg(revenue_sum().alias("revenue"))
    top = top_k_per_group(summed, ["year", "quarter", "region"], [F.col("revenue").desc_nulls_first()], k, "rnk")
    return top.select(
        "year", "quarter", "region", "product_title", numbers.round_amount("revenue").cast(REVENUE).alias("revenue"), "rnk"
    )


def top_product_pairs_by_region(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent title pairs per store region; rnk is the position 1..k."""
    with_region = active(fact).where(F.col("store_key").isNotNull()).join(_dim(dim_store, "store_key", "region"), "store_key")
    basket = (
        with_region.where(F.col("product_key").isNotNull())
        .select("region", "order_id", "product_key")
        .repartition("order_id")
        .distinct()
    )
    named = titled_pairs(pair_counts(basket, ["region"]), dim_product, ["region"])
    top = first_k_per_group(
        named, ["region"], [F.col("pair_count").desc(), F.col("product_a"), F.col("product_b")], k, "rnk"
    )
    return top.select("region", "rnk", "product_a", "product_b", "pair_count")


def product_pair_association(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of every ordered product pair bought together in ``min_orders`` baskets."""
    basket = baskets(fact)
    n_baskets = F.lit(basket.agg(F.count_distinct("order_id")).first()[0])
    per_product = basket.groupBy("product_key").agg(F.count(F.lit(1)).alias("holding"))
    pairs = pair_counts(basket).where(F.col("pair_count") >= min_orders)
    both = pairs.select(
        F.col("key_a").alias("product_x"), F.col("key_b").alias("product_y"), F.col("pair_count").alias("together")
    ).unionByName(
        pairs.select(
            F.col("key_b").alias("product_x"), F.col("key_a").alias("product_y"), F.col("pair_count").alias("together")
        )
    )
    hx = per_product.select(F.col("product_key").alias("product_x"), F.col("holding").alias("hx"))
    hy = per_product.select(F.col("product_key").alias("product_y"), F.col("holding").alias("hy"))
    joined = both.join(hx, "product_x").join(hy, "product_y")
    support = F.col("together") / n_baskets
    confidence = F.col("together") / F.col("hx")
    return joined.select(
        "product_x",
        "product_y",
        F.col("together").cast("bigint"),
        support.cast("double").alias("support"),
        confidence.cast("double").alias("confidence"),
        (confidence / (F.col("hy") / n_baskets)).cast("double").alias("lift"),
    )


PRODUCT_PAIR_ASSOCIATION_SQL = sales_query("""
SELECT x AS product_x, y AS product_y, together,
       together / n AS support, together / hx AS confidence, (together / hx) / (hy / n) AS lift
FROM (SELECT f1.product_key AS x, f2.product_key AS y, count(*) AS together
      FROM basket f1 JOIN basket f2 ON f1.order_id = f2.order_id AND f1.product_key <> f2.product_key
      GROUP BY 1, 2 HAVING count(*) >= 20) p
JOIN (SELECT product_key, count(*) AS hx FROM basket GROUP BY 1) a ON a.product_key = p.x
JOIN (SELECT product_key, count(*) AS hy FROM basket GROUP BY 1) b ON b.product_key = p.y
CROSS JOIN (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM basket)""",
    "basket AS (SELECT DISTINCT order_id, product_key FROM active WHERE product_key IS NOT NULL)")


def slow_moving_products(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, months: int = 3) -> DataFrame:
    """Catalogue products without an active sale in the ``months`` before the latest sale (bound included)."""
    anchor = anchor_date(fact, dim_date)
    last = (
        with_calendar(active(fact).where(F.col("product_key").isNotNull()), dim_date)
        .groupBy("product_key")
        .agg(F.max("full_date").alias("last_sale_date"))
    )
    out = dim_product.select("product_key", "product_title").join(last, "product_key", "left")
    if anchor is not None:
        cutoff = F.add_months(F.lit(anchor), -months)
        out = out.where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") < cutoff))
    return out


SLOW_MOVING_PRODUCTS_SQL = sales_query("""
SELECT p.product_key, p.product_title, l.last_sale_date
FROM dim_product p LEFT JOIN (SELECT product_key, max(full_date) AS last_sale_date FROM active
                              WHERE date_key IS NOT NULL AND product_key IS NOT NULL GROUP BY 1) l
  ON p.product_key = l.product_key
CROSS JOIN anchor
WHERE l.last_sale_date IS NULL OR l.last_sale_date < CAST(anchor - INTERVAL 3 MONTH AS DATE)""")


def unit_price_range_by_product_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lowest, highest and number of distinct unit prices per product and month."""
    rows = with_calendar(active(fact), dim_date).where(
        F.col("product_key").isNotNull() & F.col("unit_price").isNotNull()
    )
    return rows.groupBy("product_key", "month_start").agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count_distinct("unit_price").cast("bigint").alias("distinct_prices"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


UNIT_PRICE_RANGE_BY_PRODUCT_MONTH_SQL = sales_query("""
SELECT product_key, month_start, min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(DISTINCT unit_price) AS distinct_prices, count(*) AS lines
FROM active WHERE date_key IS NOT NULL AND product_key IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2""")


# --- stores ---------------------------------------------------------------------


def basket_stats_by_store_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average active basket value and size per store and month (orders first summed per order)."""
    rows = with_calendar(active(fact).where(F.col("store_key").isNotNull()), dim_date)
    per_order = rows.groupBy("order_id", "store_key", "month_start").agg(
        F.sum("line_total").alias("value"), F.count(F.lit(1)).alias("size")
    )
    return per_order.groupBy("store_key", "month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("value").cast("double").alias("avg_value"),
        F.avg("size").cast("double").alias("avg_lines"),
        F.max("size").cast("bigint").alias("max_lines"),
    )


BASKET_STATS_BY_STORE_MONTH_SQL = sales_query("""
SELECT store_key, month_start, count(*) AS orders, CAST(avg(value) AS DOUBLE) AS avg_value,
       CAST(avg(size) AS DOUBLE) AS avg_lines, CAST(max(size) AS BIGINT) AS max_lines
FROM (SELECT order_id, store_key, month_start, sum(line_total) AS value, count(*) AS size
      FROM active WHERE store_key IS NOT NULL AND date_key IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2""")


def cancellation_rate_by_store_month(orders: DataFrame) -> DataFrame:
    """Share of dated silver orders cancelled, per store id (NULL a group) and month."""
    dated = orders.where(F.col("order_date").isNotNull())
    counted = dated.groupBy("store_id", dates.month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("status") == "cancelled").cast("bigint").alias("cancelled"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("unknown"),
    )
    return counted.withColumn("cancel_pct", numbers.percent("cancelled", "orders"))


CANCELLATION_RATE_BY_STORE_MONTH_SQL = star_query("""
SELECT store_id, month_start, orders, cancelled, unknown,
       CAST(round(100.0 * cancelled / orders, 2) AS DECIMAL(27,2)) AS cancel_pct
FROM (SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS orders,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled, count(*) FILTER (WHERE status IS NULL) AS unknown
      FROM s_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)""")


def store_rank_in_region(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Stores ranked (dense) within their region by all-time active revenue, with their share of it."""
    per_store = (
        active(fact).where(F.col("store_key").isNotNull()).groupBy("store_key").agg(revenue_sum().alias("revenue"))
    )
    rows = per_store.join(_dim(dim_store, "store_key", "region"), "store_key")
    ranked = dense_rank_in_group(rows, ["region"], [F.col("revenue").desc_nulls_first()], "rnk")
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return ranked.select(
        "region",
        "store_key",
        "revenue",
        F.col("rnk").cast("int"),
        numbers.percent(F.col("revenue"), region_total, "decimal(38,2)").alias("share_pct"),
    )


STORE_RANK_IN_REGION_SQL = sales_query("""
SELECT region, store_key, revenue,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rnk,
       CAST(round(100.0 * revenue / NULLIF(sum(revenue) OVER (PARTITION BY region), 0), 2) AS DECIMAL(38,2)) AS share_pct
FROM (SELECT s.region, a.store_key, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue
      FROM active a JOIN dim_store s ON a.store_key = s.store_key GROUP BY 1, 2)""")


# --- customers ------------------------------------------------------------------


def multi_quarter_share_by_customer_type(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Repeat-quarter customer share within each customer type (NULL type its own row)."""
    q = customer_quarter_counts(fact, dim_date).join(
        dim_customer.select("customer_key", "customer_type"), "customer_key"
    )
    return q.groupBy("customer_type").agg(
        F.count_if(F.col("num_quarters") > 1).cast("bigint").alias("multi_quarter"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).withColumn("pct_multi_quarter", numbers.percent("multi_quarter", "total"))


def _customer_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return with_calendar(active(fact).where(F.col("customer_key").isNotNull()), dim_date)


def first_order_cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers of each first-purchase quarter cohort active in each later quarter."""
    rows = _customer_days(fact, dim_date)
    quarters = rows.select("customer_key", dates.quarter_index("full_date").alias("q")).distinct()
    first = quarters.groupBy("customer_key").agg(F.min("q").alias("cohort_q"))
    joined = quarters.join(first, "customer_key")
    sizes = first.groupBy("cohort_q").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    counts = joined.groupBy("cohort_q", (F.col("q") - F.col("cohort_q")).alias("quarter_offset")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    cohort_quarter = F.make_date(
        F.floor(F.col("cohort_q") / 4).cast("int"), ((F.col("cohort_q") % 4) * 3 + 1).cast("int"), F.lit(1)
    )
    return counts.join(sizes, "cohort_q").select(
        cohort_quarter.alias("cohort_quarter"),
        F.col("quarter_offset").cast("int"),
        "customers",
        "cohort_size",
    )


FIRST_ORDER_COHORT_RETENTION_SQL = sales_query("""
SELECT CAST(make_date(CAST(floor(c.cq / 4) AS INTEGER), CAST((c.cq % 4) * 3 + 1 AS INTEGER), 1) AS DATE) AS cohort_quarter,
       CAST(q.q - c.cq AS INTEGER) AS quarter_offset, count(*) AS customers, any_value(z.cohort_size) AS cohort_size
FROM cq q JOIN (SELECT customer_key, min(q) AS cq FROM cq GROUP BY 1) c ON q.customer_key = c.customer_key
JOIN (SELECT cq, count(*) AS cohort_size FROM (SELECT customer_key, min(q) AS cq FROM cq GROUP BY 1) GROUP BY 1) z
  ON z.cq = c.cq
GROUP BY c.cq, q.q - c.cq""",
    """cq AS (SELECT DISTINCT customer_key, year * 4 + quarter - 1 AS q FROM active
           WHERE customer_key IS NOT NULL AND date_key IS NOT NULL)""")


def new_vs_returning_revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly active revenue split between customers buying for the first time and returning ones."""
    rows = _customer_days(fact, dim_date).where(F.col("customer_key").isNotNull())
    # One row per customer and month, summed before the shuffle, however much a key account buys.
    monthly = rows.groupBy("customer_key", "month_start").agg(F.sum("line_total").alias("line_total"))
    first_month = F.min("month_start").over(Window.partitionBy("customer_key"))
    kinded = monthly.withColumn("kind", F.when(F.col("month_start") == first_month, "new").otherwise("returning"))
    return kinded.groupBy("month_start", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), revenue_sum().alias("revenue")
    )


NEW_VS_RETURNING_REVENUE_BY_MONTH_SQL = sales_query("""
SELECT a.month_start, CASE WHEN a.month_start = f.fm THEN 'new' ELSE 'returning' END AS kind,
       count(DISTINCT a.customer_key) AS customers, CAST(sum(a.line_total) AS DECIMAL(20,2)) AS revenue
FROM active a JOIN (SELECT customer_key, min(month_start) AS fm FROM active
                    WHERE customer_key IS NOT NULL AND date_key IS NOT NULL GROUP BY 1) f
  ON a.customer_key = f.customer_key
WHERE a.date_key IS NOT NULL GROUP BY 1, 2""")


def customer_order_intervals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per customer with two or more active order days: their number and the median and largest gap.

    Days are made distinct per customer first, so a window holds at most one
    row per calendar day however many lines a key account buys.
    """
    days = _customer_days(fact, dim_date).select("customer_key", "full_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("full_date")
    gaps = days.withColumn("gap", F.datediff("full_date", F.lag("full_date").over(w)))
    return (
        gaps.groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_days"),
            F.percentile("gap", 0.5).cast("double").alias("median_gap_days"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("order_days") >= 2)
    )


CUSTOMER_ORDER_INTERVALS_SQL = sales_query("""
SELECT customer_key, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_key, full_date - lag(full_date) OVER (PARTITION BY customer_key ORDER BY full_date) AS gap
      FROM (SELECT DISTINCT customer_key, full_date FROM active WHERE customer_key IS NOT NULL AND date_key IS NOT NULL))
GROUP BY 1 HAVING count(*) >= 2""")


def customer_lifetime_summary(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer: first and last active purchase, orders, revenue and quarters (0 for non-buyers)."""
    rows = _customer_days(fact, dim_date)
    per = rows.groupBy("customer_key").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count_distinct("order_id").alias("orders"),
        revenue_sum().alias("revenue"),
        F.count_distinct(dates.quarter_code("year", "quarter")).alias("quarters"),
    )
    out = dim_customer.select("customer_key").join(per, "customer_key", "left")
    return out.select(
        "customer_key",
        "first_date",
        "last_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        F.coalesce("quarters", F.lit(0)).cast("bigint").alias("quarters"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = sales_query("""
SELECT c.customer_key, p.first_date, p.last_date, COALESCE(p.orders, 0) AS orders, p.revenue,
       COALESCE(p.quarters, 0) AS quarters
FROM dim_customer c LEFT JOIN (
  SELECT customer_key, min(full_date) AS first_date, max(full_date) AS last_date, count(DISTINCT order_id) AS orders,
         CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue, count(DISTINCT year * 10 + quarter) AS quarters
  FROM active WHERE customer_key IS NOT NULL AND date_key IS NOT NULL GROUP BY 1) p
ON c.customer_key = p.customer_key""")


def registration_to_first_order(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Days from registration to first active purchase, per customer type and registration year."""
    first = _customer_days(fact, dim_date).groupBy("customer_key").agg(F.min("full_date").alias("first_date"))
    customers = dim_customer.where(F.col("registration_date").isNotNull()).select(
        "customer_key", "customer_type", "registration_date"
    )
    lagged = customers.join(first, "customer_key").withColumn(
        "lag", F.datediff("first_date", "registration_date")
    )
    return lagged.groupBy("customer_type", F.year("registration_date").alias("registration_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("negative"),
    )


REGISTRATION_TO_FIRST_ORDER_SQL = sales_query("""
SELECT c.customer_type, CAST(year(c.registration_date) AS INTEGER) AS registration_year, count(*) AS customers,
       CAST(avg(f.first_date - c.registration_date) AS DOUBLE) AS avg_lag_days,
       count(*) FILTER (WHERE f.first_date - c.registration_date < 0) AS negative
FROM dim_customer c JOIN (SELECT customer_key, min(full_date) AS first_date FROM active
                          WHERE customer_key IS NOT NULL AND date_key IS NOT NULL GROUP BY 1) f
  ON c.customer_key = f.customer_key
WHERE c.registration_date IS NOT NULL GROUP BY 1, 2""")


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Active revenue, orders and lines per weekday of the order date (Monday first)."""
    cal = dim_date.select("date_key", "day_of_week", ((F.dayofweek("full_date") + 5) % 7 + 1).alias("weekday"))
    rows = active(fact).join(sized_broadcast(cal), "date_key")
    return rows.groupBy("weekday", "day_of_week").agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    ).select(F.col("weekday").cast("int"), "day_of_week", "revenue", "orders", "lines")


REVENUE_BY_WEEKDAY_SQL = sales_query("""
SELECT CAST(isodow(full_date) AS INTEGER) AS weekday, dayname(full_date) AS day_of_week,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM active WHERE date_key IS NOT NULL GROUP BY 1, 2""")
