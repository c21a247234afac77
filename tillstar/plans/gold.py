"""Gold layer: the star schema built from the silver tables.

Surrogate keys are dense (1..n) in natural-key order and computed without a
single-partition window (``tillstar.operators.keys.dense_keys``).  The fact
keeps every silver order line; keys of missing orders or dimension rows
stay NULL and there is no placeholder row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers
from tillstar.operators.keys import dense_keys
from tillstar.operators.linking import lookup_join
from tillstar.plans.star_sql import star_query


def dim_customer(customers: DataFrame, rows: int | None = None) -> DataFrame:
    """Every silver customer, keyed 1..n by ascending customer_id."""
    keyed = dense_keys(customers, "customer_id", "customer_key", rows=rows)
    return keyed.select(
        "customer_key",
        "customer_id",
        F.col("name").alias("full_name"),
        "city",
        "customer_type",
        "registration_date",
    )


def dim_product(products: DataFrame, rows: int | None = None) -> DataFrame:
    """Every silver product, keyed 1..n by ascending product_id; title kept with its padding."""
    keyed = dense_keys(products, "product_id", "product_key", rows=rows)
    return keyed.select(
        "product_key",
        "product_id",
        F.col("title").alias("product_title"),
        "category",
        F.col("cost").alias("unit_cost"),
    )


def dim_store(stores: DataFrame, rows: int | None = None) -> DataFrame:
    """Every silver store, keyed 1..n by ascending store_id."""
    keyed = dense_keys(stores, "store_id", "store_key", rows=rows)
    return keyed.select("store_key", "store_id", F.col("title").alias("store_title"), "city", "region")


def dim_date(spark: SparkSession, orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per day from the first to the last order date, any status, both ends included.

    With no dated order the calendar is the single day ``as_of`` (default:
    today).  Its size is bounded by the date span, not by the data volume.
    """
    fallback = F.lit(as_of) if as_of is not None else F.current_date()
    bounds = orders.agg(
        F.coalesce(F.min("order_date"), fallback).alias("first_day"),
        F.coalesce(F.max("order_date"), fallback).alias("last_day"),
    )
    days = bounds.select("first_day", F.explode(F.sequence("first_day", "last_day")).alias("full_date"))
    return days.select(
        (F.datediff("full_date", "first_day") + 1).cast("bigint").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        dates.month_name("full_date").alias("month_name"),
        dates.weekday_name("full_date").alias("day_of_week"),
    )


FACT_COLUMNS = [
    "sales_key",
    "order_id",
    "item_id",
    "customer_key",
    "product_key",
    "store_key",
    "date_key",
    "order_status",
    "quantity",
    "unit_price",
    "line_total",
]


def order_keys(
    orders: DataFrame,
    dim_cust: DataFrame,
    dim_st: DataFrame,
    dim_dt: DataFrame,
    customer_rows: int | None = None,
    store_rows: int | None = None,
    date_rows: int | None = None,
) -> DataFrame:
    """Silver orders with their customer, store and date keys (NULL when absent).

    Done on orders, not lines, so the larger line table is shuffled once.
    """
    cust = dim_cust.select("customer_id", "customer_key")
    st = dim_st.select("store_id", "store_key")
    day = dim_dt.select(F.col("full_date").alias("order_date"), "date_key")
    linked = lookup_join(orders, cust, "customer_id", rows=customer_rows)
    linked = lookup_join(linked, st, "store_id", rows=store_rows)
    linked = lookup_join(linked, day, "order_date", rows=date_rows)
    return linked.select(
        "order_id", "customer_key", "store_key", "date_key", F.col("status").alias("order_status")
    )


def fact_lines(
    items: DataFrame,
    keyed_orders: DataFrame,
    dim_prod: DataFrame,
    product_rows: int | None = None,
    order_rows: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every silver line with its order's keys and status, its product key and line total (no sales_key).

    An order has few lines, so the order link needs no search for hot keys.
    ``carry`` names columns of ``items`` to pass through.
    """
    prod = dim_prod.select("product_id", "product_key")
    lines = lookup_join(items, keyed_orders, "order_id", "left", rows=order_rows, skewed=False)
    lines = lookup_join(lines, prod, "product_id", "left", rows=product_rows)
    return lines.select(
        "order_id",
        "item_id",
        "customer_key",
        "product_key",
        "store_key",
        "date_key",
        "order_status",
        "quantity",
        F.col("price").alias("unit_price"),
        numbers.line_total("quantity", "price").alias("line_total"),
        *carry,
    )


def fact_sales(
    items: DataFrame,
    keyed_orders: DataFrame,
    dim_prod: DataFrame,
    item_rows: int | None = None,
    product_rows: int | None = None,
    order_rows: int | None = None,
) -> DataFrame:
    """The sales fact: one row per silver line, sales_key 1..n by ascending item_id.

    Each file is sorted by date_key, so Parquet row-group statistics let
    reports over a time window skip the rest.
    """
    lines = fact_lines(items, keyed_orders, dim_prod, product_rows, order_rows).drop("line_total")
    keyed = dense_keys(lines, "item_id", "sales_key", rows=item_rows, key_source=items.select("item_id"))
    keyed = keyed.withColumn("line_total", numbers.line_total("quantity", "unit_price"))  # not shuffled
    return keyed.select(*FACT_COLUMNS).sortWithinPartitions("date_key", "sales_key")


def revenue_view_sql(fact_table: str, date_table: str) -> str:
    """SQL of the published monthly revenue view over two named gold tables."""
    return f"""
WITH daily AS (
  SELECT date_key, sum(line_total) AS amount FROM {fact_table} WHERE order_status <> 'cancelled' GROUP BY date_key
)
SELECT year, quarter, month, make_date(year, month, 1) AS month_start, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM daily JOIN {date_table} USING (date_key)
GROUP BY year, quarter, month
"""


# --- the gold tables stated in DuckDB SQL over the raw tables, for checking ---

DIM_CUSTOMER_SQL = star_query(
    "SELECT CAST(customer_key AS BIGINT) AS customer_key, customer_id, full_name, city, customer_type, "
    "registration_date FROM dim_customer"
)
DIM_PRODUCT_SQL = star_query(
    "SELECT CAST(product_key AS BIGINT) AS product_key, product_id, product_title, category, unit_cost FROM dim_product"
)
DIM_STORE_SQL = star_query(
    "SELECT CAST(store_key AS BIGINT) AS store_key, store_id, store_title, city, region FROM dim_store"
)
