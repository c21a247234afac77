"""Silver layer: the raw exports cleaned, typed, de-duplicated and linked.

Each builder takes DataFrames and returns a DataFrame.  With ``strict=True``
a value the rules cannot read (an id that is not an integer, a quantity that
is not a number, money out of range, a missing required field) stops the job
with a named error raised inside the plan; with ``strict=False`` such values
become NULL, which is what the data-quality reports inspect.  Key
uniqueness is checked separately (``tillstar.plans.quality``), before a
layer is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers, text
from tillstar.operators.dedup import distinct_rows, first_copies, lookup_keep_last
from tillstar.operators.linking import lookup_join
from tillstar.plans.star_sql import star_query


def _required(c: Column, message: str, ident: Column) -> Column:
    """``c`` unchanged, or stop the job when it is NULL."""
    return F.when(c.isNotNull(), c).otherwise(
        F.raise_error(F.concat(F.lit(message + " (load_seq "), ident.cast("string"), F.lit(")"))).cast(
            "string"
        )
    )


def _int(c: Column, what: str, strict: bool, strip: bool = True) -> Column:
    return numbers.strict_int(c, what, strip) if strict else numbers.try_int(c, strip)


# --- stores -----------------------------------------------------------------


def kept_stores(raw_stores: DataFrame) -> DataFrame:
    """Store rows with a key: NULL and '' ids are dropped, padding is not stripped."""
    sid = F.col("store_id")
    return raw_stores.where(sid.isNotNull() & (sid != ""))


def clean_stores(raw_stores: DataFrame, strict: bool = True) -> DataFrame:
    """Integer id, title-cased title, city as is, region 'West' when NULL or ''; identical rows collapse."""
    cleaned = kept_stores(raw_stores).select(
        _int(F.col("store_id"), "store_id", strict, strip=False).alias("store_id"),
        text.title_case("title").alias("title"),
        F.col("city"),
        text.fill_default_text("region", "West").alias("region"),
    )
    return distinct_rows(cleaned)


# --- products ---------------------------------------------------------------


def kept_products(raw_products: DataFrame) -> DataFrame:
    pid = F.col("product_id")
    return raw_products.where(pid.isNotNull() & (pid != ""))


def clean_products(raw_products: DataFrame, strict: bool = True) -> DataFrame:
    """Integer id and two-decimal cost; title and category untouched; no de-duplication."""
    cost = F.col("cost")
    money = numbers.strict_money(cost, "cost") if strict else numbers.try_money(cost)
    title = _required(F.col("title"), "product title is NULL", F.col("load_seq")) if strict else F.col("title")
    return kept_products(raw_products).select(
        _int(F.col("product_id"), "product_id", strict, strip=False).alias("product_id"),
        title.alias("title"),
        F.col("category"),
        F.when(cost != "", money).alias("cost"),
        F.col("load_seq"),
    )


# --- customers --------------------------------------------------------------


def kept_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer rows whose id is not NULL or white space only."""
    return raw_customers.where(~text.is_blank("customer_id"))


def clean_customers(raw_customers: DataFrame, strict: bool = True) -> DataFrame:
    """Stripped id, name, city and type; registration date read in three forms; no de-duplication."""
    name = text.strip_ws("name")
    if strict:
        name = _required(name, "customer name is NULL", F.col("load_seq"))
    return kept_customers(raw_customers).select(
        _int(F.col("customer_id"), "customer_id", strict).alias("customer_id"),
        name.alias("name"),
        text.strip_blank_to_null("city").alias("city"),
        dates.parse_multi_format_date("registration_date").alias("registration_date"),
        text.strip_blank_to_null("type").alias("customer_type"),
        F.col("load_seq"),
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """Name match key -> customer_id; among namesakes the largest load_seq wins."""
    return lookup_keep_last(customers, text.name_match_key("name"), "customer_id", "_name_key")


# --- orders -----------------------------------------------------------------


def kept_orders(raw_orders: DataFrame) -> DataFrame:
    """First exported copy per exact order_nr text; blank order numbers are dropped."""
    return first_copies(raw_orders.where(~text.is_blank("order_nr")), "order_nr")


def resolve_orders(
    kept: DataFrame, customers: DataFrame, strict: bool = True, lookup_rows: int | None = None
) -> DataFrame:
    """Typed kept orders with their customer, keeping the raw order_nr and customer_name texts."""
    lookup = customer_lookup(customers)
    name = F.col("customer_name")
    if strict:
        name = _required(name, "order has no customer name", F.col("load_seq"))
    keyed = kept.withColumn("_name_key", text.name_match_key(name))
    linked = lookup_join(keyed, lookup, "_name_key", "left", rows=lookup_rows)
    return linked.select(
        _int(F.col("order_nr"), "order_nr", strict).alias("order_id"),
        F.col("customer_id"),
        (
            numbers.strict_truncated_int("store", "store")
            if strict
            else numbers.try_number("store").try_cast("bigint")
        ).alias("store_id"),
        dates.parse_multi_format_date("order_date").alias("order_date"),
        text.normalize_status("status").alias("status"),
        F.col("load_seq"),
        F.col("order_nr"),
        F.col("customer_name"),
        F.col("_name_key").alias("match_key"),
    )


ORDER_COLUMNS = ["order_id", "customer_id", "store_id", "order_date", "status"]


def silver_orders_table(resolved: DataFrame) -> DataFrame:
    """Stored silver orders, with the kept copy's load_seq, order number and customer texts and the name key, by which merges link."""
    return resolved.select(*ORDER_COLUMNS, "load_seq", "order_nr", "match_key", "customer_name")


def unmatched_customers(resolved: DataFrame) -> DataFrame:
    """Kept orders whose customer name matches no customer, with the raw texts."""
    return resolved.where(F.col("customer_id").isNull()).select("order_nr", "customer_name")


# --- order lines ------------------------------------------------------------


def kept_items(raw_items: DataFrame) -> DataFrame:
    """First exported copy per exact item text; blank items are dropped."""
    return first_copies(raw_items.where(~text.is_blank("item")), "item")


def product_lookup(products: DataFrame) -> DataFrame:
    """Stripped title -> product_id; a title on several products resolves to the largest load_seq."""
    return lookup_keep_last(products, text.strip_ws("title"), "product_id", "_title_key")


def clean_items(
    kept: DataFrame,
    products: DataFrame,
    strict: bool = True,
    lookup_rows: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Typed kept order lines linked to their product by exact stripped title.

    The line number text and the title key are kept, by which merges link.
    ``carry`` names raw columns to pass through unchanged, for reports.
    """
    keyed = kept.withColumn("_title_key", text.strip_blank_to_null("product"))
    linked = lookup_join(keyed, product_lookup(products), "_title_key", "left", rows=lookup_rows)
    order_nr = F.col("order_nr")
    if strict:
        order_nr = _required(order_nr, "order line has no order number", F.col("load_seq"))
    qty = (
        numbers.strict_truncated_int("qty", "qty", "int")
        if strict
        else numbers.try_number("qty").try_cast("int")
    )
    price = text.strip_blank_to_null("price")
    return linked.select(
        _int(F.col("item"), "item", strict).alias("item_id"),
        _int(order_nr, "order_nr", strict).alias("order_id"),
        F.col("product_id"),
        F.coalesce(qty, F.lit(1)).alias("quantity"),
        (numbers.strict_money(price, "price") if strict else numbers.try_money(price)).alias("price"),
        F.col("load_seq"),
        F.col("item"),
        F.col("_title_key").alias("title_key"),
        *[F.col(c).alias(f"raw_{c}") for c in carry],
    )


ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "price"]


# --- the silver tables stated in DuckDB SQL over the raw tables, for checking ---

SILVER_STORES_SQL = star_query("SELECT store_id, title, city, region FROM s_stores")
SILVER_PRODUCTS_SQL = star_query("SELECT product_id, title, category, cost, load_seq FROM s_products")
SILVER_CUSTOMERS_SQL = star_query(
    "SELECT customer_id, name, city, registration_date, customer_type, load_seq FROM s_customers"
)
SILVER_ORDERS_SQL = star_query("SELECT order_id, customer_id, store_id, order_date, status FROM s_orders")
SILVER_ORDER_ITEMS_SQL = star_query("SELECT item_id, order_id, product_id, quantity, price FROM s_items")
