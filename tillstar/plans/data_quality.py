"""Data-quality reports on the raw exports and the silver layer.

The raw-level reports apply the silver rules leniently (values the rules
cannot read become NULL instead of stopping the job), so they can explain
why a layer would fail before it is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import dates, numbers, text
from tillstar.operators.dedup import copies_summary
from tillstar.operators.keys import running_max_before
from tillstar.operators.linking import unmatched
from tillstar.plans import gold, silver
from tillstar.plans.quality import key_violations, missing_references
from tillstar.plans.star_sql import blank_null, name_key, parse_date, sales_query, star_query, strip, title_case
from tillstar.sources.raw import EXPORT_KEYS, RAW_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def lenient_orders(raw_orders: DataFrame) -> DataFrame:
    """Kept orders with their order number read as an integer (NULL when it is not one)."""
    return silver.kept_orders(raw_orders).withColumn("order_id", numbers.try_int("order_nr"))


def lenient_items(raw_items: DataFrame) -> DataFrame:
    """Kept order lines with item and order number read as integers (NULL when not)."""
    return (
        silver.kept_items(raw_items)
        .withColumn("item_id", numbers.try_int("item"))
        .withColumn("order_id", numbers.try_int("order_nr"))
    )


def unique_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys of silver and gold, computed by the silver rules without failing."""
    stores = silver.clean_stores(raw["raw_stores"], strict=False)
    products = silver.clean_products(raw["raw_products"], strict=False)
    customers = silver.clean_customers(raw["raw_customers"], strict=False)
    orders = lenient_orders(raw["raw_orders"])
    items = lenient_items(raw["raw_order_items"])
    calendar = gold.dim_date(raw["raw_orders"].sparkSession, orders.withColumn(
        "order_date", dates.parse_multi_format_date("order_date")
    ))
    checks = [
        (stores, "stores", "store_id"),
        (products, "products", "product_id"),
        (customers, "customers", "customer_id"),
        (orders, "orders", "order_id"),
        (items, "order_items", "item_id"),
        (customers, "dim_customer", "customer_id"),
        (products, "dim_product", "product_id"),
        (stores, "dim_store", "store_id"),
        (calendar, "dim_date", "full_date"),
        (items, "fact_sales", "item_id"),
    ]
    return _union([key_violations(df.select(key), table, key) for df, table, key in checks])


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL customer, product, store or date key has no dimension row."""
    return _union(
        [
            missing_references(fact, "customer_key", dims["dim_customer"], "customer_key"),
            missing_references(fact, "product_key", dims["dim_product"], "product_key"),
            missing_references(fact, "store_key", dims["dim_store"], "store_key"),
            missing_references(fact, "date_key", dims["dim_date"], "date_key"),
        ]
    )


def _violation(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "load_seq")


def required_field_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a required-field rule: product title, customer name, order customer, line order number."""
    products = silver.kept_products(raw["raw_products"]).where(F.col("title").isNull())
    customers = silver.kept_customers(raw["raw_customers"]).where(F.col("name").isNull())
    orders = silver.kept_orders(raw["raw_orders"]).where(F.col("customer_name").isNull())
    items = silver.kept_items(raw["raw_order_items"]).where(F.col("order_nr").isNull())
    return _union(
        [
            _violation(products, "raw_products", "title"),
            _violation(customers, "raw_customers", "name"),
            _violation(orders, "raw_orders", "customer_name"),
            _violation(items, "raw_order_items", "order_nr"),
        ]
    )


def _bad(df: DataFrame, table: str, column: str, bad: Column) -> DataFrame:
    return df.where(bad).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "load_seq",
        F.col(column).alias("raw_value"),
    )


def _not_int(c: str, strip: bool = True) -> Column:
    return F.col(c).isNotNull() & numbers.try_int(c, strip).isNull()


def _not_number(c: str) -> Column:
    return ~text.is_blank(c) & numbers.try_number(c).isNull()


def _not_money(c: str, stripped: bool) -> Column:
    value = text.strip_ws(c) if stripped else F.col(c)
    present = ~text.is_blank(c) if stripped else (F.col(c) != "")
    return present & numbers.try_money(value).isNull()


def value_domain_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw values that the silver rules must parse but cannot (ids, numbers, money); dates excluded."""
    stores = silver.kept_stores(raw["raw_stores"])
    products = silver.kept_products(raw["raw_products"])
    customers = silver.kept_customers(raw["raw_customers"])
    orders = silver.kept_orders(raw["raw_orders"])
    items = silver.kept_items(raw["raw_order_items"])
    return _union(
        [
            _bad(stores, "raw_stores", "store_id", _not_int("store_id", strip=False)),
            _bad(products, "raw_products", "product_id", _not_int("product_id", strip=False)),
            _bad(products, "raw_products", "cost", _not_money("cost", stripped=False)),
            _bad(customers, "raw_customers", "customer_id", _not_int("customer_id")),
            _bad(orders, "raw_orders", "order_nr", _not_int("order_nr")),
            _bad(orders, "raw_orders", "store", _not_number("store")),
            _bad(items, "raw_order_items", "item", _not_int("item")),
            _bad(items, "raw_order_items", "order_nr", _not_int("order_nr")),
            _bad(items, "raw_order_items", "qty", _not_number("qty")),
            _bad(items, "raw_order_items", "price", _not_money("price", stripped=True)),
        ]
    )


def blank_key_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows silver drops for a missing key, and all rows."""
    frames = []
    for name in RAW_TABLES:
        key = F.col(EXPORT_KEYS[name])
        if name in ("raw_stores", "raw_products"):
            dropped = key.isNull() | (key == "")
        else:
            dropped = text.is_blank(key)
        frames.append(
            raw[name].agg(
                F.lit(name).alias("table_name"),
                F.count_if(dropped).cast("bigint").alias("dropped_rows"),
                F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            )
        )
    return _union(frames)


def product_title_collisions(products: DataFrame, items: DataFrame) -> DataFrame:
    """Stripped titles held by several product ids, the id order lines resolve to, and its line count."""
    shared = (
        products.groupBy(text.strip_ws("title").alias("title"))
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.max_by("product_id", "load_seq").alias("chosen_product_id"),
        )
        .where(F.col("products") >= 2)
    )
    lines = items.groupBy(F.col("product_id").alias("chosen_product_id")).agg(F.count(F.lit(1)).alias("lines"))
    return shared.join(lines, "chosen_product_id", "left").select(
        "title",
        F.col("products").cast("bigint").alias("products"),
        "chosen_product_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def duplicate_order_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Order numbers exported more than once, and whether the copies disagree."""
    rows = raw_orders.where(~text.is_blank("order_nr"))
    out = copies_summary(rows, "order_nr", ["customer_name", "store", "order_date", "status"])
    return out.select("order_nr", F.col("copies").cast("bigint"), "first_load_seq", "conflicting")


def duplicate_item_conflicts(raw_items: DataFrame) -> DataFrame:
    """Order line numbers exported more than once, and whether the copies disagree."""
    rows = raw_items.where(~text.is_blank("item"))
    out = copies_summary(rows, "item", ["order_nr", "product", "qty", "price"])
    return out.select("item", F.col("copies").cast("bigint"), "first_load_seq", "conflicting")


def store_conflicts(raw_stores: DataFrame) -> DataFrame:
    """Store ids left with more than one distinct cleaned row."""
    cleaned = silver.clean_stores(raw_stores, strict=False)
    return (
        cleaned.groupBy("store_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") > 1)
    )


def unresolved_item_products(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Product texts on kept lines that match no catalogue title, with line count and value."""
    lines = silver.clean_items(silver.kept_items(raw_items), products, carry=("product",))
    unresolved = lines.where(F.col("product_id").isNull())
    return unresolved.groupBy(text.strip_blank_to_null("raw_product").alias("product_text")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(numbers.line_total("quantity", "price")).cast("decimal(20,2)").alias("value"),
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Silver orders that no silver line refers to."""
    return unmatched(orders, items.select("order_id"), "order_id").select("order_id", "order_date", "status")


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver lines whose order number has no silver order; they stay in the fact with NULL order keys."""
    return unmatched(items, orders.select("order_id"), "order_id").select("item_id", "order_id", "price")


def late_arriving_orders(orders: DataFrame, lateness: int = 30) -> DataFrame:
    """Kept dated orders exported more than ``lateness`` days after a later-dated, earlier-exported order.

    The running maximum over export order is computed range by range
    (``running_max_before``), never in one partition.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "load_seq")
    seen = running_max_before(dated, "load_seq", "order_date", "seen_max_date")
    late = seen.withColumn("days_late", F.datediff("seen_max_date", "order_date"))
    return late.where(F.col("days_late") > lateness).select(
        "order_id", "order_date", "seen_max_date", F.col("days_late").cast("int")
    )


def quantity_anomalies(raw_items: DataFrame) -> DataFrame:
    """Kept lines whose raw quantity is zero, negative or not whole."""
    kept = silver.kept_items(raw_items)
    num = numbers.try_number("qty")
    odd = (num == 0) | (num < 0) | (num != F.floor(num))
    return kept.where(odd).select(
        numbers.strict_int("item", "item").alias("item_id"),
        F.col("qty").alias("raw_qty"),
        num.cast("int").alias("quantity"),
    )


def date_format_profile(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Written forms of order and registration dates, with counts and parsed ranges."""
    values = raw_orders.select(F.lit("orders.order_date").alias("source"), F.col("order_date").alias("v")).unionByName(
        raw_customers.select(F.lit("customers.registration_date").alias("source"), F.col("registration_date").alias("v"))
    )
    classified = values.select("source", dates.date_form_class("v").alias("form"), dates.parse_multi_format_date("v").alias("d"))
    return classified.groupBy("source", "form").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("d").alias("min_date"), F.max("d").alias("max_date")
    )


def status_value_profile(raw_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per normalised status: kept orders, their silver lines and the raw spellings behind it."""
    kept = lenient_orders(raw_orders).select(
        "order_id", text.normalize_status("status").alias("status"), F.col("status").alias("raw_status")
    )
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    joined = kept.join(per_order, "order_id", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
        F.count_distinct("raw_status").cast("bigint").alias("raw_spellings"),
    )


def customer_name_collisions(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Name match keys shared by several customers, the customer orders resolve to, and its order count."""
    keyed = customers.select(text.name_match_key("name").alias("match_key"), "customer_id", "load_seq")
    shared = (
        keyed.groupBy("match_key")
        .agg(F.count(F.lit(1)).alias("customers"), F.max_by("customer_id", "load_seq").alias("chosen_customer_id"))
        .where(F.col("customers") >= 2)
    )
    orders = silver.kept_orders(raw_orders).groupBy(text.name_match_key("customer_name").alias("match_key")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return shared.join(orders, "match_key", "left").select(
        "match_key",
        F.col("customers").cast("bigint"),
        "chosen_customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


# --- the same reports stated in DuckDB SQL over the raw tables, for checking ---

_IS_INT = "regexp_full_match({x}, '[+-]?[0-9]+')"


def _int_or_null(x: str) -> str:
    return f"CASE WHEN {_IS_INT.format(x=x)} THEN TRY_CAST({x} AS BIGINT) END"


CHECK_UNIQUE_KEYS_SQL = star_query(
    """
SELECT table_name, key_column, CAST(k AS VARCHAR) AS key_value, count(*) AS occurrences FROM (
  SELECT 'stores' AS table_name, 'store_id' AS key_column, store_id AS k FROM lstores
  UNION ALL SELECT 'products', 'product_id', product_id FROM lproducts
  UNION ALL SELECT 'customers', 'customer_id', customer_id FROM lcustomers
  UNION ALL SELECT 'orders', 'order_id', order_id FROM lorders
  UNION ALL SELECT 'order_items', 'item_id', item_id FROM litems
  UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM lcustomers
  UNION ALL SELECT 'dim_product', 'product_id', product_id FROM lproducts
  UNION ALL SELECT 'dim_store', 'store_id', store_id FROM lstores
  UNION ALL SELECT 'fact_sales', 'item_id', item_id FROM litems)
GROUP BY table_name, key_column, k HAVING k IS NULL OR count(*) > 1""",
    f"""lstores AS (SELECT DISTINCT {_int_or_null('store_id')} AS store_id, {title_case('title')} AS title, city,
                   COALESCE(NULLIF(region, ''), 'West') AS region
                   FROM raw_stores WHERE store_id IS NOT NULL AND store_id <> ''),
lproducts AS (SELECT {_int_or_null('product_id')} AS product_id FROM raw_products
              WHERE product_id IS NOT NULL AND product_id <> ''),
lcustomers AS (SELECT {_int_or_null(strip('customer_id'))} AS customer_id FROM raw_customers
               WHERE customer_id IS NOT NULL AND {strip('customer_id')} <> ''),
lorders AS (SELECT {_int_or_null(strip('order_nr'))} AS order_id FROM kept_orders),
litems AS (SELECT {_int_or_null(strip('item'))} AS item_id FROM kept_items)""",
)

CHECK_FOREIGN_KEYS_SQL = sales_query(
    """
SELECT item_id, 'customer_key' AS key_column, customer_key AS key_value FROM fact_sales
  WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL SELECT item_id, 'product_key', product_key FROM fact_sales
  WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT item_id, 'store_key', store_key FROM fact_sales
  WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM dim_store)
UNION ALL SELECT item_id, 'date_key', date_key FROM fact_sales
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)"""
)

CHECK_REQUIRED_FIELDS_SQL = star_query(
    f"""
SELECT 'raw_products' AS table_name, 'title' AS column_name, load_seq FROM raw_products
  WHERE product_id IS NOT NULL AND product_id <> '' AND title IS NULL
UNION ALL SELECT 'raw_customers', 'name', load_seq FROM raw_customers
  WHERE customer_id IS NOT NULL AND {strip('customer_id')} <> '' AND name IS NULL
UNION ALL SELECT 'raw_orders', 'customer_name', load_seq FROM kept_orders WHERE customer_name IS NULL
UNION ALL SELECT 'raw_order_items', 'order_nr', load_seq FROM kept_items WHERE order_nr IS NULL"""
)


def _not_number_sql(x: str) -> str:
    return f"({strip(x)} <> '' AND TRY_CAST({strip(x)} AS DOUBLE) IS NULL)"


CHECK_VALUE_DOMAINS_SQL = star_query(
    f"""
SELECT 'raw_stores' AS table_name, 'store_id' AS column_name, load_seq, store_id AS raw_value FROM raw_stores
  WHERE store_id IS NOT NULL AND store_id <> '' AND NOT {_IS_INT.format(x='store_id')}
UNION ALL SELECT 'raw_products', 'product_id', load_seq, product_id FROM raw_products
  WHERE product_id IS NOT NULL AND product_id <> '' AND NOT {_IS_INT.format(x='product_id')}
UNION ALL SELECT 'raw_products', 'cost', load_seq, cost FROM raw_products
  WHERE product_id IS NOT NULL AND product_id <> '' AND cost <> '' AND TRY_CAST(cost AS DECIMAL(10,2)) IS NULL
UNION ALL SELECT 'raw_customers', 'customer_id', load_seq, customer_id FROM raw_customers
  WHERE customer_id IS NOT NULL AND {strip('customer_id')} <> '' AND NOT {_IS_INT.format(x=strip('customer_id'))}
UNION ALL SELECT 'raw_orders', 'order_nr', load_seq, order_nr FROM kept_orders
  WHERE NOT {_IS_INT.format(x=strip('order_nr'))}
UNION ALL SELECT 'raw_orders', 'store', load_seq, store FROM kept_orders WHERE {_not_number_sql('store')}
UNION ALL SELECT 'raw_order_items', 'item', load_seq, item FROM kept_items
  WHERE NOT {_IS_INT.format(x=strip('item'))}
UNION ALL SELECT 'raw_order_items', 'order_nr', load_seq, order_nr FROM kept_items
  WHERE order_nr IS NOT NULL AND NOT {_IS_INT.format(x=strip('order_nr'))}
UNION ALL SELECT 'raw_order_items', 'qty', load_seq, qty FROM kept_items WHERE {_not_number_sql('qty')}
UNION ALL SELECT 'raw_order_items', 'price', load_seq, price FROM kept_items
  WHERE {strip('price')} <> '' AND TRY_CAST({strip('price')} AS DECIMAL(10,2)) IS NULL"""
)

BLANK_KEY_ROWS_SQL = star_query(
    f"""
SELECT 'raw_stores' AS table_name, count(*) FILTER (WHERE store_id IS NULL OR store_id = '') AS dropped_rows,
       count(*) AS total_rows FROM raw_stores
UNION ALL SELECT 'raw_products', count(*) FILTER (WHERE product_id IS NULL OR product_id = ''), count(*) FROM raw_products
UNION ALL SELECT 'raw_customers', count(*) FILTER (WHERE customer_id IS NULL OR {strip('customer_id')} = ''), count(*)
  FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FILTER (WHERE order_nr IS NULL OR {strip('order_nr')} = ''), count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FILTER (WHERE item IS NULL OR {strip('item')} = ''), count(*)
  FROM raw_order_items"""
)

PRODUCT_TITLE_COLLISIONS_SQL = star_query(
    f"""
SELECT t.title, t.products, t.chosen_product_id, (SELECT count(*) FROM s_items i WHERE i.product_id = t.chosen_product_id) AS lines
FROM (SELECT {strip('title')} AS title, count(DISTINCT product_id) AS products,
             arg_max(product_id, load_seq) AS chosen_product_id
      FROM s_products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2) t"""
)


def _conflicts_sql(table: str, key: str, cols: list[str]) -> str:
    firsts = ", ".join(f"first({c} ORDER BY load_seq) OVER w AS f_{c}" for c in cols)
    differs = " OR ".join(f"({c} IS DISTINCT FROM f_{c})" for c in cols)
    return f"""
SELECT {key}, count(*) AS copies, min(load_seq) AS first_load_seq, bool_or({differs}) AS conflicting
FROM (SELECT *, {firsts} FROM {table} WHERE {key} IS NOT NULL AND {strip(key)} <> ''
      WINDOW w AS (PARTITION BY {key} ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
GROUP BY {key} HAVING count(*) > 1"""


DUPLICATE_ORDER_CONFLICTS_SQL = _conflicts_sql("raw_orders", "order_nr", ["customer_name", "store", "order_date", "status"])
DUPLICATE_ITEM_CONFLICTS_SQL = _conflicts_sql("raw_order_items", "item", ["order_nr", "product", "qty", "price"])

STORE_CONFLICTS_SQL = star_query(
    "SELECT store_id, count(*) AS versions FROM s_stores GROUP BY 1 HAVING count(*) > 1"
)

UNRESOLVED_ITEM_PRODUCTS_SQL = star_query(
    f"""
SELECT {blank_null('raw_product')} AS product_text, count(*) AS lines,
       CAST(sum(CAST(quantity * price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS value
FROM s_items WHERE product_id IS NULL GROUP BY 1"""
)

ORDERS_WITHOUT_ITEMS_SQL = star_query(
    "SELECT order_id, order_date, status FROM s_orders WHERE order_id NOT IN (SELECT order_id FROM s_items WHERE order_id IS NOT NULL)"
)

ORPHAN_ORDER_ITEMS_SQL = star_query(
    "SELECT item_id, order_id, price FROM s_items WHERE order_id NOT IN (SELECT order_id FROM s_orders)"
)

UNMATCHED_ORDER_CUSTOMERS_SQL = star_query("SELECT order_nr, customer_name FROM s_orders WHERE customer_id IS NULL")

LATE_ARRIVING_ORDERS_SQL = star_query(
    """
SELECT order_id, order_date, seen_max_date, CAST(seen_max_date - order_date AS INTEGER) AS days_late
FROM (SELECT order_id, order_date,
             max(order_date) OVER (ORDER BY load_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max_date
      FROM s_orders WHERE order_date IS NOT NULL)
WHERE seen_max_date - order_date > 30"""
)

QUANTITY_ANOMALIES_SQL = star_query(
    f"""
SELECT item_id, raw_qty, CAST(trunc(TRY_CAST({strip('raw_qty')} AS DOUBLE)) AS INTEGER) AS quantity FROM s_items
WHERE TRY_CAST({strip('raw_qty')} AS DOUBLE) <= 0
   OR TRY_CAST({strip('raw_qty')} AS DOUBLE) <> floor(TRY_CAST({strip('raw_qty')} AS DOUBLE))"""
)


def _form_sql(x: str) -> str:
    s = blank_null(x)
    forms = [
        ("year_month_day", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        ("day_slash_month_year", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        ("day_dot_month_year", "[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}", "%d.%m.%Y"),
    ]
    whens = " ".join(
        f"WHEN regexp_full_match({s}, '{shape}') AND year(try_strptime({s}, '{fmt}')) >= 1 THEN '{name}'"
        for name, shape, fmt in forms
    )
    return f"CASE WHEN {s} IS NULL THEN 'null' {whens} ELSE 'invalid' END"


DATE_FORMAT_PROFILE_SQL = star_query(
    f"""
SELECT source, form, count(*) AS rows, min(d) AS min_date, max(d) AS max_date FROM (
  SELECT 'orders.order_date' AS source, {_form_sql('order_date')} AS form, {parse_date('order_date')} AS d FROM raw_orders
  UNION ALL
  SELECT 'customers.registration_date', {_form_sql('registration_date')}, {parse_date('registration_date')} FROM raw_customers)
GROUP BY 1, 2"""
)

STATUS_VALUE_PROFILE_SQL = star_query(
    """
SELECT o.status, count(*) AS orders, CAST(COALESCE(sum(n.n), 0) AS BIGINT) AS lines,
       count(DISTINCT o.raw_status) AS raw_spellings
FROM s_orders o LEFT JOIN (SELECT order_id, count(*) AS n FROM s_items GROUP BY 1) n ON o.order_id = n.order_id
GROUP BY 1"""
)

CUSTOMER_NAME_COLLISIONS_SQL = star_query(
    f"""
SELECT k.match_key, k.customers, k.chosen_customer_id, COALESCE(o.orders, 0) AS orders
FROM (SELECT {name_key('name')} AS match_key, count(*) AS customers, arg_max(customer_id, load_seq) AS chosen_customer_id
      FROM s_customers GROUP BY 1 HAVING count(*) >= 2) k
LEFT JOIN (SELECT {name_key('customer_name')} AS match_key, count(*) AS orders FROM kept_orders GROUP BY 1) o
  ON k.match_key = o.match_key"""
)
