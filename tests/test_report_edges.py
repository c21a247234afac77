"""Edge cases of the core reports on small star tables built here (made-up products and customers)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions import numbers
from tillstar.plans import analytics, gold, reports

FACT = (
    "sales_key bigint, order_id bigint, item_id bigint, customer_key bigint, product_key bigint, "
    "store_key bigint, date_key bigint, order_status string, quantity int, unit_price decimal(10,2), "
    "line_total decimal(10,2)"
)


def calendar(spark, first=dt.date(2024, 1, 1), last=dt.date(2025, 6, 30)):
    orders = spark.createDataFrame([(first,), (last,)], "order_date date")
    return gold.dim_date(spark, orders)


def key_of(cal, day):
    return cal.where(cal.full_date == day).first().date_key


def dims(spark, n_products=8, n_customers=8):
    products = spark.createDataFrame(
        [(i, 100 + i, f"P{i}", "C", Decimal("1.00")) for i in range(1, n_products + 1)],
        "product_key bigint, product_id bigint, product_title string, category string, unit_cost decimal(10,2)",
    )
    stores = spark.createDataFrame([(1, 1, "S1", "X", "R1")], "store_key bigint, store_id bigint, store_title string, city string, region string")
    customers = spark.createDataFrame(
        [(i, i, f"N{i}", None, None, None) for i in range(1, n_customers + 1)],
        "customer_key bigint, customer_id bigint, full_name string, city string, customer_type string, registration_date date",
    )
    return products, stores, customers


def fact(spark, rows):
    """rows: (order_id, customer_key, product_key, date_key, status, line_total)."""
    full = [
        (i + 1, o, 1000 + i, c, p, 1, d, s, 1, t, t) for i, (o, c, p, d, s, t) in enumerate(rows)
    ]
    return spark.createDataFrame(full, FACT)


def test_cancelled_latest_sale_still_moves_the_window_and_ties_at_rank_five(spark):
    cal = calendar(spark)
    products, stores, _ = dims(spark)
    q4 = key_of(cal, dt.date(2024, 11, 15))
    revenue = [50, 40, 30, 20, 10, 10, 5]  # seven products, two tied at rank 5
    rows = [(i + 1, 1, i + 1, q4, "completed", Decimal(v)) for i, v in enumerate(revenue)]
    rows.append((99, 1, 8, key_of(cal, dt.date(2025, 1, 3)), "cancelled", Decimal("1")))
    got = reports.top_products_by_region(fact(spark, rows), cal, products, stores).collect()
    assert [r.product_title for r in got][:4] == ["P1", "P2", "P3", "P4"]
    assert len(got) == 6 and {r.product_title for r in got[4:]} == {"P5", "P6"}


def test_all_null_revenue_ranks_first_and_is_high_value(spark):
    cal = calendar(spark)
    products, stores, customers = dims(spark)
    d = key_of(cal, dt.date(2024, 11, 15))
    rows = [(1, 1, 1, d, "completed", None), (2, 2, 2, d, "completed", Decimal("9")), (3, 3, 3, d, "shipped", Decimal("5"))]
    rows.append((4, 4, 4, key_of(cal, dt.date(2025, 1, 3)), "completed", Decimal("1")))
    top = reports.top_products_by_region(fact(spark, rows), cal, products, stores).collect()
    assert top[0].product_title == "P1" and top[0].revenue is None
    seg = {r.customer_key: r.segment for r in reports.customer_value_segments(fact(spark, rows), cal, customers).collect()}
    assert seg[1] == "High Value"


def test_trailing_twelve_months_bound_and_tile_sizes(spark):
    cal = calendar(spark)
    _, _, customers = dims(spark)
    anchor = dt.date(2025, 3, 31)
    rows = [(c, c, 1, key_of(cal, anchor), "completed", Decimal(10 * c)) for c in range(1, 7)]
    rows.append((7, 7, 1, key_of(cal, dt.date(2024, 3, 31)), "completed", Decimal("1")))  # exactly 12 months before
    rows.append((8, 8, 1, key_of(cal, dt.date(2024, 3, 30)), "completed", Decimal("1")))  # a day earlier
    got = reports.customer_value_segments(fact(spark, rows), cal, customers).collect()
    keys = {r.customer_key for r in got}
    assert 7 in keys and 8 not in keys
    sizes = [sum(r.segment == s for r in got) for s in ["High Value", "Mid Value", "Low Value"]]
    assert sizes == [3, 2, 2]
    two = reports.customer_value_segments(fact(spark, rows[:2]), cal, customers).collect()
    assert sorted(r.segment for r in two) == ["High Value", "Mid Value"]


def test_repeated_product_counts_one_pair_and_quarters_of_two_years(spark):
    cal = calendar(spark)
    products, _, _ = dims(spark)
    d1, d2 = key_of(cal, dt.date(2024, 2, 1)), key_of(cal, dt.date(2025, 2, 1))
    rows = [(1, 1, 1, d1, "completed", Decimal("1")), (1, 1, 1, d1, "completed", Decimal("1")), (1, 1, 2, d1, "completed", Decimal("1"))]
    rows.append((2, 1, 3, d2, "returned", Decimal("1")))
    rows.append((3, 2, 3, d2, None, Decimal("1")))
    pairs = [tuple(r) for r in reports.top_product_pairs(fact(spark, rows), products).collect()]
    assert pairs == [("P1", "P2", 1)]
    share = reports.multi_quarter_customer_share(fact(spark, rows), cal).first()
    assert (share.multi_quarter, share.total, share.pct_multi_quarter) == (1, 1, Decimal("100.00"))


def test_calendar_without_dated_orders_is_the_as_of_day(spark):
    orders = spark.createDataFrame([(None,)], "order_date date")
    cal = gold.dim_date(spark, orders, as_of=dt.date(2026, 5, 4)).collect()
    assert [(r.date_key, r.full_date, r.day_of_week) for r in cal] == [(1, dt.date(2026, 5, 4), "Monday")]


def test_empty_share_is_null_not_a_division_error(spark):
    cal = calendar(spark)
    share = reports.multi_quarter_customer_share(fact(spark, [(1, None, 1, 1, "completed", Decimal("1"))]), cal).first()
    assert (share.multi_quarter, share.total, share.pct_multi_quarter) == (0, 0, None)


def test_pairs_by_region_count_orders_once(spark):
    cal = calendar(spark)
    products, stores, _ = dims(spark)
    d = key_of(cal, dt.date(2024, 11, 15))
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1)]
    rows = [(order, 1, product, d, "completed", Decimal("1")) for order, product in lines]
    got = analytics.top_product_pairs_by_region(fact(spark, rows), products, stores).collect()
    assert [(r.region, r.product_a, r.product_b, r.pair_count) for r in got] == [
        ("R1", "P1", "P2", 2), ("R1", "P1", "P3", 1), ("R1", "P2", "P3", 1)
    ]


def test_refresh_publishes_the_revenue_view(spark, sf001):
    rows = jobs.revenue_over_time(spark, sf001).collect()
    assert sorted(spark.table("gold.v_revenue_over_time").collect()) == sorted(rows)


def test_numbers_with_letters_are_not_numbers(spark):
    # Made-up quantities as a damaged export could hold them.
    texts = spark.createDataFrame([("12f",), ("12d",), ("NaN",), ("Infinity",), ("2.0",), ("-1",)], "x string")
    assert [r[0] for r in texts.select(numbers.try_number("x")).collect()] == [None, None, None, None, 2.0, -1.0]
    assert spark.range(1).select(numbers.try_int(F.lit("12\n"), strip=False)).first()[0] is None
