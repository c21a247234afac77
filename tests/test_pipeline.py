import datetime as dt
from decimal import Decimal

import pytest
from rawdata import small_exports, write_exports

from tillstar.plans import pipeline, reports
from tillstar.plans.star import build_star
from tillstar.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    raw = write_exports(spark, str(tmp_path_factory.mktemp("raw")), small_exports())
    root = str(tmp_path_factory.mktemp("wh"))
    return raw, build_star(spark, raw, root)


def test_silver_rules_on_dirty_rows(small):
    _, star = small
    stores = {r.store_id: r for r in star.silver("stores").collect()}
    assert sorted(stores) == [1, 2, 3]
    assert stores[2].title == "O'Neil-Mart Outlet" and stores[3].region == "West"
    customers = {r.customer_id: r for r in star.silver("customers").collect()}
    assert sorted(customers) == [1, 2, 3, 4]
    assert customers[2].city is None and customers[2].customer_type == "Private"
    assert customers[2].registration_date == dt.date(2024, 3, 5) and customers[4].registration_date is None
    orders = {r.order_id: r for r in star.silver("orders").collect()}
    assert sorted(orders) == [1001, 1002, 1003, 1004, 1005, 1006]
    assert (orders[1001].customer_id, orders[1001].store_id, orders[1001].status) == (1, 1, "completed")
    assert orders[1002].customer_id == 3 and orders[1003].customer_id == 4 and orders[1004].customer_id is None
    assert orders[1006].order_date is None
    items = {r.item_id: r for r in star.silver("order_items").collect()}
    assert sorted(items) == list(range(5001, 5010))
    assert items[5001].product_id == 104 and items[5001].quantity == 2
    assert items[5002].product_id == 102 and items[5002].quantity == 1
    assert items[5003].price == Decimal("2.68") and items[5004].product_id is None
    assert items[5005].quantity == 2 and items[5006].quantity == -1 and items[5007].price is None


def test_unmatched_customers_report(small):
    _, star = small
    assert [tuple(r) for r in star.silver("unmatched_order_customers").collect()] == [("1004", "Unknown Person")]


def test_star_keys_and_fact(small):
    _, star = small
    assert [r.customer_key for r in star.dim_customer.orderBy("customer_id").collect()] == [1, 2, 3, 4]
    cal = star.dim_date.orderBy("date_key").collect()
    assert len(cal) == 84 and cal[0].full_date == dt.date(2024, 1, 10) and cal[0].date_key == 1
    assert cal[0].month_name == "January" and cal[0].day_of_week == "Wednesday"
    fact = {r.item_id: r for r in star.fact.collect()}
    assert [fact[i].sales_key for i in range(5001, 5010)] == list(range(1, 10))
    orphan = fact[5007]
    assert orphan.order_status is None and orphan.customer_key is None and orphan.date_key is None
    assert orphan.product_key == 4 and orphan.line_total is None
    assert fact[5006].line_total == Decimal("-4.99")


def test_core_reports_on_small_star(small):
    _, star = small
    monthly = [(r.month_start, r.revenue) for r in reports.revenue_over_time(star.fact, star.dim_date).collect()]
    assert monthly == [(dt.date(2024, 1, 1), Decimal("28.46")), (dt.date(2024, 4, 1), Decimal("17.49"))]
    top = [tuple(r) for r in reports.top_products_by_region(star.fact, star.dim_date, star.dim_product, star.dim_store).collect()]
    assert top == [
        ("North", "  Stapler  ", Decimal("12.50")),
        ("North", "Paper A4", Decimal("9.98")),
        ("South", "Paper A4", Decimal("2.68")),
    ]
    share = reports.multi_quarter_customer_share(star.fact, star.dim_date).first()
    assert (share.multi_quarter, share.total, share.pct_multi_quarter) == (1, 2, Decimal("50.00"))


def test_rebuild_gives_identical_tables(spark, small, tmp_path):
    raw, star = small
    again = build_star(spark, raw, str(tmp_path / "wh2"))
    for layer, table in [("silver", "orders"), ("gold", "fact_sales"), ("gold", "dim_customer")]:
        a = star.warehouse.read(layer, table)
        b = again.warehouse.read(layer, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failing_layer_keeps_previous_tables(spark, small, tmp_path):
    raw, star = small
    root = str(tmp_path / "wh")
    good = build_star(spark, raw, root)
    before = good.warehouse.current_run("silver")
    bad_rows = small_exports()
    bad_rows["raw_stores"].append(("1", "Nordhafen Depot", "Elsewhere", "North", 9))
    bad = write_exports(spark, str(tmp_path / "bad"), bad_rows)
    with pytest.raises(Exception, match="silver stores key"):
        build_star(spark, bad, root)
    assert Warehouse(spark, root).current_run("silver") == before


@pytest.mark.parametrize(
    "table,row,message",
    [
        ("raw_products", ("105", None, "Paper", "1", 9), "product title is NULL"),
        ("raw_customers", ("9", None, None, None, None, 9), "customer name is NULL"),
        ("raw_orders", ("1007", None, "1", "2024-01-01", "completed", 9), "order has no customer name"),
        ("raw_orders", ("12.0", "Ada Lind", "1", "2024-01-01", "completed", 9), "order_nr is not an integer"),
        ("raw_order_items", ("5010", None, "Paper A4", "1", "1", 20), "order line has no order number"),
        ("raw_order_items", ("5011", "1001", "Paper A4", "two", "1", 21), "qty is not a number"),
        ("raw_products", ("101", "Paper A4 again", "Paper", "1", 9), "silver products key"),
        ("raw_orders", ("01001", "Ada Lind", "1", "2024-01-01", "completed", 9), "silver orders key"),
    ],
)
def test_layer_rules_that_stop_the_build(spark, tmp_path, table, row, message):
    rows = small_exports()
    rows[table].append(row)
    raw = write_exports(spark, str(tmp_path / "raw"), rows)
    with pytest.raises(Exception, match=message):
        build_star(spark, raw, str(tmp_path / "wh"))


def test_catalog_tables_and_view(spark, small):
    _, star = small
    for layer in ("bronze", "silver", "gold"):
        pipeline.publish_layer(star.warehouse, layer, "t_")
    got = spark.sql("SELECT month_start, revenue FROM t_gold.v_revenue_over_time ORDER BY month_start").collect()
    assert [r.revenue for r in got] == [Decimal("28.46"), Decimal("17.49")]
    assert spark.table("t_silver.orders").count() == 6


def test_build_without_broadcasts_gives_the_same_star(spark, small, tmp_path, monkeypatch):
    from tillstar.operators import linking

    raw, star = small
    monkeypatch.setattr(linking, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(linking, "MAX_HOT_KEYS", 3)
    shuffled = build_star(spark, raw, str(tmp_path / "wh"))
    for layer, table in [("silver", "orders"), ("silver", "order_items"), ("gold", "fact_sales")]:
        a, b = star.warehouse.read(layer, table), shuffled.warehouse.read(layer, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_view_follows_a_replaced_gold_layer(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = build_star(spark, write_exports(spark, str(tmp_path / "a"), small_exports()), root)
    for layer in ("bronze", "silver", "gold"):
        pipeline.publish_layer(first.warehouse, layer, "v_")
    before = spark.sql("SELECT sum(revenue) AS r FROM v_gold.v_revenue_over_time").first().r
    rows = small_exports()
    # one more completed order with one line of 10.00, made up for the test
    rows["raw_orders"].append(("1010", "Ada Lind", "1", "2024-04-02", "completed", 20))
    rows["raw_order_items"].append(("5020", "1010", "Paper A4", "1", "10.00", 30))
    second = build_star(spark, write_exports(spark, str(tmp_path / "b"), rows), root)
    for layer in ("bronze", "silver", "gold"):
        pipeline.publish_layer(second.warehouse, layer, "v_")
    after = spark.sql("SELECT sum(revenue) AS r FROM v_gold.v_revenue_over_time").first().r
    assert after - before == Decimal("10.00")


def test_partition_count_does_not_change_the_tables(spark, small, tmp_path):
    raw, star = small
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = build_star(spark, raw, str(tmp_path / "wh"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for layer, table in [("silver", "stores"), ("silver", "orders"), ("gold", "dim_customer"), ("gold", "dim_date"), ("gold", "fact_sales")]:
        a, b = star.warehouse.read(layer, table), other.warehouse.read(layer, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
