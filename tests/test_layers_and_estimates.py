"""Layer reports, and the approximate and model jobs checked against exact answers or held-out data."""

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans import reports
from tillstar.plans.star import star_for
from tillstar.sources.raw import RAW_TABLES, read_export


def test_bronze_counts_equal_raw_counts(spark, sf001):
    got = {r.table_name: r.rows_loaded for r in jobs.bronze_landing(spark, sf001).collect()}
    assert got == {t: read_export(spark, sf001, t).count() for t in RAW_TABLES}


def test_layer_reports(spark, sf001):
    full = jobs.star_schema_refresh(spark, sf001).collect()
    assert {(r.layer, r.table_name) for r in full} >= {("silver", "orders"), ("gold", "fact_sales"), ("bronze", "raw_orders")}
    silver = {r.table_name: r.row_count for r in jobs.silver_refresh(spark, sf001).collect()}
    gold = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, sf001).collect()}
    assert gold["fact_sales"] == silver["order_items"]
    assert gold["dim_customer"] == silver["customers"]


def test_revenue_view_sums_to_active_dated_total(spark, sf001):
    s = star_for(spark, sf001)
    monthly = reports.revenue_over_time(s.fact, s.dim_date).agg(F.sum("revenue")).first()[0]
    total = reports.with_calendar(reports.active(s.fact), s.dim_date).agg(F.sum("line_total")).first()[0]
    assert monthly == total


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    s = star_for(spark, sf001)
    exact = {
        r.month_start: r.n
        for r in reports.with_calendar(reports.active(s.fact).where(F.col("customer_key").isNotNull()), s.dim_date)
        .groupBy("month_start").agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    approx = {r.month_start: r.customers for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(5, 0.05 * n)


def test_approx_top_products_close_to_exact(spark, sf001):
    s = star_for(spark, sf001)
    lines = reports.active(s.fact).where(F.col("product_key").isNotNull())
    total = lines.count()
    exact = {
        r.product_title: r.n
        for r in lines.join(s.dim_product, "product_key").groupBy("product_title").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.product_title: r.lines for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 20
    for title, n in exact.items():
        if n > 0.01 * total:
            assert title in got
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.001 * total


def test_rfm_clusters_cover_every_buying_customer(spark, sf001):
    out = jobs.customer_rfm_clusters(spark, sf001)
    s = star_for(spark, sf001)
    buyers = reports.with_calendar(reports.active(s.fact).where(F.col("customer_key").isNotNull()), s.dim_date)
    assert out.count() == buyers.select("customer_key").distinct().count()
    assert {r.cluster for r in out.select("cluster").distinct().collect()} == {0, 1, 2, 3}
