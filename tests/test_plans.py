"""Physical plans of the core jobs: JVM-side, no Cartesian products, filters pushed into the fact scan."""

import pytest

from tillstar import jobs
from tillstar.plans import reports

CORE = [
    "revenue_over_time",
    "top_products_by_region",
    "customer_value_segments",
    "top_product_pairs",
    "multi_quarter_customer_share",
    "revenue_rollup_region_store",
    "first_order_cohort_retention",
    "late_arriving_orders",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian_nodes(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_quarter_window_is_pushed_into_the_fact_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(jobs.top_products_by_region(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    fact_scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "line_total" in l]
    assert fact_scans
    pushed = fact_scans[0][fact_scans[0].find("PushedFilters"):]
    assert "GreaterThanOrEqual(date_key" in pushed and "LessThanOrEqual(date_key" in pushed
    assert "EqualTo(order_status,cancelled)" in pushed


def test_products_of_ordinary_baskets_are_paired_without_a_join(spark):
    lines = [(1, 5), (1, 3), (1, 9), (2, 3), (None, 3), (None, 5), (3, 1), (3, 2)]  # made-up orders and products
    pairs = reports.basket_pairs(spark.createDataFrame(lines, "order_id bigint, product_key bigint"), ["order_id"])
    assert sorted(map(tuple, pairs.collect())) == [(1, 3, 5), (1, 3, 9), (1, 5, 9), (3, 1, 2)]
    assert pairs._jdf.queryExecution().analyzed().toString().count("Join ") == 1  # that of very large baskets
