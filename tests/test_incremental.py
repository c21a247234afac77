"""A delivery merged into a stored star gives the star of a full refresh."""

import pytest
from rawdata import small_exports, write_exports

from tillstar import jobs
from tillstar.plans import pipeline
from tillstar.plans.star import build_star


def exports():
    """Made-up exports in which late rows change links that earlier ones had."""
    rows = small_exports()
    rows["raw_customers"].append(("5", "LIND Ada", None, None, None, 6))  # takes over Ada Lind's orders
    rows["raw_customers"].append(("6", "Person Unknown", None, None, None, 7))  # an order has been waiting for this one
    rows["raw_products"].append(("105", "Stapler", "Tools", "12", 6))
    rows["raw_stores"].append(("4", "späti", "Ort", "North", 7))
    rows["raw_orders"] += [("1007", "Kim Lee", "4", "2023-12-30", "completed", 9), ("9999", "nobody", "4", "2024-05-01", "completed", 10)]
    return rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    raw = write_exports(spark, str(tmp_path_factory.mktemp("raw")), exports())
    return raw, build_star(spark, raw, str(tmp_path_factory.mktemp("wh")))


def test_order_merge_equals_full_build(spark, full):
    raw, star = full
    want = rows_of(star.silver("orders").select(*pipeline.ORDER_COLUMNS_OUT))
    for cut in (1, 6):
        assert rows_of(jobs.silver_orders_incremental_merge(spark, raw, cut)) == want
