"""Reconciliation, suggestions and recommendations on rows built here; names and products are made up."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from rawdata import small_exports, write_exports
from test_report_edges import calendar, dims, fact, key_of

from tillstar import jobs
from tillstar.plans import analytics, reconciliation, suggestions
from tillstar.plans.star import star_for


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("raw")), small_exports())


def test_every_exported_line_is_accounted_for(spark, raw):
    star = star_for(spark, raw)
    traced = reconciliation.traced_lines(star.bronze("raw_order_items"), star.silver("order_items"), star.fact, star.silver("orders"))
    assert {r.load_seq: r.outcome for r in traced.collect()} == {
        1: "reported", 2: "reported", 3: "reported", 4: "reported", 5: "cancelled", 6: "no_status",
        7: "no_order", 8: "repeated", 9: "reported", 10: "reported", 11: "blank_item",
    }
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.order_line_reconciliation(spark, raw).collect()}
    assert rows["repeated", None, None, None] == (1, None) and rows["no_order", False, True, False] == (1, None)
    assert sum(r[0] for r in rows.values()) == 11


def test_view_follows_a_second_refresh_and_restated_months(spark, raw):
    want = sorted(jobs.revenue_over_time(spark, raw).collect())
    assert sorted(jobs.revenue_over_time_view(spark, raw, cut=0).collect()) == want
    got = {r.month_start.month: tuple(r)[1:] for r in jobs.restated_revenue_by_month(spark, raw, share=0.4).collect()}
    # The delivery holds the last three orders and the last four lines, with 12.50 and 4.99 of order 1005.
    assert got == {1: (Decimal("28.46"), Decimal("28.46"), 4, 0, 0), 4: (None, Decimal("17.49"), 0, 0, 2)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_names_that_share_several_pieces_are_paired_once(spark, distance):
    names, keys = ["abcdefghi", "abcdefghx", "aaaaaaaaa", "a", ""], ["abcdefghi", "abcdefgh", "xabcdefghi", "aaaaaaaa", "b", "unlike them all"]
    found = suggestions.near_pairs(
        spark.createDataFrame([(k,) for k in keys], "match_key string"), spark.createDataFrame([(n,) for n in names], "name string"), distance
    )
    want = [(k, edits(k, n), n) for k in keys for n in names if edits(k, n) <= distance]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    grouped = found.groupBy("match_key").count()
    assert "keys=[match_key, name]" not in re.sub(r"#\d+", "", grouped._jdf.queryExecution().toString())  # no shuffle of pairs


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_suggested_customers_equal_a_comparison_with_everyone(spark, distance):
    names = ["ada lind", "ada lint", "a", "", "kim lee", "kim leee", "özzoe", "aaaaaa", "abababab", "x" * 300]
    keys = ["ada lin", "da lind", "b", "kin le", "ozzoe", "aaaa", "babababa", "x" * 298 + "yy", "nobody at all", "ab", "lind ad"]
    customers = spark.createDataFrame([(i, n, i) for i, n in enumerate([*names, "Lind ADA"])], "customer_id bigint, name string, load_seq bigint")
    orders = spark.createDataFrame([(k, None) for k in [*keys, keys[0]]] + [("ada lind", 1)], "match_key string, customer_id bigint")
    people = [*names, "ada lind"]
    want = set()
    for key in keys:
        near = [(edits(key, n), i) for i, n in enumerate(people)]
        least = min(near)[0]
        if least <= distance:
            ids = [i for d, i in near if d == least]
            want.add((key, max(ids), least, len(ids), 1 + (key == keys[0])))
    assert set(map(tuple, suggestions.unmatched_customer_suggestions(orders, customers, distance).collect())) == want


def test_top_products_per_quarter_and_repeat_share_by_type(spark):
    cal = calendar(spark)
    products, stores, customers = dims(spark)
    q1, q2 = (key_of(cal, dt.date(2024, month, 15)) for month in (2, 5))
    rows = [(1, 1, 1, q1, "completed", Decimal("5")), (2, 1, 2, q1, "completed", Decimal("5")), (3, 1, 3, q1, "completed", Decimal("4"))]
    rows += [(4, 1, 1, q2, "completed", Decimal("1")), (5, 2, 2, q2, "cancelled", Decimal("9")), (6, 3, 2, q2, "completed", None)]
    got = analytics.top_products_by_region_per_quarter(fact(spark, rows), cal, products, stores, k=2).collect()
    assert sorted((r.quarter, r.product_title, r.rnk) for r in got) == [(1, "P1", 1), (1, "P2", 1), (2, "P1", 2), (2, "P2", 1)]
    share = analytics.multi_quarter_share_by_customer_type(fact(spark, rows), cal, customers).collect()
    assert [tuple(r) for r in share] == [(None, 1, 2, Decimal("50.00"))]
