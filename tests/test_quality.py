import os

from rawdata import small_exports, write_exports

from tillstar import jobs
from tillstar.plans import data_quality
from tillstar.sources.raw import read_exports


def test_raw_reports_on_small_exports(spark, tmp_path):
    raw = read_exports(spark, write_exports(spark, str(tmp_path / "raw"), small_exports()))
    blank = {r.table_name: (r.dropped_rows, r.total_rows) for r in data_quality.blank_key_rows(raw).collect()}
    assert blank == {
        "raw_stores": (2, 6), "raw_products": (1, 5), "raw_customers": (1, 5), "raw_orders": (1, 8), "raw_order_items": (1, 11)
    }
    dup = {r.order_nr: (r.copies, r.first_load_seq, r.conflicting) for r in data_quality.duplicate_order_conflicts(raw["raw_orders"]).collect()}
    assert dup == {"1001": (2, 1, True)}
    items = {r.item: r.conflicting for r in data_quality.duplicate_item_conflicts(raw["raw_order_items"]).collect()}
    assert items == {"5001": True}
    anomalies = {r.item_id: (r.raw_qty, r.quantity) for r in data_quality.quantity_anomalies(raw["raw_order_items"]).collect()}
    assert anomalies == {5005: ("2.9", 2), 5006: ("-1.0", -1), 5007: ("0", 0)}
    assert data_quality.required_field_violations(raw).count() == 0
    assert data_quality.value_domain_violations(raw).count() == 0
    assert data_quality.store_conflicts(raw["raw_stores"]).count() == 0


def test_odd_exports_stop_silver_but_not_the_raw_reports(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    required = jobs.check_required_fields(spark, odd)
    tables = {r.table_name for r in required.collect()}
    assert {"raw_products", "raw_customers", "raw_order_items"} <= tables
    assert jobs.blank_key_rows(spark, odd).count() == 5
    try:
        jobs.silver_orders(spark, odd).count()
    except Exception as exc:
        assert "NULL" in str(exc) or "name" in str(exc)
    else:
        raise AssertionError("silver should not build on exports with missing required fields")
