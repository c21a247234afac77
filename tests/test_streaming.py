"""Streaming landing equals the batch builds, also across restarts."""

import os

import pytest
from rawdata import small_exports, write_exports

from tillstar.plans import gold, silver
from tillstar.plans.star import build_star
from tillstar.sources.raw import export_schema
from tillstar.sources.warehouse import AppendOnlyTable
from tillstar.streaming import jobs as streaming
from tillstar.streaming.stateful import first_copy_lander


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    raw = write_exports(spark, str(tmp_path_factory.mktemp("raw")), small_exports())
    return raw, build_star(spark, raw, str(tmp_path_factory.mktemp("wh")))


def drop_files(spark, folder, name, rows, first, last):
    """Write the export rows whose load_seq lies in [first, last] as one arriving file."""
    part = [r for r in rows if first <= r[-1] <= last]
    spark.createDataFrame(part, export_schema(name)).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{first:04d}"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_keeps_first_copies_across_batches_and_restarts(spark, small, tmp_path):
    _, star = small
    rows = small_exports()["raw_order_items"]
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop_files(spark, src, "raw_order_items", rows, 1, 4)
    streaming.land_order_items(spark, src, star.silver("products"), sink, ckpt).awaitTermination()
    assert streaming.landed_lines(spark, sink).count() == 4
    # the rest arrives later, including a changed copy of line 5001 (load_seq 8): the first copy stays
    drop_files(spark, src, "raw_order_items", rows, 5, 8)
    drop_files(spark, src, "raw_order_items", rows, 9, 11)
    streaming.land_order_items(spark, src, star.silver("products"), sink, ckpt).awaitTermination()
    expected = star.silver("order_items").select(*silver.ITEM_COLUMNS)
    assert rows_of(streaming.landed_lines(spark, sink)) == rows_of(expected)
    # a restart with nothing new repeats nothing
    streaming.land_order_items(spark, src, star.silver("products"), sink, ckpt).awaitTermination()
    assert streaming.landed_lines(spark, sink).count() == expected.count()


def test_first_copies_land_once_for_repeated_and_later_batches(spark, tmp_path):
    schema, sink = "k string, v string, load_seq bigint", str(tmp_path / "out")
    land = first_copy_lander("k", sink, lambda kept: kept.select("k", "v"))
    first = spark.createDataFrame([("7", "a", 3), ("7", "b", 1), ("8", "c", 2), (None, "d", 4)], schema)
    later = spark.createDataFrame([("8", "e", 5), ("9", "f", 6)], schema)
    for number, batch in ((0, first), (0, first), (1, later), (1, later)):
        land(batch, number)
    assert rows_of(spark.read.parquet(sink).select("k", "v")) == [("7", "b"), ("8", "c"), ("9", "f")]


def test_batch_stopped_before_it_was_published_lands_when_run_again(spark, tmp_path):
    sink = str(tmp_path / "out")
    batch = spark.createDataFrame([("7", "a", 1)], "k string, v string, load_seq bigint")

    def fail(kept):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        first_copy_lander("k", sink, fail)(batch, 0)
    first_copy_lander("k", sink, lambda kept: kept)(batch, 0)
    assert rows_of(spark.read.parquet(sink).select("k", "v")) == [("7", "a")]


def test_streaming_revenue_and_alerts(spark, small, tmp_path):
    _, star = small
    exports = small_exports()
    items_src, lines = str(tmp_path / "items"), str(tmp_path / "lines")
    drop_files(spark, items_src, "raw_order_items", exports["raw_order_items"], 1, 11)
    streaming.land_order_items(spark, items_src, star.silver("products"), lines, str(tmp_path / "c1")).awaitTermination()
    keyed = gold.order_keys(star.silver("orders"), star.dim_customer, star.dim_store, star.dim_date)
    snaps = AppendOnlyTable(spark, str(tmp_path / "monthly"))
    streaming.revenue_by_month_stream(spark, lines, keyed, star.dim_date, snaps, str(tmp_path / "c2")).awaitTermination()
    got = streaming.latest_snapshot(snaps, "year int, quarter int, month int, month_start date, revenue decimal(20,2)")
    assert sorted((str(r.month_start), str(r.revenue)) for r in got.collect()) == [
        ("2024-01-01", "28.46"), ("2024-04-01", "17.49")
    ]
    orders_src, alerts = str(tmp_path / "orders"), str(tmp_path / "alerts")
    drop_files(spark, orders_src, "raw_orders", exports["raw_orders"], 1, 4)
    drop_files(spark, orders_src, "raw_orders", exports["raw_orders"], 5, 8)
    streaming.unmatched_customer_alerts(spark, orders_src, star.silver("customers"), alerts, str(tmp_path / "c3")).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(alerts).select("order_nr", "customer_name").collect()] == [("1004", "Unknown Person")]
