"""End-to-end refresh: raw exports -> bronze -> silver -> gold.

Each layer is rebuilt into a new run folder, checked, and only then made
current (``tillstar.sources.warehouse``).  A failing layer keeps its
previous tables and later layers are not run.  Rerunning starts again from
the raw exports, so an interrupted run leaves nothing to repair.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import gold, quality, silver
from tillstar.plans.catalog import LAYER_TABLES, publish_layer
from tillstar.sources.raw import RAW_TABLES, export_schema, read_csv_exports, read_exports
from tillstar.sources.warehouse import LayerRun, Warehouse

log = logging.getLogger(__name__)

ORDER_COLUMNS_OUT = silver.ORDER_COLUMNS
UNMATCHED_TABLE = "unmatched_order_customers"
MARKS_TABLE = "load_marks"


@dataclass
class LayerResult:
    layer: str
    run_id: str
    row_counts: dict[str, int] = field(default_factory=dict)


def _written(run: LayerRun, table: str, df: DataFrame) -> tuple[DataFrame, int]:
    return run.write_counted(table, df)


def _all_written(run: LayerRun, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, tuple[DataFrame, int]]:
    """Write independent tables of one run concurrently (one Spark job each) and wait for all.

    The first failure is raised once every write has finished, so the run is
    never committed with a table missing.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(lambda n=name, f=make: _written(run, n, f())) for name, make in tables.items()}
        wait(list(futures.values()))
    return {name: f.result() for name, f in futures.items()}


def spread(df: DataFrame, min_parts: int) -> DataFrame:
    """Spread a table read in fewer than ``min_parts`` splits evenly over ``min_parts`` files.

    An export that arrives as one large file would otherwise be scanned by a
    single task in every later job; one that already has many splits is
    written as it is, without a shuffle.  Hashing the unique load_seq needs
    neither a sampling pass (range partitioning) nor a local sort of all rows
    (round-robin, which sorts to stay deterministic on retries).
    """
    if df.rdd.getNumPartitions() >= min_parts:
        return df
    return df.repartition(min_parts, "load_seq")


def land_bronze(warehouse: Warehouse, raw: dict[str, DataFrame]) -> LayerResult:
    """Copy each export unchanged (same columns, values and rows, load_seq kept) into a new bronze run."""
    run = warehouse.start("bronze")
    result = LayerResult("bronze", run.run_id)
    min_parts = warehouse.spark.sparkContext.defaultParallelism

    def copy(name: str) -> DataFrame:
        schema = export_schema(name)
        return spread(raw[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), min_parts)

    written = _all_written(run, {name: (lambda n=name: copy(n)) for name in RAW_TABLES})
    for name in RAW_TABLES:
        result.row_counts[name] = written[name][1]
        log.info("bronze %s: %d rows loaded", name, result.row_counts[name])
    run.commit()
    return result


def load_marks(raw: dict[str, DataFrame]) -> DataFrame:
    """Highest ``load_seq`` of each export (NULL without rows): where the next merge begins."""
    return quality.union_all(
        [df.agg(F.lit(name).alias("table_name"), F.max("load_seq").alias("load_seq")) for name, df in raw.items()]
    )


def refresh_silver(warehouse: Warehouse, bronze: dict[str, DataFrame]) -> LayerResult:
    """Rebuild the five silver tables in dependency order; all or nothing."""
    run = warehouse.start("silver")
    result = LayerResult("silver", run.run_id)
    counts = result.row_counts

    masters = _all_written(
        run,
        {
            "stores": lambda: silver.clean_stores(bronze["raw_stores"]),
            "products": lambda: silver.clean_products(bronze["raw_products"]),
            "customers": lambda: silver.clean_customers(bronze["raw_customers"]),
        },
    )
    (stores, counts["stores"]), (products, counts["products"]), (customers, counts["customers"]) = (
        masters["stores"],
        masters["products"],
        masters["customers"],
    )
    quality.require_none(quality.key_violations(stores, "stores", "store_id"), "silver stores key")
    quality.require_none(quality.key_violations(products, "products", "product_id"), "silver products key")
    quality.require_none(quality.key_violations(customers, "customers", "customer_id"), "silver customers key")

    moves = _all_written(
        run,
        {
            "orders": lambda: silver.silver_orders_table(
                silver.resolve_orders(silver.kept_orders(bronze["raw_orders"]), customers, lookup_rows=counts["customers"])
            ),
            "order_items": lambda: silver.clean_items(
                silver.kept_items(bronze["raw_order_items"]), products, lookup_rows=counts["products"]
            ),
        },
    )
    (orders, counts["orders"]), (items, counts["order_items"]) = moves["orders"], moves["order_items"]
    quality.require_none(quality.key_violations(orders, "orders", "order_id"), "silver orders key")
    quality.require_none(quality.key_violations(items, "order_items", "item_id"), "silver order_items key")
    _, unmatched = _written(run, UNMATCHED_TABLE, silver.unmatched_customers(orders))
    log.info("silver orders: %d orders name no known customer", unmatched)

    run.write(MARKS_TABLE, load_marks(bronze))
    run.commit()
    return result


def check_references(fact: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, days: DataFrame) -> None:
    """Every key in the fact that is not NULL must have a row in its dimension."""
    dims = {"customer_key": customers, "product_key": products, "store_key": stores, "date_key": days}
    references = [quality.missing_references(fact, key, dim, key) for key, dim in dims.items()]
    quality.require_none(quality.union_all(references), "gold fact_sales references")


def refresh_gold(warehouse: Warehouse, as_of: dt.date | None = None) -> LayerResult:
    """Rebuild the four dimensions and the fact from the current silver run; all or nothing."""
    spark = warehouse.spark
    source = warehouse.current_run("silver")
    s = {t: warehouse.read("silver", t, source) for t in LAYER_TABLES["silver"]}
    n = {t: df.count() for t, df in s.items()}
    run = warehouse.start("gold")
    result = LayerResult("gold", run.run_id)
    counts = result.row_counts

    dims = _all_written(
        run,
        {
            "dim_customer": lambda: gold.dim_customer(s["customers"], n["customers"]),
            "dim_product": lambda: gold.dim_product(s["products"], n["products"]),
            "dim_store": lambda: gold.dim_store(s["stores"], n["stores"]),
            "dim_date": lambda: gold.dim_date(spark, s["orders"], as_of),
        },
    )
    (dc, counts["dim_customer"]), (dp, counts["dim_product"]) = dims["dim_customer"], dims["dim_product"]
    (ds, counts["dim_store"]), (dd, counts["dim_date"]) = dims["dim_store"], dims["dim_date"]

    keyed_orders = gold.order_keys(
        s["orders"],
        dc,
        ds,
        dd,
        customer_rows=counts["dim_customer"],
        store_rows=counts["dim_store"],
        date_rows=counts["dim_date"],
    )
    fact, counts["fact_sales"] = _written(
        run,
        "fact_sales",
        gold.fact_sales(
            s["order_items"],
            keyed_orders,
            dp,
            item_rows=n["order_items"],
            product_rows=counts["dim_product"],
            order_rows=n["orders"],
        ),
    )

    key_checks = [
        quality.key_violations(df.select(key), table, key)
        for table, df, keys in [
            ("dim_customer", dc, ["customer_key", "customer_id"]),
            ("dim_product", dp, ["product_key", "product_id"]),
            ("dim_store", ds, ["store_key", "store_id"]),
            ("dim_date", dd, ["date_key", "full_date"]),
            ("fact_sales", fact, ["sales_key", "item_id"]),
        ]
        for key in keys
    ]
    quality.require_none(quality.union_all(key_checks), "gold keys")
    check_references(fact, dc, dp, ds, dd)

    run.commit()
    return result


def run_bronze(spark: SparkSession, raw_dir: str, warehouse: Warehouse) -> LayerResult:
    """Create the layers if absent and land the raw exports as bronze."""
    warehouse.create_layers()
    return land_bronze(warehouse, read_exports(spark, raw_dir))


def bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The current bronze copies, read with each export's fixed schema."""
    return {
        name: warehouse.spark.read.schema(export_schema(name)).parquet(warehouse.path("bronze", name))
        for name in RAW_TABLES
    }


def build_layers(
    warehouse: Warehouse, raw: dict[str, DataFrame], as_of: dt.date | None = None, publish: str | None = ""
) -> list[LayerResult]:
    """Raw exports to bronze, silver and gold in one run; stops at the first failing layer.

    Each layer is published in the catalog as soon as it is current, in
    databases whose names begin with ``publish``; None publishes nothing.
    """
    warehouse.create_layers()
    results = []
    for refresh in (
        lambda: land_bronze(warehouse, raw),
        lambda: refresh_silver(warehouse, bronze_tables(warehouse)),
        lambda: refresh_gold(warehouse, as_of),
    ):
        results.append(refresh())
        if publish is not None:
            publish_layer(warehouse, results[-1].layer, publish)
    return results


def run_star_schema(
    spark: SparkSession, raw_dir: str, warehouse: Warehouse, as_of: dt.date | None = None, csv: bool = False, prefix: str = ""
) -> list[LayerResult]:
    """Build and publish all layers from a folder of exports (Parquet, or CSV)."""
    return build_layers(warehouse, (read_csv_exports if csv else read_exports)(spark, raw_dir), as_of, prefix)


def layer_report(warehouse: Warehouse, results: list[LayerResult]) -> DataFrame:
    """One row per written table (layer, table_name, row_count), counted on the stored tables."""
    parts = [
        warehouse.read(r.layer, t, r.run_id).agg(
            F.lit(r.layer).alias("layer"),
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
        )
        for r in results
        for t in r.row_counts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
