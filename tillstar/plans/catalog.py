"""The layers' tables in Spark's catalog, under names that stay the same from refresh to refresh.

Each layer is a database.  A table's name points at the folder of one run of
its layer; a refresh moves it to the new run's folder in one step, so readers
find the old rows or the new ones and never miss the table.  The monthly
revenue view reads the gold tables by name and follows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import gold
from tillstar.sources.raw import RAW_TABLES
from tillstar.sources.warehouse import Warehouse

LAYER_TABLES = {
    "bronze": list(RAW_TABLES),
    "silver": ["stores", "products", "customers", "orders", "order_items"],
    "gold": ["dim_customer", "dim_product", "dim_store", "dim_date", "fact_sales"],
}
REVENUE_VIEW = "v_revenue_over_time"


def publish_layer(warehouse: Warehouse, layer: str, prefix: str = "", run: str | None = None) -> None:
    """Point the names ``<prefix><layer>.*`` at a run of the layer, by default its current one.

    The tables of a layer move one after another.  Publishing gold also
    creates or replaces the monthly revenue view beside its tables.
    """
    spark, run = warehouse.spark, run or warehouse.current_run(layer)
    database = f"`{prefix}{layer}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in LAYER_TABLES[layer]:
        name, path = f"{database}.`{table}`", warehouse.path(layer, table, run)
        schema = warehouse.read(layer, table, run).schema
        if spark.catalog.tableExists(name):
            if spark.table(name).schema == schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                spark.catalog.refreshTable(name)
                continue
            spark.sql(f"DROP TABLE {name}")  # written by a version of this library with other columns
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    if layer == "gold":
        tables = (f"{database}.`{t}`" for t in ("fact_sales", "dim_date"))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{REVENUE_VIEW} AS {gold.revenue_view_sql(*tables)}")


def published(spark: SparkSession, prefix: str = "") -> DataFrame:
    """What a reader finds in the three databases: layer, name, kind ('table' or 'view') and rows read by that name."""
    found = [
        (layer, table.name, "view" if table.tableType == "VIEW" else "table")
        for layer in LAYER_TABLES
        for table in spark.catalog.listTables(f"`{prefix}{layer}`")
        if not table.isTemporary
    ]
    parts = [
        spark.table(f"`{prefix}{layer}`.`{name}`").agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("row_count")
        )
        for layer, name, kind in found
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
