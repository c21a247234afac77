"""Access to a built star schema, and building it once per raw folder and application.

Reports read the stored gold tables; the silver and gold layers are built
by ``tillstar.plans.pipeline`` into a warehouse under the session's
checkpoint folder (a shared folder on a cluster) and reused by every report
of the same application as long as the raw exports are unchanged.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.keys import ensure_checkpoint_dir
from tillstar.plans import pipeline
from tillstar.sources.raw import RAW_TABLES
from tillstar.sources.warehouse import LAYERS, Warehouse


class Star:
    """The tables of one warehouse as they were when this object was made; later refreshes do not mix in."""

    def __init__(self, warehouse: Warehouse, results: list[pipeline.LayerResult] | None = None):
        self.warehouse = warehouse
        self.results = results or []
        self.runs = {layer: warehouse.current_run(layer) for layer in LAYERS}

    def silver(self, table: str) -> DataFrame:
        return self.warehouse.read("silver", table, self.runs["silver"])

    def gold(self, table: str) -> DataFrame:
        return self.warehouse.read("gold", table, self.runs["gold"])

    def bronze(self, table: str) -> DataFrame:
        return self.warehouse.read("bronze", table, self.runs["bronze"])

    @property
    def fact(self) -> DataFrame:
        return self.gold("fact_sales")

    @property
    def dim_customer(self) -> DataFrame:
        return self.gold("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self.gold("dim_product")

    @property
    def dim_store(self) -> DataFrame:
        return self.gold("dim_store")

    @property
    def dim_date(self) -> DataFrame:
        return self.gold("dim_date")


def _fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """Size and modification time of every raw export, so a changed export forces a rebuild."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [os.path.abspath(raw_dir) if "://" not in raw_dir else raw_dir]
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{raw_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        summary = fs.getContentSummary(path)
        parts.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def warehouse_root(spark: SparkSession, raw_dir: str) -> str:
    """Warehouse folder for ``raw_dir`` inside the application's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillstar-warehouse/{_fingerprint(spark, raw_dir)}"


_built: dict[tuple[str, str], Star] = {}
_bronze: dict[tuple[str, str], tuple[Warehouse, pipeline.LayerResult]] = {}
_lock = threading.RLock()


def build_star(spark: SparkSession, raw_dir: str, root: str | None = None) -> Star:
    """Run the whole refresh into ``root`` (default: under the checkpoint folder) and return the star."""
    warehouse = Warehouse(spark, root or warehouse_root(spark, raw_dir))
    results = pipeline.run_star_schema(spark, raw_dir, warehouse)
    return Star(warehouse, results)


def _key(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, warehouse_root(spark, raw_dir)


def refresh(spark: SparkSession, raw_dir: str, first: str = "bronze") -> Star:
    """Rebuild the layers of ``raw_dir`` from ``first`` on, publish them in the catalog and return the new star.

    Earlier layers are built only where they are missing.  A failed refresh
    is not remembered: the next call starts from the raw exports.
    """
    key = _key(spark, raw_dir)
    with _lock:
        old = _built.pop(key, None)
        if first == "bronze":
            _bronze.pop(key, None)
        try:
            warehouse, landed = bronze_for(spark, raw_dir)
            results = [landed]
            if old and first == "gold":
                results.append(next(r for r in old.results if r.layer == "silver"))
            else:
                results.append(pipeline.refresh_silver(warehouse, pipeline.bronze_tables(warehouse)))
                pipeline.publish_layer(warehouse, "silver")
            results.append(pipeline.refresh_gold(warehouse))
            pipeline.publish_layer(warehouse, "gold")
        except Exception:
            _bronze.pop(key, None)
            raise
        _built[key] = Star(warehouse, results)
        return _built[key]


def bronze_for(spark: SparkSession, raw_dir: str) -> tuple[Warehouse, pipeline.LayerResult]:
    """The warehouse for ``raw_dir`` with its exports landed and published as bronze, landing them on first use."""
    key = _key(spark, raw_dir)
    with _lock:
        if key not in _bronze:
            warehouse = Warehouse(spark, key[1])
            _bronze[key] = (warehouse, pipeline.run_bronze(spark, raw_dir, warehouse))
            pipeline.publish_layer(warehouse, "bronze")
        return _bronze[key]


def bronze_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The landed copies of the five exports, keyed by raw table name."""
    return pipeline.bronze_tables(bronze_for(spark, raw_dir)[0])


def star_for(spark: SparkSession, raw_dir: str) -> Star:
    """The star built from ``raw_dir``, built on first use in this application."""
    with _lock:
        return _built.get(_key(spark, raw_dir)) or refresh(spark, raw_dir, first="silver")
