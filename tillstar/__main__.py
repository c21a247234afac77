"""Command line: ``python -m tillstar RAW_DIR [--warehouse ROOT] [--catalog-prefix P]``.

Lands the raw exports in RAW_DIR as bronze, rebuilds silver and gold (each
layer all or nothing), publishes the layers as catalog tables and prints the
rows written per table.  It stops at the first failing layer with a non-zero
exit status; the layers already current stay as they were.
"""

from __future__ import annotations

import argparse
import logging
import sys

from tillstar.plans import pipeline
from tillstar.plans.star import warehouse_root
from tillstar.session import build_session
from tillstar.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__.splitlines()[0])
    parser.add_argument("raw_dir", help="folder holding raw_stores.parquet ... raw_order_items.parquet")
    parser.add_argument("--warehouse", help="warehouse root (default: under spark.checkpoint.dir)")
    parser.add_argument("--csv", action="store_true", help="read raw_stores.csv ... instead; needs --warehouse")
    parser.add_argument("--catalog-prefix", default="", help="prefix of the bronze, silver and gold databases")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    if args.csv and not args.warehouse:
        parser.error("--csv needs --warehouse")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master) if args.master else build_session_from_submit()
    warehouse = Warehouse(spark, args.warehouse or warehouse_root(spark, args.raw_dir))
    try:
        results = pipeline.run_star_schema(spark, args.raw_dir, warehouse, csv=args.csv, prefix=args.catalog_prefix)
    except Exception as exc:
        logging.error("refresh stopped: %s", exc)
        return 1
    for r in results:
        for table, rows in r.row_counts.items():
            print(f"{r.layer}\t{table}\t{rows}")
    return 0


def build_session_from_submit():
    """The session of a job started with spark-submit (master and resources come from its settings)."""
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("tillstar").getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
