"""Streaming jobs: land order lines as export files arrive, keep monthly revenue current, alert on unknown customers.

Sources are folders that receive export files (Parquet with the raw
export's schema) in export order.  Every query keeps its progress and state
in a checkpoint folder, so a restart neither loses nor repeats rows; the
sinks are Parquet folders to which each batch is added once, or committed snapshots.
Each start processes what has arrived and stops (``availableNow``), which
suits scheduled runs; a long-running trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions import dates, numbers, text
from tillstar.operators.linking import sized_broadcast
from tillstar.plans import silver
from tillstar.plans.reports import REVENUE
from tillstar.sources.raw import export_schema
from tillstar.sources.warehouse import AppendOnlyTable
from tillstar.streaming.stateful import first_copy_lander


def export_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream the export files arriving under ``source_dir`` with the export's fixed schema.

    All files that wait are read in one batch: an arrival may span files in any
    order, and the first copy is the one with the smallest export position.
    """
    return (
        spark.readStream.schema(export_schema(name))
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def _run(writer, checkpoint_dir: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def land_order_items(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Append the first copy of every order line, typed and linked like silver, to ``sink_dir``."""
    raw = export_stream(spark, source_dir, "raw_order_items")

    def finish(kept: DataFrame) -> DataFrame:
        return silver.clean_items(kept, products).select(*silver.ITEM_COLUMNS, "load_seq")

    lander = first_copy_lander("item", sink_dir, finish)
    return _run(raw.where(~text.is_blank("item")).writeStream.foreachBatch(lander), checkpoint_dir)


def landed_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The order lines landed so far."""
    return spark.read.parquet(sink_dir).select(*silver.ITEM_COLUMNS)


def revenue_by_month_stream(
    spark: SparkSession,
    lines_dir: str,
    keyed_orders: DataFrame,
    dim_date: DataFrame,
    snapshots: AppendOnlyTable,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Keep active revenue per month current as landed lines arrive; each batch commits a full snapshot.

    Lines are joined to their (complete) order; a line arriving late updates
    its month like any other, since there is no watermark.  The state is one
    running sum per month.
    """
    lines = spark.readStream.schema(spark.read.parquet(lines_dir).schema).parquet(lines_dir)
    cal = dim_date.select(
        "date_key", "year", "quarter", "month", dates.month_start("full_date").alias("month_start")
    )
    rows = (
        lines.join(keyed_orders, "order_id")
        .where(F.col("order_status") != "cancelled")
        .join(sized_broadcast(cal), "date_key")
        .withColumn("line_total", numbers.line_total("quantity", "price"))
    )
    monthly = rows.groupBy("year", "quarter", "month", "month_start").agg(
        F.sum("line_total").cast(REVENUE).alias("revenue")
    )

    def commit(batch: DataFrame, epoch: int) -> None:
        snapshots.append(batch, epoch)

    return _run(monthly.writeStream.outputMode("complete").foreachBatch(commit), checkpoint_dir)


def latest_snapshot(snapshots: AppendOnlyTable, schema: str) -> DataFrame:
    """The newest committed snapshot (empty before the first batch)."""
    paths = snapshots.part_paths()
    if not paths:
        return snapshots.spark.createDataFrame([], schema)
    return snapshots.spark.read.schema(schema).parquet(paths[-1])


def unmatched_customer_alerts(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Append one alert per newly arriving first copy of an order whose customer name matches nobody."""
    raw = export_stream(spark, source_dir, "raw_orders")

    def finish(kept: DataFrame) -> DataFrame:
        keyed = kept.withColumn("_name_key", text.name_match_key("customer_name"))
        return (
            keyed.join(sized_broadcast(silver.customer_lookup(customers)), "_name_key", "left")
            .where(F.col("customer_id").isNull())
            .select("order_nr", "customer_name")
        )

    lander = first_copy_lander("order_nr", sink_dir, finish)
    return _run(raw.where(~text.is_blank("order_nr")).writeStream.foreachBatch(lander), checkpoint_dir)
