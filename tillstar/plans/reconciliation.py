"""Reports that explain differences between totals: between layers, between chains, and between deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import text
from tillstar.operators.linking import lookup_join
from tillstar.plans.reports import active, revenue_sum, with_calendar


def traced_lines(raw_items: DataFrame, items: DataFrame, fact: DataFrame, orders: DataFrame) -> DataFrame:
    """What became of every exported order line, by its ``load_seq``.

    ``outcome`` is the first that applies: 'blank_item' or 'repeated' for rows
    that silver drops; then, for the row's fact line, 'no_order', 'no_status',
    'cancelled' or 'no_date' where reports skip it, else 'reported'.  The three
    flags tell which links the fact line has, and are NULL without one.
    """
    known = orders.select("order_id", F.lit(True).alias("_ordered"))
    lines = lookup_join(fact, known, "order_id", skewed=False).join(items.select("item_id", "load_seq"), "item_id")
    lines = lines.select(
        "load_seq", "line_total", F.lit(True).alias("_kept"),
        F.when(F.col("_ordered").isNull(), "no_order").when(F.col("order_status").isNull(), "no_status")
        .when(F.col("order_status") == "cancelled", "cancelled").when(F.col("date_key").isNull(), "no_date").otherwise("reported").alias("_fate"),
        *(F.col(f"{dim}_key").isNotNull().alias(f"has_{dim}") for dim in ("customer", "product", "store")),
    )
    dropped = F.when(text.is_blank("item"), "blank_item").otherwise("repeated")
    traced = raw_items.select("load_seq", "item").join(lines, "load_seq", "left")
    return traced.select(
        "load_seq", F.when(F.col("_kept"), F.col("_fate")).otherwise(dropped).alias("outcome"), "has_customer", "has_product", "has_store", "line_total"
    )


def order_line_reconciliation(raw_items: DataFrame, items: DataFrame, fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Exported order lines and their revenue by outcome and links; the lines add up to the export."""
    return traced_lines(raw_items, items, fact, orders).groupBy("outcome", "has_customer", "has_product", "has_store").agg(
        F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue")
    )


def chain_revenue_by_month(stars: dict) -> DataFrame:
    """Active revenue, orders and lines per chain and month; each chain has a star of its own."""
    def monthly(chain: str, star) -> DataFrame:
        per_order = with_calendar(active(star.fact), star.dim_date).groupBy("month_start", "order_id").agg(
            F.sum("line_total").alias("line_total"), F.count(F.lit(1)).alias("lines")
        )
        return per_order.groupBy(F.lit(chain).alias("chain"), "month_start").agg(
            revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines")
        )

    return reduce(DataFrame.unionByName, (monthly(chain, star) for chain, star in stars.items()))


def restated_revenue_by_month(before, after) -> DataFrame:
    """Monthly revenue in an earlier and a later star, and where the later lines come from.

    Of the lines that the later star reports, ``kept_lines`` were reported
    before, ``late_order_lines`` were stored but waited for their order, and
    ``new_lines`` are new.
    """
    reported = lambda star: with_calendar(active(star.fact), star.dim_date).select("item_id", "month_start", "line_total")
    earlier = before.fact.select("item_id").join(
        reported(before).select("item_id", F.col("line_total").alias("_before"), F.lit(True).alias("_reported")), "item_id", "left"
    ).withColumn("_stored", F.lit(True))
    lines = reported(after).join(earlier, "item_id", "left")
    count = lambda condition, name: F.count_if(condition).alias(name)
    return lines.groupBy("month_start").agg(
        revenue_sum("_before").alias("revenue_before"), revenue_sum().alias("revenue_after"),
        count(F.col("_reported").isNotNull(), "kept_lines"),
        count(F.col("_stored").isNotNull() & F.col("_reported").isNull(), "late_order_lines"),
        count(F.col("_stored").isNull(), "new_lines"),
    )
