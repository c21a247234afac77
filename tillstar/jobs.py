"""Runnable jobs: each takes a Spark session and the folder of raw exports.

Jobs on the star schema build it once per application and raw folder
(``tillstar.plans.star.star_for``) and read the stored gold tables; jobs
about the raw exports themselves read the landed bronze copies only, so
they also run on exports that would stop the silver layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.keys import dense_keys, ensure_checkpoint_dir
from tillstar.plans import analytics, approx, data_quality, incremental, itemsets, models, recommendations, reconciliation, reports, suggestions
from tillstar.plans.catalog import REVENUE_VIEW, publish_layer, published
from tillstar.plans.pipeline import ORDER_COLUMNS_OUT, bronze_tables, build_layers, land_bronze, layer_report, refresh_silver
from tillstar.plans.star import Star, bronze_exports, bronze_for, refresh, star_for, warehouse_root
from tillstar.sources.raw import EXPORT_COLUMNS, parse_csv_files, read_exports
from tillstar.sources.warehouse import Warehouse


# --- layers -------------------------------------------------------------------


def star_schema_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw exports and publish them; rows loaded and written per table."""
    star = refresh(spark, raw_dir)
    return layer_report(star.warehouse, star.results)


def bronze_landing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the five raw exports in the bronze layer; rows landed per export."""
    warehouse, landed = bronze_for(spark, raw_dir)
    return layer_report(warehouse, [landed]).select("table_name", F.col("row_count").alias("rows_loaded"))


def csv_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The five exports read from tables of whole CSV files (``csv_stores`` ...), keyed by raw table name."""
    return {
        name: parse_csv_files(spark.read.parquet(f"{raw_dir}/csv_{name.removeprefix('raw_')}.parquet"), name) for name in EXPORT_COLUMNS
    }


def csv_export_landing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the five exports from tables of whole CSV files as bronze; every landed record.

    The bronze tables of an earlier landing are replaced only when all files could be read.
    """
    warehouse = Warehouse(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/tillstar-csv-warehouse")
    land_bronze(warehouse, csv_exports(spark, raw_dir))
    landed = bronze_tables(warehouse)
    parts = [
        landed[name].select(F.lit(name.removeprefix("raw_")).alias("export"), "load_seq", F.array(*columns).alias("fields"))
        for name, columns in EXPORT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver tables, and gold on top of them; rows per silver table."""
    star = refresh(spark, raw_dir, first="silver")
    return layer_report(star.warehouse, [r for r in star.results if r.layer == "silver"]).select(
        "table_name", "row_count"
    )


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the gold tables and the monthly revenue view; rows per gold table."""
    star = refresh(spark, raw_dir, first="gold")
    return layer_report(star.warehouse, [r for r in star.results if r.layer == "gold"]).select(
        "table_name", "row_count"
    )


def silver_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).silver("stores")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).silver("products")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).silver("customers")


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).silver("orders").select(*ORDER_COLUMNS_OUT)


def silver_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).silver("order_items").select(
        "item_id", "order_id", "product_id", "quantity", "price"
    )


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).dim_customer


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).dim_product


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).dim_store


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).dim_date


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_for(spark, raw_dir).fact


def unmatched_order_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kept orders whose customer name matches no customer (written by the silver refresh)."""
    return star_for(spark, raw_dir).silver("unmatched_order_customers")


def star_schema_refresh_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all layers, then list what readers find by name in the catalog, with its rows."""
    refresh(spark, raw_dir)
    return published(spark)


def revenue_over_time_view(spark: SparkSession, raw_dir: str, cut: int | None = None) -> DataFrame:
    """Refresh twice, first without the order lines from ``cut`` on, and read the published revenue view by its name.

    ``cut`` lies half way through the order lines by default.
    """
    raw = read_exports(spark, raw_dir)
    if cut is None:
        low, high = raw["raw_order_items"].agg(F.min("load_seq"), F.max("load_seq")).first()
        cut = ((low or 0) + (high or 0) + 1) // 2
    warehouse = Warehouse(spark, f"{warehouse_root(spark, raw_dir)}/refreshed-twice")
    build_layers(warehouse, raw | {"raw_order_items": raw["raw_order_items"].where(F.col("load_seq") < cut)})
    build_layers(warehouse, raw)
    return spark.table(f"gold.{REVENUE_VIEW}")


# --- core reports -------------------------------------------------------------


def revenue_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active revenue per month, published as a view that reads the gold tables by name."""
    s = star_for(spark, raw_dir)
    publish_layer(s.warehouse, "gold", run=s.runs["gold"])
    return reports.revenue_over_time(s.fact, s.dim_date)


def top_products_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return reports.top_products_by_region(s.fact, s.dim_date, s.dim_product, s.dim_store)


def customer_value_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return reports.customer_value_segments(s.fact, s.dim_date, s.dim_customer)


def top_product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return reports.top_product_pairs(s.fact, s.dim_product)


def multi_quarter_customer_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return reports.multi_quarter_customer_share(s.fact, s.dim_date)


# --- further sales analyses ---------------------------------------------------


def revenue_by_category_quarter(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_by_category_quarter(s.fact, s.dim_date, s.dim_product)


def revenue_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_by_weekday(s.fact, s.dim_date)


def revenue_by_region_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_by_region_month(s.fact, s.dim_date, s.dim_store)


def revenue_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_by_store_month(s.fact, s.dim_date)


def product_margin_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.product_margin_by_category(s.fact, s.dim_date, s.dim_product)


def revenue_pivot_customer_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_pivot_customer_type(s.fact, s.dim_date, s.dim_customer)


def revenue_rollup_region_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.revenue_rollup_region_store(s.fact, s.dim_date, s.dim_store)


def running_revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.running_revenue_by_year(s.fact, s.dim_date)


def month_over_month_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.month_over_month_growth(s.fact, s.dim_date, s.dim_store)


def top_products_by_region_per_quarter(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.top_products_by_region_per_quarter(s.fact, s.dim_date, s.dim_product, s.dim_store)


def top_product_pairs_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.top_product_pairs_by_region(s.fact, s.dim_product, s.dim_store)


def product_pair_association(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.product_pair_association(star_for(spark, raw_dir).fact)


def slow_moving_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.slow_moving_products(s.fact, s.dim_date, s.dim_product)


def unit_price_range_by_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.unit_price_range_by_product_month(s.fact, s.dim_date)


def basket_stats_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.basket_stats_by_store_month(s.fact, s.dim_date)


def cancellation_rate_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.cancellation_rate_by_store_month(star_for(spark, raw_dir).silver("orders"))


def store_rank_in_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.store_rank_in_region(s.fact, s.dim_store)


def multi_quarter_share_by_customer_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.multi_quarter_share_by_customer_type(s.fact, s.dim_date, s.dim_customer)


def first_order_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.first_order_cohort_retention(s.fact, s.dim_date)


def new_vs_returning_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.new_vs_returning_revenue_by_month(s.fact, s.dim_date)


def customer_order_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.customer_order_intervals(s.fact, s.dim_date)


def customer_lifetime_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.customer_lifetime_summary(s.fact, s.dim_date, s.dim_customer)


def registration_to_first_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return analytics.registration_to_first_order(s.fact, s.dim_date, s.dim_customer)


# --- data quality -------------------------------------------------------------


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.unique_key_violations(bronze_exports(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    dims = {t: s.gold(t) for t in ("dim_customer", "dim_product", "dim_store", "dim_date")}
    return data_quality.foreign_key_violations(s.fact, dims)


def check_required_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.required_field_violations(bronze_exports(spark, raw_dir))


def check_value_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.value_domain_violations(bronze_exports(spark, raw_dir))


def blank_key_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.blank_key_rows(bronze_exports(spark, raw_dir))


def duplicate_order_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.duplicate_order_conflicts(bronze_exports(spark, raw_dir)["raw_orders"])


def duplicate_item_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.duplicate_item_conflicts(bronze_exports(spark, raw_dir)["raw_order_items"])


def store_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.store_conflicts(bronze_exports(spark, raw_dir)["raw_stores"])


def date_format_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.date_format_profile(
        bronze_exports(spark, raw_dir)["raw_orders"], bronze_exports(spark, raw_dir)["raw_customers"]
    )


def quantity_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.quantity_anomalies(bronze_exports(spark, raw_dir)["raw_order_items"])


def product_title_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.product_title_collisions(s.silver("products"), s.silver("order_items"))


def unresolved_item_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.unresolved_item_products(s.bronze("raw_order_items"), s.silver("products"))


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.orphan_order_items(s.silver("order_items"), s.silver("orders"))


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.orders_without_items(s.silver("orders"), s.silver("order_items"))


def late_arriving_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return data_quality.late_arriving_orders(star_for(spark, raw_dir).silver("orders"))


def status_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.status_value_profile(s.bronze("raw_orders"), s.silver("order_items"))


def customer_name_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return data_quality.customer_name_collisions(s.silver("customers"), s.bronze("raw_orders"))


def unmatched_customer_suggestions(spark: SparkSession, raw_dir: str, max_distance: int = 2) -> DataFrame:
    s = star_for(spark, raw_dir)
    return suggestions.unmatched_customer_suggestions(s.silver("orders"), s.silver("customers"), max_distance)


def order_line_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return reconciliation.order_line_reconciliation(s.bronze("raw_order_items"), s.silver("order_items"), s.fact, s.silver("orders"))


def chain_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue of the main chain and of the sister chain, whose CSV exports get a star of their own."""
    warehouse = Warehouse(spark, f"{warehouse_root(spark, raw_dir)}/sister-chain")
    build_layers(warehouse, csv_exports(spark, raw_dir), publish="sister_")
    return reconciliation.chain_revenue_by_month({"main": star_for(spark, raw_dir), "sister": Star(warehouse)})


def restated_revenue_by_month(spark: SparkSession, raw_dir: str, share: float = 0.1) -> DataFrame:
    """Monthly revenue before and after a delivery: the last ``share`` of the orders and of the order lines."""
    raw = read_exports(spark, raw_dir)
    for name in ("raw_orders", "raw_order_items"):
        rows = raw[name].count()
        numbered = dense_keys(raw[name].select("load_seq"), "load_seq", "n", rows=rows)
        last = numbered.where(F.col("n") == rows - int(rows * share)).first()
        raw[name] = raw[name].where(F.col("load_seq") <= last["load_seq"] if last else F.lit(False))
    warehouse = Warehouse(spark, f"{warehouse_root(spark, raw_dir)}/before-delivery")
    build_layers(warehouse, raw, publish=None)
    return reconciliation.restated_revenue_by_month(Star(warehouse), star_for(spark, raw_dir))


# --- incremental merges -------------------------------------------------------


def _merged_warehouse(spark: SparkSession, raw_dir: str, name: str, raw: dict[str, DataFrame], cuts: dict[str, int | None]) -> Warehouse:
    """A warehouse that holds silver from the rows below ``cuts``, built on first use.

    A cut that is None lies half way through its export.  The folder depends
    on the exports and the cuts, so a stopped job goes on where it was.
    """
    ends = {t: raw[t].agg(F.min("load_seq"), F.max("load_seq")).first() for t, cut in cuts.items() if cut is None}
    cuts = {t: (ends[t][0] + ends[t][1] + 1) // 2 if t in ends and ends[t][0] is not None else cut or 0 for t, cut in cuts.items()}
    part = "-".join(str(cut) for cut in cuts.values())
    warehouse = Warehouse(spark, f"{warehouse_root(spark, raw_dir)}/merged/{name}-{part}")
    if warehouse.current_run("silver") is None:
        refresh_silver(warehouse, {t: df.where(F.col("load_seq") < cuts[t]) if t in cuts else df for t, df in raw.items()})
    return warehouse


def silver_orders_incremental_merge(spark: SparkSession, raw_dir: str, cut: int | None = None) -> DataFrame:
    """Silver orders built from export rows below ``cut``, then merged with the delivery from ``cut`` on.

    Customers are complete; other exports are not read.
    """
    raw = {t: df if t in ("raw_orders", "raw_customers") else df.where(F.lit(False)) for t, df in read_exports(spark, raw_dir).items()}
    warehouse = _merged_warehouse(spark, raw_dir, "orders", raw, {"raw_orders": cut})
    merged = incremental.merge_silver(warehouse, raw)
    if merged:
        merged[0].commit()
    return warehouse.read("silver", "orders").select(*ORDER_COLUMNS_OUT)


def fact_sales_incremental_merge(spark: SparkSession, raw_dir: str, cut: int | None = None) -> DataFrame:
    """Facts of order lines below ``cut``, then those of the delivery from ``cut`` on; the other exports are complete."""
    raw = read_exports(spark, raw_dir)
    warehouse = _merged_warehouse(spark, raw_dir, "fact", raw, {"raw_order_items": cut})
    incremental.merge_delivery(warehouse, raw)
    return warehouse.read("gold", "fact_sales").select(*incremental.FACT_COLUMNS)


def star_schema_incremental_refresh(spark: SparkSession, raw_dir: str, cuts: dict[str, int] | None = None) -> DataFrame:
    """A star built from the export rows below ``cuts``, then merged with a delivery of all the others.

    ``cuts`` names a ``load_seq`` per export; an export that it leaves out is
    cut half way.  Returns every fact line with the ids its keys stand for.
    """
    raw = read_exports(spark, raw_dir)
    warehouse = _merged_warehouse(spark, raw_dir, "star", raw, {t: (cuts or {}).get(t) for t in raw})
    incremental.merge_delivery(warehouse, raw)
    return incremental.fact_by_natural_keys(Star(warehouse))


# --- approximate answers, product sets and models -----------------------------


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return approx.approx_distinct_customers_by_month(s.fact, s.dim_date)


def approx_order_value_quantiles_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return approx.approx_order_value_quantiles_by_region(s.fact, s.dim_store)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return approx.approx_top_products(s.fact, s.dim_product)


def customer_product_recommendations(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    return recommendations.customer_product_recommendations(star_for(spark, raw_dir).fact, k)


def frequent_product_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return itemsets.frequent_product_sets(star_for(spark, raw_dir).fact)


def customer_rfm_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return models.customer_rfm_clusters(s.fact, s.dim_date)


def repeat_purchase_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return models.repeat_purchase_propensity(s.fact, s.dim_date)


def product_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star_for(spark, raw_dir)
    return models.product_demand_forecast(s.fact, s.dim_date, s.dim_store)
