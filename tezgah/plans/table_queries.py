"""Queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and a folder holding ``order_lines.parquet``,
``products.parquet``, ``order_feed.parquet`` and ``product_updates.parquet``, and
returns the lazy result DataFrame of one calculation over the whole tables.  They are
the entry points a scheduler or notebook calls; the calculations live in
:mod:`tezgah.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tezgah.operators import (
    approx,
    catalogue,
    copurchase,
    customers,
    elasticity,
    enrich,
    feed,
    forecast,
    prices,
    quality,
    reports,
    reversals,
    sales,
    statements,
)
from tezgah.plans import catalogue_versions, jobs, validation
from tezgah.plans.daily_refresh import DailyRefresh
from tezgah.session import work_folder
from tezgah.sources import feed as feed_source
from tezgah.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.order_lines(spark, folder), tables.products(spark, folder)


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_orders(*_inputs(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.orphan_order_lines(*_inputs(spark, folder))


def net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.net_sales(*_inputs(spark, folder))


def gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gross_sales(*_inputs(spark, folder))


def last_selling_days(spark: SparkSession, folder: str) -> DataFrame:
    return sales.last_selling_days(*_inputs(spark, folder))


def recent_sales_average(spark: SparkSession, folder: str) -> DataFrame:
    return sales.recent_sales_average(*_inputs(spark, folder))


def top_selling_location(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_selling_location(*_inputs(spark, folder))


def product_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_location_counts(*_inputs(spark, folder))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_summary(*_inputs(spark, folder))


def full_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.full_product_summary(*_inputs(spark, folder))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_report(*_inputs(spark, folder))


def summary_preview(spark: SparkSession, folder: str) -> DataFrame:
    return sales.summary_preview(sales.product_summary(*_inputs(spark, folder)))


def price_movements(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_movements(*_inputs(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_changes(*_inputs(spark, folder))


def price_change_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_change_deltas(*_inputs(spark, folder))


def price_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_change_counts(*_inputs(spark, folder))


def seller_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.seller_price_changes(*_inputs(spark, folder))


def price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_intervals(*_inputs(spark, folder))


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return prices.product_price_range(*_inputs(spark, folder))


def _catalogue_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.products(spark, folder), tables.product_updates(spark, folder)


def brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_sales(*_inputs(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales(*_inputs(spark, folder))


def location_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_sales(tables.order_lines(spark, folder))


def seller_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_sales(tables.order_lines(spark, folder))


def top_products_per_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_location(tables.order_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(*_inputs(spark, folder))


def daily_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_net_sales(tables.order_lines(spark, folder))


def cancellation_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_return_rates(*_inputs(spark, folder))


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_product_sales(*_inputs(spark, folder))


def product_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_status_counts(*_inputs(spark, folder))


def catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_history(tables.product_updates(spark, folder))


def enrich_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.enrich_orders_as_of(
        tables.order_lines(spark, folder), *_catalogue_inputs(spark, folder)
    )


def duplicate_catalogue_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.duplicate_catalogue_keys(tables.products(spark, folder))


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "product-checks")
    return validation.validate_products(spark, tables.products(spark, folder), root)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "order-line-checks")
    return validation.validate_order_lines(spark, *_inputs(spark, folder), root)


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_order_lines(tables.order_lines(spark, folder))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.read_order_lines(tables.order_feed(spark, folder))


def quarantine_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_source.quarantine_feed_records(tables.order_feed(spark, folder))


def feed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_file_report(tables.order_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_arrivals(tables.order_feed(spark, folder))


def sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales-summary job on the folder's tables into a new work folder.

    The returned rows are what the job wrote."""
    return jobs.sales_summary_job(
        spark,
        tables.table_path(folder, "order_lines"),
        tables.table_path(folder, "products"),
        work_folder(spark, "sales-summary"),
        input_format="parquet",
    )


def enriched_orders_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched order lines of the folder's tables into a new work folder."""
    return jobs.enriched_orders_export(
        spark,
        tables.table_path(folder, "order_lines"),
        tables.table_path(folder, "products"),
        work_folder(spark, "enriched-orders"),
        input_format="parquet",
    )


def price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price-changes job on the folder's tables into new work folders."""
    return jobs.price_changes_job(
        spark,
        tables.table_path(folder, "order_lines"),
        tables.table_path(folder, "products"),
        work_folder(spark, "enriched-orders"),
        work_folder(spark, "price-changes"),
        input_format="parquet",
    )


def catalogue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log to the catalogue snapshot and publish it as a new version."""
    root = work_folder(spark, "catalogue")
    version = catalogue_versions.apply_change_log(
        spark, root, tables.product_updates(spark, folder), tables.products(spark, folder)
    )
    return catalogue_versions.read_catalogue(spark, root, version)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers(*_inputs(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_quantiles(*_inputs(spark, folder))


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase.co_purchase_pairs(tables.order_lines(spark, folder))


def co_purchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase.co_purchase_components(tables.order_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(*_inputs(spark, folder))


def seller_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_cancellation_rates(tables.order_lines(spark, folder))


def brand_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.brand_price_changes(*_inputs(spark, folder))


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return reversals.match_reversals(tables.order_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(tables.order_lines(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return elasticity.price_elasticity(*_inputs(spark, folder))


def daily_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """A first daily run on the folder's tables in a new work folder; gives the summary it wrote."""
    refresh = DailyRefresh(spark, work_folder(spark, "daily-refresh"))
    refresh.run(
        tables.products(spark, folder),
        tables.product_updates(spark, folder),
        tables.order_feed(spark, folder),
        order_lines=tables.order_lines(spark, folder),
    )
    return refresh.product_summary()


def product_summary_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_summary_as_of(*_inputs(spark, folder), tables.product_updates(spark, folder))


def seller_statements(spark: SparkSession, folder: str) -> DataFrame:
    return statements.seller_statements(tables.order_lines(spark, folder))
