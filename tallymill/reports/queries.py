"""Predefined report queries over the ``staging_lines`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import SCORING_DAY
from tallymill.reports import estimates, invoices, products, revenue
from tallymill.sources.store import Store
from tallymill.sources.tables import read_staging


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's timestamp, customer, country, counts and total value."""
    return invoices.summarize_invoices(read_staging(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses, if any."""
    return invoices.match_cancellations(read_staging(spark, data_dir))


def audit_sample_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of each country's invoices for manual audit."""
    return invoices.audit_sample(read_staging(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, invoice counts and customer counts at each calendar grain, per country and overall."""
    return revenue.build_calendar_rollup(read_staging(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data restated each month's net revenue."""
    return revenue.compute_restatements(read_staging(spark, data_dir))


def top_products_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue per country and month, with their previous month's rank."""
    return products.monthly_top_products(read_staging(spark, data_dir))


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily net revenue with 7-day, 28-day and running totals."""
    return products.rolling_revenue(read_staging(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: the first 80% (A), the next 15% (B) and the rest (C)."""
    return products.abc_classes(read_staging(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced far from the product's median, e.g. because of a misplaced decimal point."""
    return products.price_outliers(read_staging(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and customer counts per product."""
    return estimates.estimate_product_reach(read_staging(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and all-time active customers from stored daily HLL sketches."""
    sketches_df = estimates.daily_customer_sketches(read_staging(spark, data_dir))
    return estimates.active_customers(
        Store.scratch(spark, "sketches").publish(estimates.DAILY_CUSTOMERS, sketches_df)
    )


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per country."""
    return estimates.invoice_value_quantiles(read_staging(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products and customers in staging, with estimated line counts."""
    return estimates.find_heavy_hitters(read_staging(spark, data_dir))
