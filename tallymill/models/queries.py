"""Preconfigured model queries over a data directory's ``staging_lines``.

Predictive models are trained up to a cutoff date, so later data can serve as a holdout set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import SCORING_DAY
from tallymill.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tallymill.sources.tables import read_staging

HELD_OUT_QUARTER = date(2024, 10, 1)
HELD_OUT_WEEK = date(2024, 12, 2)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.segments(read_staging(spark, data_dir), SCORING_DAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.recommend_products(
        read_staging(spark, data_dir), HELD_OUT_QUARTER
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying again next quarter, to identify churn risk."""
    return repeat_purchase.predict_repeat_purchases(
        read_staging(spark, data_dir), HELD_OUT_QUARTER
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual demand for the next four weeks."""
    return demand.forecast_weekly_demand(read_staging(spark, data_dir), HELD_OUT_WEEK)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return demand.estimate_elasticities(read_staging(spark, data_dir))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each invoice from its size, prices, time and customer."""
    return anomalies.score_anomalies(read_staging(spark, data_dir))


def description_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue and a category learned from the product descriptions."""
    staging = read_staging(spark, data_dir)
    return categories.categorized_products(
        staging, categories.learn_categories(staging)
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by category and month. Categories are learned because the source has none."""
    staging = read_staging(spark, data_dir)
    return categories.monthly_revenue(staging, categories.learn_categories(staging))
