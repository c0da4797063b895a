"""Three progressively narrower views of staging, used by analytics, reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

FACT_REQUIRED_COLUMNS = (
    "invoice_no",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_total",
)
IS_FACT_LINE = " AND ".join(f"{name} IS NOT NULL" for name in FACT_REQUIRED_COLUMNS)


def fact_lines(staging: DataFrame) -> DataFrame:
    """Return lines with no nulls in required columns, including cancellations, duplicates and anonymous lines."""
    return staging.filter(IS_FACT_LINE)


def sale_lines(staging: DataFrame) -> DataFrame:
    """Return fact lines whose ``is_cancellation`` is false, excluding nulls."""
    return staging.filter(f"{IS_FACT_LINE} AND NOT is_cancellation")


def filter_purchases(staging: DataFrame) -> DataFrame:
    """Return sale lines with a stock code and a positive quantity, which excludes stock corrections."""
    return sale_lines(staging).filter("quantity > 0 AND stock_code IS NOT NULL")
