"""Column names and explicit schemas for every layer. Types are never inferred from data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Required header columns for a delivered CSV file.
CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
RAW_FIELDS = tuple(name.lower() for name in CSV_HEADER)

# The ten invoice line columns used in the trusted layer and downstream.
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "line_total",
    "is_cancellation",
)
STAGING_COLUMNS = ("stg_id", "batch_id", "loaded_at_utc", *LINE_COLUMNS)

DELIVERY_SCHEMA = (
    "file_id bigint, source_path string, received_at timestamp, content binary"
)

RAW_SCHEMA = "line_seq bigint, source_file string, " + ", ".join(
    f"{name} string" for name in RAW_FIELDS
)

TRUSTED_SCHEMA = """
    line_seq bigint, invoice_no string, stock_code string, description string, quantity bigint,
    invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string,
    line_total double, is_cancellation boolean"""

STAGING_SCHEMA = """
    stg_id bigint, batch_id string, loaded_at_utc timestamp, invoice_no string, stock_code string,
    description string, quantity bigint, invoice_date timestamp_ntz, unit_price decimal(18,2),
    customer_id bigint, country string, line_total decimal(18,2), is_cancellation boolean"""

FACT_SCHEMA = """
    fact_sales_id bigint, invoice_no string, stock_code string, customer_id bigint, country string,
    invoice_date timestamp_ntz, invoice_date_date date, invoice_year int, invoice_month int,
    invoice_day int, quantity bigint, unit_price decimal(18,2), line_total decimal(18,2),
    is_cancellation boolean, batch_id string, loaded_at_utc timestamp"""

PRODUCT_SUMMARY_SCHEMA = """
    product_summary_id bigint, stock_code string, latest_description string,
    first_invoice_date timestamp_ntz, last_invoice_date timestamp_ntz, total_invoices bigint,
    total_order_lines bigint, gross_quantity bigint, net_quantity bigint, gross_revenue decimal(18,2),
    net_revenue decimal(18,2), updated_at_utc timestamp"""

CUSTOMER_SUMMARY_SCHEMA = """
    customer_summary_id bigint, customer_id bigint, first_order_date timestamp_ntz,
    last_order_date timestamp_ntz, total_orders bigint, total_order_lines bigint, net_quantity bigint,
    net_revenue decimal(18,2), updated_at_utc timestamp"""


class MissingColumns(ValueError):
    """Raised when an input is missing columns required by the next stage."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise an error listing any missing required columns. Case-sensitive; ignores order and extra columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumns(f"Columns missing from {input_name}: {', '.join(missing)}")
