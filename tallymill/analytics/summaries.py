"""Sales summaries by product and by customer. Only the net metrics exclude cancellations.

Every measure is partially aggregated before the shuffle, and distinct invoice counts shuffle on
(key, invoice), so a hot key, such as a product on a third of all lines, does not cause task skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.clock import to_utc
from tallymill.functions.literals import literal
from tallymill.functions.money import GROSS_REVENUE, NET_QUANTITY, NET_REVENUE
from tallymill.operators.frames import aggregate
from tallymill.operators.ordering import number_rows_unordered

PRODUCT_SUMMARY_TABLE = "product_sales_summary"
CUSTOMER_SUMMARY_TABLE = "customer_sales_summary"


def latest_description(tiebreaker: str, moment: str = "invoice_date") -> str:
    """Return an aggregate expression for the latest line's description, even if it is null.

    Null dates sort as oldest, and ties go to the highest value of the ``tiebreaker`` column.
    """
    return f"max_by(description, struct({moment}, {tiebreaker})) AS latest_description"


def product_measure_exprs(
    invoices: str = "count(DISTINCT invoice_no)",
) -> tuple[str, ...]:
    """Return the aggregate expressions computed over a product's fact rows."""
    return (
        "min(invoice_date) AS first_invoice_date",
        "max(invoice_date) AS last_invoice_date",
        f"{invoices} AS total_invoices",
        "count(line_total) AS total_order_lines",
        "sum(quantity) AS gross_quantity",
        f"{NET_QUANTITY} AS net_quantity",
        f"{GROSS_REVENUE} AS gross_revenue",
        f"{NET_REVENUE} AS net_revenue",
    )


def get_latest_descriptions(staging_df: DataFrame) -> DataFrame:
    """Return the latest description per stock code across all its lines, including incomplete ones."""
    return aggregate(
        staging_df.filter("stock_code IS NOT NULL"),
        ["stock_code"],
        latest_description("stg_id"),
    )


def product_totals(fact_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Aggregate the fact table by stock code. It has no descriptions, so they are joined from staging."""
    totals_df = aggregate(
        fact_df.filter("stock_code IS NOT NULL"),
        ["stock_code"],
        *product_measure_exprs(),
    )
    return get_latest_descriptions(staging_df).join(totals_df, "stock_code", "right")


def customer_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate the fact table by customer, excluding null customer IDs."""
    return aggregate(
        fact_df.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        "min(invoice_date) AS first_order_date",
        "max(invoice_date) AS last_order_date",
        "count(DISTINCT invoice_no) AS total_orders",
        "count(*) AS total_order_lines",
        f"{NET_QUANTITY} AS net_quantity",
        f"{NET_REVENUE} AS net_revenue",
    )


def build_product_summary(
    fact_df: DataFrame, staging_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return ``product_totals`` with a surrogate key starting at 1 and an update timestamp."""
    return _add_id_and_timestamp(
        product_totals(fact_df, staging_df),
        "stock_code",
        "product_summary_id",
        run_time,
    )


def customer_summary(fact_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return ``customer_totals`` with a surrogate key starting at 1 and an update timestamp."""
    return _add_id_and_timestamp(
        customer_totals(fact_df), "customer_id", "customer_summary_id", run_time
    )


def _add_id_and_timestamp(
    totals_df: DataFrame, sort_key: str, id_column: str, run_time: datetime
) -> DataFrame:
    numbered_df = number_rows_unordered(
        totals_df.sortWithinPartitions(sort_key), id_column
    )
    return numbered_df.selectExpr(
        id_column, *totals_df.columns, f"{literal(to_utc(run_time))} AS updated_at_utc"
    )
