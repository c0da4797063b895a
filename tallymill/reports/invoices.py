"""Reports on invoices and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.money import GROSS_REVENUE, money_sum
from tallymill.lines import fact_lines, filter_purchases
from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.joins import attach
from tallymill.operators.ordering import last_non_null, with_running_aggregates, total

_CUSTOMER_PRODUCT = ["customer_id", "stock_code"]


def summarize_invoices(staging_df: DataFrame) -> DataFrame:
    """Return one row per invoice, taking customer, country and cancellation flag from its first loaded line."""
    lines_df = fact_lines(staging_df)
    # Pre-aggregate by invoice header. Nearly every invoice has just one, so string comparisons run on few rows.
    headers_df = aggregate(
        lines_df,
        ["invoice_no", "invoice_date", "customer_id", "country", "is_cancellation"],
        "min(stg_id) AS first_id",
        "count(*) AS lines",
        "sum(quantity) AS quantity",
        "sum(line_total) AS amount",
    )
    header_expr = "struct(customer_id, country, invoice_date)"
    totals_df = aggregate(
        headers_df,
        ["invoice_no"],
        "min(invoice_date) AS invoice_date",
        "min_by(struct(customer_id, country, is_cancellation), first_id) AS opening",
        "sum(lines) AS line_count",
        "sum(quantity) AS total_quantity",
        f"{money_sum('amount')} AS invoice_total",
        f"min({header_expr}) = max({header_expr}) AS is_consistent",
    )
    product_counts_df = aggregate(
        lines_df, ["invoice_no"], "count(DISTINCT stock_code) AS distinct_products"
    )
    return totals_df.join(product_counts_df, "invoice_no").selectExpr(
        "invoice_no",
        "invoice_date",
        "opening.*",
        "line_count",
        "distinct_products",
        "total_quantity",
        "invoice_total",
        "is_consistent",
    )


def match_cancellations(staging_df: DataFrame) -> DataFrame:
    """Match each cancelled line to the customer's latest purchase of the product up to that time, if any.

    This as-of join unions purchases and cancellations, orders them by time and forward-fills the latest
    purchase, which avoids joining each cancellation to all of the customer's purchases.
    """
    cancellations_df = fact_lines(staging_df).filter("is_cancellation")
    cancelled_keys_df = cancellations_df.select(*_CUSTOMER_PRODUCT).distinct()
    purchases_df = attach(
        filter_purchases(staging_df),
        cancelled_keys_df,
        _CUSTOMER_PRODUCT,
        "stg_id",
        "left_semi",
    )
    events_df = purchases_df.unionByName(cancellations_df).select(
        *_CUSTOMER_PRODUCT,
        "invoice_date",
        "is_cancellation",
        "stg_id",
        "invoice_no",
        "quantity",
    )
    purchase_expr = (
        "if(is_cancellation, NULL, struct(stg_id, invoice_no, invoice_date, quantity))"
    )
    events_df = with_running_aggregates(
        events_df,
        ["invoice_date", "is_cancellation", "stg_id"],
        _CUSTOMER_PRODUCT,
        sale=last_non_null(purchase_expr),
    )
    return events_df.filter("is_cancellation").selectExpr(
        "stg_id",
        "invoice_no",
        *_CUSTOMER_PRODUCT,
        "sale.stg_id AS sale_stg_id",
        "sale.invoice_no AS sale_invoice_no",
        "datediff(date(invoice_date), date(sale.invoice_date)) AS days_after",
        "quantity NOT BETWEEN -sale.quantity AND sale.quantity AS exceeds_sale",
    )


def audit_sample(staging_df: DataFrame, one_in_n: int = 50, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly ``ceil(invoice count / one_in_n)`` invoices per country.

    Invoices are selected in hash order, so the same ``seed`` gives the same sample on any cluster.
    """
    invoices_df = aggregate(
        fact_lines(staging_df).filter("country IS NOT NULL"),
        ["country", "invoice_no"],
        "count(*) AS line_count",
        f"{GROSS_REVENUE} AS invoice_total",
    )
    invoices_df = materialize(
        invoices_df.selectExpr("*", f"xxhash64({seed}, country, invoice_no) AS lot")
    )
    counts_df = aggregate(invoices_df, ["country"], "count(*) AS country_invoices")
    ranked_df = with_running_aggregates(
        invoices_df, ["lot", "invoice_no"], ["country"], draw=total("1")
    )
    sample_df = attach(ranked_df, counts_df, ["country"], "invoice_no").filter(
        f"(draw - 1) * {one_in_n} < country_invoices"
    )
    return sample_df.select(
        "country", "invoice_no", "country_invoices", "line_count", "invoice_total"
    )
