"""Streaming aggregations over staging lines.

No watermark is used: lines can arrive weeks late, and bad clocks date some years into the future.
One future-dated line would advance the watermark and cause late data to be dropped. Spark keeps the
running totals in state, and only rows updated by a micro-batch are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.analytics.summaries import latest_description, product_measure_exprs
from tallymill.functions.dates import utc_date
from tallymill.functions.money import GROSS_REVENUE, NET_REVENUE
from tallymill.lines import IS_FACT_LINE, fact_lines
from tallymill.operators.frames import aggregate
from tallymill.quality.faults import compute_verdicts
from tallymill.streaming.sink import ROCKSDB_STATE_CONFIG, StreamJob

PRODUCT_TOTALS = "product_totals"
DAILY_REVENUE = "daily_revenue"
DAILY_QUALITY = "daily_quality"


def product_totals(staging: DataFrame) -> StreamJob:
    """Maintain ``product_totals`` as the product summary of all lines processed so far.

    Exact invoice counts come from stateful deduplication of (product, invoice) pairs. That state is
    partitioned by both columns, which avoids skew when a product appears on most invoices.
    """
    product_lines_df = staging.filter("stock_code IS NOT NULL")
    # Incomplete lines can supply a product description but do not contribute to any measure.
    measure_exprs = (
        f"if({IS_FACT_LINE}, {name}, NULL) AS {name}"
        for name in ("invoice_date", "quantity", "line_total")
    )
    description_exprs = ("description", "invoice_date AS seen_at", "stg_id")
    lines_df = product_lines_df.selectExpr(
        "stock_code", *description_exprs, "is_cancellation", *measure_exprs
    )
    distinct_invoices_df = (
        fact_lines(product_lines_df).select("stock_code", "invoice_no").dropDuplicates()
    )
    totals_df = aggregate(
        lines_df.unionByName(distinct_invoices_df, allowMissingColumns=True),
        ["stock_code"],
        latest_description("stg_id", moment="seen_at"),
        *product_measure_exprs(invoices="count(invoice_no)"),
    )
    return _build_upsert_job(
        totals_df.filter("total_order_lines > 0"),
        PRODUCT_TOTALS,
        ["stock_code"],
        settings=ROCKSDB_STATE_CONFIG,
    )


def daily_revenue(staging: DataFrame) -> StreamJob:
    """Maintain ``daily_revenue`` by invoice date and country, updating past days when late data arrives."""
    revenue_df = aggregate(
        fact_lines(staging),
        ["date(invoice_date) AS sale_date", "country"],
        "count(*) AS line_count",
        "count_if(is_cancellation) AS cancelled_lines",
        f"{GROSS_REVENUE} AS gross_revenue",
        f"{NET_REVENUE} AS net_revenue",
    )
    return _build_upsert_job(revenue_df, DAILY_REVENUE, ["sale_date", "country"])


def quality_monitor(staging: DataFrame, run_time: datetime | None = None) -> StreamJob:
    """Maintain fault counts and a verdict per load date in ``daily_quality``. Failed checks do not stop the stream.

    If ``run_time`` is omitted, each invoice date is validated against the line's own load time, which
    suits long-running streams.
    """
    quality_df = compute_verdicts(
        staging, f"{utc_date('loaded_at_utc')} AS load_date", run_time
    )
    return _build_upsert_job(quality_df, DAILY_QUALITY, ["load_date"])


def _build_upsert_job(
    totals_df: DataFrame, table: str, key_columns: Sequence[str], **options
) -> StreamJob:
    return StreamJob(
        totals_df,
        lambda updates_df, draft: draft.upsert(table, updates_df, key_columns),
        "update",
        **options,
    )
