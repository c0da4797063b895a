"""Approximate aggregations for when exact ones are too expensive. Only sketches are shuffled, not raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallymill.functions.money import NET_REVENUE
from tallymill.lines import fact_lines, sale_lines
from tallymill.operators.frames import aggregate
from tallymill.operators.ordering import RunningAggregate, with_running_aggregates
from tallymill.session import get_shuffle_partitions

DAILY_CUSTOMERS = "daily_customers"

# 2^14 HyperLogLog registers give a standard error below 1% in at most 16 KiB.
# Low-cardinality sketches are much smaller.
_SKETCH_BITS = 14


def estimate_product_reach(staging_df: DataFrame) -> DataFrame:
    """Return each product's exact line count and approximate distinct invoice and customer counts."""
    return aggregate(
        fact_lines(staging_df).filter("stock_code IS NOT NULL"),
        ["stock_code"],
        "count(*) AS line_count",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(invoice_no), {_SKETCH_BITS})) AS invoice_estimate",
        f"hll_sketch_estimate(hll_sketch_agg(customer_id, {_SKETCH_BITS})) AS customer_estimate",
    )


def daily_customer_sketches(staging_df: DataFrame) -> DataFrame:
    """Build one HLL sketch of active ``customers`` per day. Merge any date range with ``hll_union_agg``."""
    return aggregate(
        sale_lines(staging_df).filter("customer_id IS NOT NULL"),
        ["date(invoice_date) AS sale_date"],
        "count(*) AS line_count",
        f"hll_sketch_agg(customer_id, {_SKETCH_BITS}) AS customers",
    )


def active_customers(sketches_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers for each day, for the trailing ``window_days`` days and to date."""
    exploded_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    rolling_df = aggregate(
        exploded_df,
        ["date_add(sale_date, age) AS sale_date"],
        f"hll_sketch_estimate(hll_union_agg(customers)) AS customers_{window_days}d",
    )
    union_agg = RunningAggregate(
        "customers",
        "hll_union_agg({}, true)",
        "coalesce(hll_union({earlier}, {later}, true), {later})",
    )
    return (
        with_running_aggregates(sketches_df, ["sale_date"], so_far=union_agg)
        .join(rolling_df, "sale_date")
        .selectExpr(
            "sale_date",
            "line_count",
            "hll_sketch_estimate(customers) AS customers_day",
            f"customers_{window_days}d",
            "hll_sketch_estimate(so_far) AS customers_to_date",
        )
    )


def invoice_value_quantiles(staging_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 invoice value per country, with a relative rank error of ``1 / accuracy``."""
    sales_df = sale_lines(staging_df).filter("country IS NOT NULL")
    quantiles_df = aggregate(
        aggregate(sales_df, ["country", "invoice_no"], f"{NET_REVENUE} AS value"),
        ["country"],
        "count(*) AS invoice_count",
        "min(value) AS min_value",
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {accuracy}) AS found",
        "max(value) AS max_value",
    )
    return quantiles_df.selectExpr(
        "country",
        "invoice_count",
        "min_value",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
        "max_value",
    )


def find_heavy_hitters(staging_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products and customers that account for at least ``min_share`` of the rows.

    Less frequent keys may be included, but none below half of ``min_share``: a frequent-items sketch
    tracking ``16 / min_share`` values has an error below a quarter of ``min_share``.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    salt_expr = f"pmod(hash(stg_id div 65536), {math.isqrt(get_shuffle_partitions(staging_df.sparkSession))})"
    keys_df = staging_df.selectExpr(
        f"{salt_expr} AS lane",
        "stack(2, 'stock_code', stock_code, 'customer_id', string(customer_id)) AS (key_kind, key_value)",
    ).filter("key_value IS NOT NULL")
    partial_df = aggregate(
        keys_df,
        ["key_kind", "lane"],
        f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS seen",
    )
    merged_df = aggregate(
        partial_df,
        ["key_kind"],
        f"approx_top_k_combine(seen, {max_items_tracked}) AS seen",
    )
    estimates_expr = (
        f"inline(approx_top_k_estimate(seen, {top_k})) AS (key_value, line_estimate)"
    )
    candidates_df = merged_df.selectExpr("key_kind", estimates_expr)
    return candidates_df.filter(
        f"line_estimate >= {math.ceil(0.75 * min_share * staging_df.count())}"
    )
