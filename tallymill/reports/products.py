"""Reports on products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallymill.analytics.summaries import product_measure_exprs
from tallymill.functions.dates import month_start, period_number
from tallymill.functions.literals import literals
from tallymill.functions.money import NET_QUANTITY, NET_REVENUE, cast_to_money
from tallymill.lines import fact_lines, sale_lines
from tallymill.operators.frames import aggregate, materialize, observed
from tallymill.operators.joins import attach
from tallymill.operators.ordering import with_running_aggregates, top_n, total


def best_sellers(lines_df: DataFrame, sequence_col: str, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` products by net revenue.

    ``lines_df`` must contain complete lines, numbered in order by ``sequence_col``. The ranking aggregates
    only numeric values, including the sequence number of each product's latest line. Descriptions are
    then looked up for just those ``limit`` lines.
    """
    # Pack timestamp and sequence into one number, since ordering by a struct would make Spark sort every line.
    micros_expr = period_number("invoice_date", "INTERVAL '0.000001' SECOND")
    latest_expr = f"max_by({sequence_col}, cast({micros_expr} AS decimal(18)) * {2**64}BD + {sequence_col}) AS newest"
    measure_cols = ("total_invoices", "net_quantity", "gross_revenue", "net_revenue")
    products_df = aggregate(
        lines_df, ["stock_code"], latest_expr, *product_measure_exprs()
    ).select("stock_code", "newest", *measure_cols)
    top_df = materialize(
        top_n(products_df, limit, ["net_revenue DESC", "stock_code"], "revenue_rank")
    )

    latest_ids_sql = literals([row.newest for row in top_df.collect()] or [None])
    descriptions_df = lines_df.filter(
        f"{sequence_col} IN ({latest_ids_sql})"
    ).selectExpr("stock_code", "description AS latest_description")
    joined_df = descriptions_df.join(broadcast(top_df), "stock_code")
    return joined_df.select(
        "revenue_rank", "stock_code", "latest_description", *measure_cols
    )


def monthly_top_products(staging_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by net revenue per country and month, with their previous month's rank."""
    sales_df = sale_lines(staging_df).filter(
        "stock_code IS NOT NULL AND country IS NOT NULL"
    )
    month_expr = f"{month_start('invoice_date')} AS invoice_month"
    revenue_df = aggregate(
        sales_df, ["country", month_expr, "stock_code"], f"{NET_REVENUE} AS net_revenue"
    )
    ranked_df = with_running_aggregates(
        revenue_df,
        ["net_revenue DESC", "stock_code"],
        ["country", "invoice_month"],
        place=total("1"),
    )
    previous_df = ranked_df.selectExpr(
        "country",
        "add_months(invoice_month, 1) AS invoice_month",
        "stock_code",
        "int(place) AS previous_rank",
    )
    top_df = ranked_df.filter(f"place <= {limit}").join(
        previous_df, ["country", "invoice_month", "stock_code"], "left"
    )
    return top_df.selectExpr(
        "country",
        "invoice_month",
        "int(place) AS revenue_rank",
        "stock_code",
        "net_revenue",
        "previous_rank",
    )


def rolling_revenue(
    staging_df: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily net revenue per product, with a rolling sum for each of ``window_days`` and a running total.

    The windows run over daily aggregates, so even a hot product key has at most one row per day.
    """

    def rolling_sum_expr(preceding: str) -> str:
        window_spec = f"PARTITION BY stock_code ORDER BY sale_date RANGE BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        return cast_to_money(f"sum(net_revenue) OVER ({window_spec})")

    daily_df = aggregate(
        sale_lines(staging_df).filter("stock_code IS NOT NULL"),
        ["stock_code", "date(invoice_date) AS sale_date"],
        f"{NET_QUANTITY} AS net_quantity",
        f"{NET_REVENUE} AS net_revenue",
    )
    return daily_df.selectExpr(
        "*",
        *(
            f"{rolling_sum_expr(str(days - 1))} AS revenue_{days}d"
            for days in window_days
        ),
        f"{rolling_sum_expr('UNBOUNDED')} AS revenue_to_date",
    )


def abc_classes(
    staging_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive net revenue, by the revenue share of higher-ranked products."""
    sales_df = sale_lines(staging_df).filter("stock_code IS NOT NULL")
    products_df = aggregate(
        sales_df, ["stock_code"], f"{NET_REVENUE} AS net_revenue"
    ).filter("net_revenue > 0")
    products_df, observation = observed(
        products_df, "string(coalesce(sum(net_revenue), 0)) AS revenue"
    )
    ranked_df = with_running_aggregates(
        materialize(products_df),
        ["net_revenue DESC", "stock_code"],
        revenue_rank=total("1"),
        through=total("net_revenue"),
    )

    def below_cutoff(percent: int) -> str:
        return f"(cumulative_revenue - net_revenue) * 100 < {observation.get['revenue']}BD * {percent}"

    return ranked_df.selectExpr(
        "* EXCEPT (through)",
        f"{cast_to_money('through')} AS cumulative_revenue",
        f"CASE WHEN {below_cutoff(a_percent)} THEN 'A' WHEN {below_cutoff(b_percent)} THEN 'B' ELSE 'C' END AS abc_class",
    )


def median_prices(lines_df: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price from a histogram rather than individual lines."""
    # Each line adds weight 2 at its price and -1 at a null price, which sorts first.
    # The running sum therefore first becomes non-negative at the median.
    weights_df = lines_df.selectExpr(
        "stock_code", "stack(2, unit_price, 2, NULL, -1) AS (price, weight)"
    )
    histogram_df = aggregate(
        weights_df, ["stock_code", "price"], "sum(weight) AS weight"
    )
    cumulative_df = with_running_aggregates(
        histogram_df, ["price"], ["stock_code"], balance=total("weight")
    )
    return aggregate(
        cumulative_df.filter("balance >= 0"),
        ["stock_code"],
        "min(price) AS median_price",
    )


def price_outliers(staging_df: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines with a positive price more than ``factor`` times above or below the product's median."""
    priced_df = fact_lines(staging_df).filter(
        "stock_code IS NOT NULL AND unit_price > 0"
    )
    direction_expr = f"""CASE
        WHEN unit_price > median_price * {factor} THEN 'high'
        WHEN unit_price * {factor} < median_price THEN 'low'
    END"""
    flagged_df = attach(
        priced_df, median_prices(priced_df), ["stock_code"], "stg_id"
    ).selectExpr(
        "stg_id",
        "invoice_no",
        "stock_code",
        "unit_price",
        "median_price",
        f"{direction_expr} AS direction",
    )
    return flagged_df.filter("direction IS NOT NULL")
