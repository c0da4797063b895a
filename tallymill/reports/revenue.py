"""Revenue reports by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import month_start, calendar_months_between, utc_date
from tallymill.functions.money import (
    GROSS_REVENUE,
    NET_REVENUE,
    cast_to_money,
    money_sum,
)
from tallymill.lines import fact_lines
from tallymill.operators.frames import aggregate
from tallymill.session import get_shuffle_partitions

_DAY = "date(invoice_date) AS day"


def build_calendar_rollup(staging_df: DataFrame) -> DataFrame:
    """Roll up lines, invoices, customers and revenue per day, month, year and 'all', by country and overall.

    A plain rollup with two distinct counts would shuffle every line 24 times. Instead, sums roll up from
    daily totals. For distinct counts, the few (day, country) rows per invoice or customer are
    repartitioned by that key, so the expanded rows can be deduplicated within each partition.
    """
    lines_df = fact_lines(staging_df)
    daily_df = aggregate(
        lines_df,
        [_DAY, "country"],
        "count(*) AS lines",
        f"{GROSS_REVENUE} AS gross",
        f"{NET_REVENUE} AS net",
    )
    totals_df = aggregate(
        _expand_grouping_sets(daily_df),
        ["cell"],
        "sum(lines) AS line_count",
        f"{money_sum('gross')} AS gross_revenue",
        f"{money_sum('net')} AS net_revenue",
    )

    def count_distinct(key: str, alias: str) -> DataFrame:
        daily_keys_df = (
            lines_df.filter(f"{key} IS NOT NULL")
            .selectExpr(key, _DAY, "country")
            .distinct()
        )
        expanded_df = _expand_grouping_sets(
            daily_keys_df.repartition(
                get_shuffle_partitions(staging_df.sparkSession), key
            )
        )
        return aggregate(
            expanded_df.select(key, "cell").distinct(), ["cell"], f"count(*) AS {alias}"
        )

    rollup_df = totals_df.join(count_distinct("invoice_no", "invoice_count"), "cell")
    return rollup_df.join(
        count_distinct("customer_id", "customers"), "cell", "left"
    ).selectExpr(
        "cell.*",
        "line_count",
        "invoice_count",
        "coalesce(customers, 0) AS customer_count",
        "gross_revenue",
        "net_revenue",
    )


def compute_restatements(staging_df: DataFrame) -> DataFrame:
    """Return each invoice month's incremental and cumulative net revenue by load month."""
    monthly_df = aggregate(
        fact_lines(staging_df),
        [
            f"{month_start('invoice_date')} AS invoice_month",
            f"{month_start(utc_date('loaded_at_utc'))} AS load_month",
        ],
        "count(*) AS line_count",
        f"{NET_REVENUE} AS net_revenue_added",
    )
    running_total_expr = cast_to_money(
        "sum(net_revenue_added) OVER (PARTITION BY invoice_month ORDER BY load_month)"
    )
    return monthly_df.selectExpr(
        "invoice_month",
        "load_month",
        f"{calendar_months_between('invoice_month', 'load_month')} AS months_late",
        "line_count",
        "net_revenue_added",
        f"{running_total_expr} AS net_revenue_as_known",
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into the eight grouping sets derived from its ``day`` and ``country``."""
    periods = (
        "string(day)",
        "substring_index(string(day), '-', 2)",
        "substring_index(string(day), '-', 1)",
        "'all'",
    )
    grouping_structs = ", ".join(
        f"struct({period} AS period, {all_countries} AS all_countries, {country} AS country)"
        for period in periods
        for all_countries, country in (("false", "country"), ("true", "string(NULL)"))
    )
    return df.selectExpr("*", f"explode(array({grouping_structs})) AS cell")
