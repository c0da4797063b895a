"""Reconciliation checks for the summary tables: duplicate keys, missing keys and drift from the fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.functions.money import (
    GROSS_REVENUE,
    NET_QUANTITY,
    NET_REVENUE,
    cast_to_money,
)
from tallymill.operators.constraints import find_missing_keys, find_duplicate_keys
from tallymill.operators.frames import aggregate, union_all
from tallymill.operators.joins import attach

# Measures common to both summary tables, as aggregate expressions over the fact table.
SHARED_MEASURES = {
    "total_order_lines": "count(*)",
    "net_quantity": NET_QUANTITY,
    "net_revenue": NET_REVENUE,
}


@dataclass(frozen=True)
class Summary:
    label: str
    key: str
    rows: DataFrame

    @property
    def row_id(self) -> str:
        return f"{self.label}_summary_id"

    def labelled(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            f"'{self.label}' AS summary", f"string({self.key}) AS key_value", *columns
        )


def build_summaries(products_df: DataFrame, customers_df: DataFrame) -> list[Summary]:
    return [
        Summary("product", "stock_code", products_df),
        Summary("customer", "customer_id", customers_df),
    ]


def find_duplicate_summary_keys(summaries: list[Summary]) -> DataFrame:
    """Return duplicate summary keys with their min and max row IDs. Null is treated as a key value."""

    def find_duplicates(summary: Summary) -> DataFrame:
        id_range_exprs = (
            f"min({summary.row_id}) AS first_row_id",
            f"max({summary.row_id}) AS last_row_id",
        )
        duplicates_df = find_duplicate_keys(summary.rows, summary.key, *id_range_exprs)
        return summary.labelled(
            duplicates_df, "row_count", "first_row_id", "last_row_id"
        )

    return union_all(map(find_duplicates, summaries))


def find_missing_summary_keys(
    fact_df: DataFrame, summaries: list[Summary]
) -> DataFrame:
    """Return fact table keys that have no summary row, with their line counts and gross revenue."""

    def find_missing(summary: Summary) -> DataFrame:
        missing_df = find_missing_keys(
            fact_df, summary.rows, summary.key, f"{GROSS_REVENUE} AS gross_revenue"
        )
        return summary.labelled(missing_df, "row_count AS fact_lines", "gross_revenue")

    return union_all(map(find_missing, summaries))


def find_summary_drift(fact_df: DataFrame, summaries: list[Summary]) -> DataFrame:
    """Return one row per summary row and measure whose stored value is null or differs from the fact table."""
    stack_args = ", ".join(
        f"'{name}', {cast_to_money(name)}, {cast_to_money(f'coalesce(fact_{name}, 0)')}"
        for name in SHARED_MEASURES
    )
    unpivot_expr = f"stack({len(SHARED_MEASURES)}, {stack_args}) AS (measure, stored_value, fact_value)"

    def compare_to_fact(summary: Summary) -> DataFrame:
        expected_df = aggregate(
            fact_df,
            [summary.key],
            *(f"{sql} AS fact_{name}" for name, sql in SHARED_MEASURES.items()),
        )
        stored_df = summary.rows.filter(f"{summary.key} IS NOT NULL")
        joined_df = attach(
            stored_df, expected_df, [summary.key], summary.row_id, "left"
        )
        return summary.labelled(joined_df, f"{summary.row_id} AS row_id", unpivot_expr)

    drift_df = union_all(map(compare_to_fact, summaries)).filter(
        "NOT stored_value <=> fact_value"
    )
    return drift_df.select(
        "summary", "row_id", "measure", "key_value", "stored_value", "fact_value"
    )
