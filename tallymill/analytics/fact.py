"""The sales fact table: its rows, its storage layout, and lookups that use that layout."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallymill.functions.hashing import uniform_hash
from tallymill.functions.literals import literal
from tallymill.functions.money import GROSS_REVENUE
from tallymill.lines import fact_lines
from tallymill.operators.constraints import ConstraintViolation
from tallymill.operators.frames import create_local_df, union_all
from tallymill.operators.ordering import number_rows
from tallymill.sources.store import Draft

FACT_TABLE = "fact_sales"
MONTH_PARTITION_COLUMNS = ("invoice_year", "invoice_month")
LOOKUP_COLUMNS = ("invoice_no", "stock_code", "customer_id", "country")

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.enabled#stock_code": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
}
_LOOKUP_SCHEMA = "lookup string, lookup_value string, line_count bigint, invoice_count bigint, gross_revenue decimal(18,2)"


def write_fact(
    draft: Draft, staging: DataFrame, append: bool = False, strict: bool = False
) -> None:
    """Overwrite the fact table from ``staging``, or with ``append`` add new files to its month partitions.

    A single shuffle both assigns ids and clusters the rows. The table is partitioned by month and each file
    covers a few days, sorted by country and product, with Bloom filters on the keys. To handle skew, a
    high-volume day is split across as many tasks as needed.

    With ``strict``, a null cancellation flag raises ``ConstraintViolation`` before anything is written.
    """
    last_id = draft.facts.get("last_fact_id", 0) if append else 0
    lines = fact_lines(staging).selectExpr(
        "stg_id",
        "invoice_no",
        "stock_code",
        "customer_id",
        "country",
        "invoice_date",
        "date(invoice_date) AS invoice_date_date",
        "year(invoice_date) AS invoice_year",
        "month(invoice_date) AS invoice_month",
        "day(invoice_date) AS invoice_day",
        "quantity",
        "unit_price",
        "line_total",
        "is_cancellation",
        "batch_id",
        "loaded_at_utc",
    )
    salted_day_expr = f"unix_date(invoice_date_date) + {uniform_hash('stg_id')}"
    sort_columns = [*MONTH_PARTITION_COLUMNS, "country", "stock_code", "stg_id"]
    fact = number_rows(
        lines,
        "fact_sales_id",
        salted_day_expr,
        sort_columns,
        last_id,
        watch="is_cancellation IS NULL",
    )
    if strict and fact.watched:
        raise ConstraintViolation(
            f"{FACT_TABLE}.is_cancellation breaks not_null in {fact.watched} rows"
        )
    write = draft.append if append else draft.replace
    write(
        FACT_TABLE,
        fact.rows.drop("stg_id"),
        partition_by=MONTH_PARTITION_COLUMNS,
        options=_BLOOM_FILTER_OPTIONS,
    )
    draft.facts["last_fact_id"] = last_id + fact.count


def lookup(fact: DataFrame, lookup_type: str, value: str | int) -> DataFrame:
    """Filter the stored fact table by a ``LOOKUP_COLUMNS`` column, or by 'day' or 'month'.

    Days are ``yyyy-MM-dd`` and months ``yyyy-MM``; both prune the scan to a single month partition.
    """
    if lookup_type in LOOKUP_COLUMNS:
        return fact.filter(
            f"{lookup_type} = {literal(int(value) if lookup_type == 'customer_id' else value)}"
        )
    if lookup_type not in ("day", "month"):
        raise ValueError(f"Cannot look the fact up by '{lookup_type}'")
    lookup_date = date.fromisoformat(value if lookup_type == "day" else f"{value}-01")
    month_lines = fact.filter(
        f"invoice_year = {lookup_date.year} AND invoice_month = {lookup_date.month}"
    )
    return (
        month_lines.filter(f"invoice_day = {lookup_date.day}")
        if lookup_type == "day"
        else month_lines
    )


def compute_lookup_totals(
    fact: DataFrame, lookup_values: Mapping[str, str | int]
) -> DataFrame:
    """Return the line count, invoice count and gross revenue for each ``lookup`` type and value."""
    lookup_totals = (
        lookup(fact, lookup_type, value).selectExpr(
            f"'{lookup_type}' AS lookup",
            f"{literal(str(value))} AS lookup_value",
            "count(*) AS line_count",
            "count(DISTINCT invoice_no) AS invoice_count",
            f"{GROSS_REVENUE} AS gross_revenue",
        )
        for lookup_type, value in lookup_values.items()
    )
    return union_all(
        [create_local_df(fact.sparkSession, [], _LOOKUP_SCHEMA), *lookup_totals]
    )


def get_latest_lookup_values(staging: DataFrame) -> dict[str, str | int]:
    """Return the lookup values of the last loaded fact line where all are non-null, or an empty dict."""
    complete_lines = fact_lines(staging).dropna(subset=list(LOOKUP_COLUMNS))
    latest_line = complete_lines.orderBy(desc("stg_id")).limit(1)
    row = latest_line.selectExpr(
        *LOOKUP_COLUMNS, "string(date(invoice_date)) AS day"
    ).first()
    return {**row.asDict(), "month": row.day[:-3]} if row else {}
