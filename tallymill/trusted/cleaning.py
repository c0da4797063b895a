"""Parse raw text into typed invoice lines. All transformations are row-level and also work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.functions.dates import DEFAULT_DATE_FORMATS, DateFormat
from tallymill.functions.money import line_total
from tallymill.functions.numbers import parse_double, parse_integer
from tallymill.functions.text import strip, clean_text, normalize_code
from tallymill.operators.frames import filter_without_pushdown
from tallymill.schemas import LINE_COLUMNS, RAW_FIELDS, require_columns

# A line missing any of these fields is rejected. Rejection reasons are listed in this order.
REQUIRED_FIELDS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "country",
)
REJECT_REASONS = {name: f"missing_or_invalid_{name}" for name in REQUIRED_FIELDS}

# Maps each raw field to its typed column.
RAW_TO_CLEAN_COLUMNS = dict(zip(RAW_FIELDS, LINE_COLUMNS))

IS_VALID = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)


def clean_lines(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Replace the eight raw fields with the ten typed line columns. Unparseable values become null."""
    require_columns(raw_df, RAW_FIELDS, "the raw lines")
    passthrough_columns = [
        f"`{name}`"
        for name in raw_df.columns
        if name not in (*RAW_FIELDS, *LINE_COLUMNS)
    ]
    stripped_df = raw_df.selectExpr(
        *passthrough_columns,
        f"{normalize_code('invoiceno')} AS invoice_no",
        f"{normalize_code('stockcode')} AS stock_code",
        f"{clean_text('description')} AS description",
        f"{clean_text('country')} AS country",
        *(
            f"{strip(name)} AS {name}"
            for name in ("quantity", "invoicedate", "unitprice", "customerid")
        ),
    )
    typed_df = stripped_df.selectExpr(
        *passthrough_columns,
        "invoice_no",
        "stock_code",
        "description",
        f"{parse_integer('quantity')} AS quantity",
        f"coalesce({', '.join(fmt.parse('invoicedate') for fmt in date_formats)}) AS invoice_date",
        f"{parse_double('unitprice')} AS unit_price",
        f"{parse_integer('customerid')} AS customer_id",
        "country",
    )
    return typed_df.selectExpr(
        "*",
        f"{line_total('quantity', 'unit_price')} AS line_total",
        "coalesce(startswith(invoice_no, 'C'), false) AS is_cancellation",
    )


def parse_date_candidates(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse ``invoicedate`` with each date format, adding each result as a column named after the format."""
    stripped_df = raw_df.selectExpr("*", f"{strip('invoicedate')} AS _text")
    return stripped_df.selectExpr(
        "* EXCEPT (_text)",
        *(f"{fmt.parse('_text')} AS {fmt.name}" for fmt in date_formats),
    )


def resolve_invoice_dates(
    raw_df: DataFrame, date_formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Add ``invoice_date`` using the first matching format, and record that format's name in ``date_form``."""
    format_names = [fmt.name for fmt in date_formats]
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in format_names
    )
    return parse_date_candidates(raw_df, date_formats).selectExpr(
        *raw_df.columns,
        f"coalesce({', '.join(format_names)}) AS invoice_date",
        f"CASE {when_clauses} END AS date_form",
    )


def add_invalid_reasons(cleaned_df: DataFrame) -> DataFrame:
    """Add ``_invalid_reasons``: all rejection reasons joined with ';', or null for a valid line."""
    reason_exprs = ", ".join(
        f"if({name} IS NULL, '{reason}', NULL)"
        for name, reason in REJECT_REASONS.items()
    )
    return cleaned_df.selectExpr(
        "*", f"if({IS_VALID}, NULL, concat_ws(';', {reason_exprs})) AS _invalid_reasons"
    )


def filter_valid_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return lines with all required fields. Duplicates, negative numbers and implausible dates are kept."""
    return filter_without_pushdown(cleaned_df, IS_VALID)


def filter_rejected_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return exactly the lines excluded by ``filter_valid_lines``, with their rejection reasons."""
    return add_invalid_reasons(filter_without_pushdown(cleaned_df, f"NOT ({IS_VALID})"))
