"""Raw data audits: column profiling, date order detection and duplicate file detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import DAY_FIRST, MONTH_FIRST
from tallymill.functions.hashing import MULTISET_DIGEST, row_hash
from tallymill.functions.literals import literals
from tallymill.functions.text import clean_text
from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.joins import attach
from tallymill.schemas import RAW_FIELDS
from tallymill.trusted.cleaning import (
    RAW_TO_CLEAN_COLUMNS,
    clean_lines,
    parse_date_candidates,
)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return missing, unparseable, valid and distinct value counts and the maximum length of each raw field.

    Values are pre-aggregated so that each distinct value is cleaned only once.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in RAW_FIELDS)
    values_df = raw_df.selectExpr(
        f"stack({len(RAW_FIELDS)}, {stack_args}) AS (column_name, value)"
    )
    values_df = aggregate(
        values_df, ["column_name", "value"], "count(*) AS occurrences"
    )
    # Placeholder rows keep every field in the result even when the input is empty.
    placeholders_df = raw_df.sparkSession.sql(
        f"SELECT explode(array({literals(RAW_FIELDS)})), NULL, 0L"
    )
    wide_df = values_df.union(placeholders_df).selectExpr(
        "*",
        *(f"if(column_name = '{name}', value, NULL) AS {name}" for name in RAW_FIELDS),
    )
    cleaned_df = clean_lines(wide_df).selectExpr(
        "column_name",
        "value",
        "occurrences",
        f"{clean_text('value')} IS NULL AS is_missing",
        f"coalesce({', '.join(f'string({name})' for name in RAW_TO_CLEAN_COLUMNS.values())}) AS clean",
    )
    return aggregate(
        cleaned_df,
        ["column_name"],
        "sum(if(is_missing, occurrences, 0)) AS missing_count",
        "sum(if(clean IS NULL AND NOT is_missing, occurrences, 0)) AS unreadable_count",
        "sum(if(clean IS NULL, 0, occurrences)) AS usable_count",
        "count(value) AS distinct_raw",
        "count(DISTINCT clean) AS distinct_clean",
        "coalesce(max(length(value)), 0) AS max_length",
    )


def date_order(raw_df: DataFrame) -> DataFrame:
    """Infer whether each file's slash-separated dates are day-first or month-first.

    Unambiguous dates such as 12/13/2024 determine the order. In a month-first file, the day-first
    default misparses every ambiguous date.
    """
    date_counts_df = aggregate(
        raw_df, ["source_file", "invoicedate"], "count(*) AS lines"
    )
    format_counts_df = aggregate(
        parse_date_candidates(date_counts_df, (DAY_FIRST, MONTH_FIRST)),
        ["source_file"],
        "sum(if(day_first IS NOT NULL AND month_first IS NULL, lines, 0)) AS day_first_only",
        "sum(if(day_first IS NULL AND month_first IS NOT NULL, lines, 0)) AS month_first_only",
        "sum(if(day_first != month_first, lines, 0)) AS ambiguous",
    )
    date_order_expr = """CASE
        WHEN day_first_only > 0 AND month_first_only > 0 THEN 'mixed'
        WHEN day_first_only > 0 THEN 'day_first'
        WHEN month_first_only > 0 THEN 'month_first'
        ELSE 'unknown'
    END"""
    return format_counts_df.selectExpr(
        "*",
        f"{date_order_expr} AS verdict",
        "if(verdict = 'month_first', ambiguous, 0) AS misread_lines",
    )


def compute_content_fingerprints(raw_df: DataFrame) -> DataFrame:
    """Return an order-independent fingerprint of each file's records and the first file, by name, that shares it."""
    hashed_df = raw_df.selectExpr("source_file", *row_hash(RAW_FIELDS))
    files_df = materialize(
        aggregate(
            hashed_df,
            ["source_file"],
            "count(*) AS row_count",
            f"{MULTISET_DIGEST} AS fingerprint",
        )
    )
    canonical_files_df = aggregate(
        files_df, ["fingerprint"], "min(source_file) AS same_as"
    )
    return attach(files_df, canonical_files_df, ["fingerprint"], "source_file").select(
        *files_df.columns, "same_as"
    )
