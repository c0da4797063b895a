"""Impute missing values and correct misparsed dates using other lines of the same invoice or file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import DAY_FIRST, MONTH_FIRST
from tallymill.functions.text import normalize_code
from tallymill.operators.frames import aggregate, filter_without_pushdown, materialize
from tallymill.operators.joins import attach
from tallymill.schemas import LINE_COLUMNS
from tallymill.sources.store import Snapshot, Store
from tallymill.trusted.audits import date_order
from tallymill.trusted.cleaning import (
    IS_VALID,
    clean_lines,
    parse_date_candidates,
    filter_rejected_lines,
    filter_valid_lines,
)
from tallymill.trusted.layer import OUTPUT_COLUMNS, REJECTED, TRUSTED

RECOVERED = "recovered"
REPAIRS = "repairs"

_INVOICE_KEY = ["source_file", "invoice_no"]
_FILLABLE_COLUMNS = ("invoice_date", "country")
_IS_CANDIDATE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("invoice_no", "stock_code", "quantity", "unit_price")
)


def fill_from_invoice(raw_df: DataFrame) -> DataFrame:
    """Return all rejected lines, imputing a missing date or country where that makes the line valid.

    A value is used only if all valid lines of the same file and invoice agree on it. ``filled`` is
    'invoice_date', 'country' or 'both', or null if the line remains rejected.
    """
    rejected_df = materialize(filter_rejected_lines(clean_lines(raw_df)))
    candidate_keys_df = (
        rejected_df.filter(_IS_CANDIDATE).select(*_INVOICE_KEY).distinct()
    )
    # Semi-join first so that only the few invoices with repair candidates are cleaned again.
    keyed_df = raw_df.selectExpr("*", f"{normalize_code('invoiceno')} AS invoice_no")
    valid_df = filter_valid_lines(
        clean_lines(
            attach(keyed_df, candidate_keys_df, _INVOICE_KEY, "line_seq", "left_semi")
        )
    )
    fill_values_df = aggregate(
        valid_df,
        _INVOICE_KEY,
        *(
            f"if(min({name}) = max({name}), min({name}), NULL) AS agreed_{name}"
            for name in _FILLABLE_COLUMNS
        ),
    )

    is_complete_expr = " AND ".join(
        f"coalesce({name}, agreed_{name}) IS NOT NULL" for name in _FILLABLE_COLUMNS
    )
    filled_expr = f"""CASE
        WHEN NOT ({_IS_CANDIDATE} AND {is_complete_expr}) THEN NULL
        WHEN country IS NOT NULL THEN 'invoice_date'
        WHEN invoice_date IS NOT NULL THEN 'country'
        ELSE 'both'
    END"""
    flagged_df = attach(
        rejected_df, fill_values_df, _INVOICE_KEY, "line_seq", "left"
    ).selectExpr("*", f"{filled_expr} AS filled")
    column_exprs = (
        (
            f"coalesce({name}, if(filled IS NULL, NULL, agreed_{name})) AS {name}"
            if name in _FILLABLE_COLUMNS
            else name
        )
        for name in LINE_COLUMNS
    )
    return flagged_df.selectExpr(
        "line_seq", *column_exprs, "_invalid_reasons", "filled"
    )


def store_repairs(imputed_df: DataFrame, store: Store) -> Snapshot:
    """Publish the result of ``fill_from_invoice`` as three tables.

    ``recovered`` has the trusted schema and can be loaded like any trusted lines, ``repairs`` records
    the imputed values, and ``rejected`` holds the lines that are still invalid.
    """
    imputed_df = materialize(imputed_df)
    draft = store.draft()
    columns_by_table = {
        RECOVERED: OUTPUT_COLUMNS[TRUSTED],
        REJECTED: OUTPUT_COLUMNS[REJECTED],
    }
    draft.replace_split(
        imputed_df.drop("filled"),
        f"if({IS_VALID}, '{RECOVERED}', '{REJECTED}')",
        columns_by_table,
    )
    repair_columns = (
        "line_seq",
        "invoice_no",
        "stock_code",
        *_FILLABLE_COLUMNS,
        "line_total",
        "filled",
    )
    draft.replace(
        REPAIRS, imputed_df.filter("filled IS NOT NULL").select(*repair_columns)
    )
    return draft.commit()


def find_misread_dates(raw_df: DataFrame) -> DataFrame:
    """Return lines in month-first files that the day-first default misparses, with their corrected dates."""
    month_first_files_df = (
        date_order(raw_df).filter("misread_lines > 0").select("source_file")
    )
    date_candidates_df = parse_date_candidates(
        attach(raw_df, month_first_files_df, ["source_file"], "line_seq", "left_semi"),
        (DAY_FIRST, MONTH_FIRST),
    )
    return filter_without_pushdown(
        date_candidates_df, "day_first != month_first"
    ).selectExpr(
        "line_seq",
        "source_file",
        "day_first AS misread_date",
        "month_first AS invoice_date",
    )
