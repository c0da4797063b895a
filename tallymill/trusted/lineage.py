"""Lineage metrics: input, valid and rejected row counts per run and per source file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.clock import to_utc
from tallymill.functions.literals import literal, literals
from tallymill.operators.frames import aggregate
from tallymill.schemas import LINE_COLUMNS
from tallymill.trusted.cleaning import IS_VALID, REJECT_REASONS, REQUIRED_FIELDS

TRANSFORMATIONS = (
    "rename the fields in snake case",
    "turn null tokens and blank text into null",
    "strip white space from the edges of every field",
    "upper-case invoice_no and stock_code",
    "read quantity and customer_id as whole numbers and unit_price as a finite number",
    "read invoice_date in the first date form that fits, zoned times as UTC",
    "derive line_total and is_cancellation",
    "set lines without a required field aside, with their reasons",
)

# Aggregate expressions over cleaned lines.
LINE_COUNT_EXPRS = (
    "count(*) AS row_count_read",
    f"count_if({IS_VALID}) AS row_count_valid",
    f"count_if(NOT ({IS_VALID})) AS row_count_rejected",
    *(f"count_if({name} IS NULL) AS bad_{name}" for name in REQUIRED_FIELDS),
)


def count_lines_by_file(cleaned_df: DataFrame) -> DataFrame:
    """Compute ``LINE_COUNT_EXPRS`` for each source file."""
    return aggregate(cleaned_df, ["source_file"], *LINE_COUNT_EXPRS)


def build_file_manifests(counts_df: DataFrame, run_time: datetime) -> DataFrame:
    """Convert ``count_lines_by_file`` output to manifest records. A file without rejects gets an empty histogram."""
    map_args = ", ".join(
        f"'{reason}', bad_{name}" for name, reason in REJECT_REASONS.items()
    )
    return counts_df.selectExpr(
        "'trusted' AS stage",
        f"{literal(to_utc(run_time).isoformat())} AS generated_at_utc",
        "source_file AS raw_path",
        "row_count_read",
        "row_count_valid",
        "row_count_rejected",
        f"map_filter(map({map_args}), (reason, lines) -> lines > 0) AS invalid_reason_counts",
        f"array({literals(LINE_COLUMNS)}) AS valid_columns",
        f"array({literals(TRANSFORMATIONS)}) AS transformations",
    )


def build_reason_histogram(rejected_df: DataFrame) -> DataFrame:
    """Count rejected lines per reason, and how many were rejected for that reason alone."""
    reason_combinations_df = aggregate(
        rejected_df, ["_invalid_reasons"], "count(*) AS lines"
    )
    return aggregate(
        reason_combinations_df.selectExpr(
            "*", "explode(split(_invalid_reasons, ';')) AS reason"
        ),
        ["reason"],
        "sum(lines) AS line_count",
        "sum(if(reason = _invalid_reasons, lines, 0)) AS only_reason_count",
    )
