"""Validation and duplicate detection for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.literals import literals
from tallymill.operators.frames import aggregate
from tallymill.schemas import CSV_HEADER

_REQUIRED_COLUMNS_EXPR = f"array({literals(CSV_HEADER)})"
_MISSING_COLUMNS_EXPR = f"array_except({_REQUIRED_COLUMNS_EXPR}, header)"

HAS_REQUIRED_COLUMNS = f"size({_MISSING_COLUMNS_EXPR}) = 0"
IS_ACCEPTED = "status = 'accepted'"


def with_status(files: DataFrame) -> DataFrame:
    """Add each file's ``status``: 'accepted', or the first rejection reason that applies."""
    status_expr = f"""CASE
        WHEN header IS NULL THEN 'not_csv'
        WHEN size(header) = 0 THEN 'no_header'
        WHEN NOT {HAS_REQUIRED_COLUMNS} THEN 'missing_columns'
        WHEN row_count = 0 THEN 'no_rows'
        ELSE 'accepted'
    END"""
    return files.selectExpr("*", f"{status_expr} AS status")


def build_header_report(files: DataFrame) -> DataFrame:
    """Report the missing required columns and the extra columns in each file's header."""
    extra_columns_expr = (
        f"array_remove(array_except(header, {_REQUIRED_COLUMNS_EXPR}), '')"
    )
    return files.selectExpr(
        "file_id",
        "size(header) AS column_count",
        f"array_join(sort_array({_MISSING_COLUMNS_EXPR}), ',') AS missing_columns",
        f"array_join(sort_array({extra_columns_expr}), ',') AS extra_columns",
        f"{HAS_REQUIRED_COLUMNS} AS is_valid",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find file content that was delivered more than once, under any path. Shuffles checksums, not content."""
    return aggregate(
        files,
        ["source_sha256", "size_bytes"],
        "count(*) AS deliveries",
        "count(DISTINCT source_path) AS distinct_paths",
        "min(file_id) AS first_file_id",
        "max(file_id) AS last_file_id",
    ).filter("deliveries > 1")
