"""Product description history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.ordering import collapse_runs

DESCRIPTION_HISTORY_TABLE = "product_description_history"


def build_description_history(staging: DataFrame) -> DataFrame:
    """Return one version per consecutive run of a description in time order; a recurrence gets a new version."""
    dated_lines = staging.filter("stock_code IS NOT NULL AND invoice_date IS NOT NULL")
    runs = collapse_runs(
        dated_lines, "description", ["invoice_date", "stg_id"], ["stock_code"]
    )
    end_dates = runs.selectExpr(
        "stock_code", "run_no - 1 AS run_no", "run_start AS valid_to"
    )
    return runs.join(end_dates, ["stock_code", "run_no"], "left").selectExpr(
        "stock_code",
        "run_no AS version_no",
        "description",
        "run_start AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "run_length AS line_count",
    )
