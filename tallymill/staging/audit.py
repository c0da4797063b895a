"""Load history derived from the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.money import GROSS_REVENUE
from tallymill.operators.frames import aggregate
from tallymill.operators.ordering import with_running_aggregates, total


def audit_batches(staging: DataFrame) -> DataFrame:
    """Return each batch's row count, id range, invoice date range, revenue and cumulative table row count."""
    batches_df = aggregate(
        staging,
        ["batch_id"],
        "min(loaded_at_utc) AS loaded_at_utc",
        "count(*) AS batch_rows",
        "min(stg_id) AS first_stg_id",
        "max(stg_id) AS last_stg_id",
        "min(invoice_date) AS first_invoice_date",
        "max(invoice_date) AS last_invoice_date",
        f"{GROSS_REVENUE} AS gross_revenue",
    )
    return with_running_aggregates(
        batches_df, ["loaded_at_utc", "batch_id"], table_rows_after=total("batch_rows")
    )
