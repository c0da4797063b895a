"""Duplicate detection across staging loads.

Identical lines within one delivery are valid, so a plain ``distinct`` cannot be used. Lines are compared
by a null-safe 128-bit hash of their ten columns, which avoids shuffling long descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.hashing import MULTISET_DIGEST, ROW_HASH_COLUMNS, row_hash
from tallymill.functions.money import GROSS_REVENUE
from tallymill.operators.frames import aggregate, materialize, measure
from tallymill.operators.joins import attach, split_by_bloom_filter
from tallymill.operators.ordering import with_running_aggregates, total
from tallymill.schemas import LINE_COLUMNS
from tallymill.staging.batches import with_staging_types

_LINE = row_hash(LINE_COLUMNS)


def find_new_lines(trusted: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the trusted lines to insert. If staging has n copies of a line, skip its first n occurrences."""
    # Most staging rows share no invoice with the delivery, so filter them out before aggregating.
    invoice_hash_expr = "xxhash64(invoice_no) AS invoice"
    incoming_invoices_df = trusted.selectExpr(invoice_hash_expr).distinct()
    candidates_df = attach(
        staging.selectExpr("stg_id", invoice_hash_expr, *_LINE),
        incoming_invoices_df,
        ["invoice"],
        "stg_id",
        "left_semi",
    )
    loaded_counts_df = aggregate(
        candidates_df, ROW_HASH_COLUMNS, "count(*) AS times_loaded"
    )
    incoming_df = with_staging_types(trusted).selectExpr("line_seq", *_LINE)
    matched_df = with_running_aggregates(
        attach(incoming_df, loaded_counts_df, ROW_HASH_COLUMNS, "line_seq"),
        ["line_seq"],
        ROW_HASH_COLUMNS,
        occurrence=total("1"),
    )
    return materialize(
        trusted.join(
            matched_df.filter("occurrence <= times_loaded"), "line_seq", "left_anti"
        )
    )


def mark_reloaded(staging: DataFrame) -> DataFrame:
    """Add ``is_reloaded``, true when a line's first occurrence (lowest ``stg_id``) is in another batch.

    Only invoices that span multiple batches can contain reloads, so other rows bypass the shuffle.
    """
    keyed_df = staging.selectExpr("*", "xxhash64(invoice_no, invoice_date) AS _invoice")
    invoices_df = aggregate(
        keyed_df.select("_invoice", "batch_id").distinct(),
        ["_invoice"],
        "count(*) AS batches",
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, measure(invoices_df.filter("batches > 1")), ["_invoice"]
    )
    hashed_df = candidates_df.selectExpr("*", *_LINE)
    line_batches_df = aggregate(
        hashed_df, [*ROW_HASH_COLUMNS, "batch_id"], "min(stg_id) AS first_id"
    )
    first_batches_df = aggregate(
        line_batches_df,
        ROW_HASH_COLUMNS,
        "min_by(batch_id, first_id) AS owner",
        "count(*) AS batches",
    )
    flagged_df = attach(
        hashed_df,
        first_batches_df.filter("batches > 1").drop("batches"),
        ROW_HASH_COLUMNS,
        "stg_id",
        "left",
    )
    flagged_df = flagged_df.selectExpr(
        *staging.columns, "coalesce(batch_id != owner, false) AS is_reloaded"
    )
    return flagged_df.union(
        unmatched_df.selectExpr(*staging.columns, "false AS is_reloaded")
    )


def find_duplicate_batches(staging: DataFrame) -> DataFrame:
    """Return batches that exactly duplicate an earlier batch, with the revenue they double-count."""
    batches_df = aggregate(
        staging.selectExpr("*", *_LINE),
        ["batch_id"],
        f"{MULTISET_DIGEST} AS content",
        "min(stg_id) AS first_id",
        "count(*) AS row_count",
        f"{GROSS_REVENUE} AS excess_revenue",
    )
    batches_df = materialize(batches_df)
    originals_df = aggregate(
        batches_df,
        ["content"],
        "min_by(batch_id, first_id) AS original_batch_id",
        "count(*) AS copies",
    )
    matched_df = attach(
        batches_df, originals_df.filter("copies > 1"), ["content"], "batch_id"
    )
    return matched_df.filter("batch_id != original_batch_id").select(
        "batch_id", "original_batch_id", "row_count", "excess_revenue"
    )
