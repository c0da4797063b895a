"""Incrementally update analytics tables with new batches, without a full rebuild.

Each merge is committed atomically with its batch ids, so reruns are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.analytics.fact import write_fact
from tallymill.analytics.names import publish_names
from tallymill.analytics.summaries import (
    PRODUCT_SUMMARY_TABLE,
    customer_totals,
    product_totals,
)
from tallymill.clock import batch_id_at, to_utc
from tallymill.functions.literals import literal
from tallymill.functions.money import cast_to_money
from tallymill.lines import fact_lines
from tallymill.operators.frames import aggregate, materialize, measure
from tallymill.operators.joins import attach
from tallymill.operators.ordering import with_running_aggregates, top_n_per_group, total
from tallymill.schemas import LINE_COLUMNS, PRODUCT_SUMMARY_SCHEMA
from tallymill.sources.store import Draft, Store
from tallymill.staging.batches import batch_stamp, require_trusted, with_staging_types

MERGED_BATCHES_KEY = "merged_batches"
CUSTOMER_TOTALS_TABLE = "customer_totals"
CUSTOMER_ORDERS_TABLE = "customer_orders"

_ORDER_KEY_COLUMNS = ["customer_id", "invoice_no"]


def merge_product_summary(
    store: Store, staging: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the unprocessed batches of ``staging`` into the store's product summary.

    Assumes the summary covers different invoices, so counts are additive. Stored rows are deduplicated by
    stock code, keeping the latest written. Returns the summary with the ``action`` taken on each product.
    """
    draft = store.draft()
    draft.declare(PRODUCT_SUMMARY_TABLE, PRODUCT_SUMMARY_SCHEMA)
    if MERGED_BATCHES_KEY in draft.tables:
        staging = attach(
            staging, draft.read(MERGED_BATCHES_KEY), ["batch_id"], "stg_id", "left_anti"
        )
    stored_summary = draft.read(PRODUCT_SUMMARY_TABLE)
    newest_first = ["updated_at_utc DESC", "product_summary_id DESC"]
    latest_records = top_n_per_group(
        stored_summary.filter("stock_code IS NOT NULL"),
        1,
        newest_first,
        ["stock_code"],
        "place",
    )

    merged = _join_old_and_new(
        latest_records,
        product_totals(fact_lines(staging), staging),
        "stock_code",
        "full",
    ).selectExpr(
        "old.product_summary_id",
        "stock_code",
        "if(new IS NULL OR old.last_invoice_date > new.last_invoice_date,"
        " old.latest_description, new.latest_description) AS latest_description",
        *_merge_date_range_exprs("first_invoice_date", "last_invoice_date"),
        *(
            f"{_merge_sum_expr(column)} AS {column}"
            for column in ("total_invoices", "total_order_lines")
        ),
        *(
            f"{_merge_sum_expr(column)} AS {column}"
            for column in ("gross_quantity", "net_quantity")
        ),
        *(
            f"{cast_to_money(_merge_sum_expr(column))} AS {column}"
            for column in ("gross_revenue", "net_revenue")
        ),
        f"if(new IS NULL, old.updated_at_utc, {literal(to_utc(run_time))}) AS updated_at_utc",
        "action",
    )
    (last_id,) = stored_summary.selectExpr(
        "coalesce(max(product_summary_id), 0)"
    ).first()
    merged = with_running_aggregates(
        merged, ["stock_code"], inserted=total("int(action = 'inserted')")
    ).selectExpr(
        f"coalesce(product_summary_id, {last_id} + inserted) AS product_summary_id",
        "* EXCEPT (product_summary_id, inserted)",
    )

    new_batches = measure(staging.select("batch_id").distinct())
    if new_batches.count:
        draft.replace(PRODUCT_SUMMARY_TABLE, merged.drop("action"))
        draft.append(MERGED_BATCHES_KEY, new_batches.rows)
        draft.commit()
    publish_names(store.current())
    return merged


class CustomerTotals:
    """Incrementally maintained customer totals that always match a full rebuild.

    A separate table tracks the invoices already counted, so an invoice whose lines span several
    batches counts as one order.
    """

    def __init__(self, store: Store):
        self.store = store

    def rebuild(self, staging: DataFrame) -> None:
        lines = fact_lines(staging).filter("customer_id IS NOT NULL")
        draft = self.store.draft()
        draft.tables.pop(CUSTOMER_TOTALS_TABLE, None)
        draft.upsert(CUSTOMER_TOTALS_TABLE, customer_totals(lines), ["customer_id"])
        draft.replace(
            CUSTOMER_ORDERS_TABLE, lines.select(*_ORDER_KEY_COLUMNS).distinct()
        )
        draft.commit(customer_batches=[])

    def merge(self, trusted_lines: DataFrame, loaded_at: datetime) -> DataFrame:
        """Merge the batch loaded at ``loaded_at``, computing and upserting only the affected customers.

        Returns all totals with the ``action`` taken on each customer.
        """
        draft = self.store.draft()
        stored_totals = draft.read(CUSTOMER_TOTALS_TABLE)
        baseline_totals = stored_totals.selectExpr("*", "'kept' AS action")
        if not _register_batch(draft, "customer_batches", loaded_at):
            return baseline_totals

        lines = fact_lines(_to_staging_schema(trusted_lines, loaded_at)).filter(
            "customer_id IS NOT NULL"
        )
        batch_orders = measure(lines.select(*_ORDER_KEY_COLUMNS).distinct())
        existing_orders = materialize(
            attach(
                draft.read(CUSTOMER_ORDERS_TABLE),
                batch_orders,
                _ORDER_KEY_COLUMNS,
                "invoice_no",
                "left_semi",
            )
        )
        batch_totals = customer_totals(lines).join(
            aggregate(existing_orders, ["customer_id"], "count(*) AS known_orders"),
            "customer_id",
            "left",
        )
        changed_totals = _join_old_and_new(
            stored_totals, batch_totals, "customer_id", "right"
        ).selectExpr(
            "customer_id",
            *_merge_date_range_exprs("first_order_date", "last_order_date"),
            f"{_merge_sum_expr('total_orders')} - coalesce(new.known_orders, 0) AS total_orders",
            *(
                f"{_merge_sum_expr(column)} AS {column}"
                for column in ("total_order_lines", "net_quantity")
            ),
            f"{cast_to_money(_merge_sum_expr('net_revenue'))} AS net_revenue",
            "action",
        )
        changed_totals = materialize(changed_totals)
        draft.upsert(
            CUSTOMER_TOTALS_TABLE, changed_totals.drop("action"), ["customer_id"]
        )
        draft.append(
            CUSTOMER_ORDERS_TABLE,
            batch_orders.rows.join(existing_orders, _ORDER_KEY_COLUMNS, "left_anti"),
        )
        draft.commit()
        return baseline_totals.join(
            changed_totals, "customer_id", "left_anti"
        ).unionByName(changed_totals)


def add_batch_to_fact(
    store: Store, trusted_lines: DataFrame, loaded_at: datetime
) -> bool:
    """Append the batch loaded at ``loaded_at`` to the fact table; return False if it was already applied.

    New files are added to the affected month partitions. No existing data file is read, moved or rewritten.
    """
    draft = store.draft()
    is_new = _register_batch(draft, "fact_batches", loaded_at)
    if is_new:
        write_fact(draft, _to_staging_schema(trusted_lines, loaded_at), append=True)
        draft.commit()
    publish_names(store.current())
    return is_new


def _to_staging_schema(trusted_lines: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert trusted lines to the staging schema, using their file order as the id."""
    require_trusted(trusted_lines)
    return with_staging_types(trusted_lines).selectExpr(
        "line_seq AS stg_id", *batch_stamp(loaded_at), *LINE_COLUMNS
    )


def _register_batch(draft: Draft, manifest_key: str, loaded_at: datetime) -> bool:
    """Record the batch id under ``manifest_key``; return False if it was already recorded."""
    applied_batch_ids = draft.facts.get(manifest_key, [])
    draft.facts[manifest_key] = [*applied_batch_ids, batch_id_at(loaded_at)]
    return batch_id_at(loaded_at) not in applied_batch_ids


def _join_old_and_new(
    old: DataFrame, new: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Return each key's ``old`` and ``new`` rows as structs (null if absent), with the merge ``action``."""
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END"
    joined = old.selectExpr(join_key, "struct(*) AS old").join(
        new.selectExpr(join_key, "struct(*) AS new"), join_key, how
    )
    return joined.selectExpr("*", f"{action_expr} AS action")


def _merge_sum_expr(column: str) -> str:
    return f"if(new IS NULL, old.{column}, coalesce(old.{column}, 0) + new.{column})"


def _merge_date_range_exprs(start_col: str, end_col: str) -> tuple[str, str]:
    return (
        f"least(old.{start_col}, new.{start_col}) AS {start_col}",
        f"greatest(old.{end_col}, new.{end_col}) AS {end_col}",
    )
