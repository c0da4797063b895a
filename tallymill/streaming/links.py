"""Incrementally link cancellations to the purchases they may reverse, in either arrival order.

A purchase can arrive arbitrarily long after its cancellation, so a stream-stream join would need
unbounded state. Lines are instead stored in Parquet, partitioned by period, and each micro-batch
reads only its own and adjacent periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import period_number
from tallymill.lines import fact_lines
from tallymill.operators.frames import materialize, union_all
from tallymill.operators.joins import attach
from tallymill.sources.store import Draft
from tallymill.streaming.periods import BY_PERIOD, period_predicate, partition_by_period
from tallymill.streaming.sink import StreamJob

LINKS = "cancellation_links"
_LINES = "linkable_lines"


def cancellation_links(staging: DataFrame, within_hours: int = 720) -> StreamJob:
    """Match each cancellation to the customer's purchases of that product in the preceding ``within_hours``.

    A pair is appended to ``cancellation_links`` once both of its lines have arrived.
    """
    lookback = f"INTERVAL '{within_hours}' HOUR"
    lines_df = fact_lines(staging).filter(
        "customer_id IS NOT NULL AND stock_code IS NOT NULL"
    )
    lines_df = lines_df.filter(
        "is_cancellation OR (NOT is_cancellation AND quantity > 0)"
    )
    link_columns = ("stg_id", "customer_id", "stock_code", "invoice_date")
    lines_df = lines_df.selectExpr(
        *link_columns,
        "is_cancellation",
        f"{period_number('invoice_date', lookback)} AS period",
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_df = materialize(batch_df)
        cancellations_df, purchases_df = _split_by_cancellation(new_df)
        if _LINES in draft.tables:
            stored_cancellations_df, stored_purchases_df = _split_by_cancellation(
                draft.read(_LINES, period_predicate(new_df, "period - 1", "period + 1"))
            )
            link_dfs = [
                _pairs(
                    cancellations_df, purchases_df.union(stored_purchases_df), lookback
                ),
                _pairs(stored_cancellations_df, purchases_df, lookback),
            ]
        else:
            link_dfs = [_pairs(cancellations_df, purchases_df, lookback)]
        draft.append(LINKS, union_all(link_dfs))
        draft.append(_LINES, partition_by_period(new_df, "period"), **BY_PERIOD)

    return StreamJob(lines_df, process_batch)


def _split_by_cancellation(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return lines_df.filter("is_cancellation"), lines_df.filter("NOT is_cancellation")


def _pairs(
    cancellations_df: DataFrame, purchases_df: DataFrame, lookback: str
) -> DataFrame:
    """Range-join cancellations to purchases within the ``lookback`` interval.

    The period length equals the lookback, so a cancellation matches purchases in at most two periods.
    """
    exploded_df = cancellations_df.selectExpr(
        "stg_id AS cancel_stg_id",
        "customer_id",
        "stock_code",
        "invoice_date AS cancelled_at",
        "explode(array(period, period - 1)) AS period",
    )
    joined_df = attach(
        purchases_df, exploded_df, ["customer_id", "stock_code", "period"], "stg_id"
    )
    return joined_df.filter(
        f"cancelled_at BETWEEN invoice_date AND invoice_date + {lookback}"
    ).selectExpr(
        "cancel_stg_id",
        "stg_id AS sale_stg_id",
        "customer_id",
        "stock_code",
        "cancelled_at",
        "invoice_date AS sold_at",
    )
