"""Sessionization of customer order lines by inactivity gap.

Spark's session windows require a watermark, which would drop late data, and shuffle all of a customer's
lines to one task. Instead, lines are pre-aggregated into time slots as long as the gap, so a slot never
spans two sessions. Sessions are then built from the slots, whose count per customer is bounded by the
time span rather than the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.dates import period_number
from tallymill.functions.money import NET_REVENUE, money_sum
from tallymill.lines import fact_lines
from tallymill.operators.frames import aggregate, materialize, measure
from tallymill.operators.joins import attach
from tallymill.sources.store import Draft
from tallymill.streaming.periods import BY_PERIOD, period_predicate, partition_by_period
from tallymill.streaming.sink import StreamJob

SESSIONS = "sessions"
_ACTIVITY = "activity"

_SESSION_KEY = ["customer_id", "session_start"]
_SLOT_KEY = ["customer_id", "slot"]

# Both tables are partitioned into periods of this many slots. Sessions are partitioned by start time.
_SLOTS_PER_PERIOD = 1000
_LONGEST_SESSION_SLOTS = "longest_session_slots"


def customer_sessions(staging: DataFrame, gap_minutes: int = 30) -> StreamJob:
    """Incrementally update the ``sessions`` table, recomputing only sessions that new lines may extend or merge."""
    gap = f"INTERVAL '{gap_minutes}' MINUTE"
    lines_df = fact_lines(staging).filter("customer_id IS NOT NULL")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_activity_df = materialize(_aggregate_activity(batch_df, gap))
        draft.append(
            _ACTIVITY,
            partition_by_period(new_activity_df, _period("slot")),
            **BY_PERIOD,
        )
        changes_df = (
            _compute_session_changes(new_activity_df, draft, gap)
            if SESSIONS in draft.tables
            else materialize(_sessionize(new_activity_df, gap))
        )
        start_slot, end_slot = (
            period_number(column, gap) for column in ("session_start", "session_end")
        )
        draft.upsert(
            SESSIONS,
            partition_by_period(changes_df, _period(start_slot)),
            _SESSION_KEY,
            "session_end IS NULL",
            **BY_PERIOD,
        )
        (max_slot_span,) = changes_df.selectExpr(
            f"coalesce(max({end_slot} - {start_slot}), 0)"
        ).first()
        draft.facts[_LONGEST_SESSION_SLOTS] = max(
            max_slot_span, draft.facts.get(_LONGEST_SESSION_SLOTS, 0)
        )

    return StreamJob(
        lines_df.select(
            "customer_id", "invoice_no", "invoice_date", "line_total", "is_cancellation"
        ),
        process_batch,
    )


def _aggregate_activity(lines_df: DataFrame, gap: str) -> DataFrame:
    return aggregate(
        lines_df,
        ["customer_id", f"{period_number('invoice_date', gap)} AS slot", "invoice_no"],
        "min(invoice_date) AS first_at",
        "max(invoice_date) AS last_at",
        "count(*) AS lines",
        f"{NET_REVENUE} AS net",
    )


def _period(slot_expr: str) -> str:
    return f"({slot_expr}) div {_SLOTS_PER_PERIOD}"


def _compute_session_changes(
    new_activity_df: DataFrame, draft: Draft, gap: str
) -> DataFrame:
    """Recompute sessions in or adjacent to the new slots, adding key-only tombstones for superseded sessions."""
    session_slots_expr = f"explode(sequence({period_number('session_start', gap)}, {period_number('session_end', gap)})) AS slot"
    customers_df = new_activity_df.select("customer_id").distinct()
    partition_filter = period_predicate(
        new_activity_df,
        _period(f"slot - 1 - {draft.facts[_LONGEST_SESSION_SLOTS]}"),
        _period("slot + 1"),
    )
    stored_df = attach(
        draft.read(SESSIONS, partition_filter),
        customers_df,
        ["customer_id"],
        "session_start",
        "left_semi",
    )
    nearby_slots_df = new_activity_df.selectExpr(
        "customer_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    stale_df = materialize(
        stored_df.selectExpr("*", session_slots_expr)
        .join(nearby_slots_df, _SLOT_KEY, "left_semi")
        .drop("slot")
        .distinct()
    )

    affected_slots = measure(
        stale_df.selectExpr("customer_id", session_slots_expr)
        .union(new_activity_df.select(*_SLOT_KEY))
        .distinct()
    )
    activity_df = draft.read(
        _ACTIVITY,
        period_predicate(affected_slots.rows, _period("slot"), _period("slot")),
    )
    recomputed_df = materialize(
        _sessionize(
            materialize(
                attach(
                    activity_df, affected_slots, _SLOT_KEY, "invoice_no", "left_semi"
                )
            ),
            gap,
        )
    )
    return recomputed_df.unionByName(
        stale_df.select(*_SESSION_KEY).join(recomputed_df, _SESSION_KEY, "left_anti"),
        allowMissingColumns=True,
    )


def _sessionize(activity_df: DataFrame, gap: str) -> DataFrame:
    window_spec = "PARTITION BY customer_id ORDER BY slot"
    slots_df = aggregate(
        activity_df, _SLOT_KEY, "min(first_at) AS first_at", "max(last_at) AS last_at"
    )
    slots_df = slots_df.selectExpr(
        "*", f"first_at <= lag(last_at) OVER ({window_spec}) + {gap} AS goes_on"
    )
    session_starts_df = slots_df.selectExpr(
        *_SLOT_KEY,
        f"max(if(goes_on, NULL, first_at)) OVER ({window_spec}) AS session_start",
    )
    return aggregate(
        attach(activity_df, session_starts_df, _SLOT_KEY, "invoice_no"),
        _SESSION_KEY,
        "max(last_at) AS session_end",
        "count(DISTINCT invoice_no) AS invoice_count",
        "sum(lines) AS line_count",
        f"{money_sum('net')} AS net_revenue",
    )
