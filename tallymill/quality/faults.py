"""Row-level quality checks for staging lines, shared by the check suite, the audits and the streaming job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallymill.clock import to_utc
from tallymill.functions.dates import utc_time
from tallymill.functions.literals import literal
from tallymill.lines import IS_FACT_LINE
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import attach
from tallymill.quality.report import CRITICAL, WARNING
from tallymill.sources.store import Store

RELEASED = "released"
QUARANTINE = "quarantine"
BATCH_VERDICTS = "batch_verdicts"

EARLIEST_PLAUSIBLE_DATE = datetime(2005, 1, 1)
CLOCK_TOLERANCE = "INTERVAL '24' HOUR"
LINE_TOTAL_MISMATCH = "coalesce(abs(line_total - quantity * unit_price) > 0.01, true)"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. The SQL ``condition`` matches failing rows, and ``counter`` names their count column."""

    counter: str
    check_name: str
    severity: str
    description: str
    condition: str


def lacks_critical_field(extra_column: str) -> str:
    """Build a SQL condition matching a null in a required fact field, the cancellation flag or ``extra_column``."""
    return f"NOT ({IS_FACT_LINE}) OR is_cancellation IS NULL OR {extra_column} IS NULL"


def staging_row_checks(run_time: datetime | None) -> tuple[RowCheck, ...]:
    """Return the five row-level checks. Without a ``run_time``, dates are validated against each row's load time."""
    max_date = f"{utc_time(literal(to_utc(run_time)) if run_time else 'loaded_at_utc')} + {CLOCK_TOLERANCE}"
    return (
        RowCheck(
            "null_rows",
            "staging_critical_fields_not_null",
            CRITICAL,
            "Every staging line has an invoice, date, quantity, price, total, country and cancellation flag.",
            lacks_critical_field("country"),
        ),
        RowCheck(
            "wrong_total_rows",
            "staging_line_total_consistency",
            CRITICAL,
            "Every staging total is within a cent of quantity times price.",
            LINE_TOTAL_MISMATCH,
        ),
        RowCheck(
            "odd_date_rows",
            "staging_invoice_date_out_of_reasonable_range",
            WARNING,
            "No line is dated before 2005 or more than a day after the run.",
            f"invoice_date NOT BETWEEN {literal(EARLIEST_PLAUSIBLE_DATE)} AND {max_date}",
        ),
        RowCheck(
            "negative_price_rows",
            "staging_negative_unit_price",
            WARNING,
            "No price is negative.",
            "unit_price < 0",
        ),
        RowCheck(
            "negative_quantity_rows",
            "staging_negative_quantity_not_cancellation",
            WARNING,
            "Only cancellations have a negative quantity.",
            "quantity < 0 AND NOT is_cancellation",
        ),
    )


def find_failing_rows(staging_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per staging line and failed check, using a single scan and no shuffle."""
    checks = staging_row_checks(run_time)
    stack_args = ", ".join(
        f"if({check.condition}, '{check.check_name}', NULL), '{check.severity}'"
        for check in checks
    )
    failing_df = staging_df.filter(
        " OR ".join(f"({check.condition})" for check in checks)
    )
    return failing_df.selectExpr(
        "stg_id",
        f"stack({len(checks)}, {stack_args}) AS (check_name, severity)",
        "batch_id",
        "invoice_no",
    ).filter("check_name IS NOT NULL")


def compute_verdicts(
    staging_df: DataFrame, group_key: str, run_time: datetime | None
) -> DataFrame:
    """Return row and failure counts and a PASS, WARN or FAIL ``status``, grouped by the SQL expression ``group_key``."""
    checks = staging_row_checks(run_time)

    def has_failures(severity: str) -> str:
        return " OR ".join(
            f"{check.counter} > 0" for check in checks if check.severity == severity
        )

    count_exprs = (
        f"count_if({check.condition}) AS {check.counter}" for check in checks
    )
    return aggregate(
        staging_df, [group_key], "count(*) AS row_count", *count_exprs
    ).selectExpr(
        "*",
        f"CASE WHEN {has_failures(CRITICAL)} THEN 'FAIL' WHEN {has_failures(WARNING)} THEN 'WARN' ELSE 'PASS' END AS status",
    )


def gate_batches(staging_df: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Quarantine entire batches that fail a critical check, release the rest, and return the per-batch verdicts."""
    draft = store.draft()
    draft.replace(BATCH_VERDICTS, compute_verdicts(staging_df, "batch_id", run_time))
    failed_batches_df = (
        draft.read(BATCH_VERDICTS)
        .filter("status = 'FAIL'")
        .select("batch_id", "status")
    )
    draft.replace_split(
        attach(staging_df, failed_batches_df, ["batch_id"], "stg_id", "left"),
        f"if(status IS NULL, '{RELEASED}', '{QUARANTINE}')",
        dict.fromkeys((RELEASED, QUARANTINE), staging_df.columns),
    )
    return draft.commit().read(BATCH_VERDICTS)
