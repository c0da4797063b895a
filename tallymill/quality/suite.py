"""The sixteen standard data quality checks on the staging and analytics tables.

Checks on the same source share one scan, and all checks run in a single Spark job. If that job fails,
each check is rerun individually so that an error fails only the affected checks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.fact import FACT_TABLE
from tallymill.analytics.summaries import CUSTOMER_SUMMARY_TABLE, PRODUCT_SUMMARY_TABLE
from tallymill.operators.constraints import find_missing_keys, find_duplicate_keys
from tallymill.operators.frames import union_all
from tallymill.quality.faults import (
    LINE_TOTAL_MISMATCH,
    RowCheck,
    lacks_critical_field,
    staging_row_checks,
)
from tallymill.quality.report import (
    CRITICAL,
    WARNING,
    Check,
    Report,
    Result,
    Rule,
    normalize,
)
from tallymill.session import run_concurrently
from tallymill.staging.table import STAGING

log = logging.getLogger(__name__)

# Reads a table by name. May raise if the table does not exist.
TableReader = Callable[[str], DataFrame]

EXPECT_ZERO = Rule("==", 0)
EXPECT_POSITIVE = Rule(">", 0)

# Derived datasets that checks can use as a source, in addition to the four base tables.
DERIVED_ROWS: dict[str, Callable[[TableReader], DataFrame]] = {
    "row_balance": lambda read: read(STAGING)
    .selectExpr("count(*) AS rows")
    .union(read(FACT_TABLE).selectExpr("-count(*)")),
    "repeated_products": lambda read: find_duplicate_keys(
        read(PRODUCT_SUMMARY_TABLE), "stock_code"
    ),
    "repeated_customers": lambda read: find_duplicate_keys(
        read(CUSTOMER_SUMMARY_TABLE), "customer_id"
    ),
    "unlisted_products": lambda read: find_missing_keys(
        read(FACT_TABLE), read(PRODUCT_SUMMARY_TABLE), "stock_code"
    ),
    "unlisted_customers": lambda read: find_missing_keys(
        read(FACT_TABLE), read(CUSTOMER_SUMMARY_TABLE), "customer_id"
    ),
}


@dataclass(frozen=True)
class AggregateCheck(Check):
    """A check on the numeric SQL aggregate ``measure`` over ``source``, a table name or ``DERIVED_ROWS`` key."""

    source: str
    measure: str = "count(*)"


def standard_checks(run_time: datetime) -> list[AggregateCheck]:
    """Return the twelve critical and four warning checks, in report order."""

    def to_check_spec(check: RowCheck) -> tuple:
        return (
            check.check_name,
            check.severity,
            check.description,
            EXPECT_ZERO,
            STAGING,
            f"count_if({check.condition})",
        )

    not_null_spec, line_total_spec, *warning_specs = map(
        to_check_spec, staging_row_checks(run_time)
    )
    check_specs = [
        (
            "staging_has_rows",
            CRITICAL,
            "Staging is not empty.",
            EXPECT_POSITIVE,
            STAGING,
        ),
        (
            "analytics_fact_sales_has_rows",
            CRITICAL,
            "The fact is not empty.",
            EXPECT_POSITIVE,
            FACT_TABLE,
        ),
        not_null_spec,
        (
            "analytics_fact_sales_critical_fields_not_null",
            CRITICAL,
            "Every fact line has an invoice, time, day, quantity, price, total and cancellation flag.",
            EXPECT_ZERO,
            FACT_TABLE,
            f"count_if({lacks_critical_field('invoice_date_date')})",
        ),
        line_total_spec,
        (
            "analytics_fact_sales_line_total_consistency",
            CRITICAL,
            "Every fact total is within a cent of quantity times price.",
            EXPECT_ZERO,
            FACT_TABLE,
            f"count_if({LINE_TOTAL_MISMATCH})",
        ),
        (
            "staging_fact_sales_row_count_difference",
            CRITICAL,
            "The fact has as many lines as staging.",
            EXPECT_ZERO,
            "row_balance",
            "sum(rows)",
        ),
        (
            "product_summary_has_rows",
            CRITICAL,
            "The product summary is not empty.",
            EXPECT_POSITIVE,
            PRODUCT_SUMMARY_TABLE,
        ),
        (
            "product_summary_unique_stock_code",
            CRITICAL,
            "No product is listed twice.",
            EXPECT_ZERO,
            "repeated_products",
        ),
        (
            "customer_summary_unique_customer_id",
            CRITICAL,
            "No customer is listed twice.",
            EXPECT_ZERO,
            "repeated_customers",
        ),
        (
            "product_summary_covers_fact_sales_stock_codes",
            CRITICAL,
            "Every product of the fact is in the product summary.",
            EXPECT_ZERO,
            "unlisted_products",
        ),
        (
            "customer_summary_covers_fact_sales_customers",
            CRITICAL,
            "Every customer of the fact is in the customer summary.",
            EXPECT_ZERO,
            "unlisted_customers",
        ),
        *warning_specs,
        (
            "customer_summary_has_rows",
            WARNING,
            "The customer summary is not empty.",
            EXPECT_POSITIVE,
            CUSTOMER_SUMMARY_TABLE,
        ),
    ]
    return [
        AggregateCheck(check_id, *spec)
        for check_id, spec in enumerate(check_specs, start=1)
    ]


def run_suite(
    spark: SparkSession,
    read_table: TableReader,
    run_time: datetime,
    extra_checks: Sequence[AggregateCheck] = (),
) -> Report:
    """Run the standard checks and ``extra_checks``. Errors are recorded in the report instead of raised."""
    checks = [*standard_checks(run_time), *extra_checks]
    read_table = cache(read_table)

    def run_single_check(check: AggregateCheck) -> Result:
        try:
            return _evaluate_checks(read_table, [check])[0]
        except Exception as error:
            return Result(check, error=str(error))

    try:
        results = _evaluate_checks(read_table, checks)
    except Exception as error:
        log.warning("Running the checks one by one after: %s", error)
        results = run_concurrently(spark, run_single_check, checks)
    return Report(run_time, results)


def _evaluate_checks(
    read_table: TableReader, checks: Sequence[AggregateCheck]
) -> list[Result]:
    measure_dfs = []
    for source in dict.fromkeys(check.source for check in checks):
        source_df = (
            DERIVED_ROWS[source](read_table)
            if source in DERIVED_ROWS
            else read_table(source)
        )
        map_entries = (
            f"{i}, string({check.measure})"
            for i, check in enumerate(checks)
            if check.source == source
        )
        measure_dfs.append(
            source_df.selectExpr(f"map({', '.join(map_entries)}) AS found").selectExpr(
                "explode(found)"
            )
        )
    observed_values = dict(union_all(measure_dfs).collect())
    return [
        Result(check, normalize(observed_values[i])) for i, check in enumerate(checks)
    ]
