"""Predefined quality checks over a data directory's ``staging_lines`` and its three ``stored_`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics.queries import STORED_TABLE_NAMES
from tallymill.clock import REPORTING_TIME
from tallymill.quality import custom, faults, reconciliation
from tallymill.quality.report import Report, read_verdict
from tallymill.quality.suite import run_suite
from tallymill.session import new_scratch_path
from tallymill.sources.store import Store
from tallymill.sources.tables import read_staging, read_table
from tallymill.staging.table import STAGING

_CHECKED_TABLES = {STAGING: "staging_lines", **STORED_TABLE_NAMES}


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen standard checks on the existing tables, save the report and return its results."""
    report = _run_standard_suite(spark, data_dir)
    _save_report(spark, report)
    return report.as_table(spark).selectExpr(
        "name",
        "severity",
        "bigint(observed_number) AS observed_value",
        "status",
        "error",
    )


def quality_report_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks and return the overall verdict from the saved report."""
    return read_verdict(
        spark, _save_report(spark, _run_standard_suite(spark, data_dir))
    )


def custom_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined checks in ``check_rules``, save the report and return its results."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("trusted_lines", *_CHECKED_TABLES.values())
    }
    checks = custom.load_checks(read_table(spark, data_dir, "check_rules"))
    report = custom.run_query_checks(spark, tables, checks, REPORTING_TIME)
    _save_report(spark, report)
    return report.as_table(spark).selectExpr(
        "id AS rule_id",
        "name AS check_name",
        "* EXCEPT (id, name, error)",
        "error IS NOT NULL AS has_error",
        "error",
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that fail each row-level check, so that they can be fixed."""
    return faults.find_failing_rows(read_staging(spark, data_dir), REPORTING_TIME)


def quality_gate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every batch, quarantine those that fail a critical check and release the rest."""
    staging_df = read_staging(spark, data_dir)
    return faults.gate_batches(staging_df, Store.scratch(spark, "gate"), REPORTING_TIME)


def summary_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer keys that have more than one summary row."""
    return reconciliation.find_duplicate_summary_keys(_read_summaries(spark, data_dir))


def summary_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer keys that are in the fact table but missing from the summaries."""
    return reconciliation.find_missing_summary_keys(
        read_table(spark, data_dir, "stored_fact"), _read_summaries(spark, data_dir)
    )


def summary_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics that no longer reconcile with the fact table."""
    return reconciliation.find_summary_drift(
        read_table(spark, data_dir, "stored_fact"), _read_summaries(spark, data_dir)
    )


def _run_standard_suite(spark: SparkSession, data_dir: str) -> Report:
    return run_suite(
        spark,
        lambda name: read_table(spark, data_dir, _CHECKED_TABLES[name]),
        REPORTING_TIME,
    )


def _save_report(spark: SparkSession, report: Report) -> str:
    path = f"{new_scratch_path(spark, 'quality')}/report.json"
    report.save(spark, path)
    return path


def _read_summaries(spark: SparkSession, data_dir: str) -> list[reconciliation.Summary]:
    return reconciliation.build_summaries(
        read_table(spark, data_dir, "stored_products"),
        read_table(spark, data_dir, "stored_customers"),
    )
