"""Predefined multi-stage pipelines over a data directory's ``csv_files`` and ``raw_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import REPORTING_TIME
from tallymill.plans.warehouse import Run, Warehouse
from tallymill.reports.products import best_sellers
from tallymill.session import new_scratch_path
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.tables import read_raw_lines, read_table
from tallymill.trusted.cleaning import clean_lines, filter_valid_lines


def csv_to_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the delivered files and return the quality check results."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    deliveries = Deliveries.from_contents(read_table(spark, data_dir, "csv_files"))
    report = (
        Run(warehouse, REPORTING_TIME, deliveries, allow_empty=True).execute().report
    )
    return report.as_table(spark).selectExpr(
        "name",
        "severity",
        "bigint(observed_number) AS observed_value",
        "status",
        f"'{report.status}' AS run_status",
    )
