"""Built-in streaming queries over a data folder. Each processes all available input and returns its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import REPORTING_TIME
from tallymill.schemas import (
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    STAGING_SCHEMA,
    TRUSTED_SCHEMA,
)
from tallymill.sources.store import Snapshot, Store
from tallymill.sources.tables import stream_table
from tallymill.staging.table import STAGING
from tallymill.streaming import links, sessions, stages, totals
from tallymill.streaming.sink import StreamJob
from tallymill.trusted.layer import REJECTED, TRUSTED


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries as they arrive and return each path's delivery counts and current file."""
    deliveries_df = stream_table(spark, data_dir, "csv_files", DELIVERY_SCHEMA)
    return _run_to_completion(spark, stages.ingest_files(deliveries_df)).read(
        stages.PATHS
    )


def stream_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw lines as they arrive and return each with its destination layer."""
    snapshot = _run_to_completion(
        spark,
        stages.clean_and_quarantine(
            stream_table(spark, data_dir, "raw_lines", RAW_SCHEMA)
        ),
    )
    trusted_df, rejected_df = (
        snapshot.read(name).selectExpr(
            "line_seq", f"'{name}' AS layer", "* EXCEPT (line_seq)"
        )
        for name in (TRUSTED, REJECTED)
    )
    return trusted_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trusted lines with batch metadata as they arrive and return the staging table."""
    trusted_df = stream_table(spark, data_dir, "trusted_lines", TRUSTED_SCHEMA)
    return _run_to_completion(spark, stages.load_staging(trusted_df)).read(STAGING)


def stream_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the product summary."""
    return _run_to_completion(
        spark, totals.product_totals(_read_staging_stream(spark, data_dir))
    ).read(totals.PRODUCT_TOTALS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revenue per invoice day and country, including arbitrarily late data."""
    return _run_to_completion(
        spark, totals.daily_revenue(_read_staging_stream(spark, data_dir))
    ).read(totals.DAILY_REVENUE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run row-level data quality checks as lines are loaded and report the status per load day."""
    job = totals.quality_monitor(_read_staging_stream(spark, data_dir), REPORTING_TIME)
    return _run_to_completion(spark, job).read(totals.DAILY_QUALITY)


def stream_cancellation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link cancellations to the customer's purchases in the preceding 30 days, regardless of arrival order."""
    return _run_to_completion(
        spark, links.cancellation_links(_read_staging_stream(spark, data_dir))
    ).read(links.LINKS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's order lines into sessions that end after 30 minutes of inactivity."""
    return _run_to_completion(
        spark, sessions.customer_sessions(_read_staging_stream(spark, data_dir))
    ).read(sessions.SESSIONS)


def _read_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staging_lines", STAGING_SCHEMA)


def _run_to_completion(spark: SparkSession, job: StreamJob) -> Snapshot:
    return job.catch_up(Store.scratch(spark, "stream"))
