"""Built-in load and audit queries over a data folder's ``trusted_lines`` and ``staging_lines``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import REPORTING_TIME
from tallymill.sources.database import Database
from tallymill.sources.store import Store
from tallymill.sources.tables import read_staging, read_table, create_store_from_inputs
from tallymill.staging.audit import audit_batches
from tallymill.staging.reloads import find_duplicate_batches
from tallymill.staging.table import StagingTable

TRIAL_LOAD_LINES = 250


def load_staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the trusted lines and return the resulting table."""
    table = _open_staging_table(spark, data_dir)
    table.load(read_table(spark, data_dir, "trusted_lines"), REPORTING_TIME)
    return table.lines()


def load_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trusted lines to staging as a new batch and return the resulting table."""
    table = _open_staging_table(spark, data_dir)
    table.load(
        read_table(spark, data_dir, "trusted_lines"), REPORTING_TIME, append=True
    )
    return table.lines()


def load_staging_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first ``TRIAL_LOAD_LINES`` trusted lines into an empty staging table as a trial run."""
    table = StagingTable(Store.scratch(spark, "staging"))
    table.load(
        read_table(spark, data_dir, "trusted_lines"),
        REPORTING_TIME,
        limit=TRIAL_LOAD_LINES,
    )
    return table.lines()


def staging_merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery that overlaps staging and report whether each line was inserted or skipped."""
    return _open_staging_table(spark, data_dir).merge(
        read_table(spark, data_dir, "trusted_lines"), REPORTING_TIME
    )


def staging_drop_reloaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after removing duplicates caused by full or partial reloads."""
    table = _open_staging_table(spark, data_dir)
    table.drop_reloaded()
    return table.lines()


def staging_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit statistics for each loaded batch."""
    return audit_batches(read_staging(spark, data_dir))


def double_loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches, which double-count totals without failing any standard check."""
    return find_duplicate_batches(read_staging(spark, data_dir))


def _open_staging_table(spark: SparkSession, data_dir: str) -> StagingTable:
    return StagingTable(
        create_store_from_inputs(spark, data_dir, staging="staging_lines")
    )
