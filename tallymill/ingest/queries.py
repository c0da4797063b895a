"""Built-in ingestion queries on a data directory's ``csv_files`` and ``run_manifests`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import REPORTING_TIME
from tallymill.ingest import manifests, records, validation
from tallymill.ingest.raw_layer import RawLayer
from tallymill.operators.frames import union_all
from tallymill.session import new_scratch_path
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.store import Store
from tallymill.sources.tables import read_table


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid files into a new raw layer and return every file's hash, row count and status."""
    results_df = RawLayer(spark, new_scratch_path(spark, "raw")).ingest(
        _read_deliveries(spark, data_dir), REPORTING_TIME
    )
    return results_df.select(
        "file_id", "source_path", "source_sha256", "encoding", "row_count", "status"
    )


def ingest_skip_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in arrival order and report whether each was new, unchanged, changed or rejected."""
    raw_layer = RawLayer(spark, new_scratch_path(spark, "raw"))
    return raw_layer.ingest_in_turn(_read_deliveries(spark, data_dir), REPORTING_TIME)


def csv_read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered records into string columns, regardless of each file's encoding and column order."""
    return records.filter_usable_records(
        records.split_records(_read_deliveries(spark, data_dir).parts, "file_id")
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns to detect schema drift early."""
    return validation.build_header_report(_read_deliveries(spark, data_dir).files)


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records whose field count differs from the header, storing their source file and full text."""
    malformed_df = records.find_malformed_records(
        records.split_records(
            _read_deliveries(spark, data_dir).parts, "file_id", "source_path"
        )
    )
    error_types = ("too_many_fields", "too_few_fields")
    draft = Store.scratch(spark, "quarantine").draft()
    draft.replace_split(
        malformed_df, "problem", dict.fromkeys(error_types, malformed_df.columns)
    )
    quarantined_df = union_all(map(draft.commit().read, error_types))
    return quarantined_df.select(
        "file_id", "record_no", "field_count", "header_count", "problem"
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once, under any path, whose lines would be double-counted."""
    return validation.find_duplicate_files(_read_deliveries(spark, data_dir).files)


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored manifests into a single run history table."""
    return manifests.parse_manifests(read_table(spark, data_dir, "run_manifests"))


def trusted_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file's trusted output is missing, stale or up to date."""
    return manifests.rebuild_plan(manifest_scan(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.from_contents(read_table(spark, data_dir, "csv_files"))
