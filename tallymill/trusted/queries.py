"""Predefined cleaning queries over the ``raw_lines`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import REPORTING_TIME
from tallymill.operators.frames import materialize
from tallymill.session import new_scratch_path
from tallymill.sources.store import Store
from tallymill.sources.tables import read_raw_lines, read_table, table_path
from tallymill.trusted import audits, lineage, repair
from tallymill.trusted.cleaning import (
    resolve_invoice_dates,
    clean_lines,
    filter_rejected_lines,
)
from tallymill.trusted.layer import OUTPUT_COLUMNS, REJECTED, RawLines, TrustedLayer


def build_trusted_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new trusted layer, including rejected lines and lineage, and return its valid lines."""
    layer = TrustedLayer(spark, new_scratch_path(spark, "trusted"))
    layer.build(
        RawLines(read_raw_lines(spark, data_dir), table_path(data_dir, "raw_lines")),
        REPORTING_TIME,
    )
    return layer.lines()


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's normalized codes, description and country, and its cancellation flag."""
    return clean_lines(read_raw_lines(spark, data_dir)).select(
        "line_seq",
        "invoice_no",
        "stock_code",
        "description",
        "country",
        "is_cancellation",
    )


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parsed quantity, unit price and customer ID, and its line total."""
    return clean_lines(read_raw_lines(spark, data_dir)).select(
        "line_seq", "quantity", "unit_price", "customer_id", "line_total"
    )


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's invoice timestamp and the date format it matched."""
    return resolve_invoice_dates(read_raw_lines(spark, data_dir)).select(
        "line_seq", "invoice_date", "date_form"
    )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with all their rejection reasons, so that none is silently dropped."""
    rejected_df = filter_rejected_lines(clean_lines(read_raw_lines(spark, data_dir)))
    return Store.scratch(spark, "quarantine").publish(
        REJECTED, rejected_df.select(*OUTPUT_COLUMNS[REJECTED])
    )


def reject_reason_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by rejection reason."""
    return lineage.build_reason_histogram(
        filter_rejected_lines(clean_lines(read_raw_lines(spark, data_dir)))
    )


def trusted_lineage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, valid and rejected row counts per source file, and write them as JSON manifests."""
    counts_df = materialize(
        lineage.count_lines_by_file(clean_lines(read_raw_lines(spark, data_dir)))
    )
    draft = Store.scratch(spark, "lineage").draft()
    draft.replace(
        "manifests",
        lineage.build_file_manifests(counts_df, REPORTING_TIME),
        format="json",
    )
    draft.commit()
    return counts_df


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's date order to identify month-first files that the day-first default misparses."""
    return audits.date_order(read_table(spark, data_dir, "raw_lines"))


def correct_misread_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected date for each misparsed line in a month-first file."""
    return repair.find_misread_dates(read_table(spark, data_dir, "raw_lines"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each raw field."""
    return audits.profile_columns(read_table(spark, data_dir, "raw_lines"))


def raw_content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files by content, regardless of file name or record order."""
    return audits.compute_content_fingerprints(read_table(spark, data_dir, "raw_lines"))


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines recovered by imputing a missing date or country from other lines of the same invoice."""
    imputed_df = repair.fill_from_invoice(read_raw_lines(spark, data_dir))
    return repair.store_repairs(imputed_df, Store.scratch(spark, "repairs")).read(
        repair.REPAIRS
    )
