"""Streaming versions of the ingest, cleaning and staging stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import to_utc
from tallymill.ingest.raw_layer import land_files
from tallymill.ingest.validation import IS_ACCEPTED, with_status
from tallymill.operators.frames import (
    aggregate,
    materialize,
    measure,
    create_local_df,
    ensure_parallelism,
)
from tallymill.operators.joins import attach
from tallymill.schemas import STAGING_COLUMNS
from tallymill.sources.deliveries import FILE, Deliveries
from tallymill.sources.folders import list_files
from tallymill.sources.store import Draft
from tallymill.staging.table import write_batch
from tallymill.streaming.sink import StreamJob
from tallymill.trusted.cleaning import clean_lines, add_invalid_reasons
from tallymill.trusted.layer import DESTINATION_EXPR, OUTPUT_COLUMNS

PATHS = "paths"
REFUSED = "refused"
SEEN_FILES = "seen"
BATCHES = "batches"

_SEEN_SCHEMA = "source_path string, modified bigint, size_bytes bigint, file_id bigint"
_BATCH_SCHEMA = "batch_id string, batch_rows bigint, table_rows bigint"

Clock = Callable[[], datetime]


def _utc_now() -> datetime:
    return datetime.now(UTC)


def ingest_files(contents: DataFrame, clock: Clock = _utc_now) -> StreamJob:
    """Incrementally ingest files into the raw layer, allowing out-of-order arrival.

    Also maintains ``paths``, with each path's delivery counts and latest accepted file metadata, and
    ``refused``, with the parts and rejection reason of every rejected file.
    """
    return StreamJob(
        contents,
        lambda batch_df, draft: _ingest(
            Deliveries.from_contents(batch_df), draft, clock()
        ),
    )


def ingest_folder(
    spark: SparkSession, folder: str, clock: Clock = _utc_now
) -> StreamJob:
    """Poll ``folder`` for new or modified files of any size and ingest them as in ``ingest_files``.

    Spark's file source reads each path only once and skips empty files, so this job lists the folder
    on every trigger and ingests paths whose modification time or size differs from the ``seen`` table.
    """

    def process_batch(trigger_df: DataFrame, draft: Draft) -> None:
        draft.declare(SEEN_FILES, _SEEN_SCHEMA)
        seen_df = draft.read(SEEN_FILES).selectExpr("source_path", "struct(*) AS seen")
        listing_df = (
            list_files(spark, folder)
            .withColumnRenamed("file_id", "modified")
            .join(seen_df, "source_path", "left")
        )
        # Treat the current file as the latest version, even if it was copied in with an older modification time.
        changed_files = listing_df.filter(
            "NOT (modified <=> seen.modified AND size_bytes <=> seen.size_bytes)"
        ).selectExpr(
            "* EXCEPT (seen)", "greatest(modified, seen.file_id + 1) AS file_id"
        )
        changed_files = measure(changed_files)
        if changed_files.count or PATHS not in draft.tables:
            _ingest(Deliveries.from_listing(changed_files.rows), draft, clock())
            draft.upsert(
                SEEN_FILES, changed_files.rows.drop("is_wanted"), ["source_path"]
            )

    return StreamJob(
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load(),
        process_batch,
    )


def clean_and_quarantine(raw: DataFrame) -> StreamJob:
    """Clean each raw line and append it to either the ``trusted`` or the ``rejected`` table."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append_split(
            add_invalid_reasons(clean_lines(ensure_parallelism(batch_df, "line_seq"))),
            DESTINATION_EXPR,
            OUTPUT_COLUMNS,
        )

    return StreamJob(raw, process_batch)


def load_staging(trusted_df: DataFrame, clock: Clock = _utc_now) -> StreamJob:
    """Append each micro-batch to ``staging`` with batch metadata, and record its row counts in ``batches``."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        loaded_at = to_utc(clock())
        if "loaded_at_utc" in draft.facts:
            # Batch IDs are timestamps and must stay unique even if the clock stalls or moves backwards.
            loaded_at = max(
                loaded_at,
                datetime.fromisoformat(draft.facts["loaded_at_utc"])
                + timedelta(microseconds=1),
            )
        report = write_batch(
            draft,
            batch_df,
            loaded_at,
            append=True,
            columns=("line_seq", *STAGING_COLUMNS),
        )
        draft.append(
            BATCHES,
            create_local_df(batch_df.sparkSession, [astuple(report)], _BATCH_SCHEMA),
        )
        draft.facts["loaded_at_utc"] = loaded_at.isoformat()

    return StreamJob(trusted_df, process_batch)


def _ingest(deliveries: Deliveries, draft: Draft, run_time: datetime) -> None:
    file_status_df = materialize(with_status(deliveries.files))
    paths_df = materialize(_updated_path_totals(file_status_df, draft))
    draft.upsert(PATHS, paths_df, ["source_path"])
    current_files_df = file_status_df.join(
        paths_df.selectExpr("source_path", "current_file_id AS file_id"),
        FILE,
        "left_semi",
    )
    land_files(draft, current_files_df, deliveries, run_time)

    rejected_files = measure(
        file_status_df.filter(f"NOT {IS_ACCEPTED}").selectExpr(
            *FILE, "status AS reason"
        )
    )
    if rejected_files.count:
        parts_df = deliveries.parts_of(rejected_files).select(
            *FILE, "first_record_no", "content"
        )
        non_csv_df = rejected_files.rows.filter("reason = 'not_csv'")
        quarantined_df = attach(
            parts_df, rejected_files, FILE, "first_record_no"
        ).unionByName(non_csv_df, allowMissingColumns=True)
        draft.append(REFUSED, quarantined_df)


def _updated_path_totals(file_status_df: DataFrame, draft: Draft) -> DataFrame:
    """Merge ``file_status_df`` with the stored ``paths`` totals and return the rows for the affected paths."""
    metadata_columns = {
        "current_file_id": "file_id",
        "source_sha256": "source_sha256",
        "row_count": "row_count",
    }
    path_stats_df = file_status_df.selectExpr(
        "source_path",
        "1L AS deliveries",
        f"bigint(NOT {IS_ACCEPTED}) AS refused",
        *(
            f"if({IS_ACCEPTED}, {source}, NULL) AS {name}"
            for name, source in metadata_columns.items()
        ),
    )
    if PATHS in draft.tables:
        affected_paths_df = file_status_df.select("source_path").distinct()
        path_stats_df = path_stats_df.unionByName(
            draft.read(PATHS).join(affected_paths_df, "source_path", "left_semi")
        )
    return aggregate(
        path_stats_df,
        ["source_path"],
        "sum(deliveries) AS deliveries",
        "sum(refused) AS refused",
        *(f"max_by({name}, current_file_id) AS {name}" for name in metadata_columns),
    )
