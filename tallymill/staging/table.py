"""The staging table, backed by a Parquet store. Each batch is committed atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from tallymill.clock import batch_id_at
from tallymill.functions.literals import literals
from tallymill.operators.frames import measure, observed
from tallymill.operators.joins import attach
from tallymill.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from tallymill.sources.store import Draft, Store
from tallymill.staging import reloads
from tallymill.staging.batches import (
    LoadReport,
    first_left_out,
    require_trusted,
    stamped_batch,
)
from tallymill.trusted.layer import CONTENT_KEY, TrustedLayer

log = logging.getLogger(__name__)

STAGING = "staging"
REMOVED = "removed"
LOADED_FILES = "loaded_files"


class StagingTable:
    def __init__(self, store: Store):
        self.store = store

    def lines(self) -> DataFrame:
        return self.store.read(STAGING)

    def load(
        self,
        trusted: DataFrame,
        run_time: datetime,
        append: bool = False,
        limit: int | None = None,
        run_key: str | None = None,
    ) -> LoadReport:
        """Load trusted lines, or only the first ``limit`` of them, as one batch.

        By default the table is overwritten and ids restart at 1. With ``append``, the id sequence
        continues and rows are not deduplicated.
        """
        draft = self.store.draft()
        report = write_batch(draft, trusted, run_time, append, limit)
        draft.commit(run_key)
        log.info("Loaded %s", report)
        return report

    def load_files(
        self,
        layer: TrustedLayer,
        run_time: datetime,
        append: bool = False,
        limit: int | None = None,
        reload_paths: Sequence[str] = (),
        run_key: str | None = None,
        before_commit: Callable[[DataFrame], object] | None = None,
    ) -> tuple[int, LoadReport | None]:
        """Like ``load``, but also record the loaded files in the same commit as the batch.

        With ``append``, files whose content is unchanged since the last load from their path are skipped,
        unless their ``source_path`` is in ``reload_paths``. Files partially loaded due to a ``limit`` are
        resumed. ``before_commit`` is called with the pending lines.

        Returns the number of pending files and the load report, or ``(0, None)`` if all files were skipped.
        """
        draft = self.store.draft()
        files, lines_df = layer.by_file()
        is_incremental = append and LOADED_FILES in draft.tables
        if is_incremental:
            loaded_files_df = draft.read(LOADED_FILES).filter(
                f"source_path NOT IN ({literals(reload_paths or [''])})"
            )
            files = (
                files.join(loaded_files_df, CONTENT_KEY, "left")
                .filter("is_whole IS NOT TRUE")
                .drop("is_whole")
            )
        files, metrics = observed(files, "min(lines_before) AS start")
        files = measure(files)
        if is_incremental:
            if not files.count:
                return 0, None
            # The lower bound is pushed down to the scan, which skips lines from older, already loaded files.
            lines_df = attach(
                lines_df.filter(f"lines_before >= {metrics.get['start']}"),
                files,
                ["lines_before"],
                "line_seq",
            )
            lines_df = lines_df.filter(
                "records_loaded IS NULL OR line_seq > lines_before + records_loaded"
            )

        report = write_batch(draft, lines_df, run_time, append, limit)
        draft.upsert(
            LOADED_FILES,
            _progress(files.rows, first_left_out(lines_df, limit)),
            ["source_path"],
        )
        if before_commit:
            before_commit(lines_df)
        draft.commit(run_key)
        log.info("Loaded %s", report)
        return files.count, report

    def merge(self, trusted: DataFrame, run_time: datetime) -> DataFrame:
        """Insert only lines not already in the table, so overlapping deliveries are not loaded twice.

        Returns each line's ``line_seq``, ``invoice_no``, ``action`` and, if inserted, its new ``stg_id``.
        """
        require_trusted(trusted)
        draft = self.store.draft()
        draft.declare(STAGING, STAGING_SCHEMA)
        _, last_id = _get_count_and_max_id(draft)
        batch = stamped_batch(
            reloads.find_new_lines(trusted, draft.read(STAGING)), run_time, last_id
        )
        log.info(
            "Merged %s",
            _append(draft, batch.rows.select(*STAGING_COLUMNS), batch.count, run_time),
        )
        draft.commit()
        return trusted.join(
            batch.rows.select("line_seq", "stg_id"), "line_seq", "left"
        ).selectExpr(
            "line_seq",
            "invoice_no",
            "if(stg_id IS NULL, 'skipped', 'inserted') AS action",
            "stg_id",
        )

    def drop_reloaded(self) -> int:
        """Move duplicates loaded by later batches to the ``removed`` table and return their count."""
        draft = self.store.draft()
        flagged_df, metrics = observed(
            reloads.mark_reloaded(draft.read(STAGING)),
            "count_if(is_reloaded) AS removed",
            "count_if(NOT is_reloaded) AS kept",
            "coalesce(max(stg_id), 0) AS last_id",
        )
        del draft.tables[STAGING]
        destination_expr = f"if(is_reloaded, '{REMOVED}', '{STAGING}')"
        draft.append_split(
            flagged_df,
            destination_expr,
            {STAGING: STAGING_COLUMNS, REMOVED: STAGING_COLUMNS},
        )
        # Preserve the high-water mark so that ids of removed rows are not reused.
        draft.commit(
            row_count=metrics.get["kept"],
            last_id=max(metrics.get["last_id"], draft.facts.get("last_id", 0)),
        )
        return metrics.get["removed"]


def write_batch(
    draft: Draft,
    trusted: DataFrame,
    run_time: datetime,
    append: bool = False,
    limit: int | None = None,
    columns: tuple[str, ...] = STAGING_COLUMNS,
) -> LoadReport:
    """Write a batch to ``draft``. It is not visible to readers until the draft is committed."""
    require_trusted(trusted, limit)
    if not append:
        for name in (STAGING, LOADED_FILES):
            draft.tables.pop(name, None)
    batch = stamped_batch(trusted, run_time, _get_count_and_max_id(draft)[1], limit)
    return _append(draft, batch.rows.select(*columns), batch.count, run_time)


def _append(
    draft: Draft, batch_df: DataFrame, batch_size: int, run_time: datetime
) -> LoadReport:
    row_count, last_id = _get_count_and_max_id(draft)
    draft.append(STAGING, batch_df)
    report = LoadReport(batch_id_at(run_time), batch_size, row_count + batch_size)
    draft.facts.update(
        row_count=report.table_rows,
        last_id=last_id + batch_size,
        batch_id=report.batch_id,
        batch_rows=batch_size,
    )
    return report


def _progress(files_df: DataFrame, first_unloaded: Row | None) -> DataFrame:
    """Return each file's load progress, given the first line that was not loaded, if any."""
    if first_unloaded is None:
        return files_df.selectExpr(
            *CONTENT_KEY, "true AS is_whole", "bigint(NULL) AS records_loaded"
        )
    return files_df.filter(f"lines_before <= {first_unloaded.lines_before}").selectExpr(
        *CONTENT_KEY,
        f"lines_before < {first_unloaded.lines_before} AS is_whole",
        f"if(is_whole, NULL, {first_unloaded.line_seq}L - 1 - lines_before) AS records_loaded",
    )


def _get_count_and_max_id(draft: Draft) -> tuple[int, int]:
    """Return the row count and maximum id. Both are cached in the manifest, so only external data is scanned."""
    if STAGING not in draft.tables:
        return 0, 0
    if "last_id" not in draft.facts:
        stats_df = draft.read(STAGING).selectExpr(
            "count(*) AS row_count", "coalesce(max(stg_id), 0) AS last_id"
        )
        draft.facts.update(stats_df.first().asDict())
    return draft.facts["row_count"], draft.facts["last_id"]
