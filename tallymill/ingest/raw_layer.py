"""Raw layer: stores the unmodified bytes and the manifest of the latest file for each source path."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import to_utc
from tallymill.functions.literals import literal
from tallymill.ingest.validation import IS_ACCEPTED, with_status
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
    observed,
)
from tallymill.operators.joins import attach
from tallymill.operators.ordering import (
    last_non_null,
    previous_non_null,
    with_running_aggregates,
    top_n_per_group,
)
from tallymill.sources import folders
from tallymill.sources.deliveries import FILE, Deliveries
from tallymill.sources.store import Draft, MissingInput, Snapshot, Store
from tallymill.trusted.layer import RawFiles

PARTS_TABLE = "parts"
MANIFESTS_TABLE = "manifests"

# A stored copy is keyed by its source path and the store version that wrote it.
_COPY_KEY_COLUMNS = ["source_path", "landing"]

# A scan buffers thousands of rows from a row group at once, regardless of their size. Small row groups,
# with a size check every few parts, keep task memory from growing with file size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


class RawLayer:
    """Storage for raw files. Each ingestion treats its files as newer than those already stored."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, rebuildable=True)

    def deliveries_in(self, location: str, force: bool = False) -> Deliveries:
        """Incremental ``Deliveries.from_folder`` for this layer's next ingestion, which must use the same ``force``.

        A file whose path and size match a complete stored copy is hashed first. If the checksum also matches,
        its metadata comes from the manifest, and its records are not counted or split into parts again.
        """
        listing = folders.list_files(self.store.spark, location)
        snapshot = self._draft()
        if force or MANIFESTS_TABLE not in snapshot.tables:
            return Deliveries.from_listing(listing)
        stored = materialize(
            _filter_complete_copies(snapshot.read(MANIFESTS_TABLE), snapshot).drop(
                "file_id"
            )
        )
        candidates = listing.filter("is_wanted").join(
            stored, ["source_path", "size_bytes"], "left_semi"
        )
        unchanged = materialize(
            folders.compute_checksums(candidates).join(
                stored, ["source_path", "source_sha256"]
            )
        )
        changed = Deliveries.from_listing(
            listing.join(unchanged, "source_path", "left_anti")
        )
        unchanged_files = unchanged.withColumnRenamed("columns", "header").select(
            *changed.files.columns
        )
        return replace(changed, files=changed.files.union(unchanged_files))

    def ingest(
        self, deliveries: Deliveries, run_time: datetime, force: bool = False
    ) -> DataFrame:
        """Land the latest accepted file for each path and return every file with its ``status``.

        Rejected files do not fail the run. A file whose stored copy is complete and has the same checksum
        is skipped unless ``force`` is set.
        """
        validated_files = materialize(with_status(deliveries.files))
        draft = self._draft()
        if land_files(
            draft, validated_files.filter(IS_ACCEPTED), deliveries, run_time, force
        ):
            draft.commit()
        return validated_files

    def ingest_in_turn(
        self, deliveries: Deliveries, run_time: datetime, force: bool = False
    ) -> DataFrame:
        """Ingest files as if they arrived sequentially in ``file_id`` order, and return the action for each.

        ``action`` is 'refused', 'new', 'skipped' or 'replaced'; ``stored_file_id`` and ``stored_sha256``
        describe the path's stored copy after that action. Only the final copy for each path is written.
        """
        validated_files = materialize(with_status(deliveries.files))
        draft = self._draft()
        events = validated_files.selectExpr(
            "file_id",
            "source_path",
            f"if({IS_ACCEPTED}, source_sha256, NULL) AS sha256",
            "true AS is_offered",
        )
        if MANIFESTS_TABLE in draft.tables:
            stored = _filter_complete_copies(draft.read(MANIFESTS_TABLE), draft)
            events = events.union(
                stored.selectExpr("file_id", "source_path", "source_sha256", "false")
            )

        order_by = ["is_offered", "file_id"]
        partition_by = ["source_path"]
        action_expr = f"""CASE
            WHEN sha256 IS NULL THEN 'refused'
            WHEN sha256_before IS NULL THEN 'new'
            WHEN sha256 = sha256_before AND NOT {force} THEN 'skipped'
            ELSE 'replaced'
        END"""
        should_land = "action IN ('new', 'replaced')"
        events = with_running_aggregates(
            events, order_by, partition_by, sha256_before=previous_non_null("sha256")
        ).selectExpr(
            "*",
            f"{action_expr} AS action",
            "coalesce(sha256, sha256_before) AS stored_sha256",
        )
        events = with_running_aggregates(
            events,
            order_by,
            partition_by,
            stored_file_id=last_non_null(f"if({should_land}, file_id, NULL)"),
        )
        events = events.filter("is_offered")

        files_to_land = validated_files.join(
            events.filter(should_land), FILE, "left_semi"
        )
        if land_files(draft, files_to_land, deliveries, run_time, force=True):
            draft.commit()
        return events.select(
            "file_id", "source_path", "action", "stored_file_id", "stored_sha256"
        )

    def manifests(self) -> DataFrame:
        """Return one manifest per landed path."""
        return self.store.read(MANIFESTS_TABLE)

    def parts(self) -> DataFrame:
        """Return the parts of the current copies, which reconstruct each file in ``first_record_no`` order."""
        snapshot = self.store.current()
        return attach(
            snapshot.read(PARTS_TABLE),
            snapshot.read(MANIFESTS_TABLE).select(*_COPY_KEY_COLUMNS),
            _COPY_KEY_COLUMNS,
            "first_record_no",
        )

    def as_input(self) -> RawFiles:
        """Return the current copies as input to the trusted stage, without reading their content.

        Fails if a landed file's copy or manifest is missing, since its lines would be silently dropped.
        """
        snapshot = self._draft()
        if MANIFESTS_TABLE not in snapshot.tables:
            raise MissingInput(
                f"There is no raw layer in {self.store.root}; run the ingest stage first"
            )
        manifests = snapshot.read(MANIFESTS_TABLE)
        paths = (
            snapshot.read(PARTS_TABLE)
            .select("source_path")
            .union(manifests.select("source_path"))
            .distinct()
        )
        files = paths.join(
            _filter_complete_copies(manifests, snapshot), "source_path", "left"
        ).selectExpr(
            *_COPY_KEY_COLUMNS,
            "file_id",
            "raw_path",
            "source_sha256 AS raw_sha256",
            "row_count",
        )
        files, metrics = observed(
            files, "min(if(landing IS NULL, source_path, NULL)) AS damaged"
        )
        files = materialize(files)
        if metrics.get["damaged"] is not None:
            raise MissingInput(
                f"The raw copy or manifest of {metrics.get['damaged']} is lost; ingest the file again"
            )
        manifest_path = self.store.manifest_path(snapshot.version - 1)
        return RawFiles(
            files, partial(_read_file_parts, snapshot), self.store.root, manifest_path
        )

    def _draft(self) -> Draft:
        draft = self.store.draft()
        for table_name in (PARTS_TABLE, MANIFESTS_TABLE):
            draft.forget_lost_folders(table_name)
        return draft


def as_raw_files(deliveries: Deliveries, location: str) -> RawFiles:
    """Wrap files from ``Deliveries.from_folder`` as trusted-stage input, without copying them to the raw layer."""
    files = with_status(deliveries.files).filter(IS_ACCEPTED)
    if files.isEmpty():
        raise MissingInput(
            f"There is no CSV file with the required columns and a record at {location}"
        )
    select_exprs = (
        "file_id",
        "source_path",
        "source_path AS raw_path",
        "source_sha256 AS raw_sha256",
        "row_count",
    )

    def read_parts(selected_files: MaterializedFrame) -> DataFrame:
        return attach(
            deliveries.parts_of(selected_files), selected_files, FILE, "first_record_no"
        )

    return RawFiles(files.selectExpr(*select_exprs), read_parts, location)


def land_files(
    draft: Draft,
    accepted_files: DataFrame,
    deliveries: Deliveries,
    run_time: datetime,
    force: bool = False,
) -> bool:
    """Write the latest accepted file for each path and upsert its manifest. Return False if nothing changed."""
    latest_files = top_n_per_group(
        accepted_files, 1, ["file_id DESC"], ["source_path"], "place"
    )
    if MANIFESTS_TABLE in draft.tables and not force:
        join_keys = ["source_path", "source_sha256"]
        unchanged = measure(
            draft.read(MANIFESTS_TABLE).join(latest_files, join_keys, "left_semi")
        )
        if unchanged.count:
            latest_files = latest_files.join(
                _filter_complete_copies(unchanged.rows, draft), join_keys, "left_anti"
            )
    latest_files, source_metrics = observed(
        latest_files, "min(file_id) AS oldest", "sum(size_bytes) AS size_bytes"
    )
    latest_files = measure(latest_files)
    if not latest_files.count and MANIFESTS_TABLE in draft.tables:
        return False

    parts = deliveries.parts_of(latest_files, source_metrics.get["oldest"])
    landing_expr = f"{draft.version}L AS landing"
    parts, write_metrics = observed(
        parts.selectExpr("*", landing_expr, "length(content) AS size_bytes"),
        "sum(size_bytes) AS size_bytes",
    )
    draft.append(PARTS_TABLE, parts, options=_SMALL_ROW_GROUP_OPTIONS)
    if write_metrics.get["size_bytes"] != source_metrics.get["size_bytes"]:
        raise RuntimeError(
            "Delivered files changed while they were being landed; nothing was published."
        )

    manifests = latest_files.rows.selectExpr(
        "'invoice_lines' AS dataset",
        "'raw' AS stage",
        "substring_index(source_path, '/', -1) AS source_file",
        "source_path",
        "source_sha256",
        f"concat({literal(draft.store.root)}, '/{PARTS_TABLE}#', source_path) AS raw_path",
        "row_count",
        "header AS columns",
        f"{literal(to_utc(run_time).isoformat())} AS ingested_at_utc",
        "file_id",
        "encoding",
        "size_bytes",
        landing_expr,
    )
    draft.upsert(MANIFESTS_TABLE, manifests, ["source_path"], format="json")
    return True


def _filter_complete_copies(manifests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the manifests whose stored copy is complete. Scans only part sizes, not their content."""
    sizes = aggregate(
        snapshot.read(PARTS_TABLE), _COPY_KEY_COLUMNS, "sum(size_bytes) AS size_bytes"
    )
    return manifests.join(sizes, [*_COPY_KEY_COLUMNS, "size_bytes"], "left_semi")


def _read_file_parts(snapshot: Snapshot, files: MaterializedFrame) -> DataFrame:
    """Read the parts of ``files``. The ``landing`` predicate is pushed down so the scan skips earlier copies."""
    parts = snapshot.read(PARTS_TABLE)
    if len(snapshot.tables[PARTS_TABLE].folders) > 1:
        (min_version,) = files.rows.selectExpr("min(landing)").first()
        parts = parts.filter(f"landing >= {literal(min_version)}")
    return attach(parts, files, ["file_id", *_COPY_KEY_COLUMNS], "first_record_no")
