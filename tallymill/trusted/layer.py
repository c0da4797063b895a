"""The trusted layer: valid lines, rejected lines and the lineage manifests that link them to their input."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tallymill.clock import to_utc
from tallymill.functions.dates import DEFAULT_DATE_FORMATS, DateFormat
from tallymill.functions.hashing import MULTISET_DIGEST, row_hash
from tallymill.functions.literals import literal
from tallymill.ingest import records
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    measure,
    observed,
    create_local_df,
    union_all,
)
from tallymill.operators.joins import attach
from tallymill.operators.ordering import with_running_aggregates, total
from tallymill.schemas import LINE_COLUMNS, RAW_FIELDS, require_columns
from tallymill.sources.store import Draft, Snapshot, Store
from tallymill.trusted.cleaning import REJECT_REASONS, clean_lines, add_invalid_reasons
from tallymill.trusted.lineage import LINE_COUNT_EXPRS, TRANSFORMATIONS

TRUSTED = "trusted"
REJECTED = "rejected"
OVERLONG = "overlong_records"
MANIFESTS = "manifests"

# Routing expression that picks a line's output table from its rejection reasons, and each table's columns.
DESTINATION_EXPR = f"if(_invalid_reasons IS NULL, '{TRUSTED}', '{REJECTED}')"
OUTPUT_COLUMNS = {
    TRUSTED: ("line_seq", *LINE_COLUMNS),
    REJECTED: ("line_seq", *LINE_COLUMNS, "_invalid_reasons"),
}

# Uniquely identifies one version of a source file's content.
CONTENT_KEY = ["source_path", "raw_sha256"]

# Record n of a file has ``line_seq = lines_before + n``, so the offset also identifies a stored line's source file.
_FILE_OUTPUT_COLUMNS = {
    **{name: (*columns, "lines_before") for name, columns in OUTPUT_COLUMNS.items()},
    OVERLONG: (
        "file_id",
        "source_path",
        "record_no",
        "record",
        "field_count",
        "header_count",
        "lines_before",
    ),
}
_COUNT_COLUMNS = (
    "row_count_read",
    "row_count_valid",
    "row_count_rejected",
    *(f"bad_{name}" for name in REJECT_REASONS),
)
_UPSTREAM_METADATA_COLUMNS = (
    "raw_metadata_path",
    "raw_metadata_source_sha256",
    "raw_metadata_row_count",
)
_INPUT_COLUMNS = ("line_seq", *RAW_FIELDS)
_INPUT_DIGEST = f"{MULTISET_DIGEST} AS digest"


@dataclass(frozen=True)
class RawLines:
    """A single table of raw lines, cleaned in full and identified by a digest of its rows."""

    lines: DataFrame
    location: str


@dataclass(frozen=True)
class RawFiles:
    """Accepted CSV files, cleaned incrementally as they are added or changed.

    ``files`` has ``file_id``, ``source_path`` (unique), ``raw_path``, ``raw_sha256`` and ``row_count``.
    ``parts_of`` joins a subset of those rows to their file parts, structured as in ``Deliveries``.
    """

    files: DataFrame
    parts_of: Callable[[MaterializedFrame], DataFrame]
    location: str
    manifest_path: str | None = None


class TrustedLayer:
    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, rebuildable=True)

    def build(
        self,
        source: RawLines | RawFiles,
        run_time: datetime,
        force: bool = False,
        date_forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
    ) -> bool:
        """Update the outputs and manifests from ``source``. Return False if they are already up to date.

        Changed input is cleaned and written to all outputs in a single pass. A full rebuild runs if an
        output is corrupt, ``date_forms`` has changed or ``force`` is set.
        """
        date_formats_hash = sha256(repr(tuple(date_forms)).encode()).hexdigest()
        draft = self.store.draft()
        is_intact = draft.facts.get("output_bytes") == draft.size_bytes()
        if (
            force
            or not is_intact
            or draft.facts.get("date_forms_sha256") != date_formats_hash
        ):
            draft.clear()
        generated_at = to_utc(run_time).isoformat()
        if isinstance(source, RawLines):
            has_changes = _clean_table(draft, source, date_forms)
        else:
            has_changes = _clean_files(draft, source, date_forms, generated_at)
        if has_changes:
            draft.commit(
                dataset="invoice_lines",
                stage="trusted",
                generated_at_utc=generated_at,
                raw_path=source.location,
                output_parquet=draft.tables[TRUSTED].folders[-1],
                rejected_parquet=draft.tables[REJECTED].folders[-1],
                output_bytes=draft.size_bytes(),
                valid_columns=LINE_COLUMNS,
                transformations=TRANSFORMATIONS,
                date_forms_sha256=date_formats_hash,
            )
        return has_changes

    def lines(self) -> DataFrame:
        return _read_current_output(self.store.current(), TRUSTED).drop("lines_before")

    def rejected(self) -> DataFrame:
        return _read_current_output(self.store.current(), REJECTED).drop("lines_before")

    def overlong(self) -> DataFrame:
        """Return the full records that have more fields than their header. Manifests count them as rejected."""
        return _read_current_output(self.store.current(), OVERLONG).drop("lines_before")

    def manifest(self) -> dict:
        """Return lineage metadata for the whole layer. The two output paths refer to the latest build."""
        return self.store.current().facts

    def by_file(self) -> tuple[DataFrame, DataFrame]:
        """Return the current files (``CONTENT_KEY``) and their valid lines, both with the ``lines_before`` join key.

        A table of raw lines is treated as a single file.
        """
        snapshot = self.store.current()
        lines_df = _read_current_output(snapshot, TRUSTED)
        if MANIFESTS in snapshot.tables:
            return (
                snapshot.read(MANIFESTS).select(*CONTENT_KEY, "lines_before"),
                lines_df,
            )
        file_rows = [(snapshot.facts["raw_path"], snapshot.facts["raw_sha256"], 0)]
        schema = "source_path string, raw_sha256 string, lines_before bigint"
        return create_local_df(
            self.store.spark, file_rows, schema
        ), lines_df.selectExpr("*", "0L AS lines_before")


def _read_current_output(snapshot: Snapshot, table: str) -> DataFrame:
    """Read an output table, excluding any rows from replaced or removed files."""
    output_df = snapshot.read(table)
    if snapshot.facts.get("lines_numbered", 0) <= snapshot.facts.get(
        "row_count_read", 0
    ):
        return output_df
    current_offsets_df = snapshot.read(MANIFESTS).select("lines_before")
    return attach(
        output_df,
        current_offsets_df,
        ["lines_before"],
        "record_no" if table == OVERLONG else "line_seq",
        "left_semi",
    )


def _clean_table(
    draft: Draft, source: RawLines, date_forms: Sequence[DateFormat]
) -> bool:
    require_columns(source.lines, _INPUT_COLUMNS, "the raw lines")
    hashed_df = source.lines.selectExpr(*_INPUT_COLUMNS, *row_hash(_INPUT_COLUMNS))
    if (
        "raw_sha256" in draft.facts
        and draft.facts["raw_sha256"]
        == hashed_df.selectExpr(_INPUT_DIGEST).first().digest
    ):
        return False
    lines_df, digest_observation = observed(hashed_df, _INPUT_DIGEST)
    cleaned_df, count_observation = observed(
        clean_lines(lines_df.select(*_INPUT_COLUMNS), date_forms), *LINE_COUNT_EXPRS
    )
    draft.clear()
    draft.append_split(
        add_invalid_reasons(cleaned_df), DESTINATION_EXPR, OUTPUT_COLUMNS
    )
    draft.facts.update(
        _summarize_line_counts(count_observation.get)
        | dict.fromkeys(_UPSTREAM_METADATA_COLUMNS),
        raw_sha256=digest_observation.get["digest"],
    )
    return True


def _clean_files(
    draft: Draft, source: RawFiles, date_forms: Sequence[DateFormat], generated_at: str
) -> bool:
    """Append lines from new and changed files. Rows of replaced or removed files remain, without a manifest entry."""
    changed_files = source.files
    removed_files_df = None
    if MANIFESTS in draft.tables:
        processed_files_df = draft.read(MANIFESTS)
        changed_files = source.files.join(processed_files_df, CONTENT_KEY, "left_anti")
        removed_files_df = processed_files_df.join(
            source.files, "source_path", "left_anti"
        ).select("source_path")
        if removed_files_df.union(changed_files.select("source_path")).isEmpty():
            return False
    else:
        draft.clear()

    last_line_seq = draft.facts.get("lines_numbered", 0)
    changed_files = with_running_aggregates(
        changed_files, ["file_id", "source_path"], through=total("row_count")
    )
    changed_files = measure(
        changed_files.selectExpr(
            "* EXCEPT (through)",
            f"{last_line_seq}L + through - row_count AS lines_before",
        )
    )
    lines_df = records.split_records(
        source.parts_of(changed_files), "file_id", "source_path", "lines_before"
    ).selectExpr(
        "* EXCEPT (record)",
        "lines_before + record_no AS line_seq",
        f"if({records.HAS_EXTRA_FIELDS}, record, NULL) AS record",
    )
    destination_expr = f"if(record IS NULL, {DESTINATION_EXPR}, '{OVERLONG}')"
    draft.append_split(
        add_invalid_reasons(clean_lines(lines_df, date_forms)),
        destination_expr,
        _FILE_OUTPUT_COLUMNS,
    )

    manifests_df = _build_file_manifests(draft, changed_files.rows, generated_at)
    if removed_files_df is not None:
        manifests_df = manifests_df.unionByName(
            removed_files_df, allowMissingColumns=True
        )
    draft.upsert(
        MANIFESTS,
        manifests_df,
        ["source_path"],
        deleted="raw_sha256 IS NULL",
        format="json",
    )
    totals = (
        draft.read(MANIFESTS)
        .selectExpr("*", *row_hash(CONTENT_KEY))
        .selectExpr(
            f"if(count(*) = 1, min(raw_sha256), {MULTISET_DIGEST}) AS digest",
            f"greatest(max(lines_before + row_count_read), {last_line_seq}L) AS numbered",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS),
        )
        .first()
    )
    draft.facts.update(
        _summarize_line_counts(totals.asDict()),
        lines_numbered=totals.numbered,
        files_cleaned=changed_files.count,
    )
    draft.facts.update(
        zip(
            _UPSTREAM_METADATA_COLUMNS,
            (source.manifest_path, totals.digest, totals.row_count_read),
        )
    )
    draft.facts["raw_sha256"] = totals.digest
    return True


def _build_file_manifests(
    draft: Draft, files_df: DataFrame, generated_at: str
) -> DataFrame:
    """Build a manifest for each newly cleaned file, reading only its rejected rows."""
    rejected_dfs = [
        draft.last_written(REJECTED).select("lines_before", "_invalid_reasons"),
        draft.last_written(OVERLONG).selectExpr(
            "lines_before", "'' AS _invalid_reasons"
        ),
    ]
    predicates = {
        f"bad_{name}": f"array_contains(split(_invalid_reasons, ';'), '{reason}')"
        for name, reason in REJECT_REASONS.items()
    }
    predicates = {"row_count_rejected": "true", **predicates}
    count_exprs = (
        f"count_if({predicate}) AS {name}" for name, predicate in predicates.items()
    )
    counts_df = aggregate(union_all(rejected_dfs), ["lines_before"], *count_exprs)
    return files_df.join(counts_df, "lines_before", "left").selectExpr(
        "'trusted' AS stage",
        f"{literal(generated_at)} AS generated_at_utc",
        *CONTENT_KEY,
        "raw_path",
        "lines_before",
        "row_count AS row_count_read",
        "row_count - coalesce(row_count_rejected, 0) AS row_count_valid",
        *(f"coalesce({name}, 0) AS {name}" for name in predicates),
    )


def _summarize_line_counts(counts: Mapping[str, int]) -> dict:
    histogram = {
        reason: counts[f"bad_{name}"]
        for name, reason in REJECT_REASONS.items()
        if counts[f"bad_{name}"]
    }
    totals = {
        name: value for name, value in counts.items() if name.startswith("row_count_")
    }
    return {**totals, "invalid_reason_counts": histogram}
