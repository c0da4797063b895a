"""Load delivered CSV files as two DataFrames: file metadata, and raw content split into evenly sized chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions import csv
from tallymill.operators.frames import MaterializedFrame
from tallymill.operators.joins import attach
from tallymill.schemas import require_columns
from tallymill.session import get_shuffle_partitions
from tallymill.sources import folders

FILE = ["file_id", "source_path"]
PART_RECORDS = 2000

_TYPICAL_RECORD_BYTES = 100
_FILE_METADATA_COLUMNS = (*FILE, "encoding", "header")


@dataclass(frozen=True)
class Deliveries:
    """Delivered files, keyed by ``file_id`` and ``source_path``. For a given path, a higher id is newer.

    ``files`` also has ``source_sha256``, ``size_bytes``, ``encoding``, ``header`` and ``row_count``; all
    but the size are null for a file that was listed but not read. ``cut`` converts rows of ``sources``
    into content chunks (see ``parts``).
    """

    files: DataFrame
    sources: DataFrame
    cut: Callable[[DataFrame], DataFrame]

    @classmethod
    def from_contents(
        cls, contents: DataFrame, part_records: int = PART_RECORDS
    ) -> Deliveries:
        """Load deliveries from a DataFrame of ``file_id``, ``source_path`` and binary file ``content``."""
        require_columns(contents, (*FILE, "content"), "the deliveries")
        files_df = _with_encoding_and_header(contents).selectExpr(
            *_FILE_METADATA_COLUMNS,
            "sha2(content, 256) AS source_sha256",
            "bigint(length(content)) AS size_bytes",
            _row_count_sql(csv.count_records("text")),
        )
        return cls(files_df, contents, partial(_split_contents, part_records))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, location: str, part_bytes: int = folders.PART_BYTES
    ) -> Deliveries:
        """Load a single file of any name, or a directory recursively. ``file_id`` is the modification time."""
        return cls.from_listing(folders.list_files(spark, location), part_bytes)

    @classmethod
    def from_listing(
        cls, listing_df: DataFrame, part_bytes: int = folders.PART_BYTES
    ) -> Deliveries:
        """Load deliveries from the output of ``folders.list_files``."""
        scanned_df, ranges_df = folders.scan_files(listing_df, part_bytes)
        files_df = (
            scanned_df.selectExpr(
                "*", f"if(is_utf8 IS NULL, NULL, {csv.encoding('is_utf8')}) AS encoding"
            )
            .selectExpr(
                "* EXCEPT (first)", f"{csv.decode_bytes('first', 'encoding')} AS first"
            )
            .selectExpr("*", f"{csv.parse_header_names('first')} AS header")
            .selectExpr(
                *_FILE_METADATA_COLUMNS,
                "source_sha256",
                "size_bytes",
                _row_count_sql("records"),
            )
        )
        metadata_df = files_df.select(*_FILE_METADATA_COLUMNS)
        return cls(
            files_df,
            ranges_df,
            lambda df: folders.fetch_ranges(attach(df, metadata_df, FILE, "start")),
        )

    @property
    def parts(self) -> DataFrame:
        """File chunks with ``encoding``, ``header``, ``first_record_no`` (the header is record 0) and ``content``.

        Each chunk holds raw bytes and ends on a record boundary. Chunks are distributed across all
        partitions so that one large file does not cause skew.
        """
        return self.cut(self.sources)

    def parts_of(
        self, files_df: DataFrame | MaterializedFrame, from_id: int | None = None
    ) -> DataFrame:
        """Return ``parts`` for the given files. ``from_id`` lets the scan skip files with a lower ``file_id``."""
        sources_df = (
            self.sources
            if from_id is None
            else self.sources.filter(f"file_id >= {from_id}")
        )
        return self.cut(attach(sources_df, files_df, FILE, "*", "left_semi"))


def _with_encoding_and_header(contents: DataFrame) -> DataFrame:
    return (
        contents.selectExpr(
            *FILE,
            "content",
            f"{csv.encoding('is_valid_utf8(string(content))')} AS encoding",
        )
        .selectExpr(
            "*",
            f"{csv.decode_bytes(csv.strip_byte_order_mark('content'), 'encoding')} AS text",
        )
        .selectExpr("*", f"{csv.first_record('text')} AS first")
        .selectExpr("*", f"{csv.parse_header_names('first')} AS header")
    )


def _row_count_sql(record_count_expr: str) -> str:
    return f"if(size(header) = 0, 0L, {record_count_expr} - 1L) AS row_count"


def _split_contents(part_records: int, contents: DataFrame) -> DataFrame:
    is_small = f"length(content) <= {part_records * _TYPICAL_RECORD_BYTES}"
    chunks_expr = f"if({is_small}, array(content), {csv.split_record_batches('content', part_records)})"
    chunks_df = (
        _with_encoding_and_header(contents)
        .selectExpr(
            *_FILE_METADATA_COLUMNS, f"posexplode({chunks_expr}) AS (part_no, part)"
        )
        .selectExpr(
            *_FILE_METADATA_COLUMNS,
            f"part_no * {part_records}L AS first_record_no",
            "part AS content",
        )
    )
    return chunks_df.repartition(
        get_shuffle_partitions(contents.sparkSession), *FILE, "first_record_no"
    )
