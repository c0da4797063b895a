"""List and read delivered files on the executors, using the same code path regardless of size.

Spark's file sources ignore names that begin with an underscore, skip empty files, and either load a whole
file into memory or drop its line endings. Instead, a task streams each file once, which computing its
SHA-256 requires anyway, and emits byte ranges aligned to record boundaries. These ranges are then fetched
and parsed in parallel.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions import csv
from tallymill.operators.frames import materialize, observed, create_local_df, union_all
from tallymill.session import get_shuffle_partitions
from tallymill.sources.files import FileSystemClient
from tallymill.sources.store import MissingInput
from tallymill.workers import resolve_filesystem, open_file, ship_library

PART_BYTES = 2**19

# At this size, an unclosed quote is treated as literal text and an unterminated line is split.
MAX_RECORD_BYTES = 64 * 2**20

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_RECORD = re.compile(csv.RECORD_PATTERN.encode())
_RECORD_OR_REST = re.compile(
    rf"[\r\n]*+{csv.CLOSED_RECORD_PATTERN}[\r\n]|((?s:.)++)".encode()
)
_LINE = re.compile(rb"[\r\n]*+[^\r\n]*+")
_ROWS_PER_BATCH = 32

_LISTING_SCHEMA = "file_id bigint, source_path string, size_bytes bigint, is_wanted boolean, is_folder boolean"
_SCAN_RESULT_SCHEMA = """
    file_id bigint, source_path string, size_bytes bigint, source_sha256 string, is_utf8 boolean, first binary,
    records bigint, first_record_no bigint, start bigint, checksum bigint"""
_PARTS_SCHEMA = """
    file_id bigint, source_path string, encoding string, header array<string>, first_record_no bigint,
    content binary"""


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List ``file_id`` (the modification time), ``source_path`` and ``size_bytes`` for a file or directory tree.

    ``is_wanted`` is true if ``location`` is the file itself, or if its name ends in ``.csv`` (case-insensitive).
    """
    fs_client = FileSystemClient(spark, location)
    if not fs_client.exists(location):
        raise MissingInput(f"There are no deliveries at {location}")
    pending_df = create_local_df(
        spark, [(fs_client.qualified(location),)], "source_path string"
    )
    level_dfs = []
    while True:
        entries_df, observation = observed(
            _map_partitions(pending_df, _list_entries, _LISTING_SCHEMA),
            "count_if(is_folder) AS count",
        )
        level_dfs.append(materialize(entries_df))
        if not observation.get["count"]:
            return union_all(level_dfs).where("NOT is_folder").drop("is_folder")
        pending_df = (
            level_dfs[-1]
            .where("is_folder")
            .repartition(get_shuffle_partitions(spark), "source_path")
        )


def compute_checksums(listing_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``source_path`` and ``source_sha256`` for each listed file, without parsing records."""
    repartitioned_df = listing_df.select("file_id", "source_path").repartition(
        get_shuffle_partitions(listing_df.sparkSession), "source_path"
    )
    return _map_partitions(
        repartitioned_df,
        _hash_partition,
        "file_id bigint, source_path string, source_sha256 string",
    )


def scan_files(
    listing_df: DataFrame, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Scan each ``is_wanted`` file once. Return two DataFrames: one row per listed file, and one per byte range."""
    repartitioned_df = listing_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), "source_path"
    )
    scanned_df = materialize(
        _map_partitions(
            repartitioned_df, partial(_scan_partition, part_bytes), _SCAN_RESULT_SCHEMA
        )
    )
    files_df = scanned_df.where("start IS NULL").drop(
        "first_record_no", "start", "checksum"
    )
    return files_df, scanned_df.where("start IS NOT NULL").drop(
        "source_sha256", "is_utf8", "first", "records"
    )


def fetch_ranges(ranges: DataFrame) -> DataFrame:
    """Read the ``content`` of byte ranges from ``scan_files``, joined with their file's ``encoding`` and ``header``.

    Fails on a checksum mismatch, which means the file changed after it was scanned.
    """
    repartitioned_df = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), "source_path", "start"
    )
    return _map_partitions(
        repartitioned_df.sortWithinPartitions("source_path", "start"),
        _fetch_partition,
        _PARTS_SCHEMA,
    )


def iter_record_chunks(
    stream: BinaryIO, part_bytes: int, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[bytes, int]]:
    """Yield the entire stream as record-aligned chunks of about ``part_bytes``, each with its record count."""
    buffer = stream.read(len(_BYTE_ORDER_MARK))
    bom_offset = len(buffer) if buffer == _BYTE_ORDER_MARK else 0
    if not buffer:
        yield buffer, 0
    while block := stream.read(
        max(part_bytes, min(len(buffer), max_record_bytes - len(buffer)))
    ):
        buffer += block
        while len(buffer) > bom_offset:
            matches = _RECORD_OR_REST.findall(buffer, bom_offset)
            end = len(buffer) - len(matches[-1])
            record_count = len(matches) - bool(matches[-1])
            if not record_count:
                if len(buffer) < max_record_bytes or not buffer[bom_offset:].strip(
                    b"\r\n"
                ):
                    break
                end = _LINE.match(buffer, bom_offset).end()
                record_count = 1
            yield buffer[:end], record_count
            buffer, bom_offset = buffer[end:], 0
    if buffer:
        yield buffer, len(_RECORD.findall(buffer, bom_offset))


def _list_entries(places: Iterable[dict]) -> Iterator[dict]:
    for path in (row["source_path"] for row in places):
        filesystem, fs_path = resolve_filesystem(path)
        path_info = filesystem.get_file_info(fs_path)
        for info in (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(fs_path))
        ):
            yield {
                "file_id": (info.mtime_ns or 0) // 10**6,
                "source_path": (
                    path if path_info.is_file else f"{path}/{info.base_name}"
                ),
                "size_bytes": info.size,
                "is_wanted": path_info.is_file
                or (info.is_file and info.base_name.lower().endswith(".csv")),
                "is_folder": info.type == fs.FileType.Directory,
            }


def _hash_partition(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        digest = hashlib.sha256()
        with open_file(file["source_path"]) as stream:
            while block := stream.read(PART_BYTES):
                digest.update(block)
        yield file | {"source_sha256": digest.hexdigest()}


def _scan_partition(part_bytes: int, files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        if not file["is_wanted"]:
            yield file
            continue
        digest = hashlib.sha256()
        size = 0
        total_records = 0
        is_utf8 = True
        first_record = b""
        with open_file(file["source_path"]) as stream:
            for chunk, count in iter_record_chunks(stream, part_bytes):
                byte_range = {
                    "first_record_no": total_records,
                    "start": size,
                    "size_bytes": len(chunk),
                }
                yield file | byte_range | {"checksum": zlib.crc32(chunk)}
                if not size and (
                    header_match := _RECORD.match(chunk.removeprefix(_BYTE_ORDER_MARK))
                ):
                    first_record = header_match[0]
                digest.update(chunk)
                size, total_records, is_utf8 = (
                    size + len(chunk),
                    total_records + count,
                    is_utf8 and _is_utf8(chunk),
                )
        metadata = {
            "size_bytes": size,
            "is_utf8": is_utf8,
            "first": first_record,
            "records": total_records,
        }
        yield file | metadata | {"source_sha256": digest.hexdigest()}


def _fetch_partition(ranges: Iterable[dict]) -> Iterator[dict]:
    for path, file_ranges in groupby(
        ranges, key=lambda byte_range: byte_range["source_path"]
    ):
        with open_file(path) as file:
            for byte_range in file_ranges:
                content = file.read_at(byte_range["size_bytes"], byte_range["start"])
                if zlib.crc32(content) != byte_range["checksum"]:
                    raise RuntimeError(f"{path} changed while it was being read.")
                yield byte_range | {"content": content}


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Output batches are kept small because rows can be large."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)
