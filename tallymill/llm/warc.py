"""Write WARC archives (ISO 28500), make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with a
sidecar offset index. This allows random access to records and parallel reads of a single archive.

Tasks open files directly through Arrow and stream one record at a time. A file gets its final name only
once it is complete, and is considered committed only if it is listed in the returned DataFrame.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.batches import Batches, map_batches, slice_batches
from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.joins import attach
from tallymill.session import get_shuffle_partitions
from tallymill.sources.files import FileSystemClient
from tallymill.workers import create_file, open_file

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_READ_BYTES_PER_GROUP = 2**18
_URI_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Header fields copied into the index, keyed by column name.
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}


@dataclass(frozen=True)
class WarcRecord:
    """A raw WARC record: the ``head`` (version line, header and trailing blank line) and the content ``block``."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> WarcRecord:
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            f"Content-Length: {len(block)}",
        ]
        return cls("\r\n".join(lines).encode() + _BLANK_LINE, block)

    def fields(self) -> dict[str, str]:
        """Return the header fields, keyed by lowercase name."""
        unfolded = (
            self.head.decode(errors="replace")
            .replace("\r", "")
            .replace("\n ", " ")
            .replace("\n\t", " ")
        )
        parts = (line.partition(":") for line in unfolded.split("\n")[1:])
        return {
            name.strip().lower(): value.strip() for name, colon, value in parts if colon
        }

    def __bytes__(self) -> bytes:
        return self.head + self.block + _BLANK_LINE


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    whole_file_gzip: bool = False,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return each file's ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is stored as a response
    and the duplicates as revisits of it. Files roll over at ``file_bytes`` of uncompressed data.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``urn:page:<page_id>``. Duplicate rows
    produce duplicate records, and empty input produces no files. Rows with a null ``page_id`` are dropped.
    Long pages are never split across records, and other columns are ignored regardless of name.
    """
    pages = pages.filter("page_id IS NOT NULL").selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), concat('urn:page:', page_id)) AS url",
        "binary(coalesce(html, '')) AS payload",
        "sha2(coalesce(html, ''), 256) AS digest",
    )
    large_pages = pages.filter(f"length(payload) >= {min_revisit_bytes}")
    originals = aggregate(
        large_pages,
        ["digest"],
        "min(struct(page_id, url)) AS original",
        "count(*) AS copies",
    )
    pages = attach(
        pages,
        originals.filter("copies > 1").drop("copies"),
        ["digest"],
        "page_id",
        "left",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _WarcWriter(
        _qualify_path(pages.sparkSession, folder),
        date,
        whole_file_gzip,
        file_bytes,
        level,
    )
    return materialize(map_batches(pages, writer.write, "path string, records bigint"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each distinct ``path`` into ``folder`` with one gzip member per record, and index it.

    Returns ``source``, ``path``, ``index_path``, ``records`` and ``damage``. Headers and blocks are preserved byte
    for byte. The source may be single-stream gzip, multi-member gzip or uncompressed. The index has one JSON
    line per record, with its ``offset`` and ``length`` in the new file. For a truncated or invalid source, the
    records before the error are kept and ``damage`` holds the error message. Null paths are ignored.
    """
    spark = archives.sparkSession
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    normalise = partial(_normalise_partition, _qualify_path(spark, folder), level)
    return materialize(
        map_batches(
            paths,
            normalise,
            "source string, path string, index_path string, records bigint, damage string",
        )
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Return ``path``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url`` for every record."""
    columns = ", ".join(f"{name} string" for name in _INDEXED_HEADERS)
    files = normalised.select("path", "index_path")
    return map_batches(
        files,
        _read_index_batches,
        f"path string, offset bigint, length bigint, {columns}",
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``index``, the optionally filtered output of ``read_index``.

    Returns ``record_id``, ``record_type``, ``url``, all ``headers`` keyed by lowercase name, and ``payload``
    (the block with any HTTP header stripped). Revisit records have an empty payload.
    """
    ranges = index.selectExpr(
        "path", "offset", "length", f"offset DIV {_READ_BYTES_PER_GROUP} AS stretch"
    )
    ranges = ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "path", "stretch"
    ).sortWithinPartitions("path", "offset")
    columns = ", ".join(f"{name} string" for name in _INDEXED_HEADERS)
    return map_batches(
        ranges.drop("stretch"),
        _fetch_records,
        f"{columns}, headers map<string, string>, payload binary",
    )


def audit_pages(records: DataFrame) -> DataFrame:
    """Compute each page's payload size and digest from records read back from ``write_archives`` output.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and ``refers_to``. A
    revisit takes its values from the response it references, or gets nulls if that is missing from ``records``.
    """
    payload_stats = materialize(
        records.selectExpr(
            "bigint(headers['warc-page-id']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(headers['warc-refers-to'], record_id) AS holder",
        )
    )
    responses = payload_stats.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = payload_stats.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    revisits = attach(revisits, originals, ["holder"], "page_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")


def iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a decompressed archive. Raises ``ValueError`` at the first malformed record."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        head = line
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(head))):
                raise ValueError("a header does not end")
            head += line
        length = WarcRecord(head, b"").fields().get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no length")
        yield WarcRecord(head, b"".join(_read_chunks(stream, int(length))))


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    whole_file_gzip: bool
    file_bytes: int
    level: int

    def write(self, batches: Batches) -> Iterator[list]:
        records = (
            bytes(self._record(**page))
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{self.folder}/pages-{uuid.uuid4().hex}.warc.gz"
            with create_file(path) as file:
                count = self._fill(file, chain([first_record], records))
            yield [[path], [count]]

    def _fill(self, file: BinaryIO, records: Iterator[bytes]) -> int:
        compressor = (
            zlib.compressobj(self.level, wbits=_GZIP_FORMAT)
            if self.whole_file_gzip
            else None
        )
        count = size = 0
        while size < self.file_bytes and (record := next(records, None)):
            file.write(
                compressor.compress(record)
                if compressor
                else zlib.compress(record, self.level, _GZIP_FORMAT)
            )
            count, size = count + 1, size + len(record)
        if compressor:
            file.write(compressor.flush())
        return count

    def _record(
        self, page_id: int, url: str, payload: bytes, digest: str, original: dict | None
    ) -> WarcRecord:
        is_revisit = original is not None and original["page_id"] != page_id
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url, _URI_SAFE_CHARACTERS),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = self._record_id(original["page_id"], digest)
            fields["WARC-Refers-To-Target-URI"] = quote(
                original["url"], _URI_SAFE_CHARACTERS
            )
            fields["WARC-Refers-To-Date"] = self.date
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
        return WarcRecord.of(
            fields,
            http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload),
        )

    def _record_id(self, page_id: int, digest: str) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date}/{page_id}/{digest}').urn}>"
        )


def _normalise_partition(folder: str, level: int, batches: Batches) -> Iterator[list]:
    for batch in batches:
        for source in batch["path"].to_pylist():
            yield [[value] for value in _normalise_archive(source, folder, level)]


def _normalise_archive(source: str, folder: str, level: int) -> tuple:
    """Rewrite and index one archive. File names depend only on ``source``, so task retries are idempotent."""
    name = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    path = f"{folder}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    index_path = f"{path}.index.jsonl"
    count = 0
    offset = 0
    error_message = None
    with open_file(source) as file, create_file(index_path) as index, create_file(
        path
    ) as archive:
        stream = io.BufferedReader(file, _BATCH_BYTES)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            for record in iter_records(stream):
                member, fields = (
                    zlib.compress(bytes(record), level, _GZIP_FORMAT),
                    record.fields(),
                )
                entry = {
                    column: fields.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                archive.write(member)
                index.write(
                    json.dumps(
                        {"offset": offset, "length": len(member), **entry}
                    ).encode()
                    + b"\n"
                )
                count, offset = count + 1, offset + len(member)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error_message = str(exc)
    return source, path, index_path, count, error_message


def _read_index_batches(batches: Batches) -> Iterator[list]:
    for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(open_file(archive["index_path"])) as lines:
            yield from _batch_rows(
                ((archive["path"], *json.loads(line).values()), len(line))
                for line in lines
            )


def _fetch_records(batches: Batches) -> Iterator[list]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, file_entries in groupby(entries, key=lambda entry: entry["path"]):
        with open_file(path) as file:
            yield from _batch_rows(
                _parse_gzip_member(file.read_at(entry["length"], entry["offset"]))
                for entry in file_entries
            )


def _parse_gzip_member(member: bytes) -> tuple[tuple, int]:
    content = zlib.decompress(member, _GZIP_FORMAT)
    (record,) = iter_records(io.BytesIO(content))
    fields = record.fields()
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = record.block.partition(_BLANK_LINE)[2] if is_http else record.block
    return (*map(fields.get, _INDEXED_HEADERS.values()), fields, payload), len(content)


def _batch_rows(sized_rows: Iterable[tuple[tuple, int]]) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        if (buffered_bytes := buffered_bytes + size) >= _BATCH_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate memory beyond the available data."""
    while length:
        if not (chunk := stream.read(min(length, _BATCH_BYTES))):
            raise ValueError("a record is cut short")
        length -= len(chunk)
        yield chunk


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return FileSystemClient(spark, folder).qualified(folder)
