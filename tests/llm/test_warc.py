import gzip
import hashlib
import json
from pathlib import Path

from tallymill.llm.warc import (
    audit_pages,
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.support import RUN_TIME, rows_of, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def local(path):
    return Path(path.removeprefix("file:"))


def record(number, block):
    """Build a synthetic WARC record with a folded header line, as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{number}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip_archives(archives, output_dir):
    return read_records(read_index(normalise_archives(archives, str(output_dir))))


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", b"WARC/1.0\r\n\r\n\x1f\x8b", bytes(range(256)) * 30_000, b"last"]
    records = [record(number, block) for number, block in enumerate(blocks)]
    warc_bytes = b"".join(records)
    input_dir = tmp_path / "in 100%"
    input_dir.mkdir()
    (input_dir / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (input_dir / "torn.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    (input_dir / "plain.warc").write_bytes(warc_bytes)

    normalised = normalise_archives(
        list_archives(spark, str(input_dir)), str(tmp_path / "out")
    )
    assert rows_of(normalised.select("records", "damage")) == [(4, None)] * 3
    for archive in normalised.collect():
        content = local(archive.path).read_bytes()
        entries = list(
            map(json.loads, local(archive.index_path).read_text().splitlines())
        )
        assert [
            gzip.decompress(content[e["offset"] :][: e["length"]]) for e in entries
        ] == records
        assert gzip.decompress(content) == warc_bytes
    selected_records = read_records(
        read_index(normalised).filter("record_id = '<urn:x:1>'")
    )
    assert (
        rows_of(selected_records.select("record_type", "payload"))
        == [("resource", blocks[1])] * 3
    )


def test_corrupt_archive_keeps_complete_records_and_reports_damage(spark, tmp_path):
    # Synthetic files, each with a different deliberate defect.
    valid_record = record(1, b"fine")
    files = {
        "cut": gzip.compress(valid_record + record(2, b"x" * 50)[:-20]),
        "no_trailer": gzip.compress(valid_record)[:-8],
        "foreign": gzip.compress(b"<html>"),
        "no_length": valid_record + b"WARC/1.0\r\n\r\n",
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = table(
        spark,
        "path string",
        [(None,), *((str(tmp_path / name),) for name in [*files, "cut"])],
    )
    results = normalise_archives(paths, str(tmp_path / "out")).collect()
    assert sorted(
        (local(row.source).name, row.records, bool(row.damage)) for row in results
    ) == [
        ("cut", 1, True),
        ("empty", 0, False),
        ("foreign", 0, True),
        ("no_length", 1, True),
        ("no_trailer", 1, True),
    ]


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, as_if_large
):
    large, small = "é" * 50, "é" * 49 + "."
    htmls = {
        9: large,
        3: large,
        5: large,
        1: small,
        2: small,
        4: None,
        6: "",
        7: "a\r\n\r\nWARC/1.1\r\n" * 400_000,
    }
    rows = [
        (i, None if i % 2 else "http://example.org/ä b\r\nX: y", html)
        for i, html in htmls.items()
    ]
    pages = table(spark, PAGES_SCHEMA, [*rows, rows[0], rows[1], (None, None, large)])
    pages = pages.selectExpr("*", "1 AS digest", "2 AS original")
    archives = write_archives(
        pages, str(tmp_path / "whole"), RUN_TIME, whole_file_gzip=True, file_bytes=1000
    )

    def build_expected_row(page_id):
        payload = (htmls[page_id] or "").encode()
        type_and_original = ("revisit", 3) if page_id in (5, 9) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_original,
        )

    records = round_trip_archives(archives, tmp_path / "normal")
    assert rows_of(audit_pages(records)) == list(
        map(build_expected_row, sorted([*htmls, 9, 3]))
    )
    urls = {row.url for row in records.select("url").collect()}
    assert {"urn:page:3", "http://example.org/%C3%A4%20b%0D%0AX:%20y"} <= urls
    assert records.filter("record_type = 'revisit' AND length(payload) > 0").isEmpty()


def test_normalise_leaves_per_record_gzip_archives_unchanged(spark, tmp_path):
    pages = table(
        spark, PAGES_SCHEMA, [(n, "http://example.org", f"<p>{n}") for n in range(5)]
    ).coalesce(1)
    archives = write_archives(pages, str(tmp_path / "members"), RUN_TIME)
    (result,) = normalise_archives(archives, str(tmp_path / "normal")).collect()
    assert local(result.source).read_bytes() == local(result.path).read_bytes()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_archives(
        table(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), RUN_TIME
    )
    assert (
        archives.isEmpty()
        and audit_pages(round_trip_archives(archives, tmp_path / "normal")).isEmpty()
    )
