"""Test Spark CSV ingestion against Python's csv module."""

import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tallymill.ingest import queries, records
from tallymill.ingest.validation import with_status
from tallymill.schemas import CSV_HEADER, DELIVERY_SCHEMA
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.folders import iter_record_chunks
from tallymill.sources.store import MissingInput
from tests.plain_csv import (
    BOM,
    EXAMPLE,
    HEADER,
    ReferenceCsvFile,
    make_edge_case_contents,
    generate_random_content,
    read_stored_files,
)
from tests.support import rows_of, table


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, spark, data, tmp_path_factory):
    if request.param == "given":
        return data
    data_dir = tmp_path_factory.mktemp("awkward")
    contents = [
        *make_edge_case_contents(),
        generate_random_content(1, 4500),
        generate_random_content(2, 50, "latin-1"),
    ]
    rows = [
        (file_id, f"in/{file_id % 5}.csv", datetime.now(UTC), content)
        for file_id, content in enumerate(contents)
    ]
    table(spark, DELIVERY_SCHEMA, rows).write.parquet(
        str(data_dir / "csv_files.parquet")
    )
    return str(data_dir)


def test_file_statuses_match_reference(spark, folder):
    files = read_stored_files(folder)
    expected = [
        (f.file_id, f.source_path, f.sha256, f.encoding, len(f.records), f.status)
        for f in files
    ]
    assert rows_of(queries.ingest_raw_files(spark, folder)) == expected


def test_header_check_matches_reference(spark, folder):
    def build_expected_row(file: ReferenceCsvFile) -> tuple:
        extra_columns = sorted(set(file.header) - {"", *CSV_HEADER})
        return (
            file.file_id,
            len(file.header),
            ",".join(file.missing),
            ",".join(extra_columns),
            not file.missing,
        )

    assert rows_of(queries.csv_header_check(spark, folder)) == list(
        map(build_expected_row, read_stored_files(folder))
    )


def test_parsed_records_match_reference(spark, folder):
    expected = [
        (file.file_id, *line)
        for file in read_stored_files(folder)
        for line in file.lines()
    ]
    assert rows_of(queries.csv_read_records(spark, folder)) == expected


def test_malformed_records_match_reference(spark, folder):
    expected = [
        (
            file.file_id,
            record_no,
            len(fields),
            width,
            "too_many_fields" if len(fields) > width else "too_few_fields",
        )
        for file in read_stored_files(folder)
        for record_no, fields in file.numbered()
        if len(fields) != (width := len(file.header))
    ]
    assert (
        expected and rows_of(queries.csv_malformed_records(spark, folder)) == expected
    )


def test_sequential_ingest_skips_unchanged_and_replaces_changed_files(spark, folder):
    stored, expected = {}, []
    for file in read_stored_files(folder):
        previous = stored.get(file.source_path, (None, None))
        action = (
            "new"
            if previous[0] is None
            else "skipped" if previous[1] == file.sha256 else "replaced"
        )
        action = action if file.status == "accepted" else "refused"
        if action in ("new", "replaced"):
            stored[file.source_path] = (file.file_id, file.sha256)
        expected.append(
            (
                file.file_id,
                file.source_path,
                action,
                *stored.get(file.source_path, previous),
            )
        )
    assert rows_of(queries.ingest_skip_unchanged(spark, folder)) == expected


def test_every_file_gets_a_status_and_explicit_file_path_skips_extension_check(
    spark, tmp_path
):
    contents = {
        "shop 1/a+b 100%.csv": EXAMPLE,
        "é/_in/empty.CSV": "",
        "_till7.csv": EXAMPLE,
        "_notes.txt": EXAMPLE,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)

    def get_file_statuses(path) -> list[tuple]:
        files = with_status(Deliveries.from_folder(spark, str(path)).files)
        return rows_of(
            files.selectExpr(
                f"replace(source_path, 'file:{tmp_path}/')", "status", "row_count"
            )
        )

    assert get_file_statuses(tmp_path) == [
        ("_notes.txt", "not_csv", None),
        ("_till7.csv", "accepted", 11),
        ("shop 1/a+b 100%.csv", "accepted", 11),
        ("é/_in/empty.CSV", "no_header", 0),
    ]
    assert get_file_statuses(tmp_path / "_notes.txt") == [
        ("_notes.txt", "accepted", 11)
    ]


def test_missing_directory_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInput):
        Deliveries.from_folder(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("part_bytes", [1, 300, 2**20])
def test_records_and_bytes_are_preserved_for_any_chunk_size(
    spark, as_if_large, tmp_path, part_bytes
):
    contents = [
        *make_edge_case_contents(),
        generate_random_content(4, 400),
        generate_random_content(4, 400) + "é".encode("latin-1"),
        generate_random_content(5, 400, "latin-1"),
        BOM + generate_random_content(4, 400).rstrip(),
        EXAMPLE.replace("\n", "\r").encode(),
        HEADER.encode() + b"\n" * 20 + b'1,A,"' + b"note\n" * 50 + b'",2',
    ]
    files = [
        ReferenceCsvFile(0, f"file:{tmp_path}/{index:02}.csv", content)
        for index, content in enumerate(contents)
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:02}.csv").write_bytes(content)
    deliveries = Deliveries.from_folder(spark, str(tmp_path), part_bytes)

    statuses = with_status(deliveries.files).select(
        "source_path", "status", "encoding", "row_count", "source_sha256"
    )
    assert rows_of(statuses) == [
        (f.source_path, f.status, f.encoding, len(f.records), f.sha256) for f in files
    ]
    lines = records.filter_usable_records(
        records.split_records(deliveries.parts, "source_path")
    )
    assert rows_of(lines) == [
        (file.source_path, *line) for file in files for line in file.lines()
    ]
    parts = rows_of(
        deliveries.parts.select("source_path", "first_record_no", "content")
    )
    assert [
        b"".join(part for path, _, part in parts if path == file.source_path)
        for file in files
    ] == contents


def test_unterminated_quote_keeps_chunk_size_bounded():
    content = b'a,b\n1,"open\n' + b"2,x\n" * 5000
    chunks, counts = zip(
        *iter_record_chunks(io.BytesIO(content), part_bytes=64, max_record_bytes=1000)
    )
    assert (
        b"".join(chunks) == content
        and sum(counts) == 5002
        and max(map(len, chunks)) <= 1064
    )


def test_read_fails_if_file_changes_after_hashing(spark, tmp_path):
    (tmp_path / "a.csv").write_text(EXAMPLE)
    deliveries = Deliveries.from_folder(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(EXAMPLE.replace("1001", "2002"))
    with pytest.raises(PythonException, match="changed"):
        deliveries.parts.collect()
