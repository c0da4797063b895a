import hashlib
import json
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.ingest import manifests, records
from tallymill.ingest.raw_layer import RawLayer
from tallymill.operators.frames import measure
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.store import MissingInput
from tests.plain_csv import (
    BOM,
    EXAMPLE,
    HEADER,
    ReferenceCsvFile,
    generate_random_content,
)
from tests.support import RUN_TIME, rows_of, table

A, B = (
    f"{HEADER}\n{invoice},A,Mug,1,1/2/2024,2.5,7,France\n".encode()
    for invoice in (1, 2)
)
UNUSABLE_CONTENT = HEADER.encode()


@pytest.fixture
def layer(spark, tmp_path):
    return RawLayer(spark, str(tmp_path))


def make_deliveries(spark, *files: tuple[int, str, bytes]) -> Deliveries:
    return Deliveries.from_contents(
        table(spark, "file_id bigint, source_path string, content binary", files), 4
    )


def copies(layer: RawLayer) -> dict[str, bytes]:
    content_by_path = defaultdict(bytes)
    for path, _, content in rows_of(
        layer.parts().select("source_path", "first_record_no", "content")
    ):
        content_by_path[path] += content
    return content_by_path


def list_modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_latest_accepted_file_per_path_is_ingested_byte_for_byte(
    spark, layer, tmp_path
):
    latin1_csv = BOM + EXAMPLE.encode("latin-1")
    random_csv = generate_random_content(1, 30)
    layer.ingest(
        make_deliveries(
            spark,
            (1, "x", A),
            (5, "x", latin1_csv),
            (6, "x", UNUSABLE_CONTENT),
            (2, "in/y", random_csv),
        ),
        RUN_TIME,
    )
    assert copies(layer) == {"x": latin1_csv, "in/y": random_csv}

    manifest_entries = [
        json.loads(line)
        for path in tmp_path.glob("manifests/*/*.json")
        for line in path.open()
    ]
    (manifest,) = (entry for entry in manifest_entries if entry["source_path"] == "x")
    assert manifest["source_sha256"] == ReferenceCsvFile(5, "x", latin1_csv).sha256
    assert (manifest["stage"], manifest["row_count"], manifest["columns"]) == (
        "raw",
        11,
        HEADER.split(","),
    )
    assert manifest["ingested_at_utc"] == "2025-03-01T00:00:00+00:00"

    raw = layer.as_input()
    records_df = records.filter_usable_records(
        records.split_records(raw.parts_of(measure(raw.files)), "file_id")
    )
    expected = [
        *ReferenceCsvFile(2, "in/y", random_csv).lines(),
        *ReferenceCsvFile(5, "x", latin1_csv).lines(),
    ]
    assert [row[1:] for row in rows_of(records_df)] == expected


def test_large_file_is_stored_with_bounded_row_group_size(
    spark, layer, tmp_path, tmp_path_factory
):
    # Synthetic data with random descriptions, which compress poorly.
    path = tmp_path_factory.mktemp("inbox") / "export"
    rng = random.Random(1)
    lines = (
        f"{invoice_no},A,{rng.randbytes(500).hex()},1,1/2/2024,2.5,7,France"
        for invoice_no in range(24_000)
    )
    content = "\n".join([HEADER, *lines]).encode()
    path.write_bytes(content)

    # Write all parts in a single task to simulate the per-task load of a much larger file.
    deliveries = layer.deliveries_in(str(path))
    layer.ingest(
        replace(deliveries, cut=lambda ranges: deliveries.cut(ranges).coalesce(1)),
        RUN_TIME,
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("parts/*/*.parquet"))
    assert (
        max(
            metadata.row_group(group).total_byte_size
            for group in range(metadata.num_row_groups)
        )
        < 6 * 2**20
    )
    assert list(copies(layer).values()) == [content]


def test_multipart_file_is_replaced_when_any_byte_changes(
    spark, layer, tmp_path_factory
):
    path = tmp_path_factory.mktemp("inbox") / "export"
    base = EXAMPLE.encode()
    variants = [
        base,
        base,
        BOM + base,
        base.replace(b"\n", b"\r\n"),
        base.replace(b"\n", b"\r"),
        base.rstrip(),
    ]
    for content, action in zip(variants, ["new", "skipped", *["replaced"] * 4]):
        path.write_bytes(content)
        result = layer.ingest_in_turn(
            Deliveries.from_folder(spark, str(path), part_bytes=100), RUN_TIME
        ).first()
        assert (result.action, result.stored_sha256) == (
            action,
            hashlib.sha256(content).hexdigest(),
        )
        assert copies(layer) == {f"file:{path}": content}


def test_unchanged_files_are_not_rewritten_unless_forced(spark, layer, tmp_path):
    deliveries = make_deliveries(
        spark, (1, "x", A), (2, "x", B), (3, "y", A), (4, "z", UNUSABLE_CONTENT)
    )
    layer.ingest(deliveries, RUN_TIME)
    mtimes_before = list_modification_times(tmp_path)
    layer.ingest(deliveries, RUN_TIME)
    layer.ingest_in_turn(make_deliveries(spark, (5, "x", B), (6, "y", A)), RUN_TIME)
    assert list_modification_times(tmp_path) == mtimes_before

    layer.ingest(deliveries, RUN_TIME, force=True)
    assert layer.store.current().version == 2 and copies(layer) == {"x": B, "y": A}


def test_sequential_ingestion_resumes_from_stored_state(spark, as_if_large, layer):
    layer.ingest_in_turn(make_deliveries(spark, (1, "x", A), (2, "x", A)), RUN_TIME)
    next_batch = [
        (3, "x", UNUSABLE_CONTENT),
        (4, "x", A),
        (5, "x", B),
        (6, "x", A),
        (7, "y", UNUSABLE_CONTENT),
        (8, "y", B),
    ]
    actions_df = layer.ingest_in_turn(make_deliveries(spark, *next_batch), RUN_TIME)
    assert rows_of(actions_df.select("file_id", "action", "stored_file_id")) == [
        (3, "refused", 1),
        (4, "skipped", 1),
        (5, "replaced", 5),
        (6, "replaced", 6),
        (7, "refused", None),
        (8, "new", 8),
    ]
    assert copies(layer) == {"x": A, "y": B}
    assert (
        layer.ingest_in_turn(make_deliveries(spark, (9, "y", B)), RUN_TIME, force=True)
        .first()
        .action
        == "replaced"
    )


@pytest.mark.parametrize(
    "damaged", ["parts/*/*.parquet", "manifests/*/*.json", "_manifests/*.json"]
)
def test_missing_raw_copy_or_corrupt_manifest_triggers_reingestion(
    spark, layer, tmp_path, damaged
):
    layer.ingest(make_deliveries(spark, (1, "x", A)), RUN_TIME)
    for path in list(tmp_path.glob(damaged)):
        # The truncated JSON is synthetic test data.
        (
            path.unlink()
            if path.suffix == ".parquet"
            else path.write_text('{"source_path": "x", "sou')
        )
    with pytest.raises(MissingInput):
        layer.as_input()
    layer.ingest(make_deliveries(spark, (2, "x", A)), RUN_TIME)
    assert layer.as_input().files.first().row_count == 1
    assert copies(layer) == {"x": A} and layer.manifests().first().file_id == 2


def test_file_modified_during_ingestion_is_not_published(spark, layer):
    original = make_deliveries(spark, (1, "x", A))
    modified = make_deliveries(spark, (1, "x", A + B))
    with pytest.raises(RuntimeError, match="changed"):
        layer.ingest(
            Deliveries(original.files, modified.sources, modified.cut), RUN_TIME
        )
    assert layer.store.current().version == 0


def test_manifest_must_be_a_complete_json_object(spark):
    valid = '{\n "stage": "raw", "raw_path": "r", "row_count": 3, "Stage": "other", "x": [{"stage": 1}]\n}'
    # Synthetic corrupt manifest bodies.
    corrupt = [
        None,
        "",
        "[]",
        "7",
        valid[:-1],
        valid + "x",
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        "{'a': 1}",
    ]
    bodies_df = table(
        spark,
        "manifest_path string, body string",
        zip("abcdefghijkl", [f" {valid}\n", "{}", *corrupt]),
    )
    actual = [row[1:] for row in rows_of(manifests.parse_manifests(bodies_df))]
    assert actual[:2] == [(True, "raw", "r", None, 3, None, None), (True, *[None] * 6)]
    assert actual[2:] == [(False, *[None] * 6)] * len(corrupt)


def test_read_manifest_files_handles_multiline_json_and_missing_directory(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text(
        json.dumps({"stage": "trusted", "row_count_valid": 4}, indent=2)
    )
    assert (
        manifests.parse_manifests(manifests.read_manifest_files(spark, str(tmp_path)))
        .first()
        .rows_valid
        == 4
    )
    assert manifests.read_manifest_files(spark, str(tmp_path / "absent")).count() == 0


def test_unchanged_files_are_hashed_but_not_split_into_records(
    spark, layer, tmp_path, tmp_path_factory
):
    inbox = tmp_path_factory.mktemp("inbox")

    def ingest_and_get_split_files(force: bool = False) -> set[str]:
        deliveries = layer.deliveries_in(str(inbox), force)
        assert rows_of(deliveries.files) == rows_of(
            Deliveries.from_folder(spark, str(inbox)).files
        )
        layer.ingest(deliveries, RUN_TIME, force)
        return {Path(row.source_path).stem for row in deliveries.sources.collect()}

    (inbox / "kept.csv").write_bytes(A)
    (inbox / "edited.csv").write_bytes(A)
    assert ingest_and_get_split_files() == {"kept", "edited"}
    (inbox / "edited.csv").write_bytes(B)
    assert len(A) == len(B) and ingest_and_get_split_files() == {"edited"}
    mtimes_before = list_modification_times(tmp_path)
    assert (
        ingest_and_get_split_files() == set()
        and list_modification_times(tmp_path) == mtimes_before
    )
    assert ingest_and_get_split_files(force=True) == {"kept", "edited"}
    for part_file in tmp_path.glob("parts/*/*.parquet"):
        part_file.unlink()
    assert ingest_and_get_split_files() == {"kept", "edited"}
    assert {Path(path).stem: content for path, content in copies(layer).items()} == {
        "kept": A,
        "edited": B,
    }
