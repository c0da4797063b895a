"""Test that streaming results match batch results regardless of micro-batching, input order, restarts and replays."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.clock import batch_id_at
from tallymill.ingest.raw_layer import RawLayer
from tallymill.schemas import (
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    STAGING_SCHEMA,
    TRUSTED_SCHEMA,
)
from tallymill.sources.store import Draft, MissingInput
from tallymill.staging.table import STAGING
from tallymill.streaming import links, sessions, sql, stages, totals
from tallymill.trusted import sql as trusted_sql
from tallymill.trusted.layer import REJECTED, TRUSTED
from tests.plain_csv import EXAMPLE, generate_random_content, read_stored_files
from tests.support import (
    RUN_TIME,
    assert_matches_sql,
    get_executed_plan,
    rows_of,
    staging_lines,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def in_waves(spark, store, inbox, monkeypatch):
    """Provide a function that streams a table's rows to a job in random order across three micro-batches.

    The first micro-batch fails just before its commit and the second just after, so both are replayed.
    """
    original_commit = Draft.commit

    def fail_before_commit(draft, **metadata):
        raise InterruptedError("stopped by the test")

    def fail_after_commit(draft, **metadata):
        fail_before_commit(original_commit(draft, **metadata))

    def run_micro_batches(make_job, path: str, schema: str):
        source_table = pq.read_table(path)
        shuffled_indices = random.Random(1).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        job = make_job(spark.readStream.schema(schema).parquet(str(inbox)))
        for batch_index, failing_commit in enumerate(
            (fail_before_commit, fail_after_commit, None)
        ):
            pq.write_table(
                source_table.take(shuffled_indices[batch_index::3]),
                inbox / f"{batch_index}.parquet",
            )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="by the test"
                ):
                    patch.setattr(Draft, "commit", failing_commit)
                    job.catch_up(store)
            snapshot = job.catch_up(store)
        assert snapshot.version == 3
        return snapshot

    return run_micro_batches


@pytest.mark.parametrize(
    ("make_job", "name", "statement"),
    [
        (totals.product_totals, totals.PRODUCT_TOTALS, sql.STREAM_PRODUCT_SUMMARY),
        (totals.daily_revenue, totals.DAILY_REVENUE, sql.STREAM_DAILY_REVENUE),
        (
            lambda df: totals.quality_monitor(df, RUN_TIME),
            totals.DAILY_QUALITY,
            sql.STREAM_QUALITY_MONITOR,
        ),
        (links.cancellation_links, links.LINKS, sql.STREAM_CANCELLATION_LINKS),
        (sessions.customer_sessions, sessions.SESSIONS, sql.STREAM_CUSTOMER_SESSIONS),
    ],
    ids=["products", "revenue", "quality", "links", "sessions"],
)
def test_staging_streams_match_reference_sql(
    in_waves, lopsided_data, make_job, name, statement
):
    snapshot = in_waves(
        make_job, f"{lopsided_data}/staging_lines.parquet", STAGING_SCHEMA
    )
    assert_matches_sql(snapshot.read(name), lopsided_data, statement)


def test_raw_lines_are_cleaned_or_quarantined_exactly_once(in_waves, small_data):
    snapshot = in_waves(
        stages.clean_and_quarantine, f"{small_data}/raw_lines.parquet", RAW_SCHEMA
    )
    assert_matches_sql(
        snapshot.read(TRUSTED), small_data, trusted_sql.BUILD_TRUSTED_LAYER
    )
    assert_matches_sql(
        snapshot.read(REJECTED), small_data, trusted_sql.QUARANTINE_REJECTED_LINES
    )


def test_batches_get_unique_timestamps_and_increasing_ids_with_frozen_clock(
    in_waves, small_data
):
    path = f"{small_data}/trusted_lines.parquet"
    snapshot = in_waves(
        lambda df: stages.load_staging(df, lambda: RUN_TIME), path, TRUSTED_SCHEMA
    )
    audit_columns = ("stg_id", "batch_id", "loaded_at_utc")
    assert_matches_sql(
        snapshot.read(STAGING).drop(*audit_columns),
        small_data,
        sql.LOADED_LINES_WITHOUT_STAMPS,
    )

    staging_ids, batch_ids, load_times = zip(
        *rows_of(snapshot.read(STAGING).select(*audit_columns))
    )
    assert staging_ids == tuple(range(1, len(staging_ids) + 1))
    assert list(batch_ids) == sorted(batch_ids) == list(map(batch_id_at, load_times))
    batch_log = rows_of(snapshot.read(stages.BATCHES).select("batch_id", "batch_rows"))
    assert len(batch_log) == 3 and all(
        batch_ids.count(batch_id) == row_count for batch_id, row_count in batch_log
    )


def test_highest_accepted_file_id_is_current_regardless_of_arrival_order(
    spark, in_waves, data
):
    snapshot = in_waves(
        stages.ingest_files, f"{data}/csv_files.parquet", DELIVERY_SCHEMA
    )
    files, expected = read_stored_files(data), []
    for path in sorted({file.source_path for file in files}):
        delivered = [file for file in files if file.source_path == path]
        accepted = [
            (f.file_id, f.sha256, len(f.records))
            for f in delivered
            if f.status == "accepted"
        ]
        expected.append(
            (
                path,
                len(delivered),
                len(delivered) - len(accepted),
                *max(accepted, default=[None] * 3),
            )
        )
    assert rows_of(snapshot.read(stages.PATHS)) == expected

    manifests_df = (
        RawLayer(spark, snapshot.store.root)
        .manifests()
        .select("source_path", "source_sha256")
    )
    assert rows_of(manifests_df) == [(row[0], row[4]) for row in expected if row[4]]
    rejected_df = snapshot.read(stages.REFUSED).select("file_id", "reason", "content")
    assert rows_of(rejected_df) == [
        (f.file_id, f.status, f.content) for f in files if f.status != "accepted"
    ]


def test_ingest_folder_processes_each_delivery_exactly_once(spark, store, inbox):
    def run_ingest() -> list[tuple]:
        paths_df = (
            stages.ingest_folder(spark, str(inbox)).catch_up(store).read(stages.PATHS)
        )
        return [
            row[1:]
            for row in rows_of(
                paths_df.select("source_path", "deliveries", "refused", "row_count")
            )
        ]

    (inbox / "a.csv").write_text(EXAMPLE)
    assert run_ingest() == [(1, 0, 11)]
    large_csv = generate_random_content(1, 40_000)
    for name, content in {"a.csv": large_csv, "b.csv": b"", "c.txt": b"note"}.items():
        (inbox / name).write_bytes(content)
    os.utime(inbox / "a.csv", (1000, 1000))
    assert (
        run_ingest() == run_ingest() == [(2, 0, 40_000), (1, 1, None), (1, 1, None)]
        and store.current().version == 2
    )

    parts = rows_of(
        RawLayer(spark, store.root).parts().select("first_record_no", "content")
    )
    assert len(parts) > 1 and b"".join(content for _, content in parts) == large_csv
    assert rows_of(store.read(stages.REFUSED).select("reason", "content")) == [
        ("no_header", b""),
        ("not_csv", None),
    ]


@pytest.mark.parametrize(
    ("make_job", "name", "column", "expected"),
    [
        (links.cancellation_links, links.LINKS, "sale_stg_id", 2),
        (sessions.customer_sessions, sessions.SESSIONS, "line_count", 2),
    ],
)
def test_micro_batch_prunes_unrelated_partitions(
    spark, store, inbox, tmp_path, make_job, name, column, expected
):
    job = make_job(spark.readStream.schema(STAGING_SCHEMA).parquet(str(inbox)))
    staging_lines(spark, {"invoice_date": datetime(1970, 1, 1)}, {}).coalesce(
        1
    ).write.parquet(str(inbox), "append")
    job.catch_up(store)
    oldest_partition = min(folder.name for folder in tmp_path.rglob("_period=*"))
    backups = {
        path: path.read_bytes()
        for path in tmp_path.rglob(f"{oldest_partition}/*.parquet")
    }
    for path in backups:
        path.write_text("spoiled for the test")

    staging_lines(spark, {"is_cancellation": True}).write.parquet(str(inbox), "append")
    snapshot = job.catch_up(store)
    for path, content in backups.items():
        path.write_bytes(content)
    assert rows_of(snapshot.read(name).select(column))[-1] == (expected,)
    for partitioned_table in (
        name for name, table in snapshot.tables.items() if name != links.LINKS
    ):
        assert "PartitionFilters: [_period" in get_executed_plan(
            snapshot.read(partitioned_table, "_period IN (1, 2)")
        )


def test_session_spanning_months_is_extended(spark, store, inbox):
    job = sessions.customer_sessions(
        spark.readStream.schema(STAGING_SCHEMA).parquet(str(inbox))
    )
    for batch in (range(3000), [3000]):
        lines = (
            {"invoice_date": datetime(2024, 1, 1) + step * timedelta(minutes=30)}
            for step in batch
        )
        staging_lines(spark, *lines).write.parquet(str(inbox), "append")
        sessions_df = job.catch_up(store).read(sessions.SESSIONS)
    assert rows_of(sessions_df.select("line_count")) == [(3001,)]


def test_late_event_merges_sessions_at_exact_gap_threshold(spark, store, inbox):
    def time_at(minutes: float) -> datetime:
        return datetime(2024, 3, 10, 1, 50) + timedelta(minutes=minutes)

    job = sessions.customer_sessions(
        spark.readStream.schema(STAGING_SCHEMA).parquet(str(inbox))
    )
    assert job.catch_up(store).read(sessions.SESSIONS).count() == 0
    for batch in ([0, 60, 90.01], [30]):
        staging_lines(
            spark, *({"invoice_date": time_at(minutes)} for minutes in batch)
        ).write.parquet(str(inbox), "append")
        sessions_df = job.catch_up(store).read(sessions.SESSIONS)
    assert [row[1:5] for row in rows_of(sessions_df)] == [
        (time_at(0), time_at(60), 1, 3),
        (time_at(90.01), time_at(90.01), 1, 1),
    ]


def test_stream_restart_raises_on_missing_checkpoint(spark, store, inbox):
    store.draft().commit(micro_batch=4)
    with pytest.raises(MissingInput, match="_progress"):
        totals.daily_revenue(
            spark.readStream.schema(STAGING_SCHEMA).parquet(str(inbox))
        ).start(store)
