import zlib
from collections import defaultdict

import pytest

from tallymill.llm.queries import balanced_shards
from tallymill.llm.sharding import shard_documents, write_shards
from tallymill.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import get_executed_plan, rows_of


def collect_shards(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_sharding_preserves_documents_and_balances_bytes(spark, data):
    rows = balanced_shards(spark, data).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, data, "documents").collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()
    )
    shard_sizes = [
        sum(row.size for row in shard) for shard in collect_shards(rows).values()
    ]
    mean_size = sum(shard_sizes) / 24
    assert len(shard_sizes) == 24 and all(
        abs(size - mean_size) <= max(row.size for row in rows) for size in shard_sizes
    )


def test_shard_boundaries_meet_tolerance_with_skewed_key(spark):
    docs = spark.range(-6000, 6000).selectExpr(
        "id * 1000003 AS doc_id", "if(id % 2 = 0, 'copy', string(id)) AS text"
    )
    sharded = shard_documents(docs, 3, tolerance=0.002)
    shards = collect_shards(sharded.selectExpr("*", "xxhash64(text) AS hash").collect())
    shard_sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert max(shard_sizes) - min(shard_sizes) <= 0.008 * sum(shard_sizes) / 3
    sort_keys = [(row.hash, row.doc_id) for shard in shards.values() for row in shard]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 12_000
    assert get_executed_plan(sharded).count("Exchange") == 1


def test_written_shards_follow_custom_sort_key(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, "abcdef"), 2, key="-doc_id"),
        str(tmp_path / "shards"),
    )
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "shard", "slot", "text"
    )
    assert rows_of(written) == [
        (0, 0, "f"),
        (0, 1, "e"),
        (0, 2, "d"),
        (1, 0, "c"),
        (1, 1, "b"),
        (1, 2, "a"),
    ]


def test_shards_all_edge_case_documents_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    sharded = shard_documents(docs.selectExpr("*", "'old' AS shard"), 24)
    assert sharded.columns == [*docs.columns, "shard", "size", "slot"]
    assert rows_of(sharded.drop("shard", "size", "slot")) == rows_of(docs)
    rows = sharded.collect()
    assert collect_shards(rows).keys() <= set(range(24)) and [
        row.size for row in rows if row.doc_id == 1
    ] == [8]
    assert shard_documents(docs.limit(0), 24).isEmpty()
    with pytest.raises(ValueError):
        shard_documents(docs, 0)
