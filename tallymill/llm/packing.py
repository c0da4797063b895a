"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.functions.hashing import uniform_hash
from tallymill.llm.batches import (
    BATCH_BYTES,
    Batches,
    make_arrow_udf,
    map_batches,
    counts_to_offsets,
    concat_ranges,
    plan_slices,
)
from tallymill.llm.documents import sanitize_utf8, select_texts
from tallymill.llm.packing_plan import PackingPattern, plan_sequences
from tallymill.llm.tokens import encoder_for
from tallymill.operators.frames import aggregate
from tallymill.operators.joins import attach
from tallymill.operators.ordering import number_rows, with_running_aggregates, total
from tallymill.session import new_scratch_path

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Use larger slices because the encoder scans its entire cache once per slice.
_ENCODED_BYTES = 2 * BATCH_BYTES


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of at most ``capacity`` tokens using a bin-packing heuristic.

    ``tokenizer`` is a definition from ``read_tokenizer``, and ``end_id`` is appended to each document. Documents
    longer than ``capacity`` are split into a leading remainder followed by full pieces. Returns one row per piece
    with ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``, ``ids`` (little-endian
    uint32), ``sequence_id`` (consecutive from 0) and ``offset`` (within the sequence).

    A null or empty text produces one piece containing only ``end_id``. Duplicate rows and null ids get no special
    handling. Short pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``.
    Empty input gives empty output, and other columns are ignored regardless of name.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", sanitize_utf8("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, full_before bigint"
    pieces = map_batches(
        texts, partial(_tokenize_and_split, tokenizer, capacity, end_id), schema
    )
    # Stage as Parquet so that column pruning skips the token ids when counting and ranking lengths.
    scratch_path = new_scratch_path(spark, "pieces")
    pieces.selectExpr("*", "spark_partition_id() AS task").write.parquet(
        scratch_path, compression="zstd"
    )
    pieces = spark.read.schema(f"{schema}, task int").parquet(scratch_path)

    counts = dict(aggregate(pieces, ["length"], "count(*)").collect())
    placement_udf = make_arrow_udf(
        _PlacementIndex(plan_sequences(counts, capacity)).of,
        "sequence_id bigint, offset bigint",
    )
    return (
        _rank_by_length(pieces, capacity)
        .withColumn("place", placement_udf("rank"))
        .select(*_PIECE_COLUMNS, "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return aggregate(packed, ["sequence_id"], pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _rank_by_length(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``rank``. Full pieces hold most tokens and never share a sequence, so they skip the shuffle."""
    short = pieces.filter(f"length < {capacity}")
    short = short.selectExpr(
        *_PIECE_COLUMNS, f"length + {uniform_hash('doc_id', 'piece')} / 2 AS turn"
    )
    short = number_rows(
        short,
        "rank",
        "turn",
        ["turn", "doc_id", "piece", "ids"],
        after=-1,
        min_block_rows=1,
    )

    full = pieces.filter(f"length = {capacity}")
    task_counts = with_running_aggregates(
        aggregate(full, ["task"], "count(*) AS size"), ["task"], through=total("size")
    )
    full = attach(
        full,
        task_counts.selectExpr("task", f"{short.count} + through - size AS first"),
        ["task"],
        "full_before",
    )
    return short.rows.drop("turn").unionByName(
        full.selectExpr(*_PIECE_COLUMNS, "first + full_before AS rank")
    )


class _PlacementIndex:
    """Maps a piece's zero-based length rank to its sequence and offset, storing the plan as runs of ranks."""

    def __init__(self, patterns: Sequence[PackingPattern]):
        runs, first_sequence = [], 0
        for pattern in patterns:
            offset = 0
            for length, pieces_per_sequence in Counter(pattern.lengths).items():
                runs.append(
                    (
                        length,
                        first_sequence,
                        offset,
                        pieces_per_sequence,
                        pieces_per_sequence * pattern.sequences,
                    )
                )
                offset += length * pieces_per_sequence
            first_sequence += pattern.sequences
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._first_ranks = counts_to_offsets(self._runs[:, -1])

    def of(self, ranks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ranks = ranks.to_numpy()
        run_idx = np.searchsorted(self._first_ranks, ranks, "right") - 1
        length, first_sequence, offset, pieces_per_sequence, _ = self._runs[run_idx].T
        sequence_idx, piece_idx = np.divmod(
            ranks - self._first_ranks[run_idx], pieces_per_sequence
        )
        return first_sequence + sequence_idx, offset + piece_idx * length


def _tokenize_and_split(
    tokenizer: str, capacity: int, end_id: int, batches: Batches
) -> Iterator[list]:
    """Yield a partition's tokenized pieces, each with the number of full pieces preceding it in the partition."""
    full_before = [0]
    for batch in batches:
        for row_slice in plan_slices(batch["text"], _ENCODED_BYTES):
            ids, offsets = encoder_for(tokenizer).encode(batch["text"][row_slice])
            ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_idx) * capacity
            starts = np.maximum(ends - capacity, 0)
            byte_offsets = (
                counts_to_offsets(ends - starts) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            token_bytes = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            full_before = full_before[-1] + counts_to_offsets(ends - starts == capacity)
            yield [
                batch["doc_id"][row_slice].take(rows),
                piece_idx,
                starts,
                ends - starts,
                token_bytes,
                full_before[:-1],
            ]
