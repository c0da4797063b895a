"""Range-partition documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Candidate boundaries are sent to all tasks, which count the exact bytes between them. Intervals in which
a splitter is still too far from its target are probed more finely. The full rows are shuffled only once,
after all splitters are known.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallymill.functions.literals import literals
from tallymill.llm.batches import make_arrow_udf
from tallymill.llm.documents import unwrap_rows, wrap_rows
from tallymill.llm.words import texts_to_bytes
from tallymill.operators.frames import aggregate, materialize
from tallymill.session import get_shuffle_partitions

DOCUMENT_BYTES = "coalesce(octet_length(text), 0) + 8L"

# A sort key is the 64-bit key followed by the 64-bit id, big-endian, so that byte order matches numeric order.
_HALF_BITS = 64
_KEY_BYTES = 16
_PROBES_PER_INTERVAL = 24


@dataclass(frozen=True)
class Splitter:
    """A range's lowest sort key (None past the last row), with the exact byte and row counts below it."""

    key: int | None
    bytes_below: int
    rows_below: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    key: str = "xxhash64(text)",
    size_expr: str = DOCUMENT_BYTES,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a ``slot`` (consecutive from 0 within each shard) to ``docs``.

    Shards are contiguous ranges ordered by the integer expression ``key``, then by ``doc_id``. The default key
    orders the corpus pseudo-randomly and keeps identical texts adjacent, separating them only where a boundary
    must fall between them. Each boundary is within ``tolerance`` times a shard's byte size of its target or, if
    that is impossible, within half the size of the document that spans the target. Each shard is sorted by as
    many tasks as the session's shuffle partition count allows.

    Null keys and ids sort first, and a null text counts as empty. Duplicate rows are treated as one large
    document, but each gets its own slot. Texts are never split, so a very long text or too few documents can
    leave shards empty. Empty input gives empty output. Existing ``size``, ``shard`` and ``slot`` columns are
    overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = wrap_rows(
        docs,
        f"unhex({_to_sortable_hex(key)} || {_to_sortable_hex('doc_id')}) AS key",
        f"bigint({size_expr}) AS size",
    )
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(docs.sparkSession) / num_shards
    )
    splitters = find_splitters(
        materialize(rows.drop("row")), num_shards * partitions_per_shard, tolerance
    )

    first_slots = [
        s.rows_below - splitters[i - i % partitions_per_shard].rows_below
        for i, s in enumerate(splitters)
    ]
    partition_id = _interval_index(
        [splitter.key for splitter in splitters[1:] if splitter.key is not None]
    )
    repartitioned = rows.withColumn("part", partition_id).repartitionById(
        len(splitters), "part"
    )
    slot_expr = f"array({literals(first_slots)})[part] + row_number() OVER (PARTITION BY part ORDER BY key) - 1"
    return unwrap_rows(
        repartitioned,
        size="size",
        shard=f"int(part DIV {partitions_per_shard})",
        slot=slot_expr,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_documents`` to a new directory, partitioned by shard, with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    keys: DataFrame, num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find the lower bounds of ``num_partitions`` ranges of nearly equal byte size, given ``key`` and ``size`` columns.

    Each pass aggregates all rows and collects at most one row per probe.
    """
    probes = set(
        _generate_probes(0, 256**_KEY_BYTES - 1, num_partitions * _PROBES_PER_INTERVAL)
    )
    while True:
        agg_exprs = (
            "sum(size) AS size",
            "count(*) AS n_rows",
            "min(key) AS low",
            "max(key) AS high",
        )
        buckets = sorted(
            aggregate(
                keys.withColumn("cell", _interval_index(sorted(probes))),
                ["cell"],
                *agg_exprs,
            ).collect()
        )
        min_keys = [*(int.from_bytes(bucket.low) for bucket in buckets), None]
        cum_bytes = list(
            accumulate((bucket.size or 0 for bucket in buckets), initial=0)
        )
        cum_rows = list(accumulate((bucket.n_rows for bucket in buckets), initial=0))

        splitters = []
        probes = set()
        refined_probes = set()
        for partition_id in range(num_partitions):
            target = cum_bytes[-1] * partition_id / num_partitions
            bucket_idx = bisect_right(cum_bytes, target) - 1 if target else 0
            edges = range(bucket_idx, min(bucket_idx + 2, len(cum_bytes)))
            best_edge = min(edges, key=lambda edge: abs(cum_bytes[edge] - target))
            splitters.append(
                Splitter(min_keys[best_edge], cum_bytes[best_edge], cum_rows[best_edge])
            )
            probes.update(
                min_keys[edge] for edge in edges if min_keys[edge] is not None
            )
            if (
                abs(cum_bytes[best_edge] - target)
                > tolerance * cum_bytes[-1] / num_partitions
            ):
                refined_probes.update(
                    _generate_probes(
                        min_keys[bucket_idx],
                        int.from_bytes(buckets[bucket_idx].high),
                        _PROBES_PER_INTERVAL,
                    )
                )
        if not refined_probes:
            return splitters
        probes |= refined_probes


def _generate_probes(low: int, high: int, count: int) -> list[int]:
    """Return evenly spaced sort keys in ``(low, high]``, splitting on the id only when both bounds share a key."""
    shift = _HALF_BITS if low >> _HALF_BITS != high >> _HALF_BITS else 0
    start = (low >> shift) + 1
    span = (high >> shift) - (low >> shift)
    return (
        [(start + span * step // count) << shift for step in range(count)]
        if span
        else []
    )


def _interval_index(probes: Sequence[int]) -> Column:
    """Return the number of sorted ``probes`` less than or equal to each row's ``key``."""
    bounds = np.array(
        [probe.to_bytes(_KEY_BYTES) for probe in probes], f"S{_KEY_BYTES}"
    )

    def find_intervals(keys: pa.Array) -> list[np.ndarray]:
        return [
            np.searchsorted(bounds, texts_to_bytes(keys)[0].view(bounds.dtype), "right")
        ]

    return make_arrow_udf(find_intervals, "interval int")("key")["interval"]


def _to_sortable_hex(int_expr: str) -> str:
    return f"lpad(hex(coalesce(bigint({int_expr}) ^ shiftleft(1L, {_HALF_BITS - 1}), 0)), {_KEY_BYTES}, '0')"
