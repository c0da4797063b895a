"""SimHash near-duplicate detection, with candidates filtered by the pigeonring principle (Qin and Xiao, 2018).

Fingerprint bits are assigned round-robin to m segments arranged in a ring. If two fingerprints differ in at
most d bits, there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits. Chains with an error budget below one bit must match exactly, so they serve as bucket keys.
Longer chains prune the candidate pairs in a bucket before the full Hamming distance is computed.

Oversized buckets are not compared pairwise. They are split recursively, using a new ring over only the bits
that vary within the bucket. Splitting never loses a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tallymill.functions.literals import literals
from tallymill.llm.batches import (
    Batches,
    make_arrow_udf,
    map_batches,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from tallymill.llm.components import union_sets, label_components
from tallymill.llm.documents import (
    filter_identified_docs,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from tallymill.llm.statistics import let
from tallymill.llm.words import TokenizedTexts
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
    union_all,
)
from tallymill.operators.joins import attach
from tallymill.session import get_shuffle_partitions

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SMALL_BUCKET_SIZE = 256
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class PigeonringFilter:
    """Segments and error budgets for matching fingerprints within a Hamming distance of ``distance``."""

    distance: int

    @property
    def segments(self) -> int:
        """Number of segments, chosen so that the first two segments of a chain must match exactly."""
        return 2 * self.distance + 1

    def budget(self, chain_length: int) -> int:
        return chain_length * self.distance // self.segments

    def chain_lengths(self) -> list[int]:
        """Return the maximum chain length per budget, from 0 bits up. Shorter chains and the last budget are redundant."""
        max_length_by_budget = {
            self.budget(length): length for length in range(1, self.segments + 1)
        }
        return [max_length_by_budget[budget] for budget in range(max(self.distance, 1))]

    def chains(self, bits: str) -> str:
        """Build SQL for the chain bitmasks of a ring over ``bits``, with one array per starting segment."""
        single_bit_masks = f"filter(transform(sequence(0, {_FINGERPRINT_BITS - 1}), i -> shiftleft(1L, i)), bit -> (bit & {bits}) != 0)"
        chain_bits = f"filter(singles, (bit, rank) -> pmod(rank - start, {self.segments}) < length)"
        mask = f"aggregate({chain_bits}, 0L, (mask, bit) -> mask | bit)"
        masks = f"transform(array({literals(self.chain_lengths())}), length -> {mask})"
        return let(
            "singles",
            single_bit_masks,
            f"transform(sequence(0, {self.segments - 1}), start -> {masks})",
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, max_bucket: int = 2048
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in the component.
    Documents are connected if their fingerprints differ in at most ``distance`` bits. Fingerprints are
    deduplicated first, so exact copies share a single node. ``max_bucket`` limits the bucket size for
    pairwise comparison and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate input rows are
    preserved, and rows with a null ``doc_id`` are dropped. Long texts are not truncated, empty input gives
    empty output, and other columns are ignored regardless of their names.
    """
    fingerprints = materialize(
        filter_identified_docs(select_texts(docs)).select(
            "doc_id", fingerprint("text", shingle_words).alias("node")
        )
    )
    distinct_fingerprints = measure(
        aggregate(fingerprints, ["node"], "min(doc_id) AS doc_id")
    )
    labels = label_components(
        link_fingerprints(distinct_fingerprints, PigeonringFilter(distance), max_bucket)
    )
    labelled = distinct_fingerprints.rows.join(labels.hint("merge"), "node", "left")
    labelled = materialize(
        labelled.selectExpr("node", "doc_id", "coalesce(component, node) AS component")
    )
    # Both sides of these joins read directly from a shuffle, which lets Spark split skewed partitions.
    component_ids = materialize(
        aggregate(labelled, ["component"], "min(doc_id) AS component_id")
    )
    groups = labelled.join(component_ids.hint("merge"), "component").select(
        "node", "component_id"
    )
    return fingerprints.join(groups.hint("merge"), "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep a single row for the lowest ``doc_id`` in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, distance)
    wrapped_docs = wrap_rows(filter_identified_docs(docs), "bigint(doc_id) AS doc_id")
    canonical_docs = wrapped_docs.join(
        groups.filter("doc_id = component_id").hint("merge"), "doc_id", "left_semi"
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST) AS copy"
    )
    return unwrap_rows(
        canonical_docs.selectExpr("row", row_number_expr).filter("copy = 1")
    )


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text by a bitwise majority vote over its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle. Ties resolve to 0.
    """
    return make_arrow_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )(text)["fingerprint"]


def link_fingerprints(
    distinct_fingerprints: MaterializedFrame, ring: PigeonringFilter, max_bucket: int
) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct fingerprints in column ``node``.

    The edges form the same connected components as the full set of matching pairs.
    """
    spark = distinct_fingerprints.rows.sparkSession
    rows_per_partition = distinct_fingerprints.count // get_shuffle_partitions(spark)
    # More than 2 ** m distinct fingerprints must vary in more than m bits, so no segment of a new ring is empty.
    bucket_limit = max(
        min(max_bucket, max(rows_per_partition, _SMALL_BUCKET_SIZE)), 2**ring.segments
    )
    initial_masks = spark.sql(f"SELECT {ring.chains('-1L')}").first()[0]
    initial_ring_sql = ", ".join(
        f"array({literals(chain_masks)})" for chain_masks in initial_masks
    )
    pending = distinct_fingerprints.rows.selectExpr(
        "node", "0L AS bucket", f"array({initial_ring_sql}) AS ring"
    )
    finalized = []
    while True:
        bucketed = pending.selectExpr("node", "bucket", "explode(ring) AS chains")
        bucketed = materialize(
            bucketed.selectExpr(
                "node", "xxhash64(bucket, chains, node & chains[0]) AS bucket", "chains"
            )
        )
        bucket_stats = aggregate(
            bucketed,
            ["bucket"],
            "count(*) AS size",
            "bit_or(node) ^ bit_and(node) AS varying",
        )
        oversized_buckets = measure(
            bucket_stats.filter(f"size > {bucket_limit}").selectExpr(
                "bucket", f"{ring.chains('varying')} AS ring"
            )
        )
        if not oversized_buckets.count:
            break
        finalized.append(
            attach(bucketed, oversized_buckets, ["bucket"], "node", "left_anti")
        )
        pending = attach(bucketed, oversized_buckets, ["bucket"], "node")
    partitioned = (
        union_all([*finalized, bucketed])
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
    )
    return map_batches(
        partitioned, partial(_find_spanning_links, ring), "node bigint, other bigint"
    )


def _find_spanning_links(
    ring: PigeonringFilter, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield at most one edge per row, merging matches with union-find instead of materializing all pairs."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        nodes = batch["node"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        chain_masks = (
            batch["chains"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
        )
        remaining_in_bucket = (
            np.searchsorted(buckets, buckets, "right") - np.arange(len(batch)) - 1
        )
        roots = np.arange(len(batch))
        active_rows = np.arange(len(batch))
        for offset in range(1, remaining_in_bucket.max() + 1):
            left = active_rows = active_rows[remaining_in_bucket[active_rows] >= offset]
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            for budget in range(1, chain_masks.shape[1]):
                within_budget = (
                    np.bitwise_count(diff_bits & chain_masks[left, budget]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= ring.distance]
            union_sets(roots, left, left + offset)
        is_non_root = nodes != nodes[roots]
        yield nodes[is_non_root], nodes[roots][is_non_root]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts)).single_spaced()
    shingle_lengths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts() - shingle_lengths + 1, 0
    )
    first_word_indices = concat_ranges(words.first[:-1], shingle_counts)
    starts = words.starts[first_word_indices]
    ends = words.ends[
        first_word_indices + np.repeat(shingle_lengths, shingle_counts) - 1
    ]
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)

    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [hash_fn(data[start:end], _HASH_SEED) for start, end in spans], "<u8"
        )
        # Pack four 16-bit counters into each uint64 to sum them in a single addition.
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .reshape(-1, _FINGERPRINT_BITS)
        )
        row_starts = run_starts(row_indices[batch_slice])
        bit_counts[row_indices[batch_slice][row_starts]] += np.add.reduceat(
            bits.view(np.uint64), row_starts
        ).view(np.uint16)
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    ]
