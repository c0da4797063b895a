"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

Jaccard similarity cannot find a short item in a long document, so the metric is containment: the fraction
of the item's distinct shingles that occur in the document. As in LSH Ensemble (Zhu et al., 2016), the indexed
sets are partitioned by size, and each partition is tuned for the largest set that it may hold.

An item is indexed by its k lowest shingle hashes, a bottom-k MinHash sketch. A document that contains
the item lacks only a bounded number of its shingles, so it lacks at most that many sketch values. Each
partition's k exceeds this bound, so the search has no false negatives. Candidates are then verified by
computing exact containment on the words rather than their hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    make_arrow_udf,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
)
from tallymill.llm.documents import sanitize_utf8, select_texts, unwrap_rows, wrap_rows
from tallymill.llm.words import HashSet, TokenizedTexts, shingle_hashes
from tallymill.operators.frames import (
    aggregate,
    filter_without_pushdown,
    materialize,
    union_all,
)
from tallymill.operators.joins import attach

# Number of sketch values a document must match to become a candidate, provided the item is large enough.
_MATCHES_WANTED = 3
_MATCHES_SCHEMA = "found array<struct<item_id: bigint, containment: double>>"


@dataclass(frozen=True)
class SearchConfig:
    """Shingle length, containment threshold and target bytes of item text per index."""

    shingle_words: int = 5
    containment: float = 0.8
    block_bytes: int = 8 * 2**20

    def needed(self, shingle_count: int) -> int:
        """Return how many of an item's ``shingle_count`` shingles a document must contain to match."""
        return max(1, math.ceil(round(self.containment * shingle_count, 9)))


def find_contamination(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and their highest ``containment`` for each row.

    ``items`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. Items that are null
    or shorter than one shingle never match, and null or empty documents are clean. Items with identical
    text are all reported. Very long texts, duplicate rows and null ids get no special handling.
    If ``items`` is empty, all documents are clean; if ``docs`` is empty, so is the result. Other columns are
    ignored, regardless of name.
    """
    return _with_matched_items(select_texts(docs), items, config).selectExpr(
        "row.doc_id",
        "size(found) > 0 AS contaminated",
        "sort_array(array_distinct(found.item_id)) AS item_ids",
        "array_max(found.containment) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain none of ``items``, preserving all columns."""
    return unwrap_rows(
        _with_matched_items(docs, items, config).filter("size(found) = 0")
    )


def _with_matched_items(
    docs: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each ``row`` with a ``found`` array holding the ``item_id`` and ``containment`` of every match.

    Items are hash-partitioned into blocks of about ``block_bytes``, and each block's index is sent to the
    executors to avoid shuffling the documents. Each additional block takes one more pass, whose few hits are
    materialized and joined back, so the indexes are never all in memory at once.
    """
    items = items.select(
        col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    ).filter("text IS NOT NULL")
    (total_bytes,) = aggregate(
        items, [], "coalesce(sum(octet_length(text) + 16), 1)"
    ).first()
    block_count = math.ceil(total_bytes / config.block_bytes)

    def match_block(block: int) -> Column:
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {block_count}) = {block}"
        ).distinct()
        match_udf = make_arrow_udf(
            ContainmentIndex(block_items.toArrow(), config).matches, _MATCHES_SCHEMA
        )
        return match_udf(sanitize_utf8("row.text"))["found"]

    wrapped_docs = wrap_rows(docs, "sha2(text, 256) AS digest")
    first_pass = wrapped_docs.withColumn("found", match_block(0))
    if block_count == 1:
        return first_pass
    extra_passes = (
        wrapped_docs.select("digest", match_block(block).alias("found"))
        for block in range(1, block_count)
    )
    hits = union_all(
        materialize(filter_without_pushdown(pass_df, "size(found) > 0"))
        for pass_df in extra_passes
    )
    extra_matches = aggregate(
        hits, ["digest"], "flatten(collect_set(found)) AS further"
    )
    joined = attach(
        first_pass.withColumn("doc_id", col("row.doc_id")),
        extra_matches,
        ["digest"],
        "doc_id",
        "left",
    )
    return joined.selectExpr("row", "concat(found, nvl(further, array())) AS found")


@dataclass(frozen=True)
class _SketchPartition:
    """Sketches for the items in one size class. ``owners`` holds the item index of each sketch value."""

    values: HashSet
    owners: np.ndarray


class ContainmentIndex:
    """Sketch index for one block of items, partitioned by shingle count rounded up to a power of two."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        self._search = config
        self._ids, self._texts = (column.combine_chunks() for column in items.columns)
        item_indices, hashes = self._shingles(TokenizedTexts.folded(self._texts))
        item_indices, hashes = np.unique(
            np.stack([item_indices.astype(np.uint64), hashes]), axis=1
        )
        item_indices = item_indices.astype(np.int64)
        sizes = np.bincount(item_indices, minlength=len(items))
        ranks = np.arange(len(item_indices)) - counts_to_offsets(sizes)[item_indices]
        size_classes = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)

        self._partitions = []
        self._matches_needed = np.array(
            [config.needed(size) - size for size in sizes.tolist()], int
        )
        for size_class in np.unique(size_classes[sizes > 0]).tolist():
            in_class = size_classes == size_class
            max_size = 2**size_class
            sketch_size = max_size - config.needed(max_size) + _MATCHES_WANTED
            sketch_indices = np.flatnonzero(
                in_class[item_indices] & (ranks < sketch_size)
            )
            sketch_indices = sketch_indices[np.argsort(hashes[sketch_indices])]
            self._partitions.append(
                _SketchPartition(
                    HashSet(hashes[sketch_indices]), item_indices[sketch_indices]
                )
            )
            self._matches_needed[in_class] += np.minimum(sizes[in_class], sketch_size)

    def matches(self, texts: pa.Array) -> list[pa.Array]:
        """Return the items contained in each text, with their containment scores."""
        tokens = TokenizedTexts.folded(texts)
        row_indices, item_indices, scores = [], [], []
        for row, pairs in groupby(self.candidates(tokens), key=lambda pair: pair[0]):
            doc_shingles = self._exact_shingles(tokens, row)
            for _, item in pairs:
                item_shingles = self._exact_shingles(
                    TokenizedTexts.folded(self._texts[item : item + 1]), 0
                )
                if (
                    overlap := len(item_shingles & doc_shingles)
                ) >= self._search.needed(len(item_shingles)):
                    row_indices.append(row)
                    item_indices.append(item)
                    scores.append(overlap / len(item_shingles))
        fields = [
            self._ids.take(np.array(item_indices, int)),
            pa.array(scores, pa.float64()),
        ]
        return [
            build_list_array(
                pa.StructArray.from_arrays(fields, ["item_id", "containment"]),
                np.array(row_indices),
                len(texts),
            )
        ]

    def candidates(self, tokens: TokenizedTexts) -> list[tuple[int, int]]:
        """Return sorted (text index, item index) pairs where the text matches enough of the item's sketch."""
        row_indices, hashes = self._shingles(tokens)
        pairs = []
        for partition in self._partitions:
            # Hashes above this partition's largest sketch value cannot match.
            in_range = np.flatnonzero(hashes <= partition.values.hashes[-1])
            hits, starts, run_lengths = partition.values.find(hashes[in_range])
            hit_keys = np.unique(
                np.repeat(row_indices[in_range[hits]], run_lengths)
                * len(partition.owners)
                + concat_ranges(starts, run_lengths)
            )
            rows, positions = np.divmod(hit_keys, len(partition.owners))
            pair_keys, match_counts = np.unique(
                rows * len(self._ids) + partition.owners[positions], return_counts=True
            )
            rows, items = np.divmod(pair_keys, len(self._ids))
            is_candidate = match_counts >= self._matches_needed[items]
            pairs += zip(rows[is_candidate].tolist(), items[is_candidate].tolist())
        return sorted(pairs)

    def _shingles(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        starts = tokens.window_starts(self._search.shingle_words)
        return (
            tokens.rows()[starts],
            shingle_hashes(tokens.hashes(), self._search.shingle_words)[starts],
        )

    def _exact_shingles(
        self, tokens: TokenizedTexts, row: int
    ) -> set[tuple[bytes, ...]]:
        words = (
            tokens.data[tokens.offsets[row] : tokens.offsets[row + 1]].tobytes().split()
        )
        return set(
            zip(*(words[offset:] for offset in range(self._search.shingle_words)))
        )
