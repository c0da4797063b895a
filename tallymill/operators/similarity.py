"""Jaccard similarity join of baskets, using MinHash LSH to generate candidates and then verifying them exactly.

Two baskets share a MinHash value with probability equal to their similarity, and become candidates if a whole
band of values matches. Band size grows with the number of baskets to keep false positives per basket roughly
constant, and the number of bands grows with it to preserve recall.
Since bands are expensive to compute, a prefix filter first prunes baskets that provably have no match.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from tallymill.functions.literals import literals
from tallymill.operators.frames import aggregate, materialize, measure
from tallymill.operators.joins import attach, approx_semi_join
from tallymill.session import get_shuffle_partitions, estimate_partitions

# Baskets with more items than this are split into multiple rows by item hash.
CHUNK_ITEMS = 1000

_SHORTEST_BAND = 6

# A prefix key is a combination of _LEAD_ITEMS items from a basket's prefix of at most _LONGEST_REACH items.
_LEAD_ITEMS = 4
_LONGEST_REACH = 8


def find_similar_baskets(
    basket_items_df: DataFrame,
    threshold: Fraction,
    min_items: int,
    miss_rate: float = 0.001,
    chunk_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Find pairs of baskets with at least ``min_items`` items and a Jaccard similarity of at least ``threshold``.

    ``basket_items_df`` must hold distinct ``(basket, item)`` rows and is scanned several times. Returns
    ``basket_a`` < ``basket_b``, the exact number of ``shared`` items and the ``similarity``. The false negative
    rate is ``miss_rate`` at the threshold and lower for more similar pairs. Identical baskets are never
    missed, and are deduplicated to one representative before the search.
    """
    content_hash = "struct(bit_xor(xxhash64(1, item)) AS low, bit_xor(xxhash64(2, item)) AS high) AS content"
    baskets_df = aggregate(
        basket_items_df, ["basket"], "count(*) AS size", content_hash
    ).filter(f"size >= {min_items}")
    baskets_df = materialize(baskets_df)
    representatives = measure(
        aggregate(
            baskets_df,
            ["content", "size"],
            "min(basket) AS basket",
            "count(*) AS copies",
        )
    )

    hashed_items_df = attach(
        basket_items_df, representatives, ["basket"], "item"
    ).selectExpr(
        "content",
        "size",
        "xxhash64(item) AS item",
        f"shiftleft(1, int(ceil(log2(ceil(size / {chunk_items}))))) AS chunks",
    )
    chunk_keys = ["content", "size", "chunks", "int(pmod(item, chunks)) AS chunk"]
    num_partitions = estimate_partitions(
        basket_items_df.sparkSession, basket_items_df.count()
    )
    chunks_df = aggregate(
        hashed_items_df, chunk_keys, "sort_array(collect_list(item)) AS items"
    )
    chunks_df = materialize(chunks_df.repartition(num_partitions, "content", "chunk"))
    chunks_df = materialize(
        _apply_prefix_filter(chunks_df, threshold, chunk_items).repartition(
            num_partitions, "content", "chunk"
        )
    )

    similar_df = _verify_candidates(
        candidate_pairs(chunks_df, representatives.count, threshold, miss_rate),
        chunks_df,
        threshold,
    )
    identical_df = representatives.rows.filter("copies > 1").selectExpr(
        "content", "content AS other", "size AS shared", "1D AS similarity"
    )
    return _expand_duplicate_baskets(
        similar_df.unionByName(identical_df), baskets_df.drop("size")
    )


def choose_lsh_params(
    num_baskets: int, threshold: Fraction, miss_rate: float
) -> tuple[int, int]:
    """Return the number of MinHash values per band and the number of bands.

    Among ``num_baskets`` baskets with similarity ``threshold / 4``, at most one is expected to collide in a band.
    """
    band_size = max(
        math.ceil(math.log(max(num_baskets, 1), 4 / threshold)), _SHORTEST_BAND
    )
    return band_size, (
        math.ceil(math.log(miss_rate, 1 - threshold**band_size)) if threshold < 1 else 1
    )


def candidate_pairs(
    chunks_df: DataFrame, num_baskets: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return pairs of a basket (``content``) and one at least as large (``other``) that collide in an LSH band."""
    band_size, num_bands = choose_lsh_params(num_baskets, threshold, miss_rate)
    minhash_exprs = ", ".join(
        f"min(xxhash64(item, band * {band_size} + {index}))"
        for index in range(band_size)
    )

    def compute_signatures(df: DataFrame) -> DataFrame:
        banded_df = df.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        items_df = banded_df.selectExpr("*", "explode(items) AS item")
        return aggregate(
            items_df,
            ["content", "size", "chunks", "band"],
            f"xxhash64(band, {minhash_exprs}) AS signature",
        )

    # Single-chunk baskets are aggregated within their partition, so their MinHash values are never shuffled.
    num_partitions = estimate_partitions(
        chunks_df.sparkSession, chunks_df.count() * num_bands * band_size
    )
    single_chunk_df = chunks_df.filter("chunks = 1").repartition(
        num_partitions, "content"
    )
    multi_chunk_df = chunks_df.filter("chunks > 1")
    signatures_df = materialize(
        compute_signatures(single_chunk_df)
        .union(compute_signatures(multi_chunk_df))
        .drop("band")
    )

    collisions = measure(
        aggregate(signatures_df, ["signature"], "count(*) AS baskets")
        .filter("baskets > 1")
        .drop("baskets")
    )
    signatures_df = materialize(
        approx_semi_join(signatures_df, collisions, ["signature"], "content")
    )
    other_df = signatures_df.selectExpr(
        "signature", "content AS other", "size AS other_size", "chunks AS other_chunks"
    )
    candidates_df = attach(signatures_df, other_df, ["signature"], "content").filter(
        "(size < other_size OR size = other_size AND content < other)"
        f" AND size * {threshold.denominator} >= other_size * {threshold.numerator}"
    )
    return candidates_df.select(
        "content", "other", "other_size", "other_chunks"
    ).distinct()


def _apply_prefix_filter(
    chunks_df: DataFrame, threshold: Fraction, chunk_items: int
) -> DataFrame:
    """Prune baskets that cannot match any other, without introducing false negatives.

    Similar baskets differ in few items, so their first shared items fall within a short prefix of each.
    Every ``_LEAD_ITEMS``-item combination from that prefix is a prefix key, and similar baskets share at least
    one key. Large baskets would generate too many keys, so they and their potential matches are always kept.
    """

    def prefix_length(size: str) -> str:
        return f"({size} * {threshold.denominator - threshold.numerator} DIV {threshold.denominator} + {_LEAD_ITEMS})"

    def has_prefix_keys(size: str) -> str:
        return f"{size} <= {chunk_items} AND {prefix_length(size)} <= {_LONGEST_REACH}"

    index_arrays = ", ".join(
        f"array({literals(indices)})"
        for indices in combinations(range(_LONGEST_REACH), _LEAD_ITEMS)
    )
    combinations_df = chunks_df.filter(has_prefix_keys("size")).selectExpr(
        "*", f"explode(array({index_arrays})) AS places"
    )
    combinations_df = combinations_df.filter(
        f"places[{_LEAD_ITEMS - 1}] < least(size, {prefix_length('size')})"
    )
    prefix_key = ", ".join(f"items[places[{index}]]" for index in range(_LEAD_ITEMS))
    key_counts_df = aggregate(
        combinations_df,
        [f"xxhash64({prefix_key})"],
        "min(content.low) AS holder",
        "count(*) AS baskets",
    )
    unshared_counts_df = aggregate(
        key_counts_df.filter("baskets = 1"), ["holder"], "count(*) AS unshared"
    )

    max_match_size = f"(size * {threshold.denominator} DIV {threshold.numerator})"
    combination_counts = literals(
        math.comb(length, _LEAD_ITEMS) for length in range(_LONGEST_REACH + 1)
    )
    is_prunable = (
        f"{prefix_length('size')} <= size AND {has_prefix_keys(max_match_size)}"
        f" AND unshared <=> get(array({combination_counts}), int({prefix_length('size')}))"
    )
    joined_df = chunks_df.selectExpr("*", "content.low AS holder").join(
        unshared_counts_df.hint("merge"), "holder", "left"
    )
    return joined_df.filter(f"NOT ({is_prunable})").select(*chunks_df.columns)


def _verify_candidates(
    candidates_df: DataFrame, chunks_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and keep those that meet ``threshold``.

    Chunk counts are powers of two, so each chunk of the larger basket can overlap only one chunk of the smaller.
    """
    probe_df = candidates_df.join(chunks_df, "content").selectExpr(
        "*", "explode(sequence(chunk, other_chunks - 1, chunks)) AS other_chunk"
    )
    other_df = chunks_df.selectExpr(
        "content AS other", "chunk AS other_chunk", "items AS other_items"
    )
    overlap_df = aggregate(
        probe_df.join(other_df, ["other", "other_chunk"]),
        ["content", "other", "size + other_size AS sizes"],
        "sum(size(array_intersect(items, other_items))) AS shared",
    )
    matches_df = overlap_df.filter(
        f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
    )
    return matches_df.selectExpr(
        "content", "other", "shared", "shared / (sizes - shared) AS similarity"
    )


def _expand_duplicate_baskets(
    matches_df: DataFrame, baskets_df: DataFrame
) -> DataFrame:
    """Expand content-hash pairs into basket pairs, repartitioning to avoid skew from heavily duplicated baskets."""
    half_expanded_df = attach(baskets_df, matches_df, ["content"], "basket").selectExpr(
        "basket AS partner",
        "other AS content",
        "content = other AS is_copy",
        "shared",
        "similarity",
    )
    repartitioned_df = baskets_df.repartition(
        get_shuffle_partitions(baskets_df.sparkSession), "basket"
    )
    pairs_df = attach(
        repartitioned_df, measure(half_expanded_df), ["content"], "basket"
    ).filter("NOT is_copy OR basket < partner")
    return pairs_df.selectExpr(
        "least(basket, partner) AS basket_a",
        "greatest(basket, partner) AS basket_b",
        "shared",
        "similarity",
    )
