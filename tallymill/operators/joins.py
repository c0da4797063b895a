"""Joins that handle skewed keys.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. Here one
side is nearly always an aggregate, so skew is handled explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallymill.functions.literals import literals
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
    observed,
)
from tallymill.session import get_broadcast_threshold, get_shuffle_partitions

# Using several small salt buckets per task keeps the load even, although they are assigned by hash.
_PIECES_PER_TASK = 8
_PROBE_SHARE = 0.02

# The Bloom filter's false positive rate is about 1%, and rises once the filter reaches its 8 MiB limit.
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20

# Approximate maximum size of the hash table that a task builds for one lookup.
_SLICE_BYTES = 32 * 2**20


def attach(
    rows: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys``; ``how`` is inner, left, left_semi or left_anti.

    The lookup is materialized first and broadcast if it fits the session's broadcast threshold. Otherwise
    hot keys are salted with a hash of ``spread_by``, columns that distinguish rows with the same key,
    and the matching lookup rows are replicated for each salt. Spark chooses the number of shuffle
    partitions unless ``tasks`` is given.
    """
    if not isinstance(lookup, MaterializedFrame):
        lookup = measure(lookup)
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(keys), how)

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        # The hint stops Spark from broadcasting based on a size estimate that is known to be too low.
        return left.join(right.hint("merge"), on, how)

    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    hot_keys = _hot_keys(rows, key_hash)
    if hot_keys is None:
        return sort_merge_join(rows, lookup.rows, list(keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.selectExpr("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key_hash", "_salts"
        )

    left = add_salt(rows, f"pmod(hash({spread_by}), coalesce(_salts, 1))")
    right = add_salt(lookup.rows, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return sort_merge_join(left, right, [*keys, "_salt"]).drop("_salt")


def join_lookups(
    rows: DataFrame, lookups: Mapping[str, MaterializedFrame], spread_by: str
) -> DataFrame:
    """Left join each of ``lookups``, keyed by join column, shuffling ``rows`` at most once.

    Partitions form a grid (a hypercube join) with one axis per lookup that is too large to broadcast.
    A row's join keys determine its cell. Each lookup is hash-partitioned along its own axis and replicated
    along the others. Rows with a hot or null key are distributed along that key's axis by ``spread_by``,
    and lookup rows for hot keys are replicated to every cell.
    """
    large_lookups = {
        key: lookup for key, lookup in lookups.items() if not _fits_broadcast(lookup)
    }
    joined = rows
    for key in (key for key in lookups if key not in large_lookups):
        joined = attach(joined, lookups[key], [key], spread_by, "left")
    if not large_lookups:
        return joined

    min_axis_size = math.ceil(
        get_shuffle_partitions(rows.sparkSession) ** (1 / len(large_lookups))
    )
    axis_sizes = [
        max(min_axis_size, lookup.size_bytes // _SLICE_BYTES + 1)
        for lookup in large_lookups.values()
    ]
    num_cells = math.prod(axis_sizes)
    joined = joined.selectExpr("*", "0 AS _cell")
    replicated_lookups = {}
    for axis, (key, axis_size) in enumerate(zip(large_lookups, axis_sizes)):
        stride = math.prod(axis_sizes[:axis])
        key_hash = f"xxhash64(cast({key} AS {dict(rows.dtypes)[key]}))"
        hot_keys = _hot_keys(rows, f"{key_hash} AS _key_hash")
        is_null_or_hot = f"{key} IS NULL"
        if hot_keys is not None:
            is_null_or_hot += f" OR {key_hash} IN ({literals(row['_key_hash'] for row in hot_keys.collect())})"
        coordinate = f"pmod(if({is_null_or_hot}, xxhash64({axis}, {spread_by}), {key_hash}), {axis_size})"
        joined = joined.withColumn(
            "_cell", expr(f"int(_cell + {coordinate} * {stride})")
        )
        replicas = large_lookups[key].rows.selectExpr(
            "*", f"explode(sequence(0, {num_cells - 1})) AS _cell"
        )
        replicated_lookups[key] = replicas.filter(
            f"_cell DIV {stride} % {axis_size} = pmod({key_hash}, {axis_size}) OR {is_null_or_hot}"
        )

    joined = joined.repartitionById(num_cells, "_cell")
    for key, replicas in replicated_lookups.items():
        joined = joined.join(
            replicas.repartitionById(num_cells, "_cell").hint("shuffle_hash"),
            ["_cell", key],
            "left",
        )
    return joined.drop("_cell")


def split_by_bloom_filter(
    rows: DataFrame, lookup: MaterializedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup`` and definite non-matches.

    Uses a bounded-size Bloom filter on ``keys``, so rows with equal keys end up in the same output.
    The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    word_index = f"pmod(_key_hash, {min(lookup.count // _KEYS_PER_WORD + 1, _MOST_WORDS)}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_filter = materialize(
        aggregate(
            lookup.rows.selectExpr(key_hash),
            [word_index],
            f"bit_or({bitmask}) AS _bits",
        )
    )
    probed = (
        rows.selectExpr("*", key_hash)
        .selectExpr("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
    )
    may_match = f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        f"NOT ({may_match})"
    ).select(*rows.columns)


def approx_semi_join(
    rows: DataFrame, lookup: MaterializedFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return all rows whose ``keys`` are in ``lookup``, with a false positive rate of up to about 1%.

    Rows are shuffled only if the lookup exceeds the Bloom filter's capacity, and then only those that pass it.
    """
    if _fits_broadcast(lookup):
        return attach(rows, lookup, keys, spread_by, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, lookup, keys)
    if lookup.count <= _KEYS_PER_WORD * _MOST_WORDS:
        return candidates
    return attach(materialize(candidates), lookup, keys, spread_by, "left_semi")


def _fits_broadcast(lookup: MaterializedFrame) -> bool:
    return lookup.size_bytes <= get_broadcast_threshold(lookup.rows.sparkSession)


def _hot_keys(rows: DataFrame, key_hash: str) -> DataFrame | None:
    """Return the hash and salt count of each key too large for one salt bucket, or None if there are none.

    There cannot be more hot keys than buckets, which bounds the broadcast size. They are detected
    from a sample, which only affects partitioning: the join itself still processes every row.
    """
    num_buckets = _PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    sample = rows.selectExpr(key_hash).sample(
        withReplacement=False, fraction=_PROBE_SHARE, seed=1
    )
    counts = aggregate(sample, ["_key_hash"], "count(*) AS size")
    counts, observation = observed(counts, "sum(size) AS size", "max(size) AS largest")
    repeated_keys = materialize(counts.filter("size > 1"))
    bucket_size = (observation.get["size"] or 0) / num_buckets
    if (observation.get["largest"] or 0) <= max(bucket_size, 1):
        return None
    return repeated_keys.filter(f"size > {bucket_size}D").selectExpr(
        "_key_hash", f"int(ceil(size / {bucket_size}D)) AS _salts"
    )
