"""Row numbering, running aggregates and run-length encoding that scale to large or skewed groups.

A standard window shuffles all rows of a group to one task. These operators instead range-partition the
rows into evenly sized blocks, process each block independently, and carry one summary row between blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from tallymill.functions.literals import literal, literals
from tallymill.operators.frames import aggregate, materialize, observed, sort_keys
from tallymill.session import get_shuffle_partitions

# Numbered rows are usually written out, so a minimum block size avoids small files.
MIN_BLOCK_ROWS = 20_000

# The low 33 bits are the row index in the partition. After a full sort this is row_number() - 1, without its buffering.
_ROWS_BEFORE_IN_TASK = f"monotonically_increasing_id() % {2**33}"
_EARLIER_BLOCKS = "PARTITION BY _group ORDER BY _block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class NumberedRows:
    """Rows with consecutive ids, their count, and the number of rows that matched the ``watch`` condition."""

    rows: DataFrame
    count: int
    watched: int = 0


def number_rows(
    df: DataFrame,
    id_column: str,
    position_expr: str,
    order_by: Sequence[str] = (),
    after: int = 0,
    min_block_rows: int = MIN_BLOCK_ROWS,
    limit: int | None = None,
    watch: str = "false",
) -> NumberedRows:
    """Assign consecutive ids starting at ``after + 1``, ordered by the numeric ``position_expr``.

    A first pass reads only the positions to compute evenly sized blocks and their row counts, so ``df``
    should be cheap to rescan. The full rows are then shuffled once, one block per partition, and sorted
    within each partition by ``order_by`` if given, otherwise by position. The sort key must be unique so
    that ids are deterministic across task retries.

    With a ``limit``, a filter on the position drops most excess rows before the shuffle. The first pass
    also counts the rows matching the SQL condition ``watch``, so that callers can fail fast.
    """
    positioned_df = df.selectExpr(
        "*", f"{position_expr} AS _position", f"double({position_expr}) AS _place"
    )
    ranges = _compute_ranges(positioned_df, watch)
    while limit is not None and len(
        covering := _take_covering_ranges(ranges, limit)
    ) < len(ranges):
        positioned_df = positioned_df.filter(
            f"_position <= {literal(covering[-1].last)}"
        )
        ranges = (
            _compute_ranges(positioned_df, watch)
            if sum(r.size for r in covering) > 2 * limit + min_block_rows
            else covering
        )
    block_sizes = _coalesce_ranges(ranges, min_block_rows)
    offsets = list(accumulate(block_sizes.values(), initial=after))

    # Bucket 0 covers values below the first block and is always empty.
    splits = [-math.inf, *(block_sizes or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_bucket"
    ).transform(positioned_df)
    sorted_df = (
        bucketed_df.selectExpr(
            "* EXCEPT (_place, _bucket)", "int(_bucket) - 1 AS _block"
        )
        .repartitionById(max(len(block_sizes), 1), "_block")
        .sortWithinPartitions(*(order_by or ["_position"]))
    )
    id_expr = f"array({literals(offsets)})[_block] + {_ROWS_BEFORE_IN_TASK} + 1"
    numbered_df = sorted_df.selectExpr(
        f"{id_expr} AS {id_column}", "* EXCEPT (_position, _block)"
    )
    row_count = offsets[-1] - after
    watched_count = sum(r.watched for r in ranges)
    if limit is not None and row_count > limit:
        numbered_df = numbered_df.filter(f"{id_column} <= {after + limit}")
        row_count = limit
    return NumberedRows(numbered_df, row_count, watched_count)


def number_rows_unordered(df: DataFrame, id_column: str) -> DataFrame:
    """Assign consecutive ids starting at 1, in arbitrary order and without shuffling the rows.

    Rows are materialized with their index within the partition, which keeps the ids stable.
    """
    indexed_df = materialize(
        df.selectExpr(
            "*", "spark_partition_id() AS _task", f"{_ROWS_BEFORE_IN_TASK} AS _before"
        )
    )
    num_partitions = indexed_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(aggregate(indexed_df, ["_task"], "count(*)").collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=1,
    )
    return indexed_df.selectExpr(
        f"array({literals(offsets)})[_task] + _before AS {id_column}",
        "* EXCEPT (_task, _before)",
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``.

    ``aggregate`` is a SQL template for an aggregate function that can be reapplied to its partial results.
    ``merge`` is a template combining an ``earlier`` and a ``later`` result, either of which may be null.
    """

    value: str
    aggregate: str
    merge: str
    includes_own_row: bool = True


def total(value: str) -> RunningAggregate:
    """Build a running sum of ``value``, including the current row."""
    return RunningAggregate(
        value, "sum({})", "coalesce({earlier} + {later}, {later}, {earlier})"
    )


def last_non_null(value: str) -> RunningAggregate:
    """Build a forward fill: the last non-null ``value`` up to and including the current row."""
    return RunningAggregate(value, "last({}, true)", "coalesce({later}, {earlier})")


def previous_non_null(value: str) -> RunningAggregate:
    """Build an aggregate that returns the last non-null ``value`` before the current row."""
    return RunningAggregate(
        value, "last({}, true)", "coalesce({later}, {earlier})", includes_own_row=False
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, ordered by ``order_by`` within ``group_by`` groups of any size."""
    order_clause = f"ORDER BY {', '.join(order_by)}"
    partial_exprs, carry_exprs = [], []
    for name, agg in aggs.items():
        frame_end = "CURRENT ROW" if agg.includes_own_row else "1 PRECEDING"
        block_window = f"PARTITION BY _block, _group {order_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        partial_exprs.append(
            f"{agg.aggregate.format(agg.value)} OVER ({block_window}) AS {name}"
        )
        inclusive_expr = (
            name
            if agg.includes_own_row
            else agg.merge.format(earlier=name, later=agg.value)
        )
        carry_expr = agg.aggregate.format(f"if(_closes_block, {inclusive_expr}, NULL)")
        carry_exprs.append(f"{carry_expr} OVER ({_EARLIER_BLOCKS}) AS _before_{name}")

    partial_df = _assign_blocks(df, group_by, order_by).selectExpr(
        "*", *partial_exprs, *_boundary_flags(order_by)
    )
    partial_df, block_metrics = observed(partial_df, "count_if(_opens_block) AS count")
    partial_df = materialize(partial_df)
    if block_metrics.get["count"] <= 1:
        return partial_df.selectExpr(*df.columns, *aggs)
    joined_df = _join_carry_in(
        partial_df,
        _filter_boundary_rows(partial_df).selectExpr(
            "_block", "_group", "_opens_block", *carry_exprs
        ),
    )
    merge_exprs = (
        f"{agg.merge.format(earlier=f'_before_{name}', later=name)} AS {name}"
        for name, agg in aggs.items()
    )
    return joined_df.selectExpr(*df.columns, *merge_exprs)


def collapse_runs(
    df: DataFrame, value: str, order_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Run-length encode ``value`` in ascending ``order_by`` order, using null-safe equality.

    Returns one row per run with the group columns, a 1-based ``run_no``, the value, ``run_start`` (the
    run's minimum of the first ``order_by`` column) and ``run_length``.
    """
    block_window = f"PARTITION BY _block, _group ORDER BY {', '.join(order_by)}"
    value_changed = (
        f"NOT (lag(struct({value})) OVER ({block_window}) <=> struct({value}))"
    )
    flagged_df = _assign_blocks(df, group_by, order_by).selectExpr(
        "*", f"{value_changed} AS _changed"
    )
    flagged_df = flagged_df.selectExpr(
        "*",
        f"count_if(_changed) OVER ({block_window} ROWS UNBOUNDED PRECEDING) AS _run",
    )
    partial_runs_df = aggregate(
        flagged_df,
        ["_block", "_group", "_run", value],
        f"min({order_by[0]}) AS run_start",
        "count(*) AS run_length",
    )
    partial_runs_df = materialize(
        partial_runs_df.selectExpr("*", *_boundary_flags(["_run"]))
    )

    # Correct for runs that span a block boundary and were counted in both blocks.
    group_window = "PARTITION BY _group ORDER BY _block, _run"
    is_continuation = f"_opens_block AND lag(struct({value})) OVER ({group_window}) <=> struct({value})"
    prior_run_count = (
        f"coalesce(sum(if(_closes_block, _run, 0)) OVER ({_EARLIER_BLOCKS}), 0)"
    )
    boundary_df = _filter_boundary_rows(partial_runs_df).selectExpr(
        "*", f"{is_continuation} AS _goes_on"
    )
    boundary_df = boundary_df.selectExpr(
        "_block",
        "_group",
        "_opens_block",
        f"{prior_run_count} - count_if(_goes_on) OVER ({group_window}) AS _runs_before",
    )
    return aggregate(
        _join_carry_in(partial_runs_df, boundary_df),
        [
            *(f"_group.{key} AS {key}" for key in group_by),
            "_run + coalesce(_runs_before, 0) AS run_no",
            value,
        ],
        "min(run_start) AS run_start",
        "sum(run_length) AS run_length",
    )


def top_n(
    df: DataFrame, limit: int, order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, ranked from 1. Each task emits at most ``limit`` rows."""
    top_df = df.orderBy(*sort_keys(order_by)).limit(limit)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS {rank_column}", "*"
    )


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[str],
    group_by: Sequence[str],
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS {rank_column}").filter(
        f"{rank_column} <= {limit}"
    )


def _compute_ranges(positioned_df: DataFrame, watch: str) -> list[Row]:
    """Return ``start`` (min ``_place``), ``last`` (max ``_position``) and exact ``size`` per non-empty range partition."""
    keys_df = positioned_df.selectExpr("_place", "_position", f"{watch} AS watched")
    partitioned_df = keys_df.repartitionByRange(
        get_shuffle_partitions(positioned_df.sparkSession), "_place"
    )
    agg_exprs = (
        "min(_place) AS start",
        "max(_position) AS last",
        "count(*) AS size",
        "count_if(watched) AS watched",
    )
    return sorted(
        aggregate(
            partitioned_df.selectExpr("*", "spark_partition_id() AS range"),
            ["range"],
            *agg_exprs,
        ).collect()
    )


def _take_covering_ranges(ranges: list[Row], row_count: int) -> list[Row]:
    """Return the shortest prefix of ``ranges`` that covers ``row_count`` rows."""
    return ranges[
        : 1
        + sum(
            cumulative_size < row_count
            for cumulative_size in accumulate(r.size for r in ranges)
        )
    ]


def _coalesce_ranges(ranges: list[Row], min_rows: int) -> dict[float, int]:
    """Merge small adjacent ranges into blocks and map each block's minimum ``_place`` to its size, in order."""
    blocks: list[list] = []
    for r in ranges:
        if blocks and blocks[-1][1] < min_rows:
            blocks[-1][1] += r.size
        else:
            blocks.append([r.start, r.size])
    return dict(blocks)


def _assign_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by the group and sort keys, and add each row's partition id as ``_block``.

    Range boundaries are sampled and nondeterministic, so materialize the result before reusing it.
    """
    group_key = f"struct({', '.join(group_by)})" if group_by else "0"
    partitioned_df = df.repartitionByRange(*sort_keys([*group_by, *order_by]))
    blocks_df = partitioned_df.selectExpr(
        "*", "spark_partition_id() AS _block", f"{group_key} AS _group"
    )
    # Avoid skew: a window by block would hash-partition, giving some tasks several blocks and others none.
    return blocks_df.repartitionById(get_shuffle_partitions(df.sparkSession), "_block")


def _boundary_flags(order_by: Sequence[str]) -> list[str]:
    block_window = f"PARTITION BY _block ORDER BY _group, {', '.join(order_by)}"
    return [
        f"lag(false, 1, true) OVER ({block_window}) AS _opens_block",
        f"lead(false, 1, true) OVER ({block_window}) AS _closes_block",
    ]


def _filter_boundary_rows(df: DataFrame) -> DataFrame:
    return df.filter("_opens_block OR _closes_block")


def _join_carry_in(df: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Join the carry-in from earlier blocks to each block's first group, broadcasting one row per block."""
    carry_in_df = boundary_df.filter("_opens_block").drop("_opens_block")
    return df.join(broadcast(carry_in_df), ["_block", "_group"], "left")
