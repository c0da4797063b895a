"""Common DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallymill.functions.literals import literals
from tallymill.session import get_shared_dir

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from SQL literals, so reading it needs no Python worker."""
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    df = spark.sql(f"SELECT inline(cast(array({structs}) AS array<struct<{schema}>>))")
    return df if rows else df.limit(0)


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert terms such as ``"net_revenue DESC"`` and ``"stock_code"`` to sort columns."""
    return [
        desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else asc(term)
        for term in order_by
    ]


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    The optimizer pushes a regular filter below the projection, which evaluates those columns twice.
    A generator that emits zero or one rows is not pushed down.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def ensure_parallelism(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few splits so expensive per-row work uses all cores. Larger scans are not shuffled."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )


def observed(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an Observation that collects ``agg_exprs`` during the next action."""
    observation = Observation()
    return rows.observe(observation, *map(expr, agg_exprs)), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_bytes: int


def measure(rows: DataFrame) -> MaterializedFrame:
    """Materialize ``rows``, collecting the row count and estimated size in the same pass."""
    fields = rows.schema.fields
    widths = [
        f"octet_length(string(`{f.name}`))"
        for f in fields
        if isinstance(f.dataType, _VARIABLE_WIDTH)
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_FIELD * len(fields)}L", *(f"coalesce({w}, 0)" for w in widths)]
    )
    rows, observation = observed(
        rows, "count(*) AS count", f"coalesce(sum({row_bytes}), 0) AS size_bytes"
    )
    return MaterializedFrame(materialize(rows), **observation.get)
