"""Leading eigenvectors of a sparse matrix stored as a DataFrame, using Chebyshev-filtered subspace iteration.

A block of vectors is repeatedly multiplied by the matrix using joins and aggregations, with shifts that damp
the lower part of the spectrum (Zhou and Saad, 2007). Only Gram matrices are collected to the driver,
and their size depends only on the block width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.hashing import uniform_hash
from tallymill.functions.literals import literal, literals
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
)
from tallymill.operators.joins import attach

_FILTER_PASSES = 2
_FILTER_DEGREE = 5
# Bounds on the damping cutoff. The first pass uses the lower bound; later ones clip the smallest Ritz value to them.
_LEAST_DAMPED, _MOST_DAMPED = 0.4, 0.9
_EPSILON = 1e-13


@dataclass(frozen=True)
class Eigenvectors:
    """Eigenpairs in descending eigenvalue order. Eigenvector j is ``block`` times column j of ``rotation``."""

    values: np.ndarray
    block: MaterializedFrame
    rotation: np.ndarray

    def leading(self, k: int) -> DataFrame:
        """Return each ``node`` with a ``vector`` of its components in the top ``k`` eigenvectors."""
        rotation_columns = ", ".join(
            f"array({literals(column)})" for column in self.rotation.T[:k].tolist()
        )
        dot_product = "aggregate(zip_with(vector, column, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        return self.block.rows.selectExpr(
            "node",
            f"transform(array({rotation_columns}), column -> {dot_product}) AS vector",
        )


def leading_eigenvectors(factor_df: DataFrame, width: int) -> Eigenvectors:
    """Compute up to ``width`` leading eigenvectors of ``B @ B.T``, whose eigenvalues must not exceed 1.

    ``factor_df`` holds B in coordinate format: ``node`` (row), ``link`` (column) and ``weight``. The
    node-by-node product is never formed explicitly. The last few eigenvectors are only rough approximations.
    """
    nodes_df = factor_df.select("node").distinct()
    # A self-loop passes each node its own vector, so the diagonal shift can be applied as a weight.
    self_loops_df = nodes_df.selectExpr(
        "node", "xxhash64('loop', node) AS link", "1D AS weight", "true AS is_loop"
    )
    entries_df = factor_df.selectExpr(
        "node", "xxhash64(link) AS link", "weight", "false AS is_loop"
    )
    entries_df = materialize(entries_df.union(self_loops_df))

    block_df = nodes_df.selectExpr(
        "node",
        f"transform(sequence(1, {width}), i -> {uniform_hash('i', 'node')} - 0.5) AS vector",
    )
    cutoff = _LEAST_DAMPED
    for _ in range(_FILTER_PASSES):
        for root in np.polynomial.chebyshev.chebpts1(_FILTER_DEGREE).tolist():
            block_df = _multiply_block(
                entries_df, block_df, width, shift=cutoff * (1 + root) / 2
            )
        eigenpairs = _rayleigh_ritz(entries_df, measure(block_df), width)
        width = len(eigenpairs.values)
        cutoff = float(np.clip(eigenpairs.values[-1], _LEAST_DAMPED, _MOST_DAMPED))
        block_df = eigenpairs.leading(width)
    return eigenpairs


def _multiply_block(
    entries_df: DataFrame,
    block: DataFrame | MaterializedFrame,
    width: int,
    shift: float,
) -> DataFrame:
    """Compute ``(B @ B.T - shift * I) @ block``."""
    link_vectors_df = _sum_weighted_vectors(
        attach(entries_df, block, ["node"], "link"), "link", "weight", width
    )
    weight_expr = f"if(is_loop, {literal(-shift)}, weight)"
    return _sum_weighted_vectors(
        attach(entries_df, link_vectors_df, ["link"], "node"),
        "node",
        weight_expr,
        width,
    )


def _sum_weighted_vectors(
    df: DataFrame, group_key: str, weight_expr: str, width: int
) -> DataFrame:
    sum_exprs = ", ".join(f"sum(scale * vector[{index}])" for index in range(width))
    return aggregate(
        df.selectExpr(group_key, "vector", f"{weight_expr} AS scale"),
        [group_key],
        f"array({sum_exprs}) AS vector",
    )


def _rayleigh_ritz(
    entries_df: DataFrame, block: MaterializedFrame, width: int
) -> Eigenvectors:
    """Approximate eigenpairs by Rayleigh-Ritz projection onto the subspace spanned by ``block``."""
    link_vectors_df = _sum_weighted_vectors(
        attach(entries_df.filter("NOT is_loop"), block, ["node"], "link"),
        "link",
        "weight",
        width,
    )
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        _gram_matrix(block.rows, width)
    )
    is_independent = gram_eigenvalues > _EPSILON * gram_eigenvalues[-1]
    whitening = gram_eigenvectors[:, is_independent] / np.sqrt(
        gram_eigenvalues[is_independent]
    )
    ritz_values, rotation = np.linalg.eigh(
        whitening.T @ _gram_matrix(link_vectors_df, width) @ whitening
    )
    return Eigenvectors(ritz_values[::-1], block, whitening @ rotation[:, ::-1])


def _gram_matrix(block_df: DataFrame, width: int) -> np.ndarray:
    vectors_df = MLUtils.convertVectorColumnsFromML(
        block_df.select(array_to_vector(col("vector")).alias("vector"))
    )
    return RowMatrix(vectors_df, numCols=width).computeGramianMatrix().toArray()
