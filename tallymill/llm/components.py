"""Connected components over 64-bit node ids, using local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import Batches, map_batches
from tallymill.operators.frames import aggregate, materialize, measure


def label_components(edges: DataFrame, task_links: int = 100_000) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``other``) with its ``component``, identified by a member node.

    Each iteration contracts every node into the lowest-hashing of itself and its neighbours, using a new
    hash salt. This shrinks any graph by a constant factor and uses only aggregations and joins, which Spark
    can split when a high-degree node causes skew. Once at most ``task_links`` edges remain, further
    iterations are not worthwhile, and a single task finishes with union-find.
    """
    contractions = []
    remaining = measure(edges)
    while not contractions or remaining.count > task_links:
        candidates = remaining.rows.selectExpr(
            "explode(array(node, other)) AS node", "array(node, other) AS ends"
        )
        leader_expr = f"min_by(choice, xxhash64({len(contractions)}, choice)) AS leader"
        contractions.append(
            materialize(
                aggregate(
                    candidates.selectExpr("node", "explode(ends) AS choice"),
                    ["node"],
                    leader_expr,
                )
            )
        )
        edges = remaining.rows
        for _ in ("node", "other"):
            edges = edges.join(contractions[-1].hint("merge"), "node").selectExpr(
                "other AS node", "leader AS other"
            )
        edges = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        remaining = measure(edges.filter("node != other").distinct())

    labels = map_batches(
        remaining.rows.repartition(1), _label_partition, "node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        joined = contraction.join(
            materialize(labels).withColumnRenamed("node", "leader").hint("merge"),
            "leader",
            "left",
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. Invariant: ``roots`` maps each index to the lowest in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while len(left) and not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_partition(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if batches := list(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(endpoints.shape))
        yield nodes, nodes[roots]
