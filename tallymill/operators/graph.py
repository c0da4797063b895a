"""Connected components and PageRank, implemented with iterative joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallymill.operators.frames import aggregate, materialize, measure, observed
from tallymill.operators.joins import attach
from tallymill.session import get_shuffle_partitions

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of undirected ``edges`` (``node``, ``other``).

    Each component is labelled with one of its nodes. Each iteration rehashes the nodes and merges every
    node into its lowest-hash neighbour (or itself), which shrinks even a long chain by a constant factor
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining = measure(_symmetrize_edges(edges.filter("node != other")).distinct())
    contractions = []
    while remaining.count:
        candidates = remaining.rows.selectExpr(
            "node", "explode(array(node, other)) AS choice"
        )
        leader_expr = f"min_by(choice, struct(xxhash64({len(contractions)}, choice), choice)) AS leader"
        contractions.append(measure(aggregate(candidates, ["node"], leader_expr)))
        links = remaining.rows
        for _ in ("node", "other"):
            links = attach(links, contractions[-1], ["node"], "other").selectExpr(
                "other AS node", "leader AS other"
            )
        remaining = measure(links.filter("node != other").distinct())

    labels = remaining.rows.selectExpr("node", "other AS component").limit(0)
    for contraction in reversed(contractions):
        if contraction is contractions[-1]:
            labels = contraction.rows.selectExpr("node", "leader AS component")
        else:
            joined = attach(
                contraction.rows,
                labels.withColumnRenamed("node", "leader"),
                ["leader"],
                "node",
                "left",
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected ``edges`` (``node``, ``other``, ``weight``), each listed once.

    Returns ``node``, ``degree`` and ``score``. Hubs (nodes with more than one partition's share of
    the links) are salted to spread their links across several tasks.
    """
    links = _symmetrize_edges(materialize(edges), "weight")
    nodes = aggregate(links, ["node"], "count(*) AS degree", "sum(weight) AS strength")
    nodes, degree_stats = observed(
        nodes, "sum(degree) AS total", "max(degree) AS highest"
    )
    # The iterations join on numeric IDs. Materialize them here so that they stay stable.
    nodes = measure(nodes.selectExpr("*", "monotonically_increasing_id() AS id"))
    if not nodes.count:
        return nodes.rows.selectExpr("node", "degree", "0D AS score")

    links_per_partition = math.ceil(
        degree_stats.get["total"] / get_shuffle_partitions(edges.sparkSession)
    )
    num_salts = f"int(ceil(degree / {links_per_partition}))"
    has_hubs = degree_stats.get["highest"] > links_per_partition
    join_keys = ["id", "salt"] if has_hubs else ["id"]
    links = attach(links, nodes, ["node"], "other").selectExpr(
        "other AS node", "id AS target", "weight"
    )
    links = attach(links, nodes, ["node"], "target").selectExpr(
        "id",
        f"pmod(hash(target), {num_salts}) AS salt",
        "target",
        "weight / strength AS portion",
    )
    links = materialize(links)

    scores = nodes.rows.selectExpr("id", "degree", f"1D / {nodes.count} AS score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        if has_hubs:
            scores = scores.selectExpr(
                "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
            )
        scores = aggregate(
            links.join(scores.hint("shuffle_hash"), join_keys),
            ["target AS id"],
            "count(*) AS degree",
            f"{1 - damping}D / {nodes.count} + {damping}D * sum(score * portion) AS score",
        )
    return nodes.rows.join(scores.drop("degree"), "id").select(
        "node", "degree", "score"
    )


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", *extra_cols
    )
