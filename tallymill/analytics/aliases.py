"""Find stock codes that refer to the same product, for example after it is relisted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.graph import connected_components
from tallymill.operators.joins import attach


def find_alias_groups(staging: DataFrame) -> DataFrame:
    """Group stock codes by shared descriptions and return each with its group's smallest code and size.

    Unpriced lines are excluded because their descriptions are stock notes. Each code is linked only to
    the smallest code with the same description, which connects them with one edge each.
    """
    priced_lines = staging.filter("stock_code IS NOT NULL AND unit_price > 0")
    listings = materialize(priced_lines.select("stock_code", "description").distinct())
    shared_descriptions = aggregate(
        listings, ["description"], "min(stock_code) AS other", "count(*) AS codes"
    ).filter("codes > 1")
    edges = attach(
        listings, shared_descriptions, ["description"], "stock_code"
    ).selectExpr("stock_code AS node", "other")

    components = materialize(
        connected_components(edges).withColumnRenamed("node", "stock_code")
    )
    component_stats = aggregate(
        components, ["component"], "min(stock_code) AS smallest", "count(*) AS codes"
    )
    alias_groups = attach(components, component_stats, ["component"], "stock_code")
    return (
        listings.select("stock_code")
        .distinct()
        .join(alias_groups, "stock_code", "left")
        .selectExpr(
            "stock_code",
            "coalesce(smallest, stock_code) AS group_code",
            "coalesce(codes, 1) AS group_size",
        )
    )
