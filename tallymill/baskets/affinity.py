"""Market basket analysis. A basket is the set of products bought on one invoice, with no size limit."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallymill.lines import filter_purchases
from tallymill.operators.frames import materialize
from tallymill.operators.graph import page_rank
from tallymill.operators.itemsets import (
    encoded_frequent_pairs,
    frequent_itemsets,
    pairs_with_item_supports,
)
from tallymill.operators.similarity import find_similar_baskets


def get_basket_items(staging_df: DataFrame) -> DataFrame:
    """Return the distinct ``(basket, item)`` rows, materialized because every analysis reads them repeatedly."""
    return materialize(
        filter_purchases(staging_df)
        .selectExpr("invoice_no AS basket", "stock_code AS item")
        .distinct()
    )


def find_product_pairs(items_df: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence both ways and lift."""
    total_baskets = items_df.select("basket").distinct().count()
    return pairs_with_item_supports(items_df, min_baskets).selectExpr(
        "item_a AS stock_code_a",
        "item_b AS stock_code_b",
        "support AS pair_baskets",
        "support / support_a AS confidence_a_to_b",
        "support / support_b AS confidence_b_to_a",
        f"support * {total_baskets}D / (double(support_a) * support_b) AS lift",
    )


def find_frequent_itemsets(items_df: DataFrame, min_baskets: int = 25) -> DataFrame:
    """Return all itemsets that occur in at least ``min_baskets`` baskets, flagging the maximal ones."""
    itemsets_df = frequent_itemsets(items_df, min_baskets)
    # Checking immediate subsets is enough: every non-maximal itemset has a frequent superset with one more item.
    subsets_df = itemsets_df.filter("size(items) > 2").selectExpr(
        "explode(transform(items, item -> array_remove(items, item))) AS items",
        "true AS is_contained",
    )
    return itemsets_df.join(subsets_df.distinct(), "items", "left").selectExpr(
        "array_join(items, '|') AS stock_codes",
        "size(items) AS set_size",
        "support AS basket_count",
        "is_contained IS NULL AS is_maximal",
    )


def compute_product_pagerank(
    items_df: DataFrame,
    min_baskets: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, with edges weighted by shared basket count."""
    pairs_df, item_codes = encoded_frequent_pairs(items_df, min_baskets)
    ranks_df = page_rank(
        pairs_df.selectExpr("item_a AS node", "item_b AS other", "support AS weight"),
        iterations,
        damping,
    )
    decoded_df = ranks_df.withColumnRenamed("node", "code").join(
        item_codes.rows, "code"
    )
    return decoded_df.selectExpr(
        "item AS stock_code", "degree AS neighbour_count", "score"
    )


def find_similar_invoices(
    items_df: DataFrame, threshold: Fraction = Fraction(4, 5), min_products: int = 5
) -> DataFrame:
    """Return invoice pairs whose product sets have a Jaccard similarity of at least ``threshold``."""
    return find_similar_baskets(items_df, threshold, min_products).toDF(
        "invoice_no_a", "invoice_no_b", "shared_products", "similarity"
    )
