"""Product categories learned from descriptions by spectral clustering of words and products.

Words that co-occur in product descriptions, directly or transitively, belong to the same category
(Dhillon, "Co-clustering documents and words using bipartite spectral graph partitioning", 2001).
The graph's leading eigenvectors give the word embeddings, each product's embedding combines those of its
words, and the largest eigengap determines the number of categories. The graph is kept as a DataFrame of
product-word edges, so there is no limit on vocabulary size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallymill.functions.dates import month_start
from tallymill.functions.money import NET_REVENUE, money_sum
from tallymill.lines import fact_lines
from tallymill.models.clustering import assign_clusters
from tallymill.models.descriptions import tokenize_descriptions
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
)
from tallymill.operators.joins import attach
from tallymill.operators.ordering import top_n_per_group
from tallymill.operators.spectral import leading_eigenvectors

UNCATEGORIZED = "uncategorized"

# Words in more than this fraction of products (colours, materials, etc.) occur in every category.
_COMMON_WORD_SHARE = 0.05
_COMMON_WORD_MIN_COUNT = 10
_SMOOTHING_COUNT = 2
_LABEL_WORDS = 3

# The eigensolver starts with this block width, which grows while the last eigenvalue is close to the first.
_INITIAL_BLOCK_WIDTH = 32
_NEAR_MAX_RATIO = 0.9


def learn_categories(staging: DataFrame, max_categories: int = 512) -> DataFrame:
    """Return ``stock_code``, ``description``, a 1-based ``category_id`` and a ``category`` label per product.

    Labels list the category's most frequent words. Both category columns are null for products with no
    informative words. The number of categories is inferred up to ``max_categories``, which also bounds the
    embedding dimension. If the catalogue has more categories, some are merged; no words or products are dropped.
    """
    products = measure(tokenize_descriptions(staging))
    product_words, words = _select_informative_words(products)
    if words.count < 3:
        return products.rows.selectExpr(
            "* EXCEPT (words)", "int(NULL) AS category_id", "string(NULL) AS category"
        )

    word_vectors, n_categories = _embed_words(product_words, words, max_categories)
    axes = [f"axis_{index}" for index in range(n_categories)]
    norm = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)})"
    sums = (
        f"sum(scale * vector[{index}]) AS {axis}" for index, axis in enumerate(axes)
    )
    product_vectors = aggregate(
        attach(product_words, word_vectors, ["word"], "stock_code"),
        ["stock_code"],
        *sums,
    )
    product_vectors = measure(product_vectors.filter(f"{norm} > 0"))
    unit_vector = f"transform(array({', '.join(axes)}), part -> part / {norm})"
    clustered = assign_clusters(
        product_vectors.rows,
        product_vectors.count,
        "stock_code",
        unit_vector,
        n_categories,
    )
    clustered = materialize(clustered.select("stock_code", "cluster"))

    word_counts = aggregate(
        product_words.join(clustered, "stock_code"),
        ["cluster", "word"],
        "count(*) AS products",
    )
    labels = aggregate(
        top_n_per_group(
            word_counts, _LABEL_WORDS, ["products DESC", "word"], ["cluster"], "place"
        ),
        ["cluster"],
        "array_join(sort_array(collect_list(struct(place, word))).word, ', ') AS category",
    )
    labelled = clustered.join(broadcast(labels), "cluster")
    return products.rows.join(labelled, "stock_code", "left").selectExpr(
        "stock_code", "description", "cluster + 1 AS category_id", "category"
    )


def categorized_products(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Return every product in the fact table with its category and net revenue."""
    lines = fact_lines(staging).filter("stock_code IS NOT NULL")
    product_revenue = aggregate(
        lines, ["stock_code"], "count(*) AS line_count", f"{NET_REVENUE} AS net_revenue"
    )
    return _with_category(product_revenue, categories).select(
        *categories.columns, "line_count", "net_revenue"
    )


def monthly_revenue(staging: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate product count, line count and net revenue by category and month. No fact lines are dropped."""
    product_revenue = aggregate(
        fact_lines(staging),
        ["stock_code", f"{month_start('invoice_date')} AS invoice_month"],
        "count(*) AS lines",
        f"{NET_REVENUE} AS net",
    )
    return aggregate(
        _with_category(product_revenue, categories),
        ["category_id", "category", "invoice_month"],
        "count(stock_code) AS product_count",
        "sum(lines) AS line_count",
        f"{money_sum('net')} AS net_revenue",
    )


def _with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    return df.join(categories, "stock_code", "left").fillna(
        {"category_id": 0, "category": UNCATEGORIZED}
    )


def _select_informative_words(
    products: MaterializedFrame,
) -> tuple[DataFrame, MaterializedFrame]:
    """Drop unique and common words, then return product-word pairs with a ``weight`` and each word's ``scale``."""
    max_products = max(int(_COMMON_WORD_SHARE * products.count), _COMMON_WORD_MIN_COUNT)
    product_words = products.rows.selectExpr("stock_code", "explode(words) AS word")
    vocab = aggregate(product_words, ["word"], "count(*) AS products").filter(
        f"products BETWEEN 2 AND {max_products}"
    )
    weight = "1 / sqrt(count(*) OVER (PARTITION BY stock_code)) AS weight"
    product_words = materialize(
        attach(product_words, vocab, ["word"], "stock_code", "left_semi").selectExpr(
            "*", weight
        )
    )
    # Smoothing prevents a few products with their own vocabulary from forming a spurious category
    # (Qin and Rohe, "Regularized spectral clustering", 2013).
    return product_words, measure(
        aggregate(
            product_words, ["word"], f"1 / sqrt(count(*) + {_SMOOTHING_COUNT}) AS scale"
        )
    )


def _embed_words(
    product_words: DataFrame, words: MaterializedFrame, max_categories: int
) -> tuple[DataFrame, int]:
    """Return each word's ``scale`` and ``vector``, and the number of categories (the embedding dimension)."""
    factor = attach(product_words, words, ["word"], "stock_code")
    factor = factor.selectExpr(
        "word AS node", "stock_code AS link", "weight * scale AS weight"
    )
    width = min(_INITIAL_BLOCK_WIDTH, max_categories + 1)
    eigenpairs = leading_eigenvectors(factor, width)
    while eigenpairs.values[-1] > _NEAR_MAX_RATIO * eigenpairs.values[
        0
    ] and width <= min(max_categories, words.count):
        width = min(2 * width, max_categories + 1)
        eigenpairs = leading_eigenvectors(factor, width)
    eigengaps = -np.diff(eigenpairs.values[1:])
    n_categories = (
        int(eigengaps.argmax()) + 2 if len(eigengaps) else len(eigenpairs.values)
    )
    return (
        eigenpairs.leading(n_categories)
        .withColumnRenamed("node", "word")
        .join(words.rows, "word"),
        n_categories,
    )
