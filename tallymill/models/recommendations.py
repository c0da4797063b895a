"""Next-purchase product recommendations.

Giftware sells in product ranges, and customers return to the ranges they like. The data has no range
column, so it is inferred: a product's range is the word in its description with the highest buyer loyalty.
A recommendation's score is the probability that the customer's next purchase is that product::

    (orders in its range * its share of the range + PRIOR_ORDERS * its overall share)
        / (all the customer's orders + PRIOR_ORDERS)

Within a range, and across ranges a customer has never bought from, ranking by score is the same as ranking
by popularity. The exact top N can therefore be found by scanning each popularity list just past the
products the customer already has. The cost is linear in the number of purchases, with no cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallymill.functions.literals import literal
from tallymill.lines import filter_purchases
from tallymill.models.descriptions import tokenize_descriptions
from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
)
from tallymill.operators.joins import attach
from tallymill.operators.ordering import with_running_aggregates, top_n_per_group, total
from tallymill.session import estimate_partitions

# Weight of the global popularity prior against a customer's own history, expressed as a number of orders.
PRIOR_ORDERS = 5

# Key of the global list of all products. Words are never empty, so it cannot collide with a range.
_EVERYTHING = "''"

# Approximate fan-out of a purchased product when joined to its words or popularity lists.
_ROWS_PER_PRODUCT = 5

# Customers with more products than this have their candidates salted across several tasks.
_PIECE_PRODUCTS = 5000


def recommend_products(
    staging: DataFrame, cutoff_date: date, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, using only purchases before ``cutoff_date``."""
    history = filter_purchases(staging).filter(
        f"customer_id IS NOT NULL AND invoice_date < {literal(cutoff_date)}"
    )
    purchased = measure(
        aggregate(
            history,
            ["customer_id", "stock_code"],
            "count(DISTINCT invoice_no) AS orders",
        )
    )
    customers = measure(
        aggregate(
            purchased.rows,
            ["customer_id"],
            "count(*) AS products",
            "sum(orders) AS all_orders",
        )
    )
    # Set partition counts explicitly, because Spark cannot account for the fan-out after the shuffles.
    tasks = estimate_partitions(
        staging.sparkSession, purchased.count * _ROWS_PER_PRODUCT
    )
    catalogue = aggregate(purchased.rows, ["stock_code"], "count(*) AS buyers")
    catalogue = catalogue.join(
        _assign_product_ranges(history, purchased, customers, tasks),
        "stock_code",
        "left",
    ).selectExpr(
        "stock_code",
        "buyers",
        f"explode(array_compact(array(range, {_EVERYTHING}))) AS list",
    )
    rankings = measure(
        with_running_aggregates(
            catalogue, ["buyers DESC", "stock_code"], ["list"], place=total("1")
        )
    )

    preferences = aggregate(
        attach(purchased.rows, rankings, ["stock_code"], "customer_id", tasks=tasks),
        ["customer_id", "list"],
        "count(*) AS already_owned",
        "sum(orders) AS orders",
    )
    preferences = measure(preferences)
    # A product is on at most two lists, and each list yields the purchased count plus ``top_n`` candidates.
    candidate_tasks = estimate_partitions(
        staging.sparkSession, 2 * purchased.count + top_n * preferences.count
    )
    list_totals = aggregate(rankings.rows, ["list"], "sum(buyers) AS list_buyers")
    customer_lists = attach(preferences.rows, list_totals, ["list"], "customer_id")
    candidate_ranks = customer_lists.repartition(
        candidate_tasks, "customer_id", "list"
    ).selectExpr(
        "customer_id",
        "list",
        f"if(list = {_EVERYTHING}, 0, orders / list_buyers) + {PRIOR_ORDERS}D / {max(purchased.count, 1)} AS pull",
        f"explode(sequence(1, already_owned + {top_n})) AS place",
    )
    candidates = attach(
        candidate_ranks,
        rankings,
        ["list", "place"],
        "customer_id",
        tasks=candidate_tasks,
    )
    scored = candidates.selectExpr(
        "customer_id", "stock_code", "pull * buyers AS weight"
    )
    unpurchased = _exclude_purchased(scored, purchased, customers, candidate_tasks)
    top_products = top_n_per_group(
        unpurchased, top_n, ["weight DESC", "stock_code"], ["customer_id"], "offer_rank"
    )
    return top_products.join(customers.rows, "customer_id").selectExpr(
        "customer_id",
        "offer_rank",
        "stock_code",
        f"weight / (all_orders + {PRIOR_ORDERS}) AS score",
    )


def _exclude_purchased(
    candidates: DataFrame,
    purchased: MaterializedFrame,
    customers: MaterializedFrame,
    tasks: int,
) -> DataFrame:
    """Drop purchased products and keep the highest ``weight`` per customer and product.

    Each customer's rows end up in one or a few partitions, so the top N can be selected before the next shuffle.
    """
    combined = candidates.selectExpr("*", "false AS is_owned").unionByName(
        purchased.rows.selectExpr(
            "customer_id", "stock_code", "0D AS weight", "true AS is_owned"
        )
    )
    salt_counts = customers.rows.selectExpr(
        "customer_id", f"ceil(products / {_PIECE_PRODUCTS}) AS pieces"
    )
    combined = combined.join(
        broadcast(salt_counts.filter("pieces > 1")), "customer_id", "left"
    ).selectExpr(
        *combined.columns, "pmod(xxhash64(stock_code), coalesce(pieces, 1)) AS piece"
    )
    # Each task buffers these rows three times: in the partial and final aggregates and in the subsequent sort.
    deduplicated = aggregate(
        combined.repartition(3 * tasks, "customer_id", "piece"),
        ["customer_id", "piece", "stock_code"],
        "max(weight) AS weight",
        "bool_or(is_owned) AS is_owned",
    )
    return deduplicated.filter("NOT is_owned").select(*candidates.columns)


def _assign_product_ranges(
    history: DataFrame,
    purchased: MaterializedFrame,
    customers: MaterializedFrame,
    tasks: int,
) -> DataFrame:
    """Return each product's highest-loyalty word as its ``range``, omitting products with no positive loyalty.

    A word's loyalty is how much more often than chance it appears in the same buyer's other products.
    """
    words = measure(
        tokenize_descriptions(history).selectExpr(
            "stock_code", "explode(words) AS word"
        )
    )
    purchased_words = attach(
        purchased.rows, words, ["stock_code"], "customer_id", tasks=tasks
    )
    word_counts = aggregate(
        purchased_words.repartition(tasks, "customer_id", "word"),
        ["customer_id", "word"],
        "count(*) AS with_word",
    )
    repeat_rate = (
        "sum(with_word * (with_word - 1) / greatest(products - 1, 1)) / sum(with_word)"
    )
    loyalty = aggregate(
        attach(
            materialize(word_counts), customers, ["customer_id"], "word", tasks=tasks
        ),
        ["word"],
        f"bround({repeat_rate} - sum(with_word) / {max(purchased.count, 1)}, 9) AS loyalty",
    )
    scored_words = attach(
        words.rows, loyalty.filter("loyalty > 0"), ["word"], "stock_code"
    )
    return aggregate(
        scored_words, ["stock_code"], "min_by(word, struct(-loyalty, word)) AS range"
    )
