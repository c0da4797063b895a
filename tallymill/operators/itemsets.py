"""Exact frequent pair and frequent itemset mining for baskets of any size.

Input rows must be distinct ``(basket, item)`` pairs and are read several times. Four optimizations reduce
the cost without losing a pair: infrequent items are pruned first, the rest are encoded as integers, identical
baskets are merged into one weighted basket, and large baskets are probed with joins instead of exploded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.operators.frames import (
    MaterializedFrame,
    aggregate,
    materialize,
    measure,
    observed,
    union_all,
)
from tallymill.operators.joins import attach, approx_semi_join
from tallymill.operators.ordering import top_n_per_group
from tallymill.session import estimate_partitions

# Approximate maximum number of items collected into one row. Baskets with more are treated as large.
TILE_ITEMS = 500


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return all pairs (``item_a`` < ``item_b``) found in at least ``min_support`` baskets, with their ``support``."""
    return pairs_with_item_supports(basket_items, min_support, tile_items).select(
        "item_a", "item_b", "support"
    )


def pairs_with_item_supports(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return ``frequent_pairs`` plus ``support_a`` and ``support_b``, the number of baskets containing each item."""
    pairs, codes = encoded_frequent_pairs(basket_items, min_support, tile_items)
    pairs = materialize(pairs)
    for side, other in (("a", "b"), ("b", "a")):
        pairs = attach(
            pairs.selectExpr("*", f"item_{side} AS code"),
            codes,
            ["code"],
            f"item_{other}",
        )
        pairs = pairs.selectExpr(
            "* EXCEPT (code, item, baskets)", f"struct(item, baskets) AS {side}"
        )
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "support"
    ).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "support",
        "a.baskets AS support_a",
        "b.baskets AS support_b",
    )


def encoded_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> tuple[DataFrame, MaterializedFrame]:
    """Return integer-encoded ``frequent_pairs`` and a lookup from ``code`` to ``item`` and its ``baskets`` count."""
    counter = _PairCounter(min_support, tile_items)
    codes = _frequent_items(basket_items, min_support)
    return (
        counter.frequent(
            counter.occurrences(
                _encode_items(basket_items, codes), counter.large_baskets(basket_items)
            )
        ),
        codes,
    )


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the sorted ``items`` and ``support`` of all itemsets of two or more items that meet ``min_support``.

    Itemsets grow by one item per iteration. In the baskets containing a frequent prefix (``stem``), only
    items that are frequent together with it are kept, and their frequent pairs extend the prefix.
    """
    counter = _PairCounter(min_support, tile_items, scope=["stem"])
    codes = _frequent_items(basket_items, min_support)
    basket_items = basket_items.selectExpr(
        "cast(array() AS array<bigint>) AS stem", "basket", "item"
    )
    large_baskets = counter.large_baskets(basket_items)
    basket_items = _encode_items(basket_items, codes)
    itemsets_by_level = []
    while True:
        occurrences = counter.occurrences(basket_items, large_baskets)
        pairs = measure(counter.frequent(occurrences))
        itemsets_by_level.append(
            pairs.rows.selectExpr(
                "concat(stem, array(item_a, item_b)) AS items", "support"
            )
        )
        next_size = len(itemsets_by_level) + 2
        # Apriori property: a frequent itemset of size k has k subsets of size k - 1, all of them frequent.
        if pairs.count < next_size:
            return _decode_itemsets(union_all(itemsets_by_level), codes)
        # False positives are harmless, since any superset of an infrequent pair is also infrequent.
        filtered = approx_semi_join(
            occurrences, pairs, ["stem", "item_a", "item_b"], "basket"
        )
        basket_items = materialize(
            filtered.selectExpr(
                "concat(stem, array(item_a)) AS stem",
                "basket",
                "weight",
                "item_b AS item",
            )
        )
        if large_baskets.count:
            large_baskets = counter.large_baskets(basket_items)


def _frequent_items(basket_items: DataFrame, min_support: int) -> MaterializedFrame:
    """Return each frequent ``item``, its ``baskets`` count and an integer ``code``, materialized to keep it stable."""
    frequent = aggregate(basket_items, ["item"], "count(*) AS baskets").filter(
        f"baskets >= {min_support}"
    )
    return measure(frequent.selectExpr("*", "monotonically_increasing_id() AS code"))


def _encode_items(basket_items: DataFrame, codes: MaterializedFrame) -> DataFrame:
    joined = attach(basket_items, codes, ["item"], "basket")
    return joined.selectExpr(
        "* EXCEPT (item, baskets, code)", "code AS item", "1L AS weight"
    )


def _decode_itemsets(itemsets: DataFrame, codes: MaterializedFrame) -> DataFrame:
    decoded = attach(
        itemsets.selectExpr("items AS codes", "support", "explode(items) AS code"),
        codes,
        ["code"],
        "codes",
    )
    return aggregate(
        decoded, ["codes", "support"], "sort_array(collect_list(item)) AS items"
    ).select("items", "support")


@dataclass(frozen=True)
class _PairCounter:
    """Counts item pairs by basket ``weight``, separately for each value of the ``scope`` columns."""

    min_support: int
    tile_items: int
    scope: Sequence[str] = ()

    @property
    def basket(self) -> list[str]:
        return [*self.scope, "basket"]

    def large_baskets(self, basket_items: DataFrame) -> MaterializedFrame:
        return measure(
            aggregate(basket_items, self.basket, "count(*) AS size").filter(
                f"size > {self.tile_items}"
            )
        )

    def frequent(self, occurrences: DataFrame) -> DataFrame:
        pair_counts = aggregate(
            occurrences, [*self.scope, "item_a", "item_b"], "sum(weight) AS support"
        )
        return pair_counts.filter(f"support >= {self.min_support}")

    def occurrences(
        self, basket_items: DataFrame, large_baskets: MaterializedFrame
    ) -> DataFrame:
        """Return one row per basket and item pair, complete for every pair that can reach ``min_support``.

        Each item is withheld from the largest ``min_support - 1`` of its large baskets. A frequent pair
        is still generated from the smallest basket that contains it. Only these candidate pairs are
        then looked up in the baskets that their items were withheld from.
        """
        if not large_baskets.count:
            return self._in_small(basket_items)

        item_keys = [*self.scope, "item"]
        with_size = materialize(
            attach(basket_items, large_baskets, self.basket, "item", "left")
        )
        small_rows = with_size.filter("size IS NULL")
        large_rows = with_size.filter("size IS NOT NULL")
        withheld = top_n_per_group(
            large_rows,
            self.min_support - 1,
            ["size DESC", "basket"],
            item_keys,
            "place",
        )
        withheld = measure(withheld.select(*self.basket, "weight", "item"))
        withheld_flags = withheld.rows.selectExpr(
            *self.basket, "item", "true AS is_withheld"
        )
        large_rows = large_rows.join(withheld_flags, [*self.basket, "item"], "left")
        generated = self._in_small(small_rows).unionByName(
            self._in_tiles(large_rows.filter("is_withheld IS NULL"))
        )

        candidates = materialize(
            generated.select(*self.scope, "item_a", "item_b").distinct()
        )
        probes = candidates.selectExpr(
            "*", "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)"
        )
        partners = large_rows.selectExpr(*self.basket, "item AS partner", "is_withheld")
        matches = attach(
            attach(probes, withheld, item_keys, "partner"),
            partners,
            [*self.basket, "partner"],
            "item",
        )
        # Deduplicate: a pair matches a basket twice if both of its items were withheld from it.
        return generated.union(
            matches.filter("is_withheld IS NULL OR item = item_a").select(
                *generated.columns
            )
        )

    def _in_small(self, basket_items: DataFrame) -> DataFrame:
        baskets = aggregate(
            basket_items,
            [*self.basket, "weight"],
            "sort_array(collect_list(item)) AS items",
        )
        merged = aggregate(
            baskets.filter("size(items) > 1"),
            [*self.scope, "items"],
            "min(basket) AS basket",
            "sum(weight) AS weight",
        )
        # The pairs are read more than once, so materialize the baskets to aggregate them only once.
        merged, observation = observed(
            merged, "sum(bigint(size(items)) * (size(items) - 1) DIV 2) AS pairs"
        )
        materialized = measure(merged)
        partitioned = self._dealt_out(
            materialized.rows,
            pairs=observation.get["pairs"] if materialized.count else 0,
        )
        exploded = partitioned.selectExpr("*", "posexplode(items) AS (place, item_a)")
        item_b_expr = "explode(slice(items, place + 2, size(items))) AS item_b"
        return exploded.selectExpr(*self.basket, "weight", "item_a", item_b_expr)

    def _in_tiles(self, basket_items: DataFrame) -> DataFrame:
        """Generate pairs from the remaining items of large baskets, in tiles of bounded size."""
        tile_expr = f"pmod(xxhash64(item), ceil(size / {self.tile_items})) AS tile"
        tiles = aggregate(
            basket_items,
            [*self.basket, "weight", tile_expr],
            "collect_list(item) AS items",
        )
        other_tiles = tiles.selectExpr(
            *self.basket, "tile AS other_tile", "items AS other_items"
        )
        tile_pairs = self._dealt_out(
            tiles.join(other_tiles, self.basket).filter("tile <= other_tile"),
            "tile",
            "other_tile",
        )
        pairs = tile_pairs.selectExpr("*", "explode(items) AS one").selectExpr(
            "*", "explode(other_items) AS two"
        )
        return pairs.filter("tile < other_tile OR one < two").selectExpr(
            *self.basket,
            "weight",
            "least(one, two) AS item_a",
            "greatest(one, two) AS item_b",
        )

    def _dealt_out(self, df: DataFrame, *extra_keys: str, pairs: int = 0) -> DataFrame:
        """Repartition for the expected number of ``pairs``, as Spark cannot account for fan-out after the shuffle."""
        return df.repartition(
            estimate_partitions(df.sparkSession, pairs), *self.basket, *extra_keys
        )
