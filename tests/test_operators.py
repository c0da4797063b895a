"""Test the generic operators against brute-force implementations on heavily skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest

from tallymill.operators import joins, similarity
from tallymill.operators.constraints import Constraints
from tallymill.operators.frames import measure
from tallymill.operators.graph import connected_components, page_rank
from tallymill.operators.itemsets import frequent_pairs, frequent_itemsets
from tallymill.operators.joins import attach, join_lookups, split_by_bloom_filter
from tallymill.operators.ordering import (
    collapse_runs,
    last_non_null,
    number_rows,
    previous_non_null,
    with_running_aggregates,
    total,
)
from tallymill.operators.similarity import (
    choose_lsh_params,
    candidate_pairs,
    find_similar_baskets,
)
from tests.support import get_executed_plan, rows_of, settings, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_basket_items(spark, baskets: dict[int, set[int]]):
    return table(
        spark,
        "basket int, item int",
        [(key, item) for key, items in baskets.items() for item in items],
    )


def test_row_numbers_are_consecutive_for_sparse_and_large_positions(spark):
    rng = random.Random(1)
    positions = list(
        {
            *range(500),
            *range(2**62, 2**62 + 20),
            *(rng.getrandbits(64) - 2**63 for _ in range(500)),
        }
    )
    numbered = number_rows(
        table(spark, "at bigint", zip(positions)),
        "id",
        "at",
        after=10,
        min_block_rows=1,
    )
    assert rows_of(numbered.rows) == list(enumerate(sorted(positions), 11))
    assert numbered.count == len(positions) and largest_task_share(numbered.rows) < 0.2


def test_running_aggregates_cross_block_boundaries(spark):
    rng = random.Random(2)
    keys = ["hot"] * 20 + ["a", "z", None]
    rows = [
        (rng.choice(keys), pos, pos if rng.random() < 0.01 else None)
        for pos in range(900)
    ]
    expected = {}
    for key in ("hot", "a", "z", None):
        seen = []
        for _, pos, value in sorted(
            (row for row in rows if row[0] == key), key=lambda row: -row[1]
        ):
            previous = seen[-1] if seen else None
            seen += [] if value is None else [value]
            expected[pos] = (
                sum(seen) if seen else None,
                seen[-1] if seen else None,
                previous,
            )

    aggs = {
        "summed": total("value"),
        "newest": last_non_null("value"),
        "earlier": previous_non_null("value"),
    }
    actual_df = with_running_aggregates(
        table(spark, "key string, at int, value int", rows),
        ["at DESC"],
        ["key"],
        **aggs,
    )
    assert {row[1]: row[3:] for row in rows_of(actual_df)} == expected
    assert largest_task_share(actual_df) < 0.2


def test_collapse_runs_merges_runs_across_blocks(spark):
    values = {
        "hot": ["a"] * 300 + [None] * 200 + ["a", "b"] * 30 + ["b"] * 100,
        "cold": ["b"],
        "warm": ["b", None],
    }
    rows = [
        (key, pos // 3, pos, value)
        for key, series in values.items()
        for pos, value in enumerate(series)
    ]
    expected = set()
    for key, series in values.items():
        for run_number, (value, run) in enumerate(
            groupby(enumerate(series), key=lambda entry: entry[1]), 1
        ):
            positions = [pos for pos, _ in run]
            expected.add((key, run_number, value, positions[0] // 3, len(positions)))
    actual_df = collapse_runs(
        table(spark, "key string, day int, id int, v string", rows),
        "v",
        ["day", "id"],
        ["key"],
    )
    assert Counter(rows_of(actual_df)) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2000 THEN 1 WHEN id < 2500 THEN id % 50 END AS key", "id"
    )
    lookup_df = table(
        spark,
        "key bigint, name string",
        [(1, "x"), (1, "y"), (2, "z"), (None, "n"), (99, "unused")],
    )
    actual_df = attach(df, lookup_df, ["key"], "id", how)
    assert rows_of(actual_df) == rows_of(df.join(lookup_df, "key", how))
    assert largest_task_share(actual_df) < 0.45


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10**5).selectExpr("id AS key", "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        for width, is_broadcast in ((1, True), (5000, False)):
            lookup_df = spark.range(10).selectExpr(
                "id AS key", f"repeat('x', {width} + id) AS text"
            )
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(attach(df, lookup_df, ["key"], "id"))
            ) == is_broadcast


def test_join_lookups_matches_regular_joins_and_distributes_skewed_key_pair(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "if(id < 9000, 1, nullif(id % 700, 5)) AS one",
        "if(id < 9000, '2', string(nullif(id % 300, 9))) AS two",
    )
    lookup1_df = spark.range(600).selectExpr("int(id) AS one", "-id AS first")
    lookup2_df = spark.range(400).selectExpr("string(id % 250) AS two", "id AS second")
    actual_df = join_lookups(
        df, {"one": measure(lookup1_df), "two": measure(lookup2_df)}, "id"
    )
    assert rows_of(actual_df) == rows_of(
        df.join(lookup1_df, "one", "left")
        .join(lookup2_df, "two", "left")
        .select(*actual_df.columns)
    )
    assert largest_task_share(actual_df) < 0.2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id % 10000, 1) AS key", "id")
    candidates, unmatched = map(
        rows_of,
        split_by_bloom_filter(
            df, measure(spark.range(0, 10_000, 20).toDF("key")), ["key"]
        ),
    )
    assert Counter(candidates + unmatched) == Counter(rows_of(df))
    assert (
        not [key for key, _ in unmatched if key in range(0, 10_000, 20)]
        and len(candidates) < 1500
    )


def test_saturated_bloom_filter_is_followed_by_exact_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_WORDS", 1)
    keys_df = spark.range(0, 1000, 5)
    assert rows_of(
        joins.approx_semi_join(spark.range(1000), measure(keys_df), ["id"], "id")
    ) == rows_of(keys_df)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    groups = [range(300), range(1000, 1200), range(2000, 2003)]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((1100, n) for n in groups[1]),
        *combinations(groups[2], 2),
        (7, 7),
    ]
    labels = dict(
        rows_of(connected_components(table(spark, "node int, other int", edges)))
    )
    assert sorted(labels) == [node for group in groups for node in group]
    assert all(
        len({labels[node] for node in group}) == 1 and labels[group[0]] in group
        for group in groups
    )


@pytest.mark.parametrize("hub_links", [0, 60])
def test_page_rank_matches_power_iteration(spark, hub_links):
    edges = [(n, (n + 1) % 70, 1 + n % 3) for n in range(70)] + [
        (0, n + 2, 5) for n in range(hub_links)
    ]
    weights = np.zeros((70, 70))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(70, 1 / 70)
    for _ in range(7):
        scores = 0.15 / 70 + 0.85 * weights @ (scores / weights.sum(1))

    actual = rows_of(
        page_rank(table(spark, "node int, other int, weight int", edges), 7, 0.85)
    )
    assert [row[1] for row in actual] == list((weights > 0).sum(1))
    assert [row[2] for row in actual] == pytest.approx(scores, rel=1e-12)


def test_frequent_itemset_support_is_exact_for_large_baskets(spark):
    rng = random.Random(3)
    baskets = {
        key: set(rng.sample(range(18), rng.choice([1, 2, 3, 4, 4, 9, 12])))
        for key in range(45)
    }
    counts = Counter(
        subset
        for items in baskets.values()
        for size in range(2, 13)
        for subset in combinations(sorted(items), size)
    )
    basket_items_df = make_basket_items(spark, baskets)

    actual = rows_of(frequent_itemsets(basket_items_df, 6, tile_items=4))
    assert [(tuple(items), n) for items, n in actual] == sorted(
        entry for entry in counts.items() if entry[1] >= 6
    )
    for min_support in (1, 2):
        expected_pairs = sorted(
            (*items, n)
            for items, n in counts.items()
            if len(items) == 2 and n >= min_support
        )
        assert (
            rows_of(frequent_pairs(basket_items_df, min_support, tile_items=4))
            == expected_pairs
        )


def test_duplicate_baskets_are_counted_as_one_weighted_basket(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "int(id) AS basket", "explode(sequence(1, 4)) AS item"
    )
    actual = rows_of(
        frequent_itemsets(
            duplicates_df.union(make_basket_items(spark, {-1: {1, 2, 9}})), 25
        )
    )
    subsets = sorted(
        subset for size in (2, 3, 4) for subset in combinations(range(1, 5), size)
    )
    assert actual == [(list(subset), 20_000 + (subset == (1, 2))) for subset in subsets]


def test_infrequent_pairs_are_not_reshuffled_when_extending_itemsets(
    spark, monkeypatch
):
    rng = random.Random(7)
    join_row_counts = []
    hot_keys = joins._hot_keys
    baskets = {key: set(rng.sample(range(400), 20)) for key in range(600)}
    baskets |= {key: baskets[key] | {-1, -2, -3} for key in range(20)}
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, key: join_row_counts.append(df.count()) or hot_keys(df, key),
    )
    actual = rows_of(frequent_itemsets(make_basket_items(spark, baskets), 20))
    assert actual == [
        ([-3, -2], 20),
        ([-3, -2, -1], 20),
        ([-3, -1], 20),
        ([-2, -1], 20),
    ]
    assert max(join_row_counts) == sum(map(len, baskets.values()))


def test_very_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "int(id) AS item")
    singletons_df = large_basket_df.selectExpr("item + 10 AS basket", "item")
    basket_items_df = large_basket_df.union(singletons_df).union(
        make_basket_items(spark, {1: {5, 6, -1}, 2: {6, 7}})
    )
    assert rows_of(frequent_pairs(basket_items_df, 2)) == [(5, 6, 2), (6, 7, 2)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    baskets = {}
    for _ in range(40):
        base_items = {0, *rng.sample(range(60), rng.randrange(3, 30))}
        for _ in range(6):
            dropped, added = (
                rng.sample(sorted(source), rng.randrange(3))
                for source in (base_items, range(60))
            )
            baskets[len(baskets)] = base_items.difference(dropped).union(added)
    expected = [
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(baskets.items(), 2)
        if min(len(items_a), len(items_b)) >= 5
        and Fraction(len(items_a & items_b), len(items_a | items_b)) >= threshold
    ]
    assert (
        rows_of(
            find_similar_baskets(
                make_basket_items(spark, baskets), threshold, 5, chunk_items=8
            )
        )
        == expected
    )


def test_dissimilar_baskets_are_pruned_before_lsh_banding(spark, monkeypatch):
    rng = random.Random(6)
    lsh_row_counts = []
    baskets = {}
    expected = []
    for size in range(6, 40):
        items = rng.sample(range(5000), size)
        overlap = size - size // 5
        baskets |= {size: set(items), size + 100: set(items[:overlap])}
        expected.append((size, size + 100, overlap, overlap / size))
    baskets |= {
        key: {0, *rng.sample(range(5000), rng.randrange(5, 18))}
        for key in range(1000, 2000)
    }
    monkeypatch.setattr(
        similarity,
        "candidate_pairs",
        lambda df, *args: lsh_row_counts.append(df.count())
        or candidate_pairs(df, *args),
    )
    assert (
        rows_of(
            find_similar_baskets(make_basket_items(spark, baskets), Fraction(4, 5), 5)
        )
        == expected
    )
    assert lsh_row_counts == [2 * len(expected)]


def test_lsh_candidate_count_stays_low_as_basket_count_grows_for_fixed_catalogue(spark):
    rng = random.Random(5)
    for num_baskets in (2000, 8000):
        rows = [
            (content_id, 10, 1, 0, rng.sample(range(200), 10))
            for content_id in range(num_baskets)
        ]
        chunks_df = table(
            spark,
            "content int, size int, chunks int, chunk int, items array<bigint>",
            rows,
        )
        assert (
            candidate_pairs(chunks_df, num_baskets, Fraction(4, 5), 0.001).count()
            < num_baskets / 20
        )
    assert choose_lsh_params(10**10, Fraction(4, 5), 0.001) == (15, 193)


@pytest.mark.parametrize(
    ("extra", "broken"),
    [
        ((70_000, "new", 1), []),
        ((40_000, "new", 1), [("id", "unique", 2)]),
        ((70_000, "5", 1), [("code", "unique", 2)]),
        ((None, "new", 1), [("id", "not_null", 1)]),
        ((70_000, "new", None), [("amount", "not_null", 1)]),
    ],
)
def test_fast_constraint_check_matches_full_violation_count(spark, extra, broken):
    df = spark.range(1, 70_000).selectExpr("id", "string(id) AS code", "1 AS amount")
    df = df.union(table(spark, "id bigint, code string, amount int", [extra]))
    constraints = Constraints("id", ("code",), ("amount",))
    assert rows_of(constraints.violations(df).filter("violating_rows > 0")) == broken
    assert constraints.alarms(df).isEmpty() == (not broken)


def test_row_numbers_are_stable_when_lost_shuffle_files_are_recomputed(spark):
    df = spark.range(5000).selectExpr("xxhash64(id) AS at").repartition(5)
    numbered_df = number_rows(df, "id", "at", min_block_rows=1).rows
    expected = numbered_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.collect() == expected
