import random
import re

import numpy as np
import pytest
import xxhash

from tallymill.llm.components import label_components
from tallymill.llm.queries import simhash_groups
from tallymill.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tallymill.operators.frames import measure
from tallymill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, words_in
from tests.support import rows_of, table


def reference_fingerprint(text):
    words = words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def connected_components(edges):
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


def test_simhash_groups_match_brute_force(spark, data):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_table(spark, data, "documents").collect()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a <= b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", min(group))
        for group in connected_components(edges)
        for n in group
    )
    assert rows_of(simhash_groups(spark, data)) == expected


@pytest.mark.parametrize(
    "distance, max_bucket", [(2, 2048), (2, 48), (1, 16), (3, 2048), (0, 2048)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = set()
    for _ in range(2):
        base_fingerprint, variable_bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), 29),
        ]
        flip_masks = (
            sum(2**bit for bit in rng.sample(variable_bits, rng.randrange(6)))
            for _ in range(400)
        )
        fingerprints |= {(base_fingerprint ^ mask) - 2**63 for mask in flip_masks}
    nodes = measure(table(spark, "node bigint", [(node,) for node in fingerprints]))
    edges = link_fingerprints(nodes, PigeonringFilter(distance), max_bucket).collect()
    assert connected_components(edges) == connected_components(
        find_pairs_within_distance(fingerprints, distance)
    )


def test_distance_budget_scales_with_chain_length():
    assert [PigeonringFilter(2).budget(length) for length in range(1, 6)] == [
        0,
        0,
        1,
        1,
        2,
    ] and PigeonringFilter(2).chain_lengths() == [2, 4]


def test_labels_path_and_star_graphs_over_multiple_passes(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1)]
    )
    labels = label_components(
        table(spark, "node bigint, other bigint", edges), task_links=40
    ).collect()
    assert (
        connected_components(labels) == connected_components(edges)
        and len({row.component for row in labels}) == 3
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    actual = [
        (doc_id, signed_hash % 2**64, group_id)
        for doc_id, signed_hash, group_id in rows_of(near_duplicate_groups(docs))
    ]
    expected = [
        (n, reference_fingerprint(text), n if n > 3 else 1)
        for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    assert actual == sorted([*expected, expected[3]])
    assert rows_of(drop_near_duplicates(docs)) == rows_of(
        docs.filter("doc_id NOT IN (2, 3)").distinct()
    )
    assert near_duplicate_groups(docs.limit(0)).isEmpty()
