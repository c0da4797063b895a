import random

import numpy as np
import pytest

from tallymill.llm.queries import repeated_passages
from tallymill.llm.sql import REPEATED_PASSAGES
from tallymill.llm.substrings import (
    remove_repeated_spans,
    drop_repeated_passages,
    plan_prefix_groups,
)
from tallymill.llm.suffix_trees import TreeShape, Subtree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_matches_sql, get_executed_plan, rows_of, table


def brute_force_deduplicate(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words = words_in(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        boundaries = sorted(removed ^ {i + 1 for i in removed})
        spans = zip(boundaries[0::2], boundaries[1::2])
        yield doc_id, len(words), len(removed), list(spans), [
            word for i, word in enumerate(words) if i not in removed
        ]


def generate_overlapping_texts(window):
    """Generate synthetic texts from overlapping slices of a few source texts, some with internal repetition."""
    rng = random.Random(window)
    sources = [
        generate_text(n, 6 * window, vocab_size).split()
        for n, vocab_size in enumerate([2, 3, 4, 30, 5000, 5000])
    ]
    sources.append(generate_text("refrain", 7).split() * window)
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 160):
        words = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(sources)
            start = rng.randrange(4 * window)
            words += [
                *source[start : start + rng.randint(window - 2, 2 * window)],
                *generate_text(rng.random(), 2).split(),
            ]
        texts[doc_id] = "".join(
            word + rng.choice([" ", " ", "\n", "\t "]) for word in words
        )
    return texts


def test_repeated_passages_match_sql(spark, small_data):
    assert_matches_sql(
        repeated_passages(spark, small_data), small_data, REPEATED_PASSAGES
    )


@pytest.mark.parametrize(
    "window, group_leaves", [(50, 10_000), (50, 3), (7, 20), (2, 50)]
)
def test_overlapping_texts_match_brute_force_across_subtree_sizes(
    spark, as_if_large, window, group_leaves
):
    texts = generate_overlapping_texts(window)
    rows = sorted(
        remove_repeated_spans(
            documents(spark, texts.values(), texts), window, group_leaves
        ).collect()
    )
    assert [(*row[:4], words_in(row.text)) for row in rows] == list(
        brute_force_deduplicate(texts, window)
    )


def test_removes_only_repeats_of_at_least_50_words_and_reuses_text_shuffle(
    spark, tmp_path
):
    passage = generate_text("shared", 50)
    texts = [
        passage,
        f" Intro:\n{passage}\n\nThe  end. ",
        f"short {passage.split(' ', 1)[1]}",
        f"{passage}\n",
    ]
    documents(spark, texts).selectExpr("*", "0L AS n_chars").write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    deduplicated = drop_repeated_passages(docs)
    assert rows_of(deduplicated) == [
        (1, texts[0], "en", 0),
        (2, " Intro:\nThe  end. ", "en", 18),
        (3, texts[2], "en", 0),
    ]
    assert deduplicated.dtypes == docs.dtypes
    for result in (deduplicated, remove_repeated_spans(docs)):
        assert result.collect() and "ReusedExchange [row" in get_executed_plan(result)


def test_extends_prefix_only_until_group_fits(spark):
    # Maps each stem to its leaf count and the hashes of its one-, two- and four-word prefixes.
    stems = {
        100: (2, 1, 2, 3),
        101: (2, 1, 4, 5),
        102: (3, 6, 7, 8),
        103: (3, 6, 9, 10),
        104: (9, 6, 9, 11),
    }
    stems[105] = (1, 1, 2, 3)
    rows = [
        (doc_id, stem, *prefix_hashes)
        for stem, (count, *prefix_hashes) in stems.items()
        for doc_id in range(count)
    ]
    leaves = table(
        spark, "doc_id bigint, stem bigint, head_1 int, head_2 int, head_4 int", rows
    )
    groups = plan_prefix_groups(leaves, TreeShape(50), 4)
    assert rows_of(groups) == [
        (100, 1, 1),
        (101, 1, 1),
        (102, 7, 1),
        (103, 10, 1),
        (104, 104, 3),
    ]


def test_subtree_nodes_group_leaves_by_common_prefix():
    tree = Subtree(
        np.array([[1, 2, 300], [1, 0, 0], [1, 2, 4], [1, 0, 0], [1, 2, 300]])
    )
    assert tree.nodes(1).tolist() == [0] * 5
    assert [len(set(tree.nodes(depth))) for depth in (2, 3)] == [3, 4] and tree.nodes(
        3
    )[0] == tree.nodes(3)[4]


def test_preserves_edge_case_documents_with_non_null_ids(spark):
    docs = make_edge_case_documents(spark)
    assert rows_of(drop_repeated_passages(docs)) == rows_of(
        docs.filter("doc_id IS NOT NULL")
    )
    assert remove_repeated_spans(docs.limit(0)).isEmpty()


def test_removes_all_windows_from_duplicate_edge_case_texts(spark):
    rows = collect_by_doc_id(
        remove_repeated_spans(documents(spark, EDGE_CASE_TEXTS * 2))
    )
    assert [rows[doc_id].n_removed for doc_id in range(1, 21)] == [0] * 17 + [
        400,
        0,
        120_000,
    ]
