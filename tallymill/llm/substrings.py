"""Cross-document substring deduplication using a prefix-partitioned suffix tree.

A corpus-wide tree does not fit on one machine, so it is built as independent subtrees (as in ERA; Mansour et
al., 2011). Prefixes are counted first, and any prefix with too many suffixes is extended until its groups fit
in memory. One task then builds each group's subtree, whose deep internal nodes are the repeated passages. The
counts also identify prefixes unique to one document; their subtrees have no such repeats and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.batches import (
    Batches,
    make_arrow_udf,
    build_list_array,
    map_batches,
    counts_to_offsets,
    run_starts,
    slice_batches,
    plan_slices,
    rebatch_by_key,
)
from tallymill.llm.documents import (
    filter_identified_docs,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from tallymill.llm.suffix_trees import SuffixLeaves, TreeShape, find_repeated_spans
from tallymill.llm.words import TokenizedTexts, bytes_to_texts
from tallymill.operators.frames import aggregate, materialize, measure, observed
from tallymill.operators.joins import attach
from tallymill.session import get_shuffle_partitions

WINDOW_WORDS = 50
MAX_GROUP_LEAVES = 16_384

_SMALL_GROUP_SIZE = 128
_GROUPS_PER_TASK = 4
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_leaves: int = MAX_GROUP_LEAVES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a lower ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans (zero-based word indices, end
    exclusive) and the remaining ``text``. Words are matched exactly against the original input, ignoring the
    whitespace between them. Each word is removed with its trailing whitespace; all other text is unchanged.
    ``group_leaves`` limits the subtree size and does not affect the result.

    Repeats within a document, or between rows with the same id, are kept. Null and empty texts have no
    words and are returned unchanged. Duplicate input rows are preserved, and rows with a null ``doc_id``
    are dropped. Long texts are not truncated, empty input gives empty output, and other columns are
    ignored regardless of their names.
    """
    # An unused struct field would be pruned for only one of the joins, making Spark shuffle the texts twice.
    return _with_span_removals(
        select_texts(docs), TreeShape(window_words), group_leaves
    ).select("row.doc_id", "cut.*")


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate as in ``remove_repeated_spans``, keeping all columns and dropping documents that lose every word.

    If an ``n_chars`` column is present, it is recomputed for modified texts.
    """
    deduplicated = _with_span_removals(docs, TreeShape(window_words), MAX_GROUP_LEAVES)
    # Use a generator: a filter would be pushed below the projection and evaluate the removal UDF twice.
    deduplicated = deduplicated.selectExpr(
        "row", "inline(if(cut.n_removed < greatest(cut.n_words, 1), array(cut), NULL))"
    )
    column_updates = {"text": "text"}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = "if(n_removed > 0, length(text), row.n_chars)"
    return unwrap_rows(deduplicated, **column_updates)


def plan_prefix_groups(
    leaves: DataFrame, shape: TreeShape, group_leaves: int
) -> DataFrame:
    """Assign each ``stem`` found in multiple documents the shortest ``prefix`` whose group fits the size limit.

    ``pieces`` is the number of shards. It exceeds one when even the full stem has too many leaves, for example
    when a passage occurs in a large part of the corpus.
    """
    prefix_cols = [f"head_{length}" for length in shape.prefix_lengths]
    stems = aggregate(
        leaves,
        ["stem", *prefix_cols],
        "count(*) AS leaves",
        "min(doc_id) < max(doc_id) AS shared",
    )
    stems, observation = observed(
        stems.filter("shared").drop("shared"), "coalesce(sum(leaves), 0) AS leaves"
    )
    stems = materialize(stems)
    target_group_size = observation.get["leaves"] // (
        _GROUPS_PER_TASK * get_shuffle_partitions(leaves.sparkSession)
    )
    capacity = min(group_leaves, max(target_group_size, _SMALL_GROUP_SIZE))

    prefixes = stems.selectExpr(
        f"explode(cast(array({', '.join(prefix_cols)}) AS array<int>)) AS head",
        "leaves",
    )
    oversized_groups = measure(
        aggregate(prefixes, ["head"], f"sum(leaves) > {capacity} AS crowded").filter(
            "crowded"
        )
    )
    groups = stems.selectExpr("*", "bigint(NULL) AS prefix")
    for prefix_col in prefix_cols:
        groups = attach(
            groups.withColumnRenamed(prefix_col, "head"),
            oversized_groups,
            ["head"],
            "stem",
            "left",
        )
        groups = groups.selectExpr(
            "* EXCEPT (head, crowded, prefix)",
            "nvl(prefix, if(crowded, NULL, head)) AS prefix",
        )
    return groups.selectExpr(
        "stem",
        "nvl(prefix, stem) AS prefix",
        f"int(ceil(leaves / {capacity})) AS pieces",
    )


def _with_span_removals(
    docs: DataFrame, shape: TreeShape, group_leaves: int
) -> DataFrame:
    """Return ``row``, ``doc_id`` and the removal result ``cut``. Both joins reuse a single shuffle of the texts."""
    docs = filter_identified_docs(docs)
    prefix_fields = "".join(f", head_{length} int" for length in shape.prefix_lengths)
    leaf_prefixes = map_batches(
        select_texts(docs),
        partial(_emit_leaf_prefixes, shape),
        f"doc_id bigint, stem bigint{prefix_fields}",
    )
    leaf_prefixes = materialize(leaf_prefixes)
    assignments = leaf_prefixes.join(
        plan_prefix_groups(leaf_prefixes, shape, group_leaves).hint("merge"), "stem"
    )
    assignments = aggregate(
        assignments.repartition("doc_id"),
        ["doc_id"],
        "collect_list(struct(stem, prefix, pieces)) AS stems",
    )

    wrapped_docs = wrap_rows(docs, "bigint(doc_id) AS doc_id")
    leaves = map_batches(
        wrapped_docs.join(assignments.hint("merge"), "doc_id"),
        partial(_emit_grouped_leaves, shape),
        "doc_id bigint, prefix bigint, pieces int, words string, lead int, places array<int>",
    )
    subtree_key = (
        "xxhash64(prefix, pmod(xxhash64(doc_id, places[0]), pieces)) AS subtree"
    )
    leaves = leaves.selectExpr(
        "* EXCEPT (prefix, pieces)", "pieces > 1 AS divided", subtree_key
    )
    spans = map_batches(
        leaves.repartition("subtree").sortWithinPartitions("subtree"),
        lambda batches: (
            find_repeated_spans(batch, shape)
            for batch in rebatch_by_key(batches, "subtree")
        ),
        "doc_id bigint, start int, end int, label binary",
    )

    # Each shard of a subtree reports its lowest doc_id for a window; only the lowest across shards keeps it.
    min_doc_id_expr = "min(doc_id) OVER (PARTITION BY label, if(label IS NULL, doc_id, 0)) AS earliest"
    spans = spans.selectExpr("*", min_doc_id_expr).filter(
        "label IS NULL OR earliest < doc_id"
    )
    spans = aggregate(
        spans.repartition("doc_id"),
        ["doc_id"],
        "collect_list(struct(start, end)) AS spans",
    )
    removal_result = make_arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("row.text", "spans")
    return wrapped_docs.join(spans.hint("merge"), "doc_id", "left").select(
        "row", "doc_id", removal_result.alias("cut")
    )


def _emit_leaf_prefixes(shape: TreeShape, batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches):
        leaves = SuffixLeaves(batch["text"], shape)
        yield [
            batch["doc_id"].take(leaves.rows),
            leaves.stems,
            *map(leaves.prefixes, shape.prefix_lengths),
        ]


def _emit_grouped_leaves(shape: TreeShape, batches: Batches) -> Iterator[list]:
    for batch in batches:
        texts = batch["row"].field("text")
        for batch_slice in plan_slices(texts):
            leaves = SuffixLeaves(texts[batch_slice], shape)
            groups = batch["stems"][batch_slice].flatten()
            group_indices = pc.index_in(leaves.stems, groups.field("stem"))
            leaf_indices = np.flatnonzero(group_indices.is_valid())
            groups = groups.take(group_indices.drop_null())
            doc_ids = batch["doc_id"][batch_slice].take(leaves.rows[leaf_indices])
            yield [
                doc_ids,
                groups.field("prefix"),
                groups.field("pieces"),
                *leaves.take(leaf_indices),
            ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = TokenizedTexts.of(texts)
    row_indices = pc.list_parent_indices(spans).to_numpy()
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    for boundary, delta in (("start", 1), ("end", -1)):
        positions = np.minimum(
            spans.flatten().field(boundary).to_numpy(), words.counts()[row_indices]
        )
        np.add.at(coverage_deltas, words.first[row_indices] + positions, delta)
    removed_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]))

    row_indices = np.searchsorted(words.first, removed_indices, "right") - 1
    run_offsets = run_starts(
        removed_indices - np.arange(len(removed_indices)) + row_indices
    )
    run_rows = row_indices[run_offsets]
    starts = removed_indices[run_offsets]
    ends = starts + np.diff(run_offsets, append=len(removed_indices))
    removed_spans = pa.StructArray.from_arrays(
        [boundary - words.first[run_rows] for boundary in (starts, ends)],
        ["start", "end"],
    )

    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[run_rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    lengths = (
        np.diff(words.offsets)
        - 1
        - np.bincount(run_rows, byte_ends - byte_starts, len(texts)).astype(int)
    )
    remaining_texts = pc.if_else(
        texts.is_valid(),
        bytes_to_texts(words.data[keep_mask], counts_to_offsets(lengths)),
        None,
    )
    return [
        words.counts(),
        np.bincount(row_indices, minlength=len(texts)),
        build_list_array(removed_spans, run_rows, len(texts)),
        remaining_texts,
    ]
