"""Per-task construction of the leaves and subtrees of a sparse, word-level suffix tree.

Suffixes are sampled using minimizers: in each window, the stem (a short word n-gram) with the lowest hash
anchors one suffix. Identical windows have the same anchor offset, and adjacent windows usually share an
anchor, so about one suffix in eighteen covers all windows. A leaf stores only the words of its own windows:
the suffix, truncated to the required depth, and its left context.

A subtree is stored as its sorted leaves plus the longest common prefix (LCP) length of each adjacent pair.
An internal node of depth d or more is then an interval of leaves whose LCP is at least d (Abouelhoda, Kurtz
and Ohlebusch, 2004).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.batches import counts_to_offsets, run_starts
from tallymill.llm.words import TokenizedTexts, mix64, shingle_hashes, bytes_to_texts

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class TreeShape:
    """Suffix tree dimensions derived from the window size in words."""

    window: int

    @property
    def stem(self) -> int:
        """Stem length: leaves under a deep node share at least this many words, the longest safe partition prefix."""
        return max(self.window // 3, 1)

    @property
    def leads(self) -> int:
        """Exclusive upper bound on the offset, in words, from the start of a window to its anchor."""
        return self.window - self.stem + 1

    @property
    def prefix_lengths(self) -> list[int]:
        return [length for length in (1, 2, 4) if length < self.stem]


class SuffixLeaves:
    """Sampled suffixes of a batch of texts. Duplicate leaves in a text are merged into one with multiple positions."""

    def __init__(self, texts: pa.Array, shape: TreeShape):
        self._words = words = TokenizedTexts.of(texts)
        self._word_hashes = words.hashes()
        stem_hashes = shingle_hashes(self._word_hashes, shape.stem)
        window_starts = words.window_starts(shape.window)
        anchors = _sliding_argmin(stem_hashes, shape.leads)[window_starts]

        run_offsets = run_starts(anchors)
        starts = window_starts[run_offsets]
        anchors = anchors[run_offsets]
        ends = (
            starts + np.diff(run_offsets, append=len(window_starts)) + shape.window - 1
        )
        row_indices = np.searchsorted(words.first, starts, "right") - 1
        leaf_hashes = mix64(((row_indices << 32) + ends - starts).astype(np.uint64))
        for offset in range(0, shape.window + shape.leads, shape.stem):
            leaf_hashes = mix64(
                leaf_hashes
                + stem_hashes[np.minimum(starts + offset, ends - shape.stem)]
            )
        order = np.argsort(leaf_hashes, kind="stable")
        group_offsets = run_starts(leaf_hashes[order])
        unique_indices = order[group_offsets]

        self._starts = starts[unique_indices]
        self._ends = ends[unique_indices]
        self._marks = anchors[unique_indices]
        self._places = pa.ListArray.from_arrays(
            [*group_offsets, len(order)], (starts - words.first[row_indices])[order]
        )
        self.rows = row_indices[unique_indices]
        self.stems = stem_hashes[self._marks].view(np.int64)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash each suffix's first ``length`` words to 32 bits. Used only for grouping, so collisions are harmless."""
        hashes = np.zeros(len(self._marks), np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + self._word_hashes[self._marks + offset])
        return hashes.astype(np.int32)

    def take(self, leaf_indices: np.ndarray) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the words, left context length and start positions in the text for each selected leaf."""
        starts = self._words.starts[self._starts[leaf_indices]]
        ends = self._words.ends[self._ends[leaf_indices] - 1]
        data = self._words.data.tobytes()
        leaf_bytes = b"".join(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        context_lengths = (self._marks - self._starts)[leaf_indices]
        return (
            bytes_to_texts(
                np.frombuffer(leaf_bytes, np.uint8), counts_to_offsets(ends - starts)
            ),
            context_lengths,
            self._places.take(leaf_indices),
        )


class Subtree:
    """A tree over zero-terminated paths of word codes, stored as leaf ranks and an LCP array."""

    def __init__(self, paths: np.ndarray):
        paths = np.pad(paths, ((0, 0), (0, 1)))
        order = np.argsort(paths.astype(">u4").view(f"V{4 * paths.shape[1]}").ravel())
        paths = paths[order]
        self._rank = np.argsort(order)
        self._branch_depth = np.argmax(
            (paths[1:] != paths[:-1]) | (paths[1:] == 0), axis=1
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of the shallowest node on its path that is at least ``depth`` words deep."""
        return counts_to_offsets(self._branch_depth < depth)[self._rank]


def find_repeated_spans(leaves: pa.RecordBatch, shape: TreeShape) -> list:
    """Return confirmed and candidate repeated word spans as columns ``doc_id``, ``start``, ``end`` and ``label``.

    A window that starts n words before its anchor matches the leaves that share both its node at depth
    ``window - n`` and its n preceding words. The preceding words are matched using a second tree over the
    reversed left context. Consecutive repeated windows are merged into the leaf's part of a maximal repeat.

    Leaves with ``divided`` set belong to a sharded subtree. Their windows with no earlier match in this shard
    are also returned, as candidates, with a hash of their words as ``label``.
    """
    words = TokenizedTexts.of(leaves["words"]).single_spaced()
    codes = (
        bytes_to_texts(words.data, np.append(words.starts, len(words.data)))
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    doc_ids = leaves["doc_id"].to_numpy()
    context_lengths = leaves["lead"].to_numpy()
    anchors = words.first[:-1] + context_lengths
    forward_tree = Subtree(
        _build_paths(codes, anchors, words.counts() - context_lengths, shape.window)
    )
    backward_tree = Subtree(
        _build_paths(codes[::-1], len(codes) - anchors, context_lengths, shape.leads)
    )

    window_counts = words.counts() - shape.window + 1
    is_repeated = np.zeros((len(leaves), shape.leads), bool)
    for offset in range(shape.leads):
        leaf_indices = np.flatnonzero(
            (offset <= context_lengths) & (context_lengths - offset < window_counts)
        )
        nodes = (
            forward_tree.nodes(shape.window - offset)[leaf_indices] * len(leaves)
            + backward_tree.nodes(offset)[leaf_indices]
        )
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        min_doc_ids = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, node_indices, doc_ids[leaf_indices])
        is_repeated[leaf_indices, context_lengths[leaf_indices] - offset] = (
            min_doc_ids[node_indices] < doc_ids[leaf_indices]
        )

    leaf_indices, boundaries = np.nonzero(
        np.diff(is_repeated, prepend=False, append=False)
    )
    is_sharded = leaves["divided"].to_numpy(zero_copy_only=False)
    candidate_leaves, window_starts = np.nonzero(
        ~is_repeated & (np.arange(shape.leads) < (window_counts * is_sharded)[:, None])
    )
    labels = [None] * (len(leaf_indices) // 2) + _hash_spans(
        words, words.first[candidate_leaves] + window_starts, shape.window
    )
    leaf_indices = np.concatenate([leaf_indices[0::2], candidate_leaves])
    starts = np.concatenate([boundaries[0::2], window_starts])
    ends = np.concatenate([boundaries[1::2] - 1, window_starts]) + shape.window

    positions = leaves["places"].take(leaf_indices)
    span_indices = positions.value_parent_indices().to_numpy()
    leaf_starts = positions.flatten().to_numpy()
    return [
        doc_ids[leaf_indices][span_indices],
        leaf_starts + starts[span_indices],
        leaf_starts + ends[span_indices],
        pa.array(labels, pa.binary()).take(span_indices),
    ]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in the window starting at each position, taking the first on ties."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _build_paths(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    paths = np.lib.stride_tricks.sliding_window_view(np.pad(codes, (0, depth)), depth)[
        starts
    ]
    return paths * (np.arange(depth) < lengths[:, None])


def _hash_spans(
    words: TokenizedTexts, first_word_indices: np.ndarray, length: int
) -> list[bytes]:
    spans = zip(
        words.starts[first_word_indices].tolist(),
        words.ends[first_word_indices + length - 1].tolist(),
    )
    return [xxhash.xxh3_128_digest(words.data[start:end]) for start, end in spans]
