"""Vectorized tokenization of texts into flat arrays, and 64-bit hashing of words and shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LANE_BYTES = 8
_LANES_PER_WORD = 4
_LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# UTF-8 prefixes and byte lengths for the punctuation blocks U+0080-00BF, U+2000-203F and U+3000-303F.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``first[t]`` to ``first[t + 1] - 1``.
    In ``data``, text ``t`` starts at ``offsets[t]`` and is followed by one space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalization. Null texts produce no words."""
        return cls._split(*texts_to_bytes(_append_space(texts)))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase and tokenize on whitespace and punctuation. The texts must be valid UTF-8."""
        data, offsets = texts_to_bytes(_append_space(pc.utf8_lower(texts)))
        data = np.frombuffer(
            bytearray(data).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
        )
        for prefix, length in _MULTIBYTE_PUNCTUATION:
            matches = np.flatnonzero(data == prefix[0])
            matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
            data[matches[:, None] + np.arange(length)] = 0x20
        return cls._split(data, offsets)

    @classmethod
    def _split(cls, data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(length, len(self) + length)
            <= np.repeat(self.first[1:], self.counts())
        )

    def single_spaced(self) -> TokenizedTexts:
        """Return a copy with whitespace collapsed to exactly one space after each word."""
        space_mask = is_space(self.data)
        keep_mask = ~space_mask
        keep_mask[self.ends] = True
        starts = np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])
        data = np.where(space_mask, np.uint8(0x20), self.data)[keep_mask]
        return TokenizedTexts(
            data, starts[self.first], starts[:-1], starts[1:] - 1, self.first
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * _GOLDEN
        pending = slice(None)
        for offset in range(0, _LANES_PER_WORD * _LANE_BYTES, _LANE_BYTES):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, _LANE_BYTES)]
            hashes[pending] = mix64(
                hashes[pending] ^ (lanes[self.starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + _LANE_BYTES)
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. The inverse of ``texts_to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word shingle starting at each word. Only valid at ``TokenizedTexts.window_starts``."""
    hashes = word_hashes.copy()
    for step in range(1, length):
        hashes *= _GOLDEN
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


class HashSet:
    """Sorted hashes, possibly with duplicates, and a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = 2 ** (len(hashes).bit_length() + 4) - 1
        self._filter = np.zeros(self._mask + 1, bool)
        self._filter[hashes.view(np.int64) & self._mask] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching ``queries``, with each one's first position and count in ``hashes``."""
        candidates = np.flatnonzero(self._filter[queries.view(np.int64) & self._mask])
        positions = np.searchsorted(self.hashes, queries[candidates])
        counts = np.searchsorted(self.hashes, queries[candidates], "right") - positions
        return candidates[counts > 0], positions[counts > 0], counts[counts > 0]


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
