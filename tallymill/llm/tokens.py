"""Encode full texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.batches import counts_to_offsets
from tallymill.llm.words import texts_to_bytes, is_space, bytes_to_texts

_REMEMBERED_WORDS = 2**20
_REMEMBERED_BYTES = 2**25
_WORDS_PER_CALL = 256


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read the tokenizer definition file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across the start of whitespace. Texts are therefore split there, and
    each distinct word is encoded once and cached, which is several times faster and produces the same ids.
    Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and ``len(texts) + 1`` offsets into them. Null texts have no tokens."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            token_ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            return token_ids, counts_to_offsets(list(map(len, encodings)))

        data, offsets = texts_to_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        dictionary_array = bytes_to_texts(data, boundaries).dictionary_encode()
        cache_indices = self._remember(dictionary_array.dictionary)
        encodings = self._word_ids.take(cache_indices).take(dictionary_array.indices)
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _REMEMBERED_BYTES
        ):
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            keep_count = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:keep_count],
                self._word_ids[:keep_count],
            )
        return (
            encodings.values.to_numpy(),
            encodings.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses.

        The lookup builds its hash table on ``words``, the smaller side.
        """
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = (
            [words[start : start + _WORDS_PER_CALL].to_pylist()]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        results = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(results), np.int32)
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]), texts_to_bytes(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of ASCII whitespace after a known non-whitespace character."""
    positions = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    second_last = data[np.maximum(positions - 2, 0)]
    third_last = data[np.maximum(positions - 3, 0)]
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    positions = positions[
        (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    modifies_input = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    modifies_tokens = any(
        map(
            model.get,
            ("unk_token", "continuing_subword_prefix", "end_of_word_suffix", "dropout"),
        )
    )
    adds_tokens = not all(token["special"] for token in definition["added_tokens"])
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return splits_words and not (modifies_input or modifies_tokens or adds_tokens)
