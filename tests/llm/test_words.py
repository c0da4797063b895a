import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm.batches import plan_slices, rebatch_by_key
from tallymill.llm.words import HashSet, TokenizedTexts, shingle_hashes
from tests.llm.corpus import words_in

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é\u00a0") | st.text("ab", min_size=30),
    max_size=6,
)


def decode_words(words):
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.first, words.first[1:])]


@given(TEXTS)
def test_tokens_split_on_ascii_whitespace_and_hashes_match_only_for_equal_tokens(texts):
    words = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert (
        decode_words(words)
        == decode_words(words.single_spaced())
        == list(map(words_in, texts))
    )
    tokens = sum(decode_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_folding_lowercases_and_removes_punctuation():
    texts = pa.array(["“Élan”, isn't—it?\u00a0«Oui»。東京", None])
    assert decode_words(TokenizedTexts.folded(texts)) == [
        ["élan", "isn", "t", "it", "oui", "東京"],
        [],
    ]


def test_shingles_respect_text_boundaries_and_are_order_sensitive():
    words = TokenizedTexts.of(pa.array(["a b a b", "b", "b a"]))
    starts = words.window_starts(2)
    first, second, third, fourth = shingle_hashes(words.hashes(), 2)[starts]
    assert starts.tolist() == [0, 1, 2, 5] and first == third != second == fourth


def test_hash_set_find_reports_duplicate_counts():
    matches = HashSet(np.array([3, 7, 7, 2**63], np.uint64)).find(
        np.array([7, 5, 2**63], np.uint64)
    )
    assert [array.tolist() for array in matches] == [[0, 2], [1, 3], [2, 1]]


def test_slices_cover_all_rows_and_split_after_oversized_row():
    assert plan_slices(pa.array(["a", "b" * 900, None, "c"]), 500) == [
        slice(0, 2),
        slice(2, 4),
    ]


@given(st.lists(st.integers(0, 6)), st.integers(1, 4))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(rebatched, []) == sorted(keys) and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))
