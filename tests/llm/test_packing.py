import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import tokens
from tallymill.llm.packing import assemble_sequences, pack_documents
from tallymill.llm.packing_plan import plan_sequences
from tallymill.llm.queries import TOKENIZER_FILE, packed_pieces
from tallymill.llm.tokens import Encoder, read_tokenizer
from tallymill.sources.tables import read_table
from tests.llm.corpus import make_edge_case_documents, generate_text

FRAGMENTS = [*" \n\t\u00a0\u2003\u0085\u3000\x1caé東'1", "  ", "'s", "<|endoftext|>"]


@cache
def tokenizer(name):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, Encoder(read_tokenizer(name))


def reference_token_ids(text, name=TOKENIZER_FILE):
    return tokenizer(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def reference_chunks(docs, capacity):
    for row in docs.select("doc_id", "text").collect():
        token_ids = np.array([*reference_token_ids(row.text), 2], "<u4")
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield row.doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and total <= capacity
    assert sequences.keys() == set(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(tokenizer(name)[1], texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(read_tokenizer(TOKENIZER_FILE))
    assert all(
        encode_texts(encoder, [generate_text(n, 600)])
        == [reference_token_ids(generate_text(n, 600))]
        for n in range(4)
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(length_counts):
    assigned_counts = Counter()
    for lengths, num_sequences in plan_sequences(length_counts, 40):
        assert 0 < sum(lengths) <= 40 and num_sequences > 0
        assigned_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert assigned_counts == length_counts


def test_exact_fit_outperforms_best_fit_and_respects_chunk_counts():
    # Best-fit packing alone would pair 5 with 4 and require a third sequence.
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ((4, 3, 3), 1),
        ((5, 3, 2), 1),
    ]
    assert plan_sequences({14: 2, 2: 5}, 20) == [((14, 2, 2, 2), 1), ((14, 2, 2), 1)]


def test_packing_is_lossless_and_near_optimal(spark, data):
    rows = packed_pieces(spark, data).collect()
    chunks = reference_chunks(read_table(spark, data, "documents"), 1024)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        len(collect_sequences(rows, 1024))
        <= 1.005 * sum(row.length for row in rows) / 1024 + 1
    )


def test_packs_and_assembles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    packed = pack_documents(docs, read_tokenizer(TOKENIZER_FILE), 64, end_id=2)
    rows = packed.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        reference_chunks(docs, 64)
    )
    expected = {
        seq_id: b"".join(row.ids for row in chunks)
        for seq_id, chunks in collect_sequences(rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected
    assert pack_documents(
        docs.limit(0), read_tokenizer(TOKENIZER_FILE), 64, end_id=2
    ).isEmpty()
