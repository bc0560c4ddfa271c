"""Tests comparing the streaming encoder and decoder with the tokenizers library and a reference BPE implementation."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.errors import InputError
from ratingflow.llm.tokenization import decode_ids, encode_texts, round_trip
from ratingflow.llm.transducer import Decoder, Encoder
from ratingflow.llm.vocabulary import (
    build_vocabulary,
    load_vocabulary,
    compute_lookahead_bound,
)
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"as1.' \n\t\x1c\x85\xa0　é中😀",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|end",
    "-" * 70,
    "a" * 300,
]


def encode_in_chunks(encoder, data, chunk_bytes):
    chunks = [
        encoder.feed(data[start : start + chunk_bytes])
        for start in range(0, len(data), chunk_bytes)
    ]
    return np.concatenate([*chunks, encoder.finish()]).tolist()


def reference_bpe_encode(data, merges):
    tokens = [bytes([byte]) for byte in data]
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=200
    ).map("".join),
    st.integers(150, 900),
)
def test_chunked_encoding_matches_reference_tokenizer(
    vocabulary, tokenizer, text, chunk_bytes
):
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_in_chunks(Encoder(vocabulary), text.encode(), chunk_bytes) == expected


def test_encoder_handles_chunk_boundary_at_any_byte(vocabulary, tokenizer):
    text = "".join(random.Random(0).choices(EDGE_CASE_FRAGMENTS[:-2], k=400))
    assert (
        encode_in_chunks(Encoder(vocabulary), text.encode(), 1)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_tokenizer_across_unicode_planes(
    vocabulary, tokenizer
):
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1"
        for code_point in range(0, 0x110000, 61)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        encode_in_chunks(Encoder(vocabulary), text.encode(), 10**5)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("letters", ["a", " ", "0123456789", "etaoinshr"])
def test_long_word_is_streamed_with_bounded_buffer(vocabulary, tokenizer, letters):
    text = "".join(random.Random(1).choices(letters, k=60_000))
    encoder = Encoder(vocabulary)
    ids = []
    for start in range(0, len(text), 20_001):
        ids += encoder.feed(text[start : start + 20_001].encode()).tolist()
        assert len(encoder.held) < encoder.lookahead + vocabulary.widths.max()
    assert (
        ids + encoder.finish().tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_bound_is_sufficient_for_random_merges():
    rng = random.Random(2)
    for _ in range(300):
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(rng.randint(1, 8)):
            if b"".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        text = b"".join(rng.choices(tokens, k=20))
        full_tokens = reference_bpe_encode(text, merges)
        lookahead = compute_lookahead_bound(merges)
        for prefix_length in range(len(text)):
            prefix_tokens = reference_bpe_encode(text[:prefix_length], merges)
            n_final = int(
                np.sum(
                    np.cumsum([len(token) for token in prefix_tokens])
                    <= prefix_length - lookahead
                )
            )
            assert prefix_tokens[:n_final] == full_tokens[:n_final]


def test_merge_chain_requires_full_lookahead(vocabulary):
    letters = b"abcdefghijklmnopqrstuvwxyz"
    merges = [(letters[i : i + 1], letters[i + 1 : i + 2]) for i in reversed(range(25))]
    assert compute_lookahead_bound(merges) == 25
    assert (
        reference_bpe_encode(letters, merges)[0]
        != reference_bpe_encode(letters[:-1], merges)[0]
    )

    tokens = [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)]
    encoder = Encoder(
        build_vocabulary(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            {},
            vocabulary.classes,
        )
    )
    text = letters + letters[:-1] + letters
    assert [
        tokens[token_id] for token_id in encode_in_chunks(encoder, text, 1)
    ] == reference_bpe_encode(text, merges)


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(50_200, 50_300)))
def test_incremental_decoding_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoder = Decoder(vocabulary)
    text = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_sample_docs_round_trip_and_match_reference_tokenizer(
    sample_docs, vocabulary, tokenizer
):
    actual = collect_sorted_rows(round_trip(sample_docs, vocabulary))
    expected = collect_sorted_rows(sample_docs, "doc_id", "text")
    assert [(doc_id, text) for doc_id, _, text in actual] == expected
    encodings = tokenizer.encode_batch(
        [text for _, text in expected], add_special_tokens=False
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids, _ in actual] == [
        encoding.ids for encoding in encodings
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, docs_of, vocabulary):
    decoded_df = decode_ids(encode_texts(odd_docs, vocabulary), vocabulary)
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert round_trip(odd_docs.limit(0), vocabulary).count() == 0
    multi_chunk_text = "é😀 word " * 800_000
    assert round_trip(docs_of([multi_chunk_text]), vocabulary).select(
        "text"
    ).first() == (multi_chunk_text,)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
