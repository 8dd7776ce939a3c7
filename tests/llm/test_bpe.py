"""Test the automaton against reference BPE merges, and the codec against the tokenizers library."""

import hashlib
import os
import random
import struct
from itertools import product

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm.bpe.automaton import TokenAutomaton
from studylake.llm.bpe.codec import decode, encode
from studylake.llm.bpe.vocabulary import DEFAULT_TOKENIZER_FILE, load_tokenizer
from studylake.llm.queries import token_round_trips
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_texts,
)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def encode_packed_ids(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_reference_merges(tokens, merges):
    for left, right, merged in merges:
        merged_tokens = []
        for token in tokens:
            if merged_tokens and (merged_tokens[-1], token) == (left, right):
                merged_tokens[-1] = merged
            else:
                merged_tokens.append(token)
        tokens = merged_tokens
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 14:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(vocab, merges)
    for word in (
        word for length in range(10) for word in product((0, 1), repeat=length)
    ):
        assert automaton.encode(bytes(word)) == apply_reference_merges(
            list(word), merges
        )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile([b"a", b"aa", b"aaa"], [(1, 0, 2), (0, 0, 1)])
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["<|endoftext|>", "'ll", "'S", "  ", "\n", " 12", "<|"])
    )
)
def test_encoding_matches_library_for_arbitrary_text(library, tokenizer, fragments):
    assert tokenizer.encode("".join(fragments)) == encode_packed_ids(
        library, "".join(fragments)
    )


def test_encoding_matches_library_for_unicode_and_long_runs(library, tokenizer):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
        0x10FFFF,
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in subset)
        for subset in (code_points[:15_000], code_points)
    ]
    for text in [
        *texts,
        *(unit * 20_001 for unit in ("a", " ", "-", "0", "ab", "\n", "漢", "=-")),
    ]:
        assert tokenizer.encode(text) == encode_packed_ids(library, text)


def test_round_trips_edge_case_duplicate_and_long_texts(spark, library, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "a<|endoftext|> b",
    ]
    documents = create_documents_df(spark, texts).selectExpr(
        "*", "1 AS token_ids", "NULL AS argument"
    )
    rows = collect_by_id(decode(encode(documents, tokenizer), tokenizer, output="back"))
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id].token_ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        row = rows[doc_id]
        assert (row.text, row.back, row.argument) == (text, text or "", None)
    assert encode(create_documents_df(spark, []), tokenizer).collect() == []


def test_decode_handles_invalid_ids_and_truncated_utf8(spark, library, tokenizer):
    id_arrays = [None, [], [64, None, -1, 99_999, 65], [47249], [222, 64, 50256]]
    decoded = decode(
        spark.createDataFrame([(ids,) for ids in id_arrays], "token_ids array<int>"),
        tokenizer,
    )
    expected_truncated = [
        library.decode(ids, skip_special_tokens=False) for ids in id_arrays[3:]
    ]
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "ab",
        *expected_truncated,
    ]


def test_corpus_round_trip_matches_library(spark, library, generated_tables):
    rows = collect_by_id(token_round_trips(spark, generated_tables))
    for doc_id, text in read_texts(generated_tables).items():
        packed_ids = encode_packed_ids(library, text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (packed_ids, text.encode())
        ]
        assert tuple(rows[doc_id]) == (doc_id, len(packed_ids) // 4, *digests)
