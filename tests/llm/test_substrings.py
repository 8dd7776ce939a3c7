"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import pytest

from studylake.llm.queries import repeated_passages
from studylake.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_texts,
    split_words,
)


def brute_force_deduplicate(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return deduplicated


def assert_matches_brute_force(spark, texts, window=20):
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window)
    )
    for doc_id, expected_words in brute_force_deduplicate(
        dict(enumerate(texts)), window
    ).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert (row.n_words, row.n_removed, row.kept_text) == (
            len(words),
            len(words) - len(expected_words),
            " ".join(expected_words),
        )
        assert sum(stop - start for start, stop in row.removed_spans) == row.n_removed


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_full_windows_but_not_shorter_passages_at_every_offset(spark):
    texts = []
    for case, (offset_a, offset_b, length) in enumerate(
        (a, b, n) for a in range(13) for b in range(13) for n in (19, 20)
    ):
        passage = generate_text(case, length)
        texts += [
            f"{generate_text(f'a{case}', offset_a)} {passage}",
            f"{generate_text(f'b{case}', offset_b)}\n{passage} end{case}",
        ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("window", [3, 14, 20, 50])
def test_handles_small_vocabulary_texts(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aAb", [12, 1, 1], k=rng.randrange(150)))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, window)


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = generate_text(1, 120_000)
    hot_key_texts = [
        f"{generate_text(seed, seed % 17)} {generate_text('hot', 60)}"
        for seed in range(400)
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            long_text[-900:],
            *hot_key_texts,
        ],
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    colliding_df = documents_df.selectExpr(
        "*", "'mine' AS key", "'old' AS n_removed", "0 AS source"
    )
    deduplicated_df = remove_repeated_passages(colliding_df)
    actual = deduplicated_df.select("doc_id", "text", "n_removed", "key").collect()
    expected = [
        (*row, n_removed, "mine")
        for row, n_removed in zip(rows, [0, 0, 0, 0, 30, 0, 30])
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_matches_reference_on_corpus(spark, generated_tables):
    actual = collect_by_id(repeated_passages(spark, generated_tables))
    for doc_id, expected_words in brute_force_deduplicate(
        read_texts(generated_tables), 20
    ).items():
        assert (
            actual[doc_id].kept_sha256
            == hashlib.sha256(" ".join(expected_words).encode()).hexdigest()
        )
        assert actual[doc_id].n_words - actual[doc_id].n_removed == len(expected_words)
