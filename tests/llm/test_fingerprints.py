"""Test bottom-k sketches against exact shingle sets."""

import re

import pytest
from pyspark.sql.functions import col, lit

from studylake.llm import fingerprints
from studylake.llm.fingerprints import add_sketches
from studylake.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    mutate_text,
    get_physical_plan,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def collect_sketch_estimates(spark, pairs, k):
    df = spark.createDataFrame(pairs, "a string, b string")
    sketched = add_sketches(add_sketches(df, "a", "one", k), "b", "other", k)
    left, right = col("one"), col("other")
    return sketched.select(
        fingerprints.estimate_jaccard_similarity(left, right, k),
        fingerprints.estimate_containment(left, right, k),
        fingerprints.estimate_distinct_shingles(left, k),
    ).collect()


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (generate_text(seed, 50), mutate_text(generate_text(seed, 60), seed, seed))
        for seed in range(6)
    ]
    for (a, b), estimates in zip(pairs, collect_sketch_estimates(spark, pairs, 64)):
        left, right = shingles(a), shingles(b)
        assert tuple(estimates) == (
            len(left & right) / len(left | right),
            len(left & right) / len(left),
            len(left),
        )


def test_estimates_are_within_sampling_error_for_large_sets(spark):
    pairs = [
        (
            generate_text(seed, 4000),
            mutate_text(generate_text(seed, 6000), seed, 150 * seed),
        )
        for seed in range(8)
    ]
    pairs.append((generate_text(9, 100_000), generate_text(9, 70_000)))
    for (a, b), (jaccard, containment, count) in zip(
        pairs, collect_sketch_estimates(spark, pairs, 512)
    ):
        left, right = shingles(a), shingles(b)
        assert jaccard == pytest.approx(len(left & right) / len(left | right), abs=0.07)
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.08)
        assert count == pytest.approx(len(left), rel=0.15)


def test_blank_texts_match_only_other_blank_texts(spark):
    pairs = [(None, " "), ("", "word"), ("word", None), ("Two words", "two\nWORDS")]
    assert collect_sketch_estimates(spark, pairs, 64) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = split_words(generate_text(1, 900))
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 900, 100)
    ]
    chunk_sketches = add_sketches(
        spark.createDataFrame(
            [*chunks, *chunks, ("blank", None)], "hash string, text string"
        )
    )
    expected = (
        add_sketches(create_documents_df(spark, [" ".join(words)])).first().sketch
    )
    assert dict(
        fingerprints.merge_sketches_by_key(chunk_sketches, ["hash"]).collect()
    ) == {None: expected, "blank": []}

    halves = spark.createDataFrame(
        [(" ".join(words[:504]), " ".join(words[500:]))], "a string, b string"
    )
    sketched = add_sketches(add_sketches(halves, "a", "a"), "b", "b")
    assert (
        sketched.select(fingerprints.merge(col("a"), col("b"))).first()[0] == expected
    )


def test_fingerprints_are_deterministic_and_round_trip_through_hex(spark):
    documents = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "sketch", lit("taken")
    )
    sketch_hex = fingerprints.sketch_to_hex(col("sketch"))
    rows = collect_by_id(
        add_sketches(documents).withColumns(
            {"print": sketch_hex, "back": fingerprints.sketch_from_hex(sketch_hex)}
        )
    )
    for doc_id in range(len(EDGE_CASE_TEXTS)):
        assert rows[doc_id].print == rows[doc_id + len(EDGE_CASE_TEXTS)].print
        assert rows[doc_id].back == rows[doc_id].sketch
    assert add_sketches(create_documents_df(spark, [])).collect() == []


def test_plan_avoids_python_udfs_and_uses_partial_window_group_limit(
    spark, generated_tables
):
    plan = get_physical_plan(
        fingerprints.merge_sketches_by_key(
            add_sketches(read_documents(spark, generated_tables)), ["source"]
        )
    )
    assert not re.search("Python|Pandas|Arrow", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)
