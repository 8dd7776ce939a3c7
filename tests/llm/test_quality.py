"""Tests for quality metrics against a pure-Python reference and for quality rule thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from studylake.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from studylake.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_texts,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000) + " " + generate_text(1, 900),
        "a b c d e f a b c d e #<&>",
    ]
    actual = collect_by_id(evaluate_quality(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            actual[doc_id][column] for column in METRIC_COLUMNS
        ] == reference_metrics(text)
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [
        len(EDGE_CASE_TEXTS)
    ]


def test_document_quality_matches_reference_and_labels_on_corpus(
    spark, generated_tables
):
    actual = collect_by_id(document_quality(spark, generated_tables))
    for doc_id, text in read_texts(generated_tables).items():
        assert [
            actual[doc_id][column] for column in METRIC_COLUMNS
        ] == reference_metrics(text)
    labels = spark.read.parquet(f"{generated_tables}/labels.parquet").collect()
    base_passed_labels = [
        label for label in labels if not actual[label.doc_id].base_failed
    ]
    n_correct = sum(
        actual[label.doc_id].kept == label.quality for label in base_passed_labels
    )
    assert n_correct >= 0.99 * len(base_passed_labels)


def test_each_rule_flags_only_its_own_violation(spark):
    words = split_words(generate_text(2, 100))
    violations = {
        "length": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:20]),
        "word_length": " ".join(word * 6 for word in words[:20]),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "stop_words": " ".join(f"{word}q" for word in words),
        "repeated_lines": " ".join(words) + "\nhome" * 5,
        "bullet_lines": "\n".join(f"- {word}" for word in words),
        "ellipsis_lines": "\n".join(
            f"{a} {b}..." for a, b in zip(words[::2], words[1::2])
        ),
    }
    actual = collect_by_id(
        evaluate_quality(create_documents_df(spark, violations.values()))
    )
    assert [actual[doc_id].broken_rules for doc_id in range(len(violations))] == [
        [name] for name in violations
    ]


@pytest.mark.parametrize(
    ("symbols", "kept"), [(2, False), (3, True), (7, True), (8, False)]
)
def test_ratio_bounds_are_inclusive(spark, symbols, kept):
    rules = [QualityRule("own", "n_symbols", "n_words", at_least=0.3, at_most=0.7)]
    documents_df = create_documents_df(spark, [generate_text(3, 10) + "#" * symbols])
    assert evaluate_quality(documents_df, rules).first().kept is kept


def test_stop_word_rule_skips_unsupported_languages(spark):
    text = " ".join(f"{word}q" for word in split_words(generate_text(4, 100)))
    documents_df = spark.createDataFrame(
        [(text, lang) for lang in ("fi", "en", None)], "text string, lang string"
    )
    assert [row.lang for row in filter_by_quality(documents_df).collect()] == ["fi"]


def test_handles_column_name_collisions_duplicate_rows_and_empty_input(spark):
    rows = [(None, generate_text(5, 40), None, "mine", "also mine")] * 2
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, KEPT string, verdict string"
    )
    assert [tuple(row) for row in filter_by_quality(documents_df).collect()] == rows
    assert (
        evaluate_quality(documents_df).select("kept", "verdict").collect()
        == [(True, "also mine")] * 2
    )
    assert evaluate_quality(documents_df.where(lit(False))).collect() == []


def test_physical_plan_has_no_python_udf_shuffle_or_explode(spark, generated_tables):
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|Generate",
        get_physical_plan(document_quality(spark, generated_tables)),
    )
