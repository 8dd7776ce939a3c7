"""Tests for budget fitting against brute force and mix targets against iterative reallocation."""

import random
from collections import Counter, defaultdict
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm.knapsack import fit_budget
from studylake.llm.mixing import Mixture
from studylake.llm.queries import source_mix
from studylake.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    read_texts,
    split_words,
)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows, tolerance_fn):
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        assert {row.source_size for row in rows_by_source[source]} == {sizes[source]}
        assert all(
            row.target == pytest.approx(target) for row in rows_by_source[source]
        )
        sampled_size = sum(row.taken for row in rows_by_source[source])
        assert abs(sampled_size - target) <= tolerance_fn(rows_by_source[source]) + 1e-6


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_fit_budget_is_optimal_for_small_budgets(histogram, share):
    lengths = np.array(list(histogram), np.int64)
    counts = np.array(list(histogram.values()), np.int64)
    budget = int(share * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(selected @ lengths - budget) == min(
        abs(np.dot(candidate, lengths) - budget) for candidate in candidates
    )


@pytest.mark.parametrize("share", [0.001, 0.37, 0.999])
def test_fit_budget_is_exact_and_proportional_for_large_budgets(share):
    lengths = np.arange(5, 20_000)
    counts = 10**12 // lengths**2
    budget = int(share * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected @ lengths == budget
    assert np.abs(selected / counts - share).max() < 0.01


def test_source_mix_minimizes_target_error_on_corpus(spark, generated_tables):
    def compute_min_error(source_rows):
        subset_sums, remainder = 1, source_rows[0].target % source_rows[0].source_size
        for row in source_rows:
            subset_sums |= subset_sums << row.size
        errors = (
            abs(total - round(remainder))
            for total in range(subset_sums.bit_length())
            if subset_sums >> total & 1
        )
        return min(errors) + 0.5

    rows = collect_by_id(source_mix(spark, generated_tables))
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_texts(generated_tables).items()
    }
    assert {doc_id: row.size for doc_id, row in rows.items()} == sizes
    assert_meets_targets(rows.values(), compute_min_error)


def test_handles_edge_case_sources_texts_and_duplicate_rows(spark):
    rng = random.Random(1)
    sources = [None, "", "B", "a", "~", "é", "￿", "😀"]
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [(7, "a b c", "a")] * 200
    rows += [(8, None, "blank"), (9, "w " * 200_000, "a")]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    colliding_df = documents_df.selectExpr(
        "*", "'old' AS Size", "map(1, 2) AS document", "1 AS mix"
    )
    plan_rows = Mixture().plan(colliding_df).collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert_meets_targets(
        plan_rows, lambda source_rows: max(row.size for row in source_rows) / 2
    )

    mixed_df = Mixture().apply(colliding_df)
    copies = Counter()
    for row in plan_rows:
        copies[row[:3]] += row.copies
    assert mixed_df.columns == colliding_df.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == +copies


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_doc_ids(seed, n_partitions):
        documents_df = create_documents_df(
            spark, ["four words in each"] * 3000, n_partitions
        )
        return sorted(
            row.doc_id
            for row in Mixture(share=0.25, seed=seed).apply(documents_df).collect()
        )

    assert len(baseline := sample_doc_ids(1, 1)) == 750
    assert baseline == sample_doc_ids(1, 7) != sample_doc_ids(2, 7)


def test_shuffles_texts_only_when_cutoffs_exceed_broadcast_limit(
    unaided, generated_tables
):
    documents_df = read_documents(unaided, generated_tables)
    broadcast_df = Mixture().apply(documents_df)
    shuffled_df = Mixture(max_broadcast_bytes=0).apply(documents_df)
    assert "hashpartitioning" not in get_physical_plan(broadcast_df)
    assert "hashpartitioning" in get_physical_plan(shuffled_df)
    assert Counter(broadcast_df.collect()) == Counter(shuffled_df.collect())


def test_sampling_cutoff_can_split_identical_rows(spark):
    rows = [(None, "two words", "web")] * 100
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    assert Mixture(share=1.37).apply(documents_df).count() == 137


def test_uses_explicit_source_weights_and_token_count_column(spark):
    rows = [
        (doc_id, ["code", "web", None, "spam"][doc_id % 4], 10) for doc_id in range(400)
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, source string, n int")
    weights = {"code": 8, "web": 1, None: 1}
    mixed_df = Mixture(weights, share=1, max_epochs=3, tokens="n").apply(documents_df)
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "code": 300,
        "web": 50,
        None: 50,
    }


def test_empty_input_returns_no_rows(spark):
    assert Mixture().plan(create_documents_df(spark, [])).collect() == []
