"""Tests that compare the generic operators with brute-force, pandas and NumPy results."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from studylake.operators import similarity
from studylake.operators.components import connected_components
from studylake.operators.outliers import split_outliers
from studylake.operators.pivot import get_category_columns, pivot_counts, unpivot_counts
from studylake.operators.profiling import describe_features, exact_median, histogram
from studylake.operators.ranking import number_rows
from studylake.operators.similarity import find_similar_items
from studylake.session import overriding
from tests.support import assert_same_rows


def numbers(spark, values):
    return spark.createDataFrame([(value,) for value in values], "n bigint")


def test_pivot_keeps_colliding_categories_distinct_after_parquet_round_trip(
    spark, tmp_path
):
    categories = [
        None,
        "null",
        "",
        "a",
        "A",
        "a_2",
        "a.b",
        "a`b",
        "key",
        "Total",
        "İ",
        "i",
        "ı",
    ]
    pairs = [
        ("u", category) for n, category in enumerate(categories) for _ in range(n + 1)
    ]
    df = spark.createDataFrame(
        [*pairs, (None, "guests only")], "key string, kind string"
    )
    pivot_counts(df, "key", "kind", "total").write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))

    assert {get_category_columns(wide_df)[value] for value in (None, "a", "a.b")} == {
        "null",
        "a",
        "a.b",
    }
    counts = Counter(category for _, category in pairs)
    expected = [
        ("u", len(pairs), value, counts[value])
        for value in [*categories, "guests only"]
    ]
    assert_same_rows(unpivot_counts(wide_df, "kind", "count"), expected)


def test_pivot_rejects_more_categories_than_pivot_max_values(spark):
    df = spark.range(5).selectExpr("'u' AS key", "CAST(id AS string) AS kind")
    conf_override = overriding(spark, "spark.sql.pivotMaxValues", "4")
    with conf_override, pytest.raises(ValueError, match="kind"):
        pivot_counts(df, "key", "kind", "total")


@pytest.mark.parametrize(
    ("values", "center", "kept", "outliers"),
    [
        ([1, 2, 3], "zero", [1, 2], [3]),
        ([1, 1, 1, 2, 50], "zero", [1, 1, 1, 2], [50]),
        ([60, 65, 70], "zero", [], [60, 65, 70]),
        ([60, 65, 70], "mean", [60, 65, 70], []),
        ([10**15] * 3, "mean", [10**15] * 3, []),
        ([5], "mean", [], []),
    ],
)
def test_outlier_thresholds(spark, values, center, kept, outliers):
    split = split_outliers(numbers(spark, values), ["n"], center=center)
    assert sorted(row.n for row in split.kept.collect()) == kept
    assert sorted(row.n for row in split.outliers.collect()) == outliers


def test_describe_matches_pandas(spark):
    values = [0, 0, 1, 2, 2, 7, 40, 41]
    summary = describe_features(numbers(spark, values), ["n"]).first()
    assert list(summary[1:]) == pytest.approx(pd.Series(values).describe().tolist())


@pytest.mark.parametrize("values", [[1, 1, 2, 9, 17, 33], [4, 4]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=8)
    expected = zip(range(8), edges, edges[1:], counts)
    assert_same_rows(histogram(numbers(spark, values), "n", 8), expected)


def test_median_is_exact_for_groups_of_any_size(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.choice([2.0, rng.uniform(-5, 20)]) for _ in range(size)]
        for key, size in zip([None, *"abcdefg"], [1, 2, 3, 4, 5, 6, 100, 101])
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, x double")
    median_df = exact_median(df, ["key"], "x", step=3)
    assert_same_rows(
        median_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(500).select(F.hash("id").alias("key"))
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_rows = number_rows(df, [desc("key")], "number").collect()
    keys = sorted((row.key for row in df.collect()), reverse=True)
    assert [tuple(row) for row in numbered_rows] == list(enumerate(keys, start=1))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(100)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_similarity_is_exact_with_high_degree_members(spark):
    rng = random.Random(3)
    sizes = [300, 280, 150, 150, *(rng.randint(1, 8) for _ in range(120))]
    items_by_member = [rng.sample(range(300), size) for size in sizes]
    edges = [
        (member, item) for member, items in enumerate(items_by_member) for item in items
    ]
    members_by_item = defaultdict(set)
    for member, item in edges:
        members_by_item[item].add(member)
    expected = [
        (item_a, item_b, len(a & b), len(a & b) / len(a | b))
        for (item_a, a), (item_b, b) in itertools.permutations(
            members_by_item.items(), 2
        )
        if len(a & b) >= 2
    ]
    edges_df = spark.createDataFrame(edges, "m int, i int")
    expected_top = []
    assert_same_rows(find_similar_items(edges_df), expected)
    sorted_pairs = sorted(expected, key=lambda pair: (pair[0], -pair[3], pair[1]))
    for item, pairs in itertools.groupby(sorted_pairs, key=lambda pair: pair[0]):
        expected_top += [
            (item, rank, *pair[1:]) for rank, pair in zip(range(1, 6), pairs)
        ]
    assert_same_rows(find_similar_items(edges_df, best=5), expected_top)


def test_high_degree_member_generates_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_count_pairs = similarity._count_pairs

    def count_pairs_spy(*args):
        candidate_dfs.append(original_count_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_count_pairs", count_pairs_spy)
    items_df = spark.range(20_000)
    edges_df = items_df.selectExpr("-1", "id").union(
        items_df.selectExpr("id div 2", "id")
    )
    result_df = find_similar_items(edges_df).groupBy("shared", "similarity").count()
    assert_same_rows(result_df, [(2, 1.0, 20_000)])
    assert candidate_dfs[0].count() == 10_000
