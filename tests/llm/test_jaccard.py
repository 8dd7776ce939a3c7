"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from studylake.llm.jaccard.join import JaccardJoin
from studylake.llm.jaccard.sketches import ShingleSets
from studylake.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    mutate_text,
    generate_text,
    read_texts,
    split_words,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent):
    return {
        (left_id, right_id): overlap / (len(left) + len(right) - overlap)
        for (left_id, left), (right_id, right) in combinations(sorted(sets.items()), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    }


def reference_components(texts, percent=75, width=5):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id in brute_force_similar_pairs(sets, percent):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    }


def as_tuples(components_df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(components_df).items()}


def generate_near_duplicates(seed, length, n_copies, max_edits):
    return [
        mutate_text(generate_text(seed, length), f"{seed} {i}", i % (max_edits + 1))
        for i in range(n_copies)
    ]


def make_shingle_sets(*hash_sets):
    hashes = [np.sort(np.array(list(hash_set), np.uint64)) for hash_set in hash_sets]
    return ShingleSets(np.concatenate(hashes), np.cumsum([0, *map(len, hashes)]))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("hash_bits", [64, 60, 20])
def test_sets_at_threshold_pass_block_and_sketch_filters(threshold, hash_bits):
    """Low hash_bits values cover the worst case, where all shingles hash to the first blocks."""
    rng = random.Random(1)
    for union_size in [*range(1, 140), 511, 512, 683, 5000]:
        hashes = list({rng.getrandbits(hash_bits) for _ in range(union_size)})
        n_differing = int(len(hashes) * (1 - threshold))
        for n_left_only in {0, n_differing // 2}:
            sets = make_shingle_sets(
                hashes[:n_left_only] + hashes[n_differing:], hashes[n_left_only:]
            )
            keys, rows, _, spare_counts = map(
                np.concatenate, zip(*sets.blocks(threshold))
            )
            is_shared = np.isin(keys, np.intersect1d(keys[rows == 0], keys[rows == 1]))
            bands = np.concatenate([blocks.band for blocks in sets.blocks(threshold)])
            is_shared_in_band = is_shared & (
                bands == int(sets.sizes.min()).bit_length()
            )
            assert is_shared_in_band.sum() // 2 > spare_counts[is_shared_in_band].max()
            left_sketch, right_sketch = sets.folded_sketches()
            assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= n_differing


def test_prefixes_match_at_threshold_but_not_below(spark):
    texts = []
    for size in (4, 8, 16, 20, 64, 84, 128, 340, 40_000):
        for overlap in (size * 3 // 4, size * 3 // 4 - 1):
            words = split_words(generate_text(f"{size} {overlap}", size + 4))
            texts += [" ".join(words), " ".join(words[: overlap + 4]).upper()]
    expected = reference_components(
        dict(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    )
    assert [expected[doc_id][2] for doc_id in range(4)] == [0, 0, 2, 3]
    components_df = JaccardJoin().components(
        create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS * 2])
    )
    assert as_tuples(components_df) == expected


@pytest.mark.parametrize("lot_documents", [3, 512])
def test_large_clusters_and_boilerplate_match_reference_at_any_batch_size(
    spark, lot_documents
):
    chain_words = split_words(generate_text("chain", 400))
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    boilerplate_texts = [
        f"{generate_text('frame', 60)} {generate_text(seed, seed % 30)}"
        for seed in range(90)
    ]
    texts = [
        *generate_near_duplicates(1, 150, 120, 12),
        *chain_texts,
        *boilerplate_texts,
        *[generate_text(2, 40)] * 300,
    ]
    random.Random(3).shuffle(texts)
    components_df = JaccardJoin(lot_documents=lot_documents).components(
        create_documents_df(spark, texts)
    )
    assert as_tuples(components_df) == reference_components(dict(enumerate(texts)))


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_links_returns_all_similar_pairs_of_distinct_sets(spark, percent, width):
    texts = [
        *generate_near_duplicates(1, 80, 40, 9),
        *generate_near_duplicates(2, 9, 12, 2),
        None,
        "",
    ]
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    representatives = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    join = JaccardJoin(percent / 100, width, lot_documents=8)
    members_df, pairs_df = join.links(create_documents_df(spark, texts))
    assert {
        row.doc_id: row.representative_id for row in members_df.collect()
    } == representatives
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}, percent
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (None, text_a),
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
        (3, None),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    colliding_df = documents_df.selectExpr(
        "*", "'mine' AS component_id", "map(1, 2) AS place"
    )
    actual = (
        JaccardJoin()
        .components(colliding_df)
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {
        (None, None): 2,
        (5, 5): 2,
        (7, 5): 2,
        (9, 5): 1,
        (3, 3): 1,
    }
    deduplicated_df = JaccardJoin().deduplicate(colliding_df)
    assert deduplicated_df.columns == colliding_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        None: 2,
        5: 1,
        3: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_matches_reference_on_corpus(spark, generated_tables):
    expected = reference_components(read_texts(generated_tables))
    assert as_tuples(near_duplicate_groups(spark, generated_tables)) == expected
