"""Tests for word hashing, batch slicing and duplicate key detection."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from studylake.llm.repeats import (
    find_duplicates_after_first,
    find_all_duplicates,
    surplus,
)
from studylake.llm.tasks import slice_batches
from studylake.llm.words import WordBatch
from studylake.session import overriding
from tests.llm.corpus import split_words


@given(
    st.lists(
        st.text("ab \t\n\x0b\x1c\x00é😀", max_size=60) | st.text("a ", max_size=90)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = WordBatch.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * pos + "b" + "a" * (49 - pos) for pos in range(50)]
    assert len(set(WordBatch.of(pa.array(texts)).hashes())) == 50


def test_slice_batches_preserves_rows_and_limits_slice_size():
    batch = pa.record_batch(
        {"text": ["x" * 300_000] * 40 + [None, "y" * 5_000_000, ""]}
    )
    slices = list(slice_batches(iter([batch.slice(0, 0), batch]), "text"))
    assert pa.concat_batches(slices) == batch
    assert max(map(len, slices)) <= 8


def test_surplus_flags_only_occurrences_after_the_second():
    keys = np.array([5, 5, 7, 5, 5, 7])
    checks = np.array([0, 0, 0, 0, 1, 0])
    assert surplus(keys).tolist() == [False, False, False, True, True, False]
    assert surplus(keys, checks).tolist() == [False, False, False, True, False, False]


def test_finds_duplicates_across_batches_without_hot_key_skew(spark):
    keys = np.random.default_rng(1).integers(0, 900, 900) * (np.arange(900) % 3 > 0)
    rows = list(zip(keys.tolist(), range(900), surplus(keys).tolist()))
    df = spark.createDataFrame(rows, "key long, place long, surplus boolean")
    counts = Counter(keys.tolist())
    first_positions = {key: pos for key, pos, _ in reversed(rows)}
    with (
        overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
        overriding(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        duplicates = (
            find_all_duplicates(df, "key")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
        after_first = find_duplicates_after_first(df, ["key"], ["place"]).collect()
    assert sorted(row.place for row in duplicates) == [
        pos for key, pos, _ in rows if counts[key] > 1
    ]
    assert sorted(row.place for row in after_first) == [
        pos for key, pos, _ in rows if first_positions[key] < pos
    ]
    assert (
        max(Counter(row.task for row in duplicates if row.key == 0).values())
        < counts[0] / 2
    )
