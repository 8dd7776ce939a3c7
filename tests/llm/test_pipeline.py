"""Tests for the corpus pipeline stages on synthetic documents. The email address is fictitious."""

from collections import Counter

import pytest

import corpus_pipeline
from studylake.llm.bpe.codec import decode
from studylake.llm.bpe.vocabulary import load_tokenizer
from studylake.llm.tables import DOCUMENTS_SCHEMA
from studylake.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def after(spark):
    """Return the output DataFrame of each stage, keyed by stage name."""
    rows = [
        (doc_id, generate_text(doc_id, 60 + doc_id), "en", f"s{doc_id % 3}", 0)
        for doc_id in range(60)
    ]
    rows += [
        (100, generate_text(0, 60), None, None, None),
        (101, mutate_text(generate_text(59, 119), 0, 1), "en", "s0", 0),
        (102, "spam " * 80, "en", "s0", 0),
        (103, None, None, None, None),
        (104, f"{generate_text(104, 50)} someone@example.org", "en", None, 0),
        (None, generate_text(105, 30_000), "en", "s2", 0),
        rows[5],
    ]
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS kept", "3 AS id"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = df
        df = materialize(stage(spark, df, ""))
        assert df.dtypes[: len(input_df.columns)] == input_df.dtypes
        results[name] = df
    return results


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_drops_only_low_quality_and_duplicate_documents(after):
    assert count_doc_ids(after["quality_rules"]) == Counter(
        [*range(60), 5, 100, 101, 104, None]
    )
    assert count_doc_ids(after["near_duplicates"]) == Counter([*range(60), 104, None])


def test_redacts_only_pii(after):
    original_texts = {
        row.doc_id: row.text for row in after["near_duplicates"].collect()
    }
    rows = after["personal_data"].collect()
    assert {row.doc_id: row.text for row in rows} == original_texts | {
        104: f"{generate_text(104, 50)} [EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_upsamples_documents_and_encodes_every_row(after):
    assert max(count_doc_ids(after["source_mix"]).values()) == 2
    assert count_doc_ids(after["bpe_encoding"]) == count_doc_ids(after["source_mix"])
    rows = decode(after["bpe_encoding"], load_tokenizer(), output="back").collect()
    assert all(
        row.back == row.text and row.n_tokens == len(row.token_ids) for row in rows
    )


@pytest.mark.parametrize("count", [0, 40])
def test_pipeline_runs_end_to_end(spark, tmp_path, count):
    documents_df = create_documents_df(
        spark, [generate_text(seed, 50) for seed in range(count)] * 2
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(len(split_words(row.text)) for row in rows) == count * 75
