"""Tests for TokenLedger: per-batch totals against a full recount, idempotency and retries."""

import os
import random
from collections import Counter

import pytest
import tokenizers

from studylake.llm.bpe.vocabulary import DEFAULT_TOKENIZER_FILE, load_tokenizer
from studylake.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from studylake.sources.files import Files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA).selectExpr(
        "*", "9 AS n_documents"
    )


def collect_totals(ledger, after_batch=None):
    return {row[:3]: row[3:] for row in ledger.totals(after_batch).collect()}


def test_token_counts_match_hugging_face_tokenizer(spark):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    rows = collect_by_id(
        count_tokens(
            create_documents_df(spark, texts).selectExpr("*", "'old' AS n_tokens"),
            load_tokenizer(),
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].n_tokens == len(hf_tokenizer.encode(text or "").ids)
    assert rows[0].tokenizer_version.startswith("byte_bpe_50k@")


def test_totals_match_full_recount_after_each_batch(ledger, counts):
    rng, corpus, expected_totals = random.Random(1), [], []

    def generate_rows(n_rows):
        choices = (["web", None], ["en", None], ["v1", "v2"], [None, 0, 7, 2**40])
        return [tuple(map(rng.choice, choices)) for _ in range(n_rows)]

    for batch in range(4):
        rng.shuffle(corpus)
        deleted = corpus[:8]
        before_update = corpus[8:14]
        inserted = generate_rows(20)
        after_update = generate_rows(len(before_update))
        corpus = corpus[14:] + after_update + inserted
        deltas_df = build_insert_deltas(counts(*inserted)).union(
            build_delete_deltas(counts(*deleted))
        )
        assert ledger.commit(
            f"day/{batch}*",
            deltas_df.union(
                build_update_deltas(counts(*before_update), counts(*after_update))
            ),
        )
        document_counts = Counter(row[:3] for row in corpus)
        expected_totals.append(
            {
                key: (n, sum(row[3] or 0 for row in corpus if row[:3] == key))
                for key, n in document_counts.items()
            }
        )
        assert collect_totals(ledger) == expected_totals[-1]
    assert collect_totals(ledger, "day/1*") == expected_totals[1]


def test_commit_is_idempotent_and_rejects_conflicting_batch_id(ledger, counts):
    first = ("web", "en", "v1", 5)
    second = ("web", "en", "v1", 6)
    assert ledger.commit("a", build_insert_deltas(counts(first, second)))
    assert ledger.commit("b+a", build_delete_deltas(counts(first)))
    assert not ledger.commit("a", build_insert_deltas(counts(second, first)))
    with pytest.raises(ValueError, match="other changes"):
        ledger.commit("a", build_insert_deltas(counts(first)))
    assert collect_totals(ledger) == {first[:3]: (1, 6)}


def test_handles_empty_ledgers_batches_and_groups(ledger, counts):
    row = (None, None, None, 3)
    assert collect_totals(ledger) == {}
    assert ledger.commit("nothing", build_insert_deltas(counts()))
    assert not ledger.commit("nothing", build_insert_deltas(counts()))
    ledger.commit("in", build_insert_deltas(counts(row)))
    ledger.commit("out", build_delete_deltas(counts(row)))
    with pytest.raises(ValueError, match="never counted"):
        ledger.commit("again", build_delete_deltas(counts(row)))
    assert collect_totals(ledger) == {}


def test_commit_that_fails_before_log_write_can_be_retried(ledger, counts, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 5)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "move", raise_os_error)
        ledger.commit("a", deltas_df)
    assert collect_totals(ledger) == {}
    assert ledger.commit("a", deltas_df)
    assert collect_totals(ledger) == {("web", "en", "v1"): (1, 5)}
