"""Tests for the base PII rules against reference regexes and the classifier on held-out texts.

All names, addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm.pii.detection import detect_pii, redact, train_classifier
from studylake.llm.pii.model import estimate_reliabilities
from studylake.llm.pii.patterns import find_base_spans, find_candidate_spans
from studylake.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_texts,
)


def luhn_sum(digits):
    return sum(
        int(d) if pos % 2 == 0 else int("0246813579"[int(d)])
        for pos, d in enumerate(digits[::-1])
    )


def reference_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and luhn_sum(extract_digits(value)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def planted(seed):
    """Return a text with one injected phrase and a list of its PII values (empty if none)."""
    rng = random.Random(seed)

    def generate_digits(length):
        return "".join(rng.choices("12345", k=length))

    name = " ".join(
        map(rng.choice, (["Alice", "Carlos", "Sophie"], ["Weber", "Quorn", "Smith"]))
    )
    cases = [
        ("please call", f"({generate_digits(3)}) 555-{generate_digits(4)}", True),
        ("", f"{generate_digits(3)}-555-{generate_digits(4)}", True),
        (
            "her SSN is",
            f"{generate_digits(3)}-{generate_digits(2)}-{generate_digits(4)}",
            True,
        ),
        ("api token:", f"{rng.getrandbits(160):040x}", True),
        ("write to", f"user{generate_digits(2)} [at] example [dot] com", True),
        ("IBAN", "DE89 3704 0044 0532 0130 00", True),
        ("amex", "3782 822463 10005", True),
        ("born on", f"19{generate_digits(2)}-03-1{generate_digits(1)}", True),
        ("lives at", f"{generate_digits(2)} Maple Street", True),
        ("said Dr.", name, True),
        ("met", name, True),
        ("see commit", f"{rng.getrandbits(160):040x}", False),
        ("order", generate_digits(9), False),
        ("", "9000000000000000", False),
        ("published on", f"19{generate_digits(2)}-03-1{generate_digits(1)}", False),
        ("from", f"19{generate_digits(2)}-20{generate_digits(2)}", False),
        ("visit", "Golden Gate", False),
        ("enter", "000-000-0000", False),
        ("under", "Creative Commons", False),
    ]
    prefix, value, is_pii = cases[seed % len(cases)]
    return (
        f"{generate_text(seed, 12)} {prefix} {value} {generate_text(-seed, 9)}",
        [value] * is_pii,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        create_documents_df(spark, [planted(seed)[0] for seed in range(850)])
    )


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é٣", "1", "0", "25", "256", "1.", "4111", " 1111", "b.c"]
        ),
        max_size=30,
    )
)
def test_base_rules_match_reference_regexes(fragments):
    assert find_base_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_base_rules_handle_edge_cases():
    text = (
        "😀 a@b.c_d@e.f@g.h @x.y@z.w 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.00255, 4111-1111 11111111,"
        " 4111111111111112, 7 4111111111111111, +1 (555) 010-0000, +1234567, +1234567890123456"
    )
    assert find_base_spans(text) == reference_spans(text)
    assert [span.kind for span in find_base_spans(text)] == [
        *["email"] * 3,
        *["ip"] * 3,
        "card",
        "phone",
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "Ab ", "a.", "1:", "a [at] "]
)
def test_scans_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + "@ 1"
    start_time = time.process_time()
    find_base_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 5


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(0)
    true_rates = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    labels = np.where(rng.random((40_000, 1)) < 0.5, 1, -1)
    noisy_labels = np.where(rng.random((40_000, 5)) < true_rates, labels, -labels)
    votes = noisy_labels * (rng.random((40_000, 5)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_rates = estimate_reliabilities(
        np.zeros(len(counts), int), patterns, counts
    )
    assert estimated_rates[0] == pytest.approx(true_rates, abs=0.02)


def test_held_out_precision_and_recall(spark, classifier):
    texts, pii_values = zip(*map(planted, range(1000, 1510)))
    rows = collect_by_id(detect_pii(create_documents_df(spark, texts), classifier))
    detected = {
        (doc_id, texts[doc_id][span.start : span.end])
        for doc_id, row in rows.items()
        for span in row.pii_spans
    }
    expected = {
        (doc_id, value) for doc_id, values in enumerate(pii_values) for value in values
    }
    assert len(detected & expected) >= 0.95 * len(expected)
    assert len(detected & expected) >= 0.97 * len(detected)


def test_training_is_independent_of_partitioning(spark, classifier):
    retrained = train_classifier(
        create_documents_df(spark, [planted(seed)[0] for seed in range(850)], 1)
    )
    assert (retrained.weights == classifier.weights).all()


def test_redaction_preserves_schema_and_non_pii_text(spark, classifier):
    long_text = generate_text(1, 60_000)
    redactions = {
        "é a@b.org, 10.0.0.1": "é [EMAIL], [IP]",
        "to 1.2.3.4@b.org.": "to [EMAIL].",
        f"{long_text} phone 202-555-0143": f"{long_text} phone [PHONE]",
    }
    texts = [*EDGE_CASE_TEXTS, *redactions, *redactions]
    documents_df = create_documents_df(spark, texts).selectExpr(
        "*", "NULL AS redacted", "1 AS pii_spans"
    )
    redacted_df = redact(documents_df, classifier)
    assert redacted_df.dtypes == documents_df.dtypes
    assert {doc_id: row.text for doc_id, row in collect_by_id(redacted_df).items()} == {
        doc_id: redactions.get(text, text) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(detect_pii(documents_df, classifier))[0].pii_spans == []


def test_classifier_trained_on_empty_input_falls_back_to_base_rules(spark):
    untrained = train_classifier(create_documents_df(spark, []))
    assert redact(create_documents_df(spark, []), untrained).collect() == []
    redacted_df = redact(create_documents_df(spark, ["Dr. Jane Doe, a@b.c"]), untrained)
    assert redacted_df.first().text == "Dr. Jane Doe, [EMAIL]"


def test_personal_data_matches_reference_on_corpus(spark, generated_tables):
    rows = collect_by_id(personal_data(spark, generated_tables))
    for doc_id, text in read_texts(generated_tables).items():
        row = rows[doc_id]
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
        api_keys = re.findall('token = "[0-9a-f]{40}"', text)
        assert row.spans.count("secret") >= len(api_keys) - row.n_card
