"""Helpers for building small, synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq

from studylake.llm.tables import DOCUMENTS_SCHEMA

FUNCTION_WORDS = "the of and to in is that for".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(seed)

    def generate_word(index):
        stem = "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        separator = ".\n" if index % 31 == 30 else " "
        return (rng.choice(FUNCTION_WORDS) if index % 4 == 1 else stem) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def mutate_text(text, seed, num_changes):
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\x00b c\x00 \x00",
    "no\xa0break em space line end next\x85line file\x1cseparator",
    "ÉCOLE école İstanbul ß 漢字かな 😀👩‍👩‍👧 é",
    "again " * 45,
    "x" * 70_000,
    "line one\nline one\n\n \nline one\r\nline one",
]


def create_documents_df(spark, texts, num_partitions=3):
    """Create a shuffled ``documents`` DataFrame, using each text's index as its ID."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
