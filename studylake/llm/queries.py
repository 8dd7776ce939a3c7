"""Queries that apply the corpus operators to a folder's full ``documents`` and ``pages`` tables."""

import hashlib
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from studylake.llm.bpe.codec import decode_ids, encode_texts
from studylake.llm.bpe.vocabulary import load_tokenizer
from studylake.llm.columns import text_or_empty, word_count
from studylake.llm.html.extraction import extract_main_text
from studylake.llm.jaccard.join import JaccardJoin
from studylake.llm.mixing import Mixture
from studylake.llm.pii.detection import detect_pii, train_classifier
from studylake.llm.pii.patterns import BASE_KINDS
from studylake.llm.quality import evaluate_quality
from studylake.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from studylake.llm.tables import read_documents, read_pages
from studylake.llm.tasks import add_columns
from studylake.llm.warc.archives import write_archives
from studylake.llm.warc.index import build_capture_index
from studylake.workspace import materialize, new_temp_path


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document. Returns counts and a digest of the rule-based spans, plus all
    spans as ``kind:start:end``, including those from a classifier trained on the corpus.
    """
    documents = read_documents(spark, folder).select("doc_id", "text")
    detections = detect_pii(documents, train_classifier(documents))
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, crawled_at: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Archive the pages as one crawl with deduplicated payloads, then index the archives. Returns
    each page's record as read back, with its index position and per-URL capture number.
    """
    archive_path = new_temp_path(spark, "archives")
    write_archives(read_pages(spark, folder), archive_path, crawled_at)
    return build_capture_index(spark, archive_path).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *(
            "url_key",
            "timestamp",
            "position",
            "capture_number",
            "file",
            "offset",
            "length",
        ),
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, threshold: float = 0.75
) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its connected component
    of near-duplicates."""
    return JaccardJoin(threshold).components(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Plan how many words to sample from each document for a mixture 1.5 times the corpus size.
    Source weights cycle through 3, 1 and 2, and each source is capped at two epochs."""
    n_words = word_count(text_or_empty("text")).alias("words")
    sizes = materialize(
        read_documents(spark, folder).select("doc_id", "source", n_words)
    )
    plan = Mixture(seed=seed, tokens="words").plan(sizes)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts with its quality rule results."""
    return evaluate_quality(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("broken_rules", ",").alias("broken_rules")),
    )


def repeated_passages(
    spark: SparkSession, folder: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_passages(documents, window).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = extract_main_text(read_pages(spark, folder))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document. Returns its token count and digests of the token ids (as
    little-endian 32-bit integers) and the decoded text."""
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def round_trip(texts: pa.Array) -> list:
        encoded = encode_texts(tokenizer.value, texts)
        decoded = decode_ids(tokenizer.value, encoded)
        return [
            encoded.value_lengths(),
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in encoded
            ],
            [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
        ]

    documents = read_documents(spark, folder).select("doc_id", "text")
    result_ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_columns(documents, "text", round_trip, result_ddl, keep_source=False)
