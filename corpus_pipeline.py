"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See each stage's underlying operator for how it
handles nulls, duplicate rows, very long texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from studylake.llm.bpe.codec import encode
from studylake.llm.bpe.vocabulary import load_tokenizer
from studylake.llm.jaccard.join import JaccardJoin
from studylake.llm.mixing import Mixture
from studylake.llm.pii.detection import redact, train_classifier
from studylake.llm.quality import filter_by_quality
from studylake.llm.tables import read_documents
from studylake.workspace import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping one row with the smallest ID per cluster. Rows with
    a null ID are always kept."""
    return JaccardJoin().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders using a classifier trained on the input documents, and
    recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact(docs, train_classifier(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5 times the input word count, with source weights cycling through 3, 1 and 2.
    Each document appears zero, one or two times and keeps its ID."""
    return Mixture().apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns, and verify that the IDs decode
    to the original text."""
    encoded_df = encode(docs, load_tokenizer(), verify=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's output is materialized
    as Parquet in the shared scratch directory and deleted once the next output is written.
    """
    with ScratchSpace(spark) as scratch:
        docs = source_df = read_documents(spark, sf_dir)
        for _, stage in STAGES:
            previous_df, docs = docs, scratch.write(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                scratch.drop(previous_df)
        return scratch.keep(docs)
