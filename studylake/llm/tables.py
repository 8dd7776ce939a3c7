"""Schemas and readers for the corpus tables, each stored in a folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(folder, "documents"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(folder, "pages"))
