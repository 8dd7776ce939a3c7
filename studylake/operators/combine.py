"""Helpers to union DataFrames and create small or empty ones for job reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of ``createDataFrame``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = array(*(struct(*map(lit, row)).cast(struct_type) for row in rows))
    return spark.tvf.inline(records.cast(ArrayType(struct_type)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return create_literal_df(spark, [], schema).limit(0)
