"""Run Python functions on the executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.llm.columns import columns_except, text_or_empty, unique_column_name
from studylake.sources.files import Files
from studylake.workspace import get_shared_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 20x the memory of the text, so Spark's batches are split further.
_SLICE_BYTES = 2 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library into the shared folder and make it importable on the executors."""
    fs = Files(spark)
    path = f"{get_shared_folder(spark)}/studylake-code.zip"
    if fs.exists(path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("studylake"), "studylake"
        ):
            archive.writestr(name, source)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a list of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(batches: Batches, column_name: str) -> Batches:
    """Split batches at row boundaries to limit the size of a text or list column in each slice."""
    for batch in filter(len, batches):
        values = batch[column_name]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def add_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep_source: bool = True,
) -> DataFrame:
    """Apply ``func`` to ``source_col`` and append its output columns, declared in ``result_ddl``.

    Existing columns with the same names are overwritten. Null text is passed as an empty string.
    """
    result_schema = StructType.fromDDL(result_ddl)
    input_col = unique_column_name(df, "argument")
    is_array = dict(df.dtypes).get(source_col, "").startswith("array")
    input_expr = df[source_col] if is_array else text_or_empty(source_col)
    excluded_cols = (
        result_schema.names if keep_source else [*result_schema.names, source_col]
    )
    input_df = df.select(
        *columns_except(df, excluded_cols), input_expr.alias(input_col)
    )

    def append_results(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, input_col):
            yield [*batch.columns[:-1], *func(batch[input_col])]

    return map_batches(
        input_df,
        append_results,
        StructType(input_df.schema.fields[:-1] + result_schema.fields),
    )
