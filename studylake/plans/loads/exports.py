"""Validate and read archived exports. An export consists of all lines for one dataset and export
date. A single invalid line causes the whole export to be rejected."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    every,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from studylake import feeds
from studylake.functions.columns import normalize_column_names
from studylake.operators.combine import union_all
from studylake.operators.records import (
    PAYLOAD,
    DeclaredSchema,
    explode_array_records,
    parse_arrays,
)
from studylake.workspace import checkpoint


def filter_datasets(export_lines: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Filter export lines to the given datasets."""
    return export_lines.filter(col("dataset").isin(*datasets))


def get_accepted_dates(
    export_lines: DataFrame, dataset: str, after: date | None = None
) -> list[date]:
    """Return the dates of a dataset's exports that have no invalid lines, oldest first."""
    lines = filter_datasets(export_lines, [dataset])
    if after is not None:
        lines = lines.filter(col("export_date") > after)
    parsed_df = parse_arrays(
        lines, feeds.EXPORTS[dataset].for_validation(), keep=["export_date"]
    )
    validation_results = parsed_df.groupBy("export_date").agg(
        every(col("records").isNotNull())
    )
    return sorted(
        export_date
        for export_date, is_accepted in validation_results.collect()
        if is_accepted
    )


def compute_export_fingerprint(
    export_lines: DataFrame, dataset: str, export_date: date
) -> str:
    """Return an export's date and payload checksum, to distinguish it from a corrected version."""
    lines = filter_datasets(export_lines, [dataset]).filter(
        col("export_date") == export_date
    )
    checksum = lines.agg(F.sum(xxhash64(PAYLOAD).cast("decimal(20, 0)"))).first()[0]
    return f"{export_date} {checksum}"


def parse_export_records(
    export_lines: DataFrame,
    dataset: str,
    export_dates: Sequence[date],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the given exports into records with their stored column names and ``export_date``.
    Only the JSON keys in ``fields`` are read, or all declared keys if it is empty."""
    schema = feeds.EXPORTS[dataset].only(*fields) if fields else feeds.EXPORTS[dataset]
    lines = filter_datasets(export_lines, [dataset]).filter(
        col("export_date").isin(*export_dates)
    )
    records = explode_array_records(lines, schema, keep=["export_date"])
    return normalize_column_names(records, schema.stored_names)


def audit_exports(
    sources: Mapping[str, tuple[DataFrame, DeclaredSchema]], bad_lines_path: str
) -> DataFrame:
    """Report each export's size, whether it is accepted, and whether it is the latest accepted.

    Args:
        sources: Maps each source table name to its lines and the schema to validate them against.
        bad_lines_path: A new directory where invalid lines are quarantined for inspection.
    """
    export_keys = ["source_table", "dataset", "export_date"]
    is_invalid = col("records").isNull()
    validation_results = checkpoint(
        union_all(
            parse_arrays(lines, schema.for_validation(), keep=lines.columns).select(
                lit(name).alias("source_table"),
                "dataset",
                "export_date",
                "line_id",
                array_size("records").alias("records"),
                when(is_invalid, col(PAYLOAD)).alias(PAYLOAD),
            )
            for name, (lines, schema) in sources.items()
        )
    )
    validation_results.filter(is_invalid).drop("records").write.parquet(bad_lines_path)

    export_stats = validation_results.groupBy(*export_keys).agg(
        count(lit(1)).alias("line_count"),
        count_if(is_invalid).alias("bad_lines"),
        zeroifnull(F.sum("records")).alias("record_count"),
        every(~is_invalid).alias("accepted"),
    )
    accepted_date = when(col("accepted"), col("export_date"))
    latest_accepted_date = F.max(accepted_date).over(
        Window.partitionBy("source_table", "dataset")
    )
    return export_stats.withColumn(
        "is_current", col("export_date").eqNullSafe(latest_accepted_date)
    )
