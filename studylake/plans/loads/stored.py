"""Read and restore database tables, mapping between the database's column names (the exports' JSON
keys) and the stored column names used by reports."""

from pyspark.sql import DataFrame, SparkSession

from studylake import feeds
from studylake.session import run_concurrently
from studylake.sources.database import Database, new_database
from studylake.sources.tables import read_table


def read_for_reports(database: Database, table: str) -> DataFrame:
    """Read a database table and rename its columns to their stored names."""
    return database.read(table).withColumnsRenamed(
        dict(feeds.EXPORTS[table].stored_names)
    )


def restore_database(spark: SparkSession, source_dir: str, *tables: str) -> Database:
    """Create a new database and load the given tables into it from ``source_dir``."""
    database = new_database(spark)

    def restore_table(table: str) -> None:
        column_mapping = {
            stored_name: json_key
            for json_key, stored_name in feeds.EXPORTS[table].stored_names.items()
        }
        database.replace(
            table,
            read_table(spark, source_dir, table).withColumnsRenamed(column_mapping),
        )

    run_concurrently(spark, restore_table, tables)
    return database
