"""Table snapshots, stored by run date under ``<root>/<name>/YYYY/MM/DD``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.files import Files


def dated_path(folder: str, run_date: date) -> str:
    return f"{folder}/{run_date.isoformat().replace('-', '/')}"


@dataclass(frozen=True)
class SnapshotStore:
    """Reads and writes the snapshots of one table."""

    spark: SparkSession
    root: str
    name: str

    def path(self, run_date: date) -> str:
        return dated_path(f"{self.root}/{self.name}", run_date)

    def dates(self) -> list[date]:
        """Return the run dates that have a complete snapshot, oldest first."""
        markers = Files(self.spark).find(
            f"{self.root}/{self.name}", "[0-9]*/[0-9]*/[0-9]*/_SUCCESS"
        )
        return [date(*map(int, marker.split("/")[:3])) for marker in markers]

    def read(self, run_date: date) -> DataFrame:
        return self.spark.read.parquet(self.path(run_date))

    def note(self, run_date: date) -> str:
        """Return the metadata note stored with a snapshot."""
        return Files(self.spark).read_note(f"{self.path(run_date)}/_note")

    def write(
        self,
        df: DataFrame,
        run_date: date,
        max_files: int | None = None,
        note: str = "",
    ) -> DataFrame:
        """Overwrite only the snapshot for ``run_date`` and return the stored data. A failed write
        leaves the existing snapshot unchanged.

        ``max_files`` limits the number of write tasks without reducing upstream parallelism. If
        omitted, the number of files depends on the data size.
        """
        fs, path = Files(self.spark), self.path(run_date)
        with fs.replacing(path) as staging_path:
            (df if max_files is None else df.repartition(max_files)).write.parquet(
                staging_path
            )
            if note:
                fs.write_note(f"{staging_path}/_note", note)
        return self.spark.read.schema(df.schema).parquet(path)
