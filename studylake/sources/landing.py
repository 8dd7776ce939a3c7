"""Landing folders for source files, and helpers to restore them from archived lines."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from studylake.operators.records import PAYLOAD
from studylake.sources.files import Files


def payload_as_single_line() -> Column:
    """Format an archived payload as a single line of text. Embedded line feeds are replaced with
    carriage returns, which are equivalent in JSON and do not terminate the line."""
    return replace(PAYLOAD, lit("\n"), lit("\r")).alias(PAYLOAD)


def restore_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines back to text files."""
    lines.select(payload_as_single_line()).write.text(folder)


@dataclass(frozen=True)
class ExportFolder:
    """Nightly exports, partitioned as ``<path>/dataset=<name>/export_date=<YYYY-MM-DD>``."""

    spark: SparkSession
    path: str

    def dates(self, dataset: str) -> list[date]:
        """Return the dataset's export dates, oldest first."""
        partitions = Files(self.spark).find(
            f"{self.path}/dataset={dataset}", "export_date=*"
        )
        return [
            date.fromisoformat(name.removeprefix("export_date=")) for name in partitions
        ]

    def export_path(self, dataset: str, export_date: date) -> str:
        return f"{self.path}/dataset={dataset}/export_date={export_date}"

    def restore(self, export_lines: DataFrame) -> None:
        """Write archived exports back to text files."""
        lines = export_lines.select("dataset", "export_date", payload_as_single_line())
        lines.write.partitionBy("dataset", "export_date").text(self.path)
