"""Job run metrics, stored as JSON alongside the job's output."""

import json
import logging
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession

from studylake.sources.files import Files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reports:
    """Stores run reports in ``<folder>/_reports/<name>/*.json``, which data readers ignore."""

    spark: SparkSession
    folder: str

    def add(self, name: str, **metrics: object) -> None:
        """Log a run's metrics and append them to the report history."""
        text = json.dumps(metrics, default=str)
        log.info("%s: %s", name, text)
        Files(self.spark).write_note(
            f"{self.folder}/_reports/{name}/{time.time_ns()}.json", text
        )

    def read(self, name: str) -> list[dict]:
        """Return the metrics of each run, oldest first."""
        fs = Files(self.spark)
        path = f"{self.folder}/_reports/{name}"
        return [
            json.loads(fs.read_note(f"{path}/{filename}"))
            for filename in fs.find(path, "*.json")
        ]
