"""Text file reader and utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.operators.records import PAYLOAD

# Renames are I/O-bound, and object stores implement them as copies.
_CONCURRENT_MOVES = 32


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read the lines of a file or directory into the ``payload`` column.

    With ``whole_files``, each file becomes a single row, as required for pretty-printed JSON.
    """
    text = spark.read.text(path, wholetext=whole_files, lineSep="\n")
    return text.select(col("value").alias(PAYLOAD))


class Files:
    """A Hadoop FileSystem wrapper for listing, moving and marker file operations on local, HDFS
    and object-store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to ``directory``."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, source: str, target: str, names: Iterable[str]) -> None:
        """Move the given relative paths from ``source`` to ``target`` concurrently."""
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{target}/{name}"),
                    names,
                )
            )

    def read_note(self, path: str) -> str:
        """Return the text of a small marker file, or an empty string if it does not exist."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return b""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with the scheme and host of the file system that Spark would use."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def write_note(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` and delete it on success. It is kept on
        failure, since recovery may need its contents."""
        path = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        yield path
        fs.delete(hadoop_path, True)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a staging path that replaces ``path`` if the block succeeds.

        Existing data is moved to a sibling ``_replaced`` directory, which the caller must clean up.
        """
        parent, _, name = self.qualified(path).rpartition("/")
        run_id = uuid.uuid4().hex
        staging_dir = f"{parent}/_draft-{run_id}"
        backup = f"{parent}/_replaced/{name}-{run_id}"
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield f"{staging_dir}/{name}"
            if self.exists(path):
                self.move(path, backup)
            self.move(f"{staging_dir}/{name}", path)
        except BaseException:
            if self.exists(backup) and not self.exists(path):
                self.move(backup, path)
            raise
        finally:
            fs.delete(hadoop_path, True)
