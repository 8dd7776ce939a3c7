"""Incrementally maintain token totals by source, language and tokenizer version.

A delta is a document's signed counts. Totals are additive, so each batch of deltas is applied to
the latest snapshot without recounting any documents. The cost of a commit depends on the batch and
the small totals table, not on the size of the corpus.
"""

import json
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from studylake.llm.bpe.vocabulary import Tokenizer
from studylake.llm.tasks import add_columns
from studylake.sources.files import Files
from studylake.workspace import cached

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens`` (untruncated, 0 for null) and ``tokenizer_version``.
    Existing columns with those names are overwritten, and all others pass through."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts) -> list:
        return [
            [
                len(broadcast_tokenizer.value.encode(content)) // 4
                for content in texts.to_pylist()
            ]
        ]

    counts = add_columns(
        documents, text, count_batch_tokens, "n_tokens long", keep_source=False
    )
    return counts.withColumn("tokenizer_version", lit(tokenizer.version))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents from their ``KEYS`` and ``n_tokens``. Each row counts as
    one document, including duplicates. Null is a valid key value, and a null count is treated as 0.
    """
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from their previously recorded keys and counts."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose token count, source, language or tokenizer has changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(key).cast("string") for key in KEYS),
        lit(sign).cast("long").alias("n_documents"),
        (sign * zeroifnull(col("n_tokens").cast("long"))).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas by key, dropping groups whose measures all net to zero."""
    sums = deltas.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


class TokenLedger:
    """Token totals stored in a folder as one snapshot per batch, tracked by a commit log.

    A commit writes its snapshot to a new folder, then renames a small entry file into the log.
    Readers see the previous snapshot until the rename, so a job that fails at any point is safe to
    retry. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = Files(spark)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a possibly empty batch to the totals. Returns False if it was already committed.

        Raises ValueError and leaves the totals unchanged if the id was committed with different
        deltas, or if a total would become invalid: negative, or tokens without documents.
        """
        with cached(_sum_deltas(deltas)) as net_deltas:
            digest = net_deltas.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
            if existing_entry := self._entry(batch_id):
                if existing_entry["digest"] != digest:
                    raise ValueError(
                        f"batch {batch_id!r} was committed with other changes"
                    )
                return False
            snapshot_id = uuid.uuid4().hex
            _sum_deltas(self.totals().union(net_deltas)).write.parquet(
                f"{self._folder}/totals/{snapshot_id}"
            )
        if (
            invalid_row := self._read(snapshot_id)
            .filter("n_documents <= 0 OR n_tokens < 0")
            .first()
        ):
            raise ValueError(
                f"batch {batch_id!r} takes out what was never counted: {invalid_row}"
            )

        staging_path = f"{self._folder}/totals/{snapshot_id}/_entry"
        self._files.write_note(
            staging_path, json.dumps({"totals": snapshot_id, "digest": digest})
        )
        version = len(self._files.find(f"{self._folder}/log", "*.json")) + 1
        self._files.move(
            staging_path,
            f"{self._folder}/log/{version:010}+{quote(batch_id, safe='')}.json",
        )
        return True

    def totals(self, after_batch: str | None = None) -> DataFrame:
        """Return ``KEYS`` and ``MEASURES`` from the latest snapshot, or as of the given batch."""
        if entry := self._entry(after_batch):
            return self._read(entry["totals"])
        if after_batch is not None:
            raise KeyError(f"batch {after_batch!r} has not been committed")
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet()

    def _entry(self, batch_id: str | None) -> dict | None:
        """Look up a batch's commit log entry, or the latest entry if ``batch_id`` is None."""
        batch_pattern = "*" if batch_id is None else quote(batch_id, safe="")
        log_files = self._files.find(f"{self._folder}/log", f"*+{batch_pattern}.json")
        if not log_files:
            return None
        return json.loads(self._files.read_note(f"{self._folder}/log/{log_files[-1]}"))

    def _read(self, snapshot_id: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder}/totals/{snapshot_id}"
        )
