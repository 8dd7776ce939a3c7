"""Write and read pages as ``.warc.gz`` files, deduplicating large payloads.

Tasks stream the files through PyArrow, so the folder can be on any file system that both PyArrow
and Spark can access.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sha2

from studylake.functions.columns import column
from studylake.llm.columns import text_or_empty
from studylake.llm.tasks import Batches, map_batches, slice_batches
from studylake.llm.warc.records import Record, read_records, url_key
from studylake.operators.skew import look_up
from studylake.sources.files import Files
from studylake.workspace import ScratchSpace

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1 << 30

# The first four columns form the index sort key and uniquely identify a record.
CAPTURES_SCHEMA = """
    url_key string, timestamp string, file string, offset long, length long, page_id long,
    url string, record_type string, payload_bytes long, payload_digest string, refers_to long
"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_BUFFER_BYTES = 1 << 20
_PAGES_PER_BATCH = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> int:
    """Write one WARC record per row to ``folder``, which must not exist, and return the count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, those with the largest id
    (including ties) are written as responses and the rest as revisit records. Null ids sort lowest.
    Null HTML becomes an empty payload, a null time becomes the Unix epoch, and a null URL is read
    back as null. Times are interpreted as UTC. Spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces a folder with no archives.
    """
    fs = Files(pages.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    fs.make_folder(folder)
    if isinstance(captured_at, datetime):
        captured_at = lit(captured_at.isoformat())
    captures = pages.select(
        column(page_id).cast("long").alias("page_id"),
        column(url).cast("string").alias("url"),
        captured_at.cast("timestamp_ntz").cast("string").alias("time"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))

    large_payloads = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    payload_stats = large_payloads.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        originals = scratch.write(payload_stats.filter("copies > 1"))
        with_originals = look_up(
            captures, originals, "content", weight="copies", spread_by="page_id"
        )
        sorted_df = with_originals.drop("copies").sortWithinPartitions(
            "page_id", "content", "url", "time"
        )
        write_partition = partial(_write_files, fs.qualified(folder), max_file_bytes)
        n_records = (
            map_batches(sorted_df, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    fs.write_note(f"{folder}/_SUCCESS", "")
    return n_records or 0


def _write_files(folder: str, max_file_bytes: int, batches: Batches) -> Iterator[list]:
    """Write each archive to a staging path and rename it when complete. Task retries produce the
    same file names and content, so executor loss causes no missing or duplicate records.
    """
    fs, path = _resolve_filesystem(folder)
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    gzip_members = (_build_record(**page).compressed() for page in pages)
    for file_index, first_member in enumerate(gzip_members):
        staging_path = f"{path}/_open-{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(staging_path, buffer_size=_BUFFER_BYTES) as stream:
            for member in chain([first_member], gzip_members):
                stream.write(member)
                n_records += 1
                if stream.tell() >= max_file_bytes:
                    break
        fs.move(
            staging_path,
            f"{path}/part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz",
        )
        yield [[n_records]]


def _build_record(
    page_id: int | None,
    url: str | None,
    time: str | None,
    payload: bytes,
    content: str,
    original: int | None,
) -> Record:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {content}').urn}>"

    is_revisit = original not in (None, page_id)
    target_uri = (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": f"{(time or '1970-01-01 00:00:00').replace(' ', 'T')}Z",
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-Id": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "Refers-To-Page-Id": original,
        }
    return Record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive in a folder, distributed across partitions by file size."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    return reader.load(folder).select("path")


def scan_archives(path_batches: Batches) -> Iterator[tuple[tuple, Record]]:
    """Yield a ``CAPTURES_SCHEMA`` row and the record for each response and revisit in the archives.
    Raises if a file is truncated or a payload does not match its declared SHA-1 digest.
    """
    for file in (file for batch in path_batches for file in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(file)
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for offset, length, record in read_records(stream):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield _build_capture_row(
                        record, path.rpartition("/")[2], offset, length
                    ), record


def _build_capture_row(record: Record, file: str, offset: int, length: int) -> tuple:
    get_field = record.fields.get
    algorithm, _, declared_digest = get_field("warc-payload-digest", "").partition(":")
    is_sha1 = algorithm == "sha1" and len(declared_digest) == 32
    digest = base64.b32decode(declared_digest).hex() if is_sha1 else None
    if get_field("warc-type") == "response":
        size = len(record.payload)
        actual_digest = hashlib.sha1(record.payload).hexdigest()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"the payload at byte {offset} of {file} does not match its digest"
            )
        digest = actual_digest
    else:
        length_match = re.search(rb"(?im)^content-length: *(\d+)", record.block)
        size = int(length_match[1]) if length_match else None

    url = (
        None
        if get_field("warc-target-uri") == _PLACEHOLDER_URL
        else get_field("warc-target-uri")
    )
    timestamp = re.sub(r"\D", "", get_field("warc-date", ""))
    page_id, refers_to = (
        get_field(name) and int(get_field(name))
        for name in ("page-id", "refers-to-page-id")
    )
    index_fields = url_key(url), timestamp, file, offset, length
    return *index_fields, page_id, url, get_field("warc-type"), size, digest, refers_to


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``CAPTURES_SCHEMA`` columns and full ``payload`` of each capture. Revisits resolve to
    the referenced response's payload, or null if that response is not in the folder."""

    def read_partition(path_batches: Batches) -> Iterator[list]:
        rows = (
            (*capture, record.payload_holder, record.payload)
            for capture, record in scan_archives(path_batches)
        )
        while chunk := list(islice(rows, _PAGES_PER_BATCH)):
            yield [*map(list, zip(*chunk))]

    records = map_batches(
        list_archives(spark, folder),
        read_partition,
        f"{CAPTURES_SCHEMA}, holder string, payload binary",
    )
    with ScratchSpace(spark) as scratch:
        records = scratch.keep(scratch.write(records))
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")

    # Replicate each payload once per referencing file so common payloads do not skew the join.
    revisit_keys = revisits.select("holder", "file").distinct()
    stored_payloads = responses.select("holder", "payload").dropDuplicates(["holder"])
    payloads = stored_payloads.join(revisit_keys, "holder")
    return responses.unionByName(
        revisits.join(payloads, ["holder", "file"], "left")
    ).drop("holder")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    escaped = quote(path, safe="/:@")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", escaped))
