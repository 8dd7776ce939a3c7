"""Tests for WARC archive round trips and for the merged index against a reference sort."""

import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from studylake.llm.queries import archived_pages
from studylake.llm.tables import PAGES_SCHEMA
from studylake.llm.warc.archives import read_pages, write_archives
from studylake.llm.warc.index import build_capture_index
from studylake.llm.warc.loser_tree import merge_runs
from studylake.llm.warc.records import Record, read_records, url_key
from tests.llm.corpus import collect_by_id

BASE_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_merge_is_stable():
    assert [*map(type, merge_runs([[1.0], [1], [True], [0, 1]]))] == [
        int,
        float,
        int,
        bool,
        int,
    ]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("http://www.Example.com:80/a?z=1&b=2#top", "com,example)/a?b=2&z=1"),
        ("https://me@m.example.com:8443", "com,example,m:8443)/"),
        ("http://[broken", "http://[broken"),
        ("Not a URL", "not a url"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_read_records_rejects_truncated_files():
    member = Record(
        {"WARC-Type": "response"}, b"made up, and cut off on purpose"
    ).compressed()
    for content in (
        member + member[:-3],
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"),
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(content)))


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\r\n\0"
    rows = [
        (1, "u", large_html),
        (9, None, large_html),
        (9, None, large_html),
        (None, "u", large_html),
        (2, "", small_html),
    ]
    rows += [
        (3, "é ", small_html),
        (4, "u", None),
        (0, "u", warc_like_html),
        (-5, "u", "long " * 900_000),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    folder = str(tmp_path / "with space")
    assert write_archives(pages_df, folder, BASE_TIMESTAMP) == len(rows)

    actual_rows = read_pages(spark, folder).collect()
    assert Counter(
        (row.page_id, row.url, row.payload.decode()) for row in actual_rows
    ) == Counter((page_id, url, html or "") for page_id, url, html in rows)
    revisits = {
        (row.page_id, row.refers_to)
        for row in actual_rows
        if row.record_type == "revisit"
    }
    assert revisits == {(1, 9), (None, 9)}
    for row in actual_rows:
        assert (row.payload_bytes, row.payload_digest) == (
            len(row.payload),
            hashlib.sha1(row.payload).hexdigest(),
        )
        assert row.timestamp == "20240310023000"
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder, BASE_TIMESTAMP)


def test_capture_index_is_sorted_across_runs_and_ranges(spark, tmp_path):
    def make_capture(page_id):
        rare_url = f"http://s{page_id % 7}.example.org/\r\n{page_id % 5}"
        url = "http://hot.example.com/" if page_id % 3 else rare_url
        timestamp = (
            None if page_id == 4 else BASE_TIMESTAMP + timedelta(days=page_id * 7 % 11)
        )
        return (
            page_id,
            url,
            "same " * 300 if page_id % 2 else f"page {page_id}",
            timestamp,
        )

    pages_df = spark.createDataFrame(
        [*map(make_capture, range(700))], f"{PAGES_SCHEMA}, at timestamp_ntz"
    )
    write_archives(pages_df, f"{tmp_path}/crawl", col("at"), max_file_bytes=20_000)
    index_df = build_capture_index(
        spark, f"{tmp_path}/crawl", run_captures=37, range_captures=50
    )
    rows = index_df.orderBy("position").collect()
    capture_counts = Counter()

    assert [row.position for row in rows] == list(range(1, 701))
    assert sorted(row.page_id for row in rows) == list(range(700))
    assert rows == sorted(rows) and len({row.file for row in rows}) > 8
    for row in rows:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
        member = (tmp_path / "crawl" / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert f"\r\nPage-Id: {row.page_id}\r\n".encode() in gzip.decompress(member)


def test_empty_table_produces_empty_index(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/crawl", BASE_TIMESTAMP
        )
        == 0
    )
    assert build_capture_index(spark, f"{tmp_path}/crawl").collect() == []


def test_archived_pages_match_source_sizes_and_digests(spark, generated_tables):
    records = collect_by_id(archived_pages(spark, generated_tables), "page_id")
    pages = spark.read.parquet(f"{generated_tables}/pages.parquet").collect()
    assert {page_id: row[1:3] for page_id, row in records.items()} == {
        page.page_id: (
            len(page.html.encode()),
            hashlib.sha1(page.html.encode()).hexdigest(),
        )
        for page in pages
    }
