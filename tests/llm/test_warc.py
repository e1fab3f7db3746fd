"""WARC tests using synthetic pages and archives, some of them deliberately corrupted."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from rallyhouse.llm import warc
from rallyhouse.llm.queries import archived_pages
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 6\r\n\r\nby: us\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://example.com/a\r\n"
    b"content-length: 15\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\r\n\r\n",
]


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    for subdir, content in [
        ("a", [b"".join(THIRD_PARTY_RECORDS)]),
        ("b c", THIRD_PARTY_RECORDS),
        ("empty", [b""]),
    ]:
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "x.warc.gz").write_bytes(
            b"".join(map(gzip.compress, content))
        )
    archives = warc.list_archives(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        written = warc.normalise_archives(archives, output_dir).collect()
        assert sorted(row.records for row in written) == [0, 2, 2]
    index = warc.read_index(spark, output_dir)
    members = []
    for entry in index.orderBy("path", "offset").collect():
        content = Path(entry.path.removeprefix("file:")).read_bytes()
        members.append(
            gzip.decompress(content[entry.offset : entry.offset + entry.length])
        )
    assert members == THIRD_PARTY_RECORDS * 2
    records = warc.read_archives(index.where("url = 'http://example.com/a'")).collect()
    assert [row.payload for row in records] == [b"\r\n\r\nWARC/1.0\r\n\xff"] * 2


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, "\r\n\r\nWARC/1.1\r\n"),
        (20, "http://é/\r\nWARC-Type: x", ""),
        rows[3],
    ]
    pages = corpus.with_conflicting_columns(
        corpus.table(spark, rows, PAGE_SCHEMA)
    ).coalesce(1)
    catalog = warc.write_archives(pages, str(tmp_path / "whole"), archive_bytes=1000)
    assert warc.normalise_archives(catalog, str(tmp_path / "out")).count() > 2
    index = warc.read_index(spark, str(tmp_path / "out"))
    records = warc.read_archives(index, split_bytes=300).collect()
    expected_urls = {None: "about:blank", rows[-2][1]: "http://é/%0D%0AWARC-Type:%20x"}
    expected = [
        (page_id, expected_urls.get(url, url), (html or "").encode())
        for page_id, url, html in rows
    ]
    assert Counter((row.page_id, row.url, row.payload) for row in records) == Counter(
        expected
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    cases = [(5, large, 3), (3, large, None), (3, large, 3), (None, large, 3)]
    cases += [(1, small, None), (2, small, None)]
    rows = [(page_id, "http://example.com", html) for page_id, html, _ in cases]
    corpus.table(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = archived_pages(spark, str(tmp_path), str(tmp_path / "kept")).collect()
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, data, refers_to in (
            (page_id, html.encode(), refers_to) for page_id, html, refers_to in cases
        )
    ]
    assert Counter(actual) == Counter(expected)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("kept/*.gz")
    )
    assert (content.count(large.encode()), content.count(small.encode())) == (1, 2)


@pytest.mark.parametrize(
    "stored",
    [
        gzip.compress(THIRD_PARTY_RECORDS[0])[:-12],
        gzip.compress(THIRD_PARTY_RECORDS[0][:-8]),
    ],
    ids=["stream", "record"],
)
def test_truncated_archive_error_includes_file_name(spark, tmp_path, stored):
    (tmp_path / "cut.warc.gz").write_bytes(stored)
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.normalise_archives(
            warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
        )
    assert not list(tmp_path.glob("out/[!.]*"))


def test_empty_table_returns_no_rows(spark, tmp_path):
    corpus.table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
