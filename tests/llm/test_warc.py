"""Test lossless WARC round trips through the capture index. All pages and URLs are synthetic."""

import gzip
import shutil
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import (
    normalize_rows,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.capture_index import url_key
from tradeshelf.llm.warc import Archive, ArchiveLayout
from tradeshelf.llm.warc_records import format_record, parse_record, payload_digest

CAPTURE_TIME = datetime(2026, 8, 1, tzinfo=UTC)
PAGES = [
    *(
        (n, f"https://host{n % 3}.example/{n}", f"<p>{generate_text(n, 20)}")
        for n in range(60)
    ),
    *((n, "http://www.hot.example/?b=1&a=2", "<p>same") for n in range(100, 130)),
    (-7, None, None),
    (200, "", ""),
    (201, "about:blank", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (202, "http://é.example/a b\r\nWARC-Type: x", generate_text("long", 300_000)),
    (203, "http://long.example/" + "x" * 5000, "é"),
    *[(204, "http://twice.example/", "twice")] * 2,
    (205, "http://twice.example/copy", "twice"),
    (None, "http://no-id.example/", "twice"),
]


def pages(spark, rows=PAGES):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df, "payload", "content", "key")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    Archive.write(
        pages(spark),
        str(archive_dir),
        CAPTURE_TIME,
        ArchiveLayout(file_bytes=2000, block_lines=4),
    )
    return shutil.copytree(archive_dir, tmp_path_factory.mktemp("elsewhere") / "copy")


@pytest.fixture(scope="module")
def archive(spark, folder):
    return Archive.open(spark, str(folder))


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, archive):
    records_df = archive.resolve(archive.read_captures(pages(spark)))
    original_ids = dict.fromkeys(range(101, 130), 100) | {200: -7, 205: 204}
    assert normalize_table_rows(
        records_df, "page_id", "url", "payload", "refers_to", "record_type"
    ) == normalize_rows(
        (
            page_id,
            url,
            (html or "").encode(),
            original_ids.get(page_id),
            "revisit" if page_id in original_ids else "response",
        )
        for page_id, url, html in PAGES
    )


def test_lookup_by_url_and_host(spark, archive):
    urls = [
        "HTTPS://hot.example:443/?a=2&b=1#top",
        "https://host1.example/1",
        "https://host1.example/1",
        "zzz",
    ]
    matched_df = archive.read_urls(spark.createDataFrame(zip(urls), "url string"))
    assert sorted(row.page_id for row in matched_df.collect()) == [1, *range(100, 130)]
    matched_df = archive.read_hosts(
        spark.createDataFrame([("host2.example",), ("example",)], "host string")
    )
    assert sorted(row.page_id for row in matched_df.collect()) == list(range(2, 60, 3))


def test_files_are_standard_gzip_and_index_is_sorted_and_sparse(folder, archive):
    records = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("records/*.warc.gz")
    )
    assert records.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)
    assert records.count(b"<p>same") == 1
    blocks = sorted(
        gzip.decompress(path.read_bytes()).splitlines()
        for path in folder.glob("index/*.cdxj.gz")
    )
    keys = [line.split()[:2] for lines in blocks for line in lines]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert 1 < len(archive.index.sections) <= 8


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "xx"), (4, "d", "xx")]
    archive = Archive.write(
        pages(spark, rows),
        str(tmp_path),
        CAPTURE_TIME,
        ArchiveLayout(min_revisit_bytes=2),
    )
    records_df = archive.read_captures(pages(spark, rows))
    assert normalize_table_rows(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_archive_has_no_captures_and_cannot_be_overwritten(spark, tmp_path):
    assert (
        Archive.write(pages(spark, []), str(tmp_path), CAPTURE_TIME)
        .read_captures(pages(spark))
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        Archive.write(pages(spark), str(tmp_path), CAPTURE_TIME)


def test_url_key_reverses_host():
    assert (
        url_key("https://user@www.Blog.Example.com:8080/A?y=1&x=2#top")
        == "com,example,blog:8080)/a?x=2&y=1"
    )
    assert url_key("example.com") == "com,example)/"


def test_rejects_corrupt_record():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    page = {"page_id": 1, "url": "a", "payload": b"intact", "refers_to": None}
    # Deliberately corrupt the payload so that it no longer matches its digest.
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            format_record(page, payload_digest(b"intact"), "2026").replace(
                b"intact", b"broken"
            )
        )
