import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from barflow.llm.warc import Archive, write_archive
from barflow.llm.warc.records import url_key
from barflow.sources.tables import MissingInputError
from tests.llm.corpus import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. Some URLs and payloads are deliberately malformed or mimic the WARC record format.
ROWS = [
    *(
        (
            index,
            f"https://www.site{index % 7}.example.com/{index}",
            f"<p>é {index % 90}</p>",
        )
        for index in range(150)
    ),
    *(
        (index, "http://hot.example.org/", "<p>the same</p>")
        for index in range(200, 320)
    ),
    (400, None, None),
    (401, "", ""),
    (402, "http://example.org/a b\r\nWARC-Type: x/{é}%zz", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (403, "http://example.org:8080/" + "x" * 3000, "😀" * 700_000),
    (404, "http://example.organic.net/", "<p>twice</p>"),
    (404, "http://example.organic.net/", "<p>twice</p>"),
    (None, "no scheme", "<p>the same</p>"),
    (-3, "http://example.net/", "<p>é 5</p>"),
]


def build_expected_records(least_bytes=0):
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "") and other_id is not None
        )
        refers_to = (
            original_id
            if original_id != page_id and len(payload) >= least_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, (
            "response" if refers_to is None else "revisit"
        ), refers_to, digest, payload


def read_capture_rows(archive, pages):
    captures = archive.fetch(archive.find_pages(pages))
    return collect_sorted_rows(
        captures, "page_id", "record_type", "refers_to", "payload_digest", "payload"
    )


def test_all_pages_round_trip_through_index(spark, folder, any_size):
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "sha1": lit(2)}
    )
    write_archive(pages, folder / "an archive", block_lines=9, file_bytes=4000)
    archive = Archive.open(folder / "an archive")
    assert read_capture_rows(archive, pages) == sort_rows(build_expected_records())

    def fetch_page_ids(entries):
        return [
            page_id
            for (page_id,) in collect_sorted_rows(archive.fetch(entries), "page_id")
        ]

    urls = spark.createDataFrame(
        [("https://HOT.example.org#top",), ("http://absent.example.org/",)],
        "url string",
    )
    assert fetch_page_ids(archive.find_urls(urls)) == list(range(200, 320))
    domains = spark.createDataFrame([("example.org",)], "domain string")
    assert fetch_page_ids(archive.find_domains(domains)) == [*range(200, 320), 402, 403]


def test_files_are_standard_gzip_and_index_is_sorted_and_sparse(spark, folder):
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA)
    archive = write_archive(pages, folder, least_revisit_bytes=13, block_lines=50)
    assert read_capture_rows(archive, pages) == sort_rows(
        build_expected_records(least_bytes=13)
    )

    root = Path(folder.path)
    records = b"".join(
        gzip.decompress(warc_file.read_bytes())
        for warc_file in root.glob("warc/*.warc.gz")
    )
    assert (
        records.count(b"WARC-Payload-Digest") == len(ROWS)
        and records.count(b"<p>the same</p>") == 1
    )
    (index_file,) = archive.index_files
    lines = (
        gzip.decompress((root / f"{index_file.file}.cdxj.gz").read_bytes())
        .decode()
        .splitlines()
    )
    assert lines == sorted(lines) and len(lines) == len(ROWS)
    sparse_index = [
        json.loads(line)
        for line in (root / f"{index_file.file}.idx").read_text().splitlines()
    ]
    assert [entry[0] for entry in sparse_index] == [
        line.partition("{")[0] for line in lines[::50]
    ]


def test_reading_corrupt_record_raises(spark, folder):
    pages = spark.createDataFrame(ROWS[:1], PAGES_SCHEMA)
    archive = write_archive(pages, folder)
    (warc_file,) = Path(folder.path).glob("warc/*.warc.gz")
    warc_file.write_bytes(warc_file.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        read_capture_rows(archive, pages)


def test_empty_missing_and_existing_archives(spark, folder):
    with pytest.raises(MissingInputError):
        Archive.open(folder)
    archive = write_archive(spark.createDataFrame([], PAGES_SCHEMA), folder)
    assert (
        read_capture_rows(archive, spark.createDataFrame(ROWS[:3], PAGES_SCHEMA)) == []
    )
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame([], PAGES_SCHEMA), folder)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Blog.Example.com/A?b#c", "com,example,blog)/a?b"),
        ("http://user@example.com:80", "com,example)/"),
        ("http://example.com:8080?q", "com,example:8080)/?q"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_reverses_host(url, key):
    assert url_key(url) == key
