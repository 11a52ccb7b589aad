"""Spark jobs for writing WARC archives and reading captures from them."""

import gzip
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, unhex, when

from barflow.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    limit_arrow_batch_size,
    slice_batches,
    clean_text_column,
)
from barflow.llm.joins import lookup_join
from barflow.llm.scratch import Scratch
from barflow.llm.warc.index import (
    RangeReader,
    IndexSpan,
    index_line,
    open_folder,
    find_spans_by_prefix,
    write_index_file,
)
from barflow.llm.warc.records import (
    Capture,
    base32,
    build_capture_record,
    build_warcinfo_record,
    parse_record,
    url_key,
)
from barflow.parallel import task_count
from barflow.sources.files import Location
from barflow.sources.tables import require_exists

# Files are split into byte ranges of this size. Records that start in the same range are fetched by the same task.
_FETCH_BYTES = 1 << 20

_ENTRY = "file string, offset long, length long, url string, digest string"
_CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


@dataclass(frozen=True)
class Archive:
    """A completed WARC archive. ``index_files`` holds one small entry per index-writing task (at most 100,000)."""

    uri: str
    index_files: Sequence[IndexSpan]

    @classmethod
    def open(cls, archive_dir: Location) -> "Archive":
        require_exists(
            archive_dir / "manifest.json", "The archive is missing or was not finished."
        )
        return cls(
            archive_dir.uri(),
            [
                IndexSpan(*span)
                for span in json.loads((archive_dir / "manifest.json").read_text())
            ],
        )

    def find_pages(self, pages: DataFrame) -> DataFrame:
        """Return index entries for captures matching the given ``page_id`` and ``url`` pairs."""
        return self._find(
            pages,
            lambda url, page_id: [Capture(page_id, url).key],
            "url",
            col("page_id").cast("long"),
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return index entries for all captures of each ``url``, ignoring scheme, case, ``www.`` and fragment."""
        return self._find(
            urls, lambda url: [url_key(Capture(None, url).target) + " "], "url"
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return index entries for all captures from each ``domain`` and its subdomains."""

        def get_prefixes(domain: str) -> list[str]:
            host = url_key(Capture(None, f"http://{domain}").target).partition(")")[0]
            return [host + delimiter for delimiter in "),:"]

        return self._find(domains, get_prefixes, "domain")

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read the record for each distinct index entry, resolving revisits to their original payloads.

        Returns ``page_id``, ``url`` as recorded, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``.
        The job fails if a payload does not match its recorded digest.
        """
        ranges = entries.select(
            "file",
            "offset",
            "length",
            expr(f"offset div {_FETCH_BYTES}").alias("stretch"),
        )
        # Index entries are much smaller than their records, so Spark must not coalesce these partitions by size.
        num_tasks = max(
            int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            len(self.index_files),
        )
        ordered = (
            ranges.repartition(num_tasks, "file", "stretch")
            .distinct()
            .sortWithinPartitions("file", "offset")
        )
        return _map_tuples(ordered.drop("stretch"), self._read_records, _CAPTURE)

    def _find(
        self,
        requests: DataFrame,
        prefix_fn: Callable[..., list[str]],
        name: str,
        *extra_cols: Column,
    ) -> DataFrame:
        """Look up key prefixes, partitioning by candidate index file to split hot keys across tasks."""

        def route_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
            for prefix in chain.from_iterable(prefix_fn(*row) for row in rows):
                yield from (
                    (prefix, file_idx)
                    for file_idx in find_spans_by_prefix(self.index_files, prefix)
                )

        def search_index(rows: Iterator[tuple]) -> Iterator[tuple]:
            reader = RangeReader(self.uri, self.index_files)
            for entry in chain.from_iterable(
                reader.search_file(file_idx, prefix) for prefix, file_idx in rows
            ):
                yield entry["filename"], entry["offset"], entry["length"], entry[
                    "url"
                ], entry["digest"]

        distinct_requests = requests.select(
            clean_text_column(name).alias(name), *extra_cols
        ).distinct()
        routed = _map_tuples(
            distinct_requests, route_requests, "prefix string, number int"
        )
        partitioned = routed.repartitionById(max(1, len(self.index_files)), "number")
        return _map_tuples(
            partitioned.sortWithinPartitions("number", "prefix"), search_index, _ENTRY
        )

    def _read_records(self, ranges: Iterator[tuple]) -> Iterator[tuple]:
        reader = RangeReader(self.uri, self.index_files)

        @lru_cache(16)
        def read_original_payload(original: Capture, digest: str) -> bytes:
            for entry in reader.search(original.key):
                record = parse_record(
                    reader.member(entry["filename"], entry["offset"], entry["length"])
                )
                if record.digest == digest and not record.original:
                    return record.payload
            raise ValueError(
                f"The archive lacks the response {original} that a revisit refers to."
            )

        for byte_range in ranges:
            record_type, capture, digest, payload, original = parse_record(
                reader.member(*byte_range)
            )
            payload = read_original_payload(original, digest) if original else payload
            if base32(hashlib.sha1(payload).digest()) != digest:
                raise ValueError(
                    f"The payload of the record at {byte_range} does not have its digest."
                )
            yield *capture, record_type, original and original.page_id, digest, payload


def write_archive(
    pages: DataFrame,
    archive_dir: Location,
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    block_lines: int = 1000,
    file_bytes: int = 1 << 30,
) -> Archive:
    """Write and index one record per row of ``pages`` (``page_id``, ``url``, ``html``) in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``least_revisit_bytes`` are
    deduplicated: the page with the smallest ID (nulls last, ties broken by URL) is written as the response and the
    others as revisits. Duplicate rows produce duplicate records. A null or empty URL is recorded as ``about:blank``.
    Other columns are ignored, and empty input produces an empty archive.
    """
    if archive_dir.names():
        raise FileExistsError(f"{archive_dir} is not empty.")
    uri = archive_dir.uri()
    with Scratch() as scratch:
        records = _with_originals(pages, least_revisit_bytes, scratch)
        lines = scratch.store(
            _map_tuples(
                records, partial(_write_records, uri, date, file_bytes), "line string"
            )
        )

        def write_index(rows: Iterator[tuple]) -> Iterator[IndexSpan]:
            return filter(
                None, [write_index_file(uri, (line for (line,) in rows), block_lines)]
            )

        ordered = lines.repartitionByRange(
            task_count(archive_dir.spark, lines.count()), "line"
        ).sortWithinPartitions("line")
        spans = _map_tuples(
            ordered,
            write_index,
            "first string, last string, file string, offset long, length long",
        )
        (archive_dir / "manifest.json").write_text(json.dumps(sorted(spans.collect())))
    return Archive.open(archive_dir)


def _with_originals(pages: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        clean_text_column("url").alias("url"),
    )
    records = pages.select(
        clean_text_column("html").cast("binary").alias("payload"),
        capture.alias("capture"),
    )
    records = records.withColumn("sha1", unhex(F.sha1("payload")))
    first_capture = F.min(struct(col("capture.page_id").isNull(), "capture"))["capture"]
    originals = (
        records.where(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(first_capture.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined = lookup_join(
        records,
        scratch.store(originals.drop("copies")),
        ["sha1"],
        col("capture"),
        "left",
    )
    original = when(col("original") != col("capture"), col("original"))
    return joined.select("payload", "sha1", "capture", original.alias("original"))


def _write_records(
    uri: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write a partition's records and yield their index lines, rolling over to a new file at ``file_bytes``."""
    archive_fs = open_folder(uri)
    while first_row := next(rows, None):
        path = f"warc/{uuid.uuid4().hex}.warc.gz"
        archive_fs.create_dir("warc")
        with archive_fs.open_output_stream(
            f"{path}.open", compression=None, buffer_size=SLICE_BYTES
        ) as out:
            offset = out.write(
                gzip.compress(
                    build_warcinfo_record(path.removeprefix("warc/"), date), mtime=0
                )
            )
            for payload, sha1, capture, original in chain([first_row], rows):
                capture, digest = Capture(**capture), base32(sha1)
                record = build_capture_record(
                    capture, payload, digest, date, original and Capture(**original)
                )
                length = out.write(gzip.compress(record, 6, mtime=0))
                byte_range = {"filename": path, "offset": offset, "length": length}
                yield (
                    index_line(
                        capture.key, url=capture.target, digest=digest, **byte_range
                    ),
                )
                offset += length
                if offset >= file_bytes:
                    break
        archive_fs.move(f"{path}.open", path)


def _map_tuples(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``partition_fn`` as tuples, emitting Arrow batches of bounded byte size."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns))
            for batch in slice_batches(batches)
        )
        buffer, buffer_bytes = [], 0
        for row in partition_fn(rows):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in row
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=output_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=output_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)
