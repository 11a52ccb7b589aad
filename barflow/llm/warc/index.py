"""Executor-side utilities for writing and searching capture index files."""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

from pyarrow import fs

# Keys are printable ASCII, so appending this to a prefix gives an upper bound for all keys with that prefix.
_PREFIX_END_SENTINEL = "\x7f"


class IndexSpan(NamedTuple):
    """The byte range and the first and last keys of an index block or an entire index file."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def open_folder(uri: str) -> fs.FileSystem:
    """Return a file system rooted at ``uri``, mapping Hadoop's ``s3a`` scheme to PyArrow's ``s3``."""
    filesystem, path = fs.FileSystem.from_uri(
        "s3" + uri[3:] if uri.startswith("s3a:") else uri
    )
    return fs.SubTreeFileSystem(path, filesystem)


def index_line(key: str, **fields: object) -> str:
    return key + json.dumps(fields, separators=(",", ":"))


def find_spans_by_prefix(spans: Sequence[IndexSpan], prefix: str) -> range:
    """Binary search sorted spans and return the indices of those that may contain keys starting with ``prefix``."""
    start = bisect_left(spans, prefix, key=attrgetter("last"))
    return range(
        start,
        bisect_left(spans, prefix + _PREFIX_END_SENTINEL, key=attrgetter("first")),
    )


def write_index_file(
    uri: str, lines: Iterable[str], block_lines: int
) -> IndexSpan | None:
    """Write sorted lines as gzip blocks with a sidecar block index. Nothing is written for empty input."""
    archive_fs = open_folder(uri)
    lines = iter(lines)
    name = f"index/{uuid.uuid4().hex}"
    if not (block := list(islice(lines, block_lines))):
        return None
    archive_fs.create_dir("index")
    block_spans, offset = [], 0
    with archive_fs.open_output_stream(f"{name}.cdxj.gz", compression=None) as out:
        while block:
            length = out.write(
                gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
            )
            block_spans.append(
                IndexSpan(_key_of(block[0]), _key_of(block[-1]), name, offset, length)
            )
            block, offset = list(islice(lines, block_lines)), offset + length
    with archive_fs.open_output_stream(f"{name}.idx") as out:
        out.write("".join(json.dumps(span) + "\n" for span in block_spans).encode())
    return IndexSpan(block_spans[0].first, block_spans[-1].last, name, 0, offset)


class RangeReader:
    """Searches the index and fetches records. Recent reads are LRU-cached, which benefits sorted requests."""

    def __init__(self, uri: str, index_files: Sequence[IndexSpan]) -> None:
        self._index_files = index_files
        self._open = lru_cache(8)(open_folder(uri).open_input_file)
        self._directory = lru_cache(8)(self._read_directory)
        self._block = lru_cache(8)(self._read_block)

    def member(self, path: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member at the given byte range."""
        return gzip.decompress(self._open(path).read_at(length, offset))

    def search(self, prefix: str) -> Iterator[dict]:
        """Yield the fields of every index line whose key starts with ``prefix``."""
        for file_idx in find_spans_by_prefix(self._index_files, prefix):
            yield from self.search_file(file_idx, prefix)

    def search_file(self, file_idx: int, prefix: str) -> Iterator[dict]:
        block_spans = self._directory(self._index_files[file_idx].file)
        for block_idx in find_spans_by_prefix(block_spans, prefix):
            lines = self._block(block_spans[block_idx])
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _PREFIX_END_SENTINEL
                )
            ]:
                yield json.loads(line[len(_key_of(line)) :])

    def _read_directory(self, name: str) -> list[IndexSpan]:
        file = self._open(f"{name}.idx")
        return [
            IndexSpan(*json.loads(line))
            for line in file.read_at(file.size(), 0).splitlines()
        ]

    def _read_block(self, span: IndexSpan) -> list[str]:
        return (
            self.member(f"{span.file}.cdxj.gz", span.offset, span.length)
            .decode()
            .splitlines()
        )


def _key_of(line: str) -> str:
    return line[: line.index("{")]
