"""Serialization and parsing for the subset of WARC (ISO 28500) needed for response and revisit records."""

import base64
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

import xxhash

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)(?::(\d*))?([/?][^#]*)?(?:#.*)?"
)
_DEFAULT_PORTS = (None, "", "80", "443")

# Longer keys are truncated and suffixed with a hash to bound the size of the block index.
_MAX_KEY_LENGTH = 400


class Capture(NamedTuple):
    """The page ID and URL that identify a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in headers and index lines."""
        return quote(self.url, _URL_PUNCTUATION) if self.url else "about:blank"

    @property
    def key(self) -> str:
        """The sort key that prefixes the capture's index line. Captures sort by URL key, then by page ID."""
        return f"{url_key(self.target)} {'-' if self.page_id is None else format(self.page_id, '019')} "

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {digest}').urn}>"


def url_key(url: str) -> str:
    """The sort key of a URL: ``https://www.Blog.Example.com/A?b#c`` gives ``com,example,blog)/a?b``."""
    key = url.lower()
    if url_match := _URL_PATTERN.fullmatch(key):
        host, port, path_and_query = url_match.groups()
        authority = ",".join(reversed(host.split("."))) + (
            "" if port in _DEFAULT_PORTS else f":{port}"
        )
        key = f"{authority})/{(path_and_query or '').removeprefix('/')}"
    return (
        key
        if len(key) <= _MAX_KEY_LENGTH
        else key[:_MAX_KEY_LENGTH] + xxhash.xxh3_128_hexdigest(key.encode())
    )


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: barflow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit that references it and omits the payload."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        headers, http_headers + _BLANK_LINE + (b"" if original else payload)
    )


class Record(NamedTuple):
    """A parsed response or revisit record."""

    kind: str
    capture: Capture
    digest: str
    payload: bytes
    original: Capture | None


def parse_record(data: bytes) -> Record:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or len(body) != int(headers["Content-Length"]) + len(
        _BLANK_LINE
    ):
        raise ValueError("This is not one whole WARC record.")

    def parse_capture(id_header: str, url_header: str) -> Capture:
        return Capture(
            int(headers[id_header]) if id_header in headers else None,
            headers[url_header],
        )

    record_type = headers["WARC-Type"]
    return Record(
        record_type,
        parse_capture("Page-ID", "WARC-Target-URI"),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2],
        (
            parse_capture("Refers-To-Page-ID", "WARC-Refers-To-Target-URI")
            if record_type == "revisit"
            else None
        ),
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE
