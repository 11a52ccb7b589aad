"""Byte-level BPE encoding and decoding with tiktoken and a custom rank file."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from barflow.llm.batches import Columns, append_columns, clean_text_column

# The pre-tokenisation pattern of the 50k byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that always end a SPLIT_PATTERN match: non-whitespace before whitespace, and a letter or digit before
# punctuation. Splitting a text after one of them gives the same tokens as encoding the whole text.
SAFE_END = r"\S(?=[ \t\n\r])|[^\W_](?=[!-/:-@、。，])"

_MAX_RANK_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a rank file and its split patterns. There are no special tokens."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN
    safe_end: str = SAFE_END
    # Longer texts are encoded in chunks of about this many characters.
    part_chars: int = 32_768

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, **settings
    ) -> "Tokenizer":
        """Read a local rank file from ``directory``, by default ``$TOKENIZER_DIR``. Executors do not need the file."""
        path = Path(
            os.environ["TOKENIZER_DIR"] if directory is None else directory, name
        )
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file.")
        return cls(path.read_bytes(), **settings)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text``. Null or empty text gives an empty array.

    ``round_trip`` also adds ``decoded``, avoiding the second Python worker per task that ``decode_tokens`` would need.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> Columns:
        token_ids = list(map(get_codec().encode, texts.to_pylist()))
        return {
            "token_ids": token_ids,
            "decoded": [
                get_codec().decode(ids.tolist()) for ids in token_ids if round_trip
            ],
        }

    return append_columns(
        docs,
        encode,
        "token_ids array<int>" + ", decoded binary" * round_trip,
        clean_text_column(),
    )


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``, the raw bytes of ``token_ids``, which may contain partial UTF-8 characters.

    A null array or a null ID produces no bytes. An array with an out-of-vocabulary ID decodes to null.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer)

    def decode(token_ids: pa.Array) -> Columns:
        return {
            "decoded": [
                get_codec().decode(ids.values.drop_null().to_numpy().tolist())
                for ids in token_ids
            ]
        }

    return append_columns(
        encoded, decode, "decoded binary", coalesce("token_ids", array())
    )


class _Codec:
    def __init__(self, tokenizer: Tokenizer) -> None:
        lines = (line.split() for line in tokenizer.ranks.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._new_encoding(tokenizer.pattern)
        self._unsplit = None
        self._pieces = regex.compile(tokenizer.pattern)
        self._safe_end = re.compile(tokenizer.safe_end)
        self._part_chars = tokenizer.part_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *self._encode_parts(text)]).view(
            np.int32
        )

    def decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._encoding.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _encode_parts(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = self._safe_end.search(text, start + self._part_chars)
            chunk = text[start : boundary.end() if boundary else None]
            start += len(chunk)
            if len(chunk) <= 2 * self._part_chars:
                yield self._encoding.encode_to_numpy(chunk, disallowed_special=())
            else:
                # A very long run overflows the stack of tiktoken's regex engine, so encode each match separately.
                self._unsplit = self._unsplit or self._new_encoding("(?s).+")
                for match in self._pieces.finditer(chunk):
                    yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())

    def _new_encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "barflow", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _broadcast_codec(spark: SparkSession, tokenizer: Tokenizer) -> Callable[[], _Codec]:
    """Return a getter that builds the codec once per worker, caching it in a broadcast value reused across tasks."""
    broadcast = spark.sparkContext.broadcast({"settings": vars(tokenizer)})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(Tokenizer(**broadcast.value["settings"]))
        return broadcast.value["codec"]

    return get_codec
