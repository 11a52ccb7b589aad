"""Word tokenization with dictionary encoding, so word-level values are computed once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barflow.llm.arrays import sums


class Words(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts."""

    lengths: np.ndarray  # Token count per text
    codes: np.ndarray  # Vocabulary index of each token
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum token values for each text, given one value per vocabulary entry."""
        return sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.lengths
        )

    def only(self, vocab_mask: pa.Array) -> "Words":
        """Keep only tokens whose vocabulary entry is true in ``vocab_mask``."""
        token_mask = vocab_mask.to_numpy(zero_copy_only=False)[self.codes]
        return Words(
            sums(token_mask, self.lengths), self.codes[token_mask], self.vocabulary
        )


def encode_pieces(token_lists: pa.ListArray) -> Words:
    """Dictionary-encode tokens, treating each list of strings as one text."""
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    return Words(
        lengths, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    words = encode_pieces(pc.ascii_split_whitespace(texts))
    return words.only(pc.not_equal(words.vocabulary, ""))


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to an object array of UTF-8 encoded ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )
