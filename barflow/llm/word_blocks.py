"""Tokenize a corpus into blocks of about a million words, from which ``routes`` aggregates corpus-wide counts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from barflow.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    slice_batches,
    clean_text_column,
)
from barflow.llm.packed import to_table
from barflow.llm.words import hash_strings, split_words
from barflow.settings import Setting

# Target number of words per block or key shard. A task processes one block or shard at a time.
BLOCK_WORDS = Setting("spark.barflow.llm.blockWords", 1_000_000)

_BYTES_PER_WORD = 6


def build_word_blocks(docs: DataFrame, label: Column) -> DataFrame:
    """Lowercase ASCII letters, tokenize, and group documents into blocks without splitting any document.

    Each block holds the ``labels`` and ``lengths`` of its documents, the ``hashes`` of its distinct words in descending
    frequency order, and each token's index into those hashes (``codes``).
    """
    source = docs.select(clean_text_column().alias("text"), label.alias("label"))
    schema = f"labels array<{source.dtypes[1][1]}>, n_words long, lengths binary, codes binary, hashes binary"
    output_schema = arrow_schema(schema)
    max_bytes = BLOCK_WORDS.of(docs.sparkSession) * _BYTES_PER_WORD

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            words = split_words(pc.ascii_lower(batch["text"]))
            frequency_order = np.argsort(
                -np.bincount(words.codes, minlength=len(words.vocabulary)),
                kind="stable",
            )
            block = {
                "labels": batch["label"].to_pylist(),
                "n_words": len(words.codes),
                "lengths": words.lengths,
                "codes": np.argsort(frequency_order)[words.codes],
                "hashes": hash_strings(words.vocabulary)[frequency_order],
            }
            yield from to_table([block], output_schema).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    return source.mapInArrow(tokenize_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def size_in_blocks(blocks: DataFrame) -> int:
    """Return the number of full-size blocks needed to hold all words, with a minimum of one."""
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return max(1, math.ceil(total_words / BLOCK_WORDS.of(blocks.sparkSession)))
