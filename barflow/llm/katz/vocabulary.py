"""Count unigrams and map word hashes to ids, assigning smaller ids to more frequent words."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.katz.model import (
    KatzModel,
    Summary,
    count_spectrum,
    good_turing_discounts,
    total_spectrum,
)
from barflow.llm.packed import Row, concat_column, map_cogroups
from barflow.llm.routes import Keys, Routes, gather_responses, shard_of
from barflow.llm.scratch import Scratch, materialize
from barflow.llm.word_blocks import BLOCK_WORDS
from barflow.sources.files import Location

# Schema of a block with an end token after each text. ``codes`` index into ``ids`` and ``word_counts``. The last three
# columns gain one entry per order from 2 up: the count of the n-gram ending at each token, whether each token's
# context total includes a pseudocount, and the log10 backoff weights of the tokens that need one.
TOKEN_BLOCK = """block long, labels array<struct<doc_id: long, trained_on: boolean>>, lengths binary, codes binary,
    ids binary, word_counts binary, counts array<binary>, spare array<binary>, backoffs array<binary>"""

# Reserved values: the hash of the end token, and the id shared by all out-of-vocabulary words.
_END_HASH = np.uint64(0)
_UNKNOWN_ID = 0


def trained_on(block: Row) -> np.ndarray:
    """Return a boolean mask of the block's training texts."""
    return np.array([label["trained_on"] for label in block["labels"]], bool)


def fit_vocabulary(blocks: DataFrame, routes: Routes, folder: Location) -> KatzModel:
    """Count the words in the training texts and save them as a unigram model."""
    num_shards = routes.shards

    def count_words(block: Row) -> Row:
        hashes, codes = _index_tokens(block)
        counts = np.bincount(
            codes[np.repeat(trained_on(block), block["lengths"] + 1)],
            minlength=len(hashes),
        )
        hashes = hashes[counts > 0]
        counts = counts[counts > 0]
        return {
            "shards": shard_of(hashes, num_shards),
            "hashes": hashes,
            "counts": counts,
        }

    def merge_counts(rows: list[Row]) -> Iterator[Row]:
        hashes, inverse = np.unique(concat_column(rows, "hashes"), return_inverse=True)
        counts = np.bincount(inverse, concat_column(rows, "counts")).astype(np.int64)
        # Each shard is a random sample of the words, so interleaving per-shard ranks approximates a global ranking.
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        yield {
            "shard": rows[0]["shard"],
            "hashes": hashes,
            "ids": rank * num_shards + rows[0]["shard"] + 1,
            "counts": counts,
            "tokens": counts.sum(),
            "words": len(hashes),
            "spectrum": count_spectrum(counts),
        }

    schema = "shard long, hashes binary, ids binary, counts binary, tokens long, words long, spectrum array<long>"
    count_spec = Keys(blocks, count_words, "hashes binary, counts binary")
    vocab_df = materialize(
        routes.gather(count_spec, merge_counts, schema), folder / "order=1"
    )
    num_tokens, vocab_size = vocab_df.agg(F.sum("tokens"), F.sum("words")).first()
    spectrum = total_spectrum(vocab_df)
    discounts = good_turing_discounts(spectrum)
    freed_mass = sum(
        (1 - ratio) * count * spectrum[count - 1]
        for count, ratio in enumerate(discounts, 1)
    )
    return KatzModel(
        folder,
        Summary(
            num_shards,
            BLOCK_WORDS.of(folder.spark),
            num_tokens or 0,
            vocab_size or 0,
            freed_mass,
            [discounts],
        ),
    )


def to_token_blocks(
    blocks: DataFrame, model: KatzModel, routes: Routes, scratch: Scratch
) -> DataFrame:
    """Replace the stored word blocks with token blocks encoded with the model's vocabulary ids."""

    def build_lookup_keys(block: Row) -> Row:
        hashes, _ = _distinct_hashes(block)
        return {"shards": shard_of(hashes, routes.shards), "hashes": hashes}

    key_spec = Keys(
        blocks.select("block", "hashes"), build_lookup_keys, "hashes binary"
    )
    responses = scratch.store(
        routes.ask(key_spec, _lookup_words, "ids binary, counts binary", model.table(1))
    )
    return scratch.store(
        map_cogroups(
            blocks, responses, "block", _assign_token_ids, TOKEN_BLOCK, routes.blocks
        ),
        blocks,
        responses,
    )


def _distinct_hashes(block: Row) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.append(block["hashes"], _END_HASH), return_inverse=True)


def _index_tokens(block: Row) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct hashes and each token's index into them, including end tokens."""
    hashes, inverse = _distinct_hashes(block)
    return hashes, np.insert(
        inverse[block["codes"]], np.cumsum(block["lengths"]), inverse[-1]
    )


def _lookup_words(question: Row, tables: list[Row]) -> Row:
    lookup_hashes = question["hashes"]
    ids = np.full(len(lookup_hashes), _UNKNOWN_ID)
    counts = np.zeros(len(lookup_hashes), np.int64)
    for table in tables:
        positions = np.searchsorted(table["hashes"], lookup_hashes).clip(
            max=len(table["hashes"]) - 1
        )
        is_known = table["hashes"][positions] == lookup_hashes
        ids[is_known], counts[is_known] = (
            table["ids"][positions[is_known]],
            table["counts"][positions[is_known]],
        )
    return {"ids": ids, "counts": counts}


def _assign_token_ids(blocks: list[Row], answers: list[Row]) -> Iterator[Row]:
    (block,) = blocks
    ids, first_idx, inverse = np.unique(
        gather_responses(answers, "ids"), return_index=True, return_inverse=True
    )
    yield {
        **block,
        "lengths": block["lengths"] + 1,
        "codes": inverse[_index_tokens(block)[1]],
        "ids": ids,
        "word_counts": gather_responses(answers, "counts")[first_idx],
        "counts": [],
        "spare": [],
        "backoffs": [],
    }
