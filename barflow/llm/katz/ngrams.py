"""Counting and looking up the n-grams of one order from 2 up.

An n-gram is a row of id columns: its context, nearest word first, and then the word. It lives in the shard of its
context, where the backoff weight is worked out. A context that would fill much of a shard is spread over several by
the hash of the word. Its count, which says how many, is known from the order below.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, wraps
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence

from barflow.llm.arrays import (
    combine_hashes,
    distinct_rows,
    segment_ids,
    sort_keys,
    segment_offsets,
    sums,
)
from barflow.llm.katz.model import (
    KatzModel,
    Summary,
    count_spectrum,
    good_turing_discounts,
    total_spectrum,
)
from barflow.llm.katz.vocabulary import trained_on
from barflow.llm.packed import Row, concat_column, map_cogroups, map_rows
from barflow.llm.routes import Keys, Routes, gather_responses, shard_of
from barflow.llm.scratch import Scratch, materialize

# One context gives a shard about this part of its tokens at most.
_CONTEXT_SHARE = 8

# A shard lists its contexts in ascending order, and for each of them its ``followers`` many words with their counts.
_SHARD = (
    "shard long, contexts array<binary>, followers binary, words binary, counts binary"
)
# While fitting: each n-gram's count without its farthest word, each context's total without it, and its shards.
_WEIGHT_FIELDS = "lower_counts binary, lower_totals binary, spread binary"


def _once_per_block(
    derive: Callable[[Row, int], np.ndarray],
) -> Callable[[Row, int], np.ndarray]:
    """Keep a derived array in the unpacked block, since most steps use it several times."""

    @wraps(derive)
    def remembered(block: Row, order: int) -> np.ndarray:
        if (name := f"{derive.__name__}_{order}") not in block:
            block[name] = derive(block, order)
        return block[name]

    return remembered


@_once_per_block
def counts_at(block: Row, order: int) -> np.ndarray:
    """For every token, the training count of the n-gram that ends there."""
    return (
        block["word_counts"][block["codes"]]
        if order == 1
        else block["counts"][order - 2]
    )


@_once_per_block
def context_counts(block: Row, order: int) -> np.ndarray:
    """For every token, the training count of its context. An end token doubles as the start of the next text."""
    counts = np.roll(counts_at(block, order - 1), 1)
    if order > 2:
        counts[segment_offsets(block["lengths"])] = 0
    return counts


def totals_at(block: Row, order: int, summary: Summary) -> np.ndarray:
    """For every token, what its discounted count is divided by."""
    if order == 1:
        return np.full(len(block["codes"]), summary.word_total)
    return context_counts(block, order) + block["spare"][order - 2]


def fit_next_order(
    blocks: DataFrame, model: KatzModel, routes: Routes, scratch: Scratch
) -> KatzModel:
    """Add an order to the model, from training blocks that hold the counts of all its present orders."""
    order = model.summary.order + 1
    shards = model.summary.shards
    schema = f"ngrams array<binary>, counts binary, {_WEIGHT_FIELDS}"
    counted = Keys(blocks, partial(_count_block, order, model.summary), schema)
    schema = f"{_SHARD}, {_WEIGHT_FIELDS}, spectrum array<long>, most_spread long"
    counts = scratch.store(routes.gather(counted, _merge_counts, schema))
    discounts = good_turing_discounts(total_spectrum(counts))
    summary = replace(model.summary, discounts=[*model.summary.discounts, discounts])

    keys = ("context", "home", "spread")
    masses = ("total", "freed", "lower")
    schema = "context array<long>, home long, spread long, total double, freed double, lower double"
    spread_contexts = (
        map_rows(
            counts.where("most_spread > 1").drop("words"),
            partial(_partial_masses, summary),
            schema,
        )
        .groupBy(*keys)
        .agg(array(*map(F.sum, masses)).alias("masses"))
        .withColumn("step", explode(sequence(lit(0), col("spread") - 1)))
        .select(
            ((col("home") + col("step")) % shards).alias("shard"), "context", "masses"
        )
    )
    schema = f"{_SHARD}, spare binary, backoffs binary"
    table = map_cogroups(
        counts,
        spread_contexts,
        "shard",
        partial(_with_weights, summary),
        schema,
        shards,
    )
    materialize(table, model.folder / f"order={order}")
    scratch.drop(counts)
    return KatzModel(model.folder, summary)


def lookup_ngrams(
    blocks: DataFrame, model: KatzModel, routes: Routes, order: int
) -> DataFrame:
    """The answers of the model's shards to the blocks' n-grams of one order."""
    summary = model.summary

    def ngrams_of(block: Row) -> Row:
        ngrams = _distinct_ngrams(
            block, order, summary, ~_known_singletons(block, order, summary)
        )
        return {"shards": ngrams.shards, "ngrams": ngrams.columns}

    questions = Keys(
        blocks.drop("spare", "backoffs"), ngrams_of, "ngrams array<binary>"
    )
    return routes.ask(
        questions,
        _answer,
        "counts binary, spare binary, backoffs binary",
        model.table(order),
    )


def with_lookup_results(summary: Summary, block: Row, answers: list[Row]) -> Row:
    """The block with the next order's answers laid out per token."""
    order = len(block["counts"]) + 2
    singletons = _known_singletons(block, order, summary)
    ngrams = _distinct_ngrams(block, order, summary, ~singletons)
    counts = gather_responses(answers, "counts")
    backoffs = gather_responses(answers, "backoffs")

    def per_token(values: np.ndarray) -> np.ndarray:
        laid_out = np.zeros(len(block["codes"]), np.int64)
        laid_out[ngrams.tokens] = values[ngrams.places]
        return laid_out

    return {
        **block,
        "counts": [*block["counts"], per_token(counts) + singletons],
        "spare": [*block["spare"], per_token(gather_responses(answers, "spare"))],
        "backoffs": [
            *block["backoffs"],
            backoffs[ngrams.places[counts[ngrams.places] == 0]],
        ],
    }


class _Ngrams(NamedTuple):
    """The distinct n-grams of some tokens of a block, sorted by shard and ids."""

    tokens: np.ndarray
    places: np.ndarray  # for each of the tokens, its n-gram
    examples: np.ndarray  # for each n-gram, one of its tokens
    shards: np.ndarray
    columns: list[np.ndarray]


def _context_words_per_shard(summary: Summary) -> int:
    return summary.shard_words // _CONTEXT_SHARE + 1


def _shards_per_context(context_count: np.ndarray, summary: Summary) -> np.ndarray:
    """Over how many shards each context is spread."""
    return (context_count // _context_words_per_shard(summary) + 1).clip(
        max=summary.shards
    )


def _known_singletons(block: Row, order: int, summary: Summary) -> np.ndarray:
    """The tokens that need not ask: in a training text, an n-gram was seen once if a part of it was.

    Its context then has no spare token either, provided that single counts are discounted.
    """
    has_single_part = (
        np.minimum(context_counts(block, order), counts_at(block, order - 1)) == 1
    )
    return has_single_part & np.repeat(
        trained_on(block) & (summary.discounts[order - 1][0] < 1), block["lengths"]
    )


def _distinct_ngrams(
    block: Row, order: int, summary: Summary, wanted: np.ndarray
) -> _Ngrams:
    """The n-grams of the wanted tokens whose context was seen. The others back off with weight 1."""
    context_count = context_counts(block, order)
    tokens = np.flatnonzero((context_count > 0) & wanted)
    codes = [block["codes"][tokens - back] for back in (*range(1, order), 0)]
    # Sorting by shard afterwards, and stably, spares the repeats of an n-gram the hashing.
    first, places = distinct_rows(codes)
    examples = tokens[first]
    ids = [block["ids"][column[first]] for column in codes]
    shards = shard_of(combine_hashes(ids[:-1]), summary.shards)
    context_count = context_count[examples]
    wide = np.flatnonzero(context_count >= _context_words_per_shard(summary))
    moved = shards[wide] + shard_of(
        combine_hashes([ids[-1][wide]]),
        _shards_per_context(context_count[wide], summary),
    )
    shards[wide] = moved - (moved >= summary.shards) * summary.shards

    shards = shards.astype(np.min_scalar_type(summary.shards))
    by_shard = np.argsort(shards, kind="stable")
    new_places = np.empty(len(shards), np.int32)
    new_places[by_shard] = np.arange(len(shards), dtype=np.int32)
    columns = [column[by_shard] for column in ids]
    return _Ngrams(
        tokens, new_places[places], examples[by_shard], shards[by_shard], columns
    )


def _count_block(order: int, summary: Summary, block: Row) -> Row:
    ngrams = _distinct_ngrams(
        block, order, summary, np.repeat(trained_on(block), block["lengths"])
    )
    return {
        "shards": ngrams.shards,
        "ngrams": ngrams.columns,
        "counts": np.bincount(ngrams.places),
        "lower_counts": counts_at(block, order - 1)[ngrams.examples],
        "lower_totals": totals_at(block, order - 1, summary)[ngrams.examples],
        "spread": _shards_per_context(
            context_counts(block, order)[ngrams.examples], summary
        ),
    }


def _merge_counts(rows: list[Row]) -> Iterator[Row]:
    *contexts, words = concat_column(rows, "ngrams")
    of_context, context = distinct_rows(contexts)
    first, places = distinct_rows([context, words])
    counts = np.bincount(places, concat_column(rows, "counts")).astype(np.int64)
    spread = concat_column(rows, "spread")[of_context]
    yield {
        "shard": rows[0]["shard"],
        "contexts": [column[of_context] for column in contexts],
        "followers": np.bincount(context[first]),
        "words": words[first],
        "counts": counts,
        "lower_counts": concat_column(rows, "lower_counts")[first],
        "lower_totals": concat_column(rows, "lower_totals")[of_context],
        "spread": spread,
        "most_spread": spread.max(),
        "spectrum": count_spectrum(counts),
    }


def _context_masses(summary: Summary, shard: Row) -> np.ndarray:
    """Per context: its tokens, what the discounts take from them, and its words' probability one order below."""
    counts = shard["counts"]
    followers = shard["followers"]
    freed = sums(counts - summary.discounted(counts, summary.order), followers)
    lower = (
        sums(summary.discounted(shard["lower_counts"], summary.order - 1), followers)
        / shard["lower_totals"]
    )
    return np.column_stack([sums(counts, followers), freed, lower])


def _partial_masses(summary: Summary, shard: Row) -> Iterator[Row]:
    masses = _context_masses(summary, shard)
    homes = shard_of(combine_hashes(shard["contexts"]), summary.shards)
    for index in np.flatnonzero(shard["spread"] > 1):
        context = [column[index] for column in shard["contexts"]]
        own = dict(zip(("total", "freed", "lower"), masses[index]))
        yield {
            "context": context,
            "home": homes[index],
            "spread": shard["spread"][index],
            **own,
        }


def _with_weights(
    summary: Summary, shards: list[Row], spread_contexts: list[Row]
) -> Iterator[Row]:
    """A finished shard. A spread context is listed in all of its shards, even where none of its words fell."""
    nothing = np.zeros(0, np.int64)
    empty = dict.fromkeys(
        ("followers", "words", "counts", "lower_counts", "lower_totals"), nothing
    )
    shard = (
        shards[0]
        if shards
        else {
            **spread_contexts[0],
            **empty,
            "contexts": [nothing] * (summary.order - 1),
        }
    )
    added = np.array([row["context"] for row in spread_contexts], np.int64).reshape(
        -1, summary.order - 1
    )
    contexts = [np.concatenate(parts) for parts in zip(shard["contexts"], added.T)]
    first, places = distinct_rows(contexts)
    own, spread = np.split(places, [len(shard["followers"])])

    followers = np.zeros(len(first), np.int64)
    masses = np.zeros((len(first), 3))
    followers[own], masses[own] = shard["followers"], _context_masses(summary, shard)
    masses[spread] = np.reshape([row["masses"] for row in spread_contexts], (-1, 3))
    total, freed, lower = masses.T
    # Where no count is discounted, one spare token keeps unseen words possible.
    spare = freed == 0
    yield {
        **shard,
        "contexts": [column[first] for column in contexts],
        "followers": followers,
        "spare": spare,
        "backoffs": np.log10((freed + spare) / (total + spare) / (1 - lower)),
    }


def _answer(question: Row, shards: list[Row]) -> Row:
    (shard,) = shards
    *contexts, words = question["ngrams"]
    # Only seen contexts are asked for, so a context's rank among all of these is its place in the shard.
    _, ranks = distinct_rows(
        [np.concatenate(parts) for parts in zip(shard["contexts"], contexts)]
    )
    context = ranks[len(shard["followers"]) :]
    width = max(words.max(), shard["words"].max(initial=0)) + 1
    stored = segment_ids(shard["followers"]) * width + shard["words"]
    asked, origins = sort_keys(context * width + words)
    places = np.searchsorted(stored, asked)
    counts = np.empty_like(asked)
    counts[origins] = (np.append(stored, -1)[places] == asked) * np.append(
        shard["counts"], 0
    )[places]

    # A seen n-gram needs no weight, and zeros take next to no room.
    backoffs = np.zeros(len(counts))
    unseen = np.flatnonzero(counts == 0)
    backoffs[unseen] = shard["backoffs"][context[unseen]]
    return {"counts": counts, "spare": shard["spare"][context], "backoffs": backoffs}
