"""Fit a Katz model one order at a time and score each token with the backoff recursion."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, struct

from barflow.llm.arrays import sums
from barflow.llm.katz import ngrams
from barflow.llm.katz.model import KatzModel, Summary
from barflow.llm.katz.vocabulary import TOKEN_BLOCK, fit_vocabulary, to_token_blocks
from barflow.llm.packed import Row, map_cogroups, map_rows
from barflow.llm.routes import Routes
from barflow.llm.scratch import Scratch, keep
from barflow.llm.word_blocks import build_word_blocks
from barflow.sources.files import Location

# Additive smoothing constant for the unigram baseline.
_BASELINE_SMOOTHING = 0.1

_SCORES = """labels array<struct<doc_id: long, trained_on: boolean>>, n_tokens array<long>, n_known array<long>,
    base_score array<double>, score array<double>"""


def fit_and_score(
    docs: DataFrame, is_train: Column, folder: Location, order: int = 3
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the documents where ``is_train`` is true, save it to a new folder, and score all documents.

    Duplicate rows are counted every time. With no training texts, every token is unknown and has probability 1.
    The scores match ``score_documents``; fitting and scoring together avoids repeating tokenisation and lookups.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    with Scratch() as scratch:
        blocks = _store_word_blocks(docs, is_train, scratch)
        routes = Routes.of(blocks)
        model, scores_df = _fit_and_score(
            blocks, fit_vocabulary(blocks, routes, folder), routes, order, scratch
        )
    model.save_summary()
    return model, scores_df


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the log10 probability of the full text for each row of ``docs`` (``doc_id``, ``text``).

    Tokens are the words, with A-Z lower-cased, plus one end token; a null or empty text has only the end token. Returns
    ``doc_id`` unchanged, ``trained_on`` (by this call), ``n_tokens``, ``n_known`` (seen in training), ``base_score``
    (a unigram baseline with add-0.1 smoothing) and ``score``. Other input columns are ignored.
    The input may be arbitrarily larger than the model, whose shards are then replicated across more tasks.
    """
    with Scratch() as scratch:
        blocks = _store_word_blocks(docs, lit(False), scratch)
        return _fit_and_score(
            blocks,
            model,
            Routes.of(blocks, model.summary.shards),
            model.summary.order,
            scratch,
        )[1]


def _store_word_blocks(
    docs: DataFrame, is_train: Column, scratch: Scratch
) -> DataFrame:
    label = struct(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(is_train, lit(False)).alias("trained_on"),
    )
    return scratch.store(build_word_blocks(docs, label))


def _fit_and_score(
    blocks: DataFrame,
    model: KatzModel,
    routes: Routes,
    max_order: int,
    scratch: Scratch,
) -> tuple[KatzModel, DataFrame]:
    """Look up the blocks' n-grams at each order, fitting any missing order first, then score the blocks."""
    blocks = to_token_blocks(blocks, model, routes, scratch)
    scored_df = _score_with_unigrams(blocks, model.summary)
    for order in range(2, max_order + 1):
        if order > model.summary.order:
            model = ngrams.fit_next_order(blocks, model, routes, scratch)
        responses = scratch.store(ngrams.lookup_ngrams(blocks, model, routes, order))
        if order < max_order:
            blocks = scratch.store(
                _join_lookup_results(blocks, responses, model.summary, routes),
                blocks,
                responses,
            )
        else:
            scored_df = _score_with_lookups(blocks, responses, model.summary, routes)
    exploded_df = scored_df.select(inline(arrays_zip(*scored_df.columns)))
    return model, keep(exploded_df.select("labels.*", *scored_df.columns[1:]))


def _join_lookup_results(
    blocks: DataFrame, responses: DataFrame, summary: Summary, routes: Routes
) -> DataFrame:
    def enrich_block(block_rows: list[Row], response_rows: list[Row]) -> Iterator[Row]:
        yield ngrams.with_lookup_results(summary, *block_rows, response_rows)

    return map_cogroups(
        blocks, responses, "block", enrich_block, TOKEN_BLOCK, routes.blocks
    )


def _score_with_lookups(
    blocks: DataFrame, responses: DataFrame, summary: Summary, routes: Routes
) -> DataFrame:
    def score_cogroup(block_rows: list[Row], response_rows: list[Row]) -> Iterator[Row]:
        yield _score_block(
            ngrams.with_lookup_results(summary, *block_rows, response_rows), summary
        )

    return map_cogroups(
        blocks, responses, "block", score_cogroup, _SCORES, routes.blocks
    )


def _score_with_unigrams(blocks: DataFrame, summary: Summary) -> DataFrame:
    return map_rows(blocks, lambda block: [_score_block(block, summary)], _SCORES)


def _score_block(block: Row, summary: Summary) -> Row:
    counts = block["word_counts"]
    codes = block["codes"]
    lengths = block["lengths"]
    baseline_probs = (counts + _BASELINE_SMOOTHING) / (
        summary.tokens + _BASELINE_SMOOTHING * (summary.vocabulary + 1)
    )
    return {
        "labels": block["labels"],
        "n_tokens": lengths,
        "n_known": sums((counts > 0)[codes], lengths),
        "base_score": sums(np.log10(baseline_probs)[codes], lengths),
        "score": sums(
            _log_probabilities(block, np.arange(len(codes)), summary.order, summary),
            lengths,
        ),
    }


def _log_probabilities(
    block: Row, token_idx: np.ndarray, order: int, summary: Summary
) -> np.ndarray:
    """Return the log10 probability of each selected token given the preceding ``order - 1`` tokens."""
    all_counts = ngrams.counts_at(block, order)
    counts = all_counts[token_idx]
    log_probs = np.empty(len(token_idx))
    is_seen = counts > 0
    totals = ngrams.totals_at(block, order, summary)[token_idx[is_seen]]
    log_probs[is_seen] = np.log10(summary.discounted(counts[is_seen], order) / totals)
    if order == 1:
        log_probs[~is_seen] = np.log10(summary.unknown_probability)
    else:
        backoffs = np.zeros(len(all_counts))
        unseen_idx = token_idx[~is_seen]
        backoffs[(all_counts == 0) & (ngrams.context_counts(block, order) > 0)] = block[
            "backoffs"
        ][order - 2]
        log_probs[~is_seen] = backoffs[unseen_idx] + _log_probabilities(
            block, unseen_idx, order - 1, summary
        )
    return log_probs
