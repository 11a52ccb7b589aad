"""Quality filters with risk-controlled cutoffs (based on Angelopoulos et al., "Learn then Test", 2021).

Each rule has a few predefined cutoffs. For every stratum, each combination of cutoffs is evaluated on labelled
documents with an exact binomial test, using a Bonferroni correction across all combinations and strata. The guarantee
therefore holds for whichever certified combination is selected.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from barflow.llm.arrays import (
    coverage_mask,
    distinct_rows,
    segment_ids,
    concat_ranges,
    segment_offsets,
    sums,
)
from barflow.llm.batches import Columns, append_columns, clean_text_column
from barflow.llm.joins import lookup_join, unique_column_name
from barflow.llm.packed import Row, map_groups
from barflow.llm.scratch import Scratch, keep
from barflow.llm.words import Words, encode_pieces, hash_strings, split_words

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 5
# Thresholds for the base rules, which need no labels.
_LEAST_WORDS, _MOST_REPEAT_PERCENT = 10, 20

_MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,
    n_upper_words long, n_letterless_words long, text_hash long"""
_CALIBRATION = """stratum string, cutoffs map<string, double>, n_good long, n_good_rejected long, n_bad long,
    n_bad_rejected long, risk_bound double"""


class Rule(NamedTuple):
    """A rule that rejects a document when the ratio of two metrics, ``measure / per``, exceeds the cutoff."""

    name: str
    measure: str
    per: str
    cutoffs: Sequence[float]  # ordered from loosest to strictest

    def ratio(self) -> Column:
        return coalesce(try_divide(self.measure, self.per), lit(0.0))


RULES = (
    Rule("symbols", "n_symbols", "n_words", (1.0, 0.5, 0.25, 0.1)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.7, 0.5, 0.3, 0.2)),
    Rule("upper_case", "n_upper_words", "n_words", (0.9, 0.7, 0.5, 0.3)),
    Rule("letterless_words", "n_letterless_words", "n_words", (0.8, 0.6, 0.4, 0.2)),
    Rule("word_length", "word_chars", "n_words", (30.0, 20.0, 15.0, 12.0)),
)


@dataclass(frozen=True)
class RiskGuarantee:
    """A guarantee that, with the given ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    The rate is relative to the good documents that pass the base rules. Labelled documents must be a random sample.
    """

    risk: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "The risk must lie between 0 and 1, and the confidence from 0.5 to below 1."
            )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, replacing columns of the same names. All are 0 for a null or empty ``text``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` non-blank lines,
    ``n_dup_lines`` duplicates of an earlier line, and ``n_repeat_words`` the words covered by a repeated 5-gram.
    ``base_failed`` is true if there are fewer than 10 words or over 20% of them are in repeated 5-grams.
    """
    metrics = append_columns(
        docs, _compute_batch_metrics, _MEASURES, clean_text_column()
    )
    is_repetitive = 100 * col("n_repeat_words") > _MOST_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < _LEAST_WORDS) | is_repetitive
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Select each stratum's cutoffs from ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad).

    Selects the certified combination that maximizes bad rejections minus good rejections, preferring the loosest on a
    tie. With too few good labels, none is certified and no rule applies. Null or conflicting labels are ignored,
    identical texts are deduplicated, and null is treated as its own stratum.

    Returns ``stratum`` (JSON), ``cutoffs`` by rule, the labelled and rejected document counts for each class, and
    ``risk_bound``, the corrected Clopper-Pearson bound on the false rejection rate.
    """

    def resolve_labels(grouped) -> DataFrame:
        label_range = grouped.agg(
            F.min("quality").alias("quality"), F.max("quality").alias("highest")
        )
        return label_range.where(col("quality") == col("highest")).drop("highest")

    def count_passed(rule: Rule) -> Column:
        return sum((rule.ratio() <= cutoff).cast("int") for cutoff in rule.cutoffs)

    candidates = metrics.where(~col("base_failed")).select(
        "doc_id",
        "text_hash",
        _stratum_key(strata).alias("stratum"),
        array(*map(count_passed, rules)).alias("passed"),
    )
    labelled = candidates.join(
        resolve_labels(labels.where(col("quality").isin(0, 1)).groupBy("doc_id")),
        "doc_id",
    )
    with Scratch() as scratch:
        # The histogram has at most one row per class and cutoff combination, however many labels a stratum has.
        unique_texts = resolve_labels(
            labelled.groupBy("stratum", "text_hash", "passed")
        )
        histogram = scratch.store(
            unique_texts.groupBy("stratum", "quality", "passed").count()
        )
        level = (1 - guarantee.confidence) / max(
            histogram.select("stratum").distinct().count(), 1
        )
        return keep(
            map_groups(
                histogram,
                "stratum",
                partial(_select_cutoffs, rules, guarantee.risk, level),
                _CALIBRATION,
            )
        )


def apply_cutoffs(
    metrics: DataFrame,
    calibration: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply in a stratum that was not calibrated."""
    join_key = unique_column_name()
    cutoffs_col = unique_column_name()
    lookup = calibration.select(
        col("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    joined = lookup_join(
        metrics.withColumn(join_key, _stratum_key(strata)),
        lookup,
        [join_key],
        col("doc_id"),
        "left",
    )
    failures = {
        rule.name: coalesce(rule.ratio() > col(cutoffs_col)[rule.name], lit(False))
        for rule in rules
    }
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    passes_all = ~reduce(or_, failures.values(), col("base_failed"))
    return joined.withColumns({"failed_rules": failed_rules, "kept": passes_all}).drop(
        cutoffs_col
    )


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF, P(X <= ``errors``). ``errors`` must not exceed the mean."""
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(errors + 1)
        - math.lgamma(trials - errors + 1)
    )
    last_term = math.exp(
        log_binom_coeff
        + errors * math.log(rate)
        + (trials - errors) * math.log1p(-rate)
    )
    # Terms decay at least as fast as a normal density, so the truncated ones are negligible in double precision.
    counts = np.arange(errors, max(errors - 40 * math.isqrt(errors) - 40, 0), -1)
    return last_term * (
        1 + np.cumprod(counts / (trials - counts + 1) * (1 - rate) / rate).sum()
    )


def _max_allowed_errors(trials: int, risk: float, level: float) -> int:
    """Return the largest error count that shows a rate below ``risk`` at significance ``level``, or -1 if none does."""
    return (
        bisect_left(
            range(int(trials * risk) + 1),
            True,
            key=lambda k: binomial_tail(k, trials, risk) > level,
        )
        - 1
    )


def _error_rate_upper_bound(
    errors: int, trials: int, risk: float, level: float
) -> float:
    low, high = errors / trials, risk
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_tail(errors, trials, mid) > level else (low, mid)
        )
    return high


def _select_cutoffs(
    rules: Sequence[Rule], risk: float, level: float, histogram: list[Row]
) -> list[Row]:
    """Grid-search one stratum's cutoffs. A combination has a 1-based cutoff index per rule, or 0 to disable it."""
    shape = [len(rule.cutoffs) + 1 for rule in rules]
    pass_counts = np.zeros([2, *shape], np.int64)
    for row in histogram:
        pass_counts[(int(row["quality"]), *row["passed"])] = row["count"]
    for axis in range(1, pass_counts.ndim):
        pass_counts = np.flip(np.flip(pass_counts, axis).cumsum(axis), axis)
    pass_counts = pass_counts.reshape(2, -1)
    grid = np.indices(shape).reshape(len(rules), -1)
    (n_bad, n_good), (bad_rejected, good_rejected) = (
        pass_counts[:, 0].tolist(),
        pass_counts[:, :1] - pass_counts,
    )

    # Split the significance level evenly by number of active rules, so simple combinations need the fewest labels.
    n_active = (grid > 0).sum(axis=0)
    levels = level / len(rules) / np.bincount(n_active)
    max_errors = np.array(
        [
            0,
            *(
                _max_allowed_errors(n_good, risk, test_level)
                for test_level in levels[1:]
            ),
        ]
    )
    certified = np.flatnonzero(good_rejected <= max_errors[n_active])
    best = certified[
        np.lexsort(
            [grid.sum(axis=0)[certified], (good_rejected - bad_rejected)[certified]]
        )[0]
    ]
    errors = int(good_rejected[best])
    result = {
        "stratum": histogram[0]["stratum"],
        "cutoffs": [
            (rule.name, rule.cutoffs[index - 1])
            for rule, index in zip(rules, grid[:, best])
            if index
        ],
        "n_good": n_good,
        "n_good_rejected": errors,
        "n_bad": n_bad,
        "n_bad_rejected": bad_rejected[best],
        "risk_bound": (
            _error_rate_upper_bound(errors, n_good, risk, levels[n_active[best]])
            if best
            else 0.0
        ),
    }
    return [result]


def _stratum_key(strata: Sequence[str]) -> Column:
    return to_json(struct(*strata))


def _compute_batch_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    lines = encode_pieces(pc.split_pattern(texts, "\n"))
    lines = lines.only(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))
    line_doc_ids = segment_ids(lines.lengths)
    first_occurrences, _ = distinct_rows([line_doc_ids, lines.codes])
    return {
        "n_words": words.lengths,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(words.vocabulary, _SYMBOLS)),
        "n_dup_lines": lines.lengths
        - np.bincount(line_doc_ids[first_occurrences], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.lengths,
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.lengths
        - words.total(pc.match_substring_regex(words.vocabulary, r"\p{L}")),
        "text_hash": hash_strings(texts).view(np.int64),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    n_ngrams = np.maximum(words.lengths - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(segment_offsets(words.lengths), n_ngrams)
    _, ngram_ids = distinct_rows(
        [
            segment_ids(n_ngrams),
            *(words.codes[starts + i] for i in range(_REPEAT_WINDOW)),
        ]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return sums(
        coverage_mask(
            repeated_starts, repeated_starts + _REPEAT_WINDOW, len(words.codes)
        ),
        words.lengths,
    )
