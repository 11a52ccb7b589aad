"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Other words back off to their
longest character n-grams found in the model. Each text is assigned the language with the highest total word score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    posexplode,
    sequence,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from barflow.llm.arrays import (
    segment_ids,
    concat_ranges,
    segment_offsets,
    sums,
    window_hashes,
)
from barflow.llm.batches import Columns, append_columns, map_slices, clean_text_column
from barflow.llm.joins import lookup_join
from barflow.llm.scratch import Scratch
from barflow.llm.words import Words, hash_strings, split_words

UNDETERMINED = "und"

# Feature level for whole words. Level n holds the character n-grams of words padded with a space on each side.
_WORD_LEVEL = 0
# Matches from a non-word character up to the next letter. Combining marks are part of a word only after a letter.
_WORD_SEPARATOR_PATTERN = r"(?:^\p{M}|[^\p{L}\p{M}])\P{L}*"
# Texts are sampled by log-scale hash bucket. Including this many more buckets doubles the sample size.
_STEPS_PER_DOUBLING = 32


@dataclass(frozen=True)
class LanguageSettings:
    """Size limits for the training sample and the model."""

    # Maximum number of distinct training texts per language. Texts are sampled by hash and never truncated.
    sample_texts: int = 10_000
    # Maximum entries in the broadcast model. Each language and level gets an equal quota, filled by frequency.
    model_entries: int = 2_000_000
    longest_ngram: int = 5


class _FeatureTable(NamedTuple):
    """Lookup table with one entry per known (feature, language) pair, sorted by feature hash."""

    hashes: np.ndarray
    languages: np.ndarray
    gains: (
        np.ndarray
    )  # log10 frequency, relative to the default for a language that lacks the feature

    def evidence(
        self, hashes: np.ndarray, items: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's mean gain per language over its known features, and a mask of the items that have any."""
        sort_idx = np.argsort(hashes)
        start = np.empty_like(sort_idx)
        end = np.empty_like(sort_idx)
        start[sort_idx], end[sort_idx] = (
            np.searchsorted(self.hashes, hashes[sort_idx], side)
            for side in ("left", "right")
        )
        entry_idx = concat_ranges(start, end - start)
        flat_idx = np.repeat(items, end - start) * shape[1] + self.languages[entry_idx]
        gains = np.bincount(
            flat_idx, self.gains[entry_idx], shape[0] * shape[1]
        ).reshape(shape)
        num_known = np.bincount(items[end > start], minlength=shape[0])
        return gains / np.maximum(num_known, 1)[:, None], num_known > 0


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    levels: Sequence[_FeatureTable]

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = split_letter_words(texts)
        gains, is_known = self._word_evidence(words.vocabulary)
        totals = np.column_stack(
            [sums(lang_gains[words.codes], words.lengths) for lang_gains in gains.T]
        )
        # Words are not independent, so assume that evidence grows with the square root of the word count.
        num_words = np.maximum(words.lengths, 1)
        odds = 10 ** (
            (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(num_words)[:, None]
        )
        best_idx = np.where(
            words.lengths > 0, totals.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": sums(is_known[words.codes], words.lengths)
            / num_words
            / odds.sum(axis=1),
        }

    def _word_evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        num_langs = len(self.languages)
        hashes = hash_strings(words)
        gains, is_known = self.levels[_WORD_LEVEL].evidence(
            hashes, np.arange(len(words)), (len(words), num_langs)
        )
        for size in range(len(self.levels) - 1, _WORD_LEVEL, -1):
            unknown = np.flatnonzero(~is_known)
            padded = [
                f" {word} "
                for word in words.take(unknown).to_numpy(zero_copy_only=False)
            ]
            gains[unknown], is_known[unknown] = self.levels[size].evidence(
                *_hash_char_ngrams(padded, size), (len(unknown), num_langs)
            )
        return gains, is_known


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased runs of letters, keeping their combining marks."""
    tokens = split_words(texts)
    parts = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), _WORD_SEPARATOR_PATTERN, " "
        )
    )
    parts_per_token = parts.lengths[tokens.codes]
    codes = parts.codes[
        concat_ranges(segment_offsets(parts.lengths)[tokens.codes], parts_per_token)
    ]
    return Words(sums(parts_per_token, tokens.lengths), codes, parts.vocabulary)


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, dropping rows where either is null and deduplicating texts per language."""
    with Scratch() as scratch:
        words = map_slices(
            _sample_per_language(labelled, settings, scratch),
            _count_words,
            "lang string, word string, uses long",
        )
        words = words.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
        features = scratch.store(_count_features(words, settings.longest_ngram))
        totals = features.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
        quota = settings.model_entries // max(totals.count(), 1)
        cutoffs = _rank_cutoffs(features, ["lang", "level"], -col("uses"), quota).join(
            totals, ["lang", "level"]
        )
        entries = lookup_join(
            features, scratch.store(cutoffs), ["lang", "level"], col("feature")
        )
        return _build_model(
            entries.where(-col("uses") <= col("cut")).toArrow(), settings.longest_ngram
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, computed from ``text`` alone.

    The score, from 0 to 1, is the confidence in the predicted language times the fraction of words with known features.
    Ties are broken by language name. Null texts and texts with no letters get ``und`` with score 0, as do all texts
    if the model has no languages.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, [tuple(level) for level in model.levels])
    )

    def predict(texts: pa.Array) -> Columns:
        languages, levels = bc_model.value
        return LanguageModel(
            languages, [_FeatureTable(*level) for level in levels]
        ).predict(texts)

    return append_columns(
        docs, predict, "lang_pred string, score double", clean_text_column()
    )


def _rank_cutoffs(
    df: DataFrame, keys: list[str], rank: Column, quota: int
) -> DataFrame:
    """Return each key's highest rank with a cumulative row count of at most ``quota``. Only a histogram is sorted."""
    histogram = df.groupBy(*keys, rank.alias("rank")).count()
    cumulative_df = histogram.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy(*keys).orderBy("rank"))
    )
    return (
        cumulative_df.where(col("so_far") <= quota)
        .groupBy(*keys)
        .agg(F.max("rank").alias("cut"))
    )


def _sample_per_language(
    labelled: DataFrame, settings: LanguageSettings, scratch: Scratch
) -> DataFrame:
    texts = labelled.dropna(subset=["text", "lang"]).select(
        clean_text_column().alias("text"), clean_text_column("lang").alias("lang")
    )
    texts = texts.withColumn("hash", shiftrightunsigned(xxhash64("text"), 2))
    bucket = floor(log2(col("hash") + 1) * _STEPS_PER_DOUBLING)
    cutoffs = scratch.store(
        _rank_cutoffs(
            texts.select("lang", "hash").distinct(),
            ["lang"],
            bucket,
            settings.sample_texts,
        )
    )
    return (
        lookup_join(texts, cutoffs, ["lang"], col("hash"))
        .where(bucket <= col("cut"))
        .select("text", "lang")
        .distinct()
    )


def _count_words(texts: pa.Array, langs: pa.Array) -> Columns:
    words = split_letter_words(texts)
    labels = langs.dictionary_encode()
    num_langs = len(labels.dictionary)
    word_lang_ids = np.repeat(labels.indices.to_numpy(), words.lengths)
    keys, counts = np.unique(
        words.codes * num_langs + word_lang_ids, return_counts=True
    )
    return {
        "lang": labels.dictionary.take(keys % num_langs),
        "word": words.vocabulary.take(keys // num_langs),
        "uses": counts,
    }


def _count_features(words: DataFrame, longest_ngram: int) -> DataFrame:
    padded = words.withColumn(
        "characters", split(concat(lit(" "), "word", lit(" ")), "")
    )
    starts = padded.withColumn("start", explode(sequence(lit(0), length("word") + 1)))
    chars = [
        get("characters", col("start") + offset) for offset in range(longest_ngram)
    ]
    # N-grams that extend past the end of the padded word evaluate to null.
    by_level = [
        when(col("start") == 0, col("word")),
        *(concat(*chars[: n + 1]) for n in range(longest_ngram)),
    ]
    features = starts.select(
        "lang", "uses", posexplode(array(*by_level)).alias("level", "feature")
    )
    return (
        features.where(col("feature") != " ")
        .groupBy("lang", "level", "feature")
        .agg(F.sum("uses").alias("uses"))
    )


def _hash_char_ngrams(
    strings: Sequence[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each character n-gram and the index of its source string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    num_ngrams = np.maximum(lengths - size + 1, 0)
    return window_hashes(codepoints, range(size))[
        concat_ranges(segment_offsets(lengths), num_ngrams)
    ], segment_ids(num_ngrams)


def _build_model(entries: pa.Table, longest_ngram: int) -> LanguageModel:
    languages = pc.unique(entries["lang"]).sort()

    def build_feature_table(level: int) -> _FeatureTable:
        level_rows = entries.filter(pc.field("level") == level)
        features = level_rows["feature"].combine_chunks()
        totals = level_rows["total"].to_numpy()
        hashes = (
            hash_strings(features)
            if level == _WORD_LEVEL
            else _hash_char_ngrams(features.to_pylist(), level)[0]
        )
        # A missing feature is treated as 0.1 occurrences in the language with the most text.
        gains = np.log10(
            level_rows["uses"].to_numpy() / totals * 10 * totals.max(initial=1)
        )
        sort_idx = np.argsort(hashes)
        return _FeatureTable(
            hashes[sort_idx],
            pc.index_in(level_rows["lang"], languages).to_numpy()[sort_idx],
            gains[sort_idx],
        )

    return LanguageModel(
        languages.to_pylist(),
        [build_feature_table(level) for level in range(longest_ngram + 1)],
    )
