import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from barflow.llm.language import LanguageSettings, fit_language_model, identify_language
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, collect_sorted_rows

# Synthetic languages that share some syllables.
SYLLABLES = {"aa": "th er on in ble", "bb": "sch en ü er ung", "cc": "é eau on que in"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(rng, lang, n_words):
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 5)))
            for _ in range(n_words)
        )
        + "."
    )


def make_training_rows():
    rng = random.Random(4)
    return [
        (generate_text(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(25)
    ]


def features(word, level):
    padded = f" {word} "
    return (
        [padded[start : start + level] for start in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def extract_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def brute_force(rows, texts):
    counts_by_level = {
        level: {lang: Counter() for lang in SYLLABLES} for level in (0, 5, 4, 3, 2, 1)
    }
    for text, lang in set(rows):
        for level, counts_by_lang in counts_by_level.items():
            counts_by_lang[lang].update(
                feature
                for word in extract_words(text)
                for feature in features(word, level)
                if feature != " "
            )

    def score_word(word):
        for level, counts_by_lang in counts_by_level.items():
            if known_features := [
                feature
                for feature in features(word, level)
                if any(feature in counts for counts in counts_by_lang.values())
            ]:
                floor = 0.1 / max(counts.total() for counts in counts_by_lang.values())
                ratios_by_lang = (
                    [
                        max(counts[feature] / counts.total(), floor) / floor
                        for feature in known_features
                    ]
                    for counts in counts_by_lang.values()
                )
                return [
                    sum(map(math.log10, ratios)) / len(known_features)
                    for ratios in ratios_by_lang
                ]

    for text in texts:
        words = extract_words(text)
        word_scores = [scores for scores in map(score_word, words) if scores]
        totals = [
            sum(scores[lang_index] for scores in word_scores)
            for lang_index in range(len(SYLLABLES))
        ]
        normaliser = sum(
            10 ** ((total - max(totals)) / math.sqrt(len(words) or 1))
            for total in totals
        )
        yield (
            (
                list(SYLLABLES)[totals.index(max(totals))],
                len(word_scores) / len(words) / normaliser,
            )
            if words
            else ("und", 0.0)
        )


def test_predictions_match_brute_force_and_held_out_labels(spark, any_size):
    rng = random.Random(9)
    held_out = [
        (generate_text(rng, lang, 12), lang) for lang in SYLLABLES for _ in range(30)
    ]
    edge_cases = [
        (100, "12 + 34 ..."),
        (101, "漢字 だけ"),
        (102, "́ ́on éau'th-3er"),
        *EDGE_CASE_DOCS,
    ]
    rows = [*enumerate(text for text, _ in held_out), *edge_cases]
    null_and_duplicate_rows = [
        (None, "aa"),
        ("schüung", None),
        *make_training_rows()[:1] * 20,
    ]
    model = fit_language_model(
        spark.createDataFrame(
            make_training_rows() + null_and_duplicate_rows, LABELLED_SCHEMA
        )
    )
    predictions = identify_language(
        spark.createDataFrame(rows, DOCS_SCHEMA).withColumn("score", lit("x")), model
    )

    expected = [
        (*row, *prediction)
        for row, prediction in zip(
            rows, brute_force(make_training_rows(), (text for _, text in rows))
        )
    ]
    assert collect_sorted_rows(
        predictions, "doc_id", "text", "lang_pred", "score"
    ) == list(map(pytest.approx, sort_rows(expected)))
    assert [row[2] for row in expected[: len(held_out)]] == [
        lang for _, lang in held_out
    ]


def test_sample_size_and_model_size_are_bounded(spark):
    rows = [
        (f"word{'x' * index}", lang) for lang in ("aa", "bb") for index in range(200)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), LanguageSettings(sample_texts=30)
    )
    assert 50 <= len(model.levels[0].hashes) <= 60
    model = fit_language_model(
        spark.createDataFrame(make_training_rows(), LABELLED_SCHEMA),
        LanguageSettings(model_entries=300),
    )
    assert 100 < sum(len(level.hashes) for level in model.levels) <= 300


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_language(spark.createDataFrame([(1, "words")], DOCS_SCHEMA), model),
        "lang_pred",
    ) == [("und",)]
