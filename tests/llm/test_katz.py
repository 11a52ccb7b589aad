import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from barflow.llm.katz import KatzModel, fit_and_score, score_documents
from barflow.llm.katz.model import good_turing_discounts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)

START, END = " start", " end"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, next_word_counts in self.followers.items():
            counts_of_counts[len(history)].update(next_word_counts.values())
        self.ratios = [
            dict(enumerate(good_turing_discounts([counts[r] for r in range(1, 7)]), 1))
            for counts in counts_of_counts
        ]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def events(self, text):
        tokens = [START, *split_words(text, lower=True), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def seen(self, history):
        counts = self.followers[history]
        discounted = {
            word: count * self.ratios[len(history)].get(count, 1)
            for word, count in counts.items()
        }
        return {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }

    def backoff(self, history):
        lower_order_mass = math.fsum(
            self.probability(history[1:], word) for word in self.seen(history)
        )
        return (1 - math.fsum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        if history:
            return self.backoff(history) * self.probability(history[1:], word)
        return min(
            1 - math.fsum(self.seen(()).values()),
            self.ratios[0][1] / max(self.followers[()].total(), 1),
        )

    def row(self, doc_id, text):
        ngrams = self.events(text)
        unigram_counts = self.followers[()]
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        base_score = sum(
            math.log10((unigram_counts[word] + 0.1) / smoothed_total)
            for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(unigram_counts[word] > 0 for _, word in ngrams),
            base_score,
            score,
        )


def corpus():
    rng = random.Random(2)
    texts = [
        prose(rng, rng.randrange(60), 3000) + ["always", "after"] * (index % 2)
        for index in range(260)
    ]
    return [
        *enumerate(map(" ".join, texts)),
        (5000, "always ha unheard always wb"),
        (5001, "ha " * 900),
        *EDGE_CASE_DOCS,
    ]


def assert_scores(scores, reference, rows):
    actual = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = sort_rows(reference.row(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_scores_match_reference(spark, folder, as_if_large, order):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"score": lit("x"), "label": lit(1)}
    )
    _, scores = fit_and_score(docs, col("doc_id") % 5 != 0, folder / "model", order)
    assert_scores(
        scores,
        ReferenceKatz(
            [text for doc_id, text in rows if doc_id is not None and doc_id % 5], order
        ),
        rows,
    )


def test_saved_model_scores_new_docs_and_is_normalised(spark, folder):
    fit_and_score(
        spark.createDataFrame(corpus(), DOCS_SCHEMA), lit(True), folder / "model"
    )
    model = KatzModel.load(folder / "model")
    reference = ReferenceKatz([text for _, text in corpus()], 3)
    rows = [(index, " ".join(prose(random.Random(index), 40))) for index in range(30)]
    assert_scores(
        score_documents(spark.createDataFrame(rows, DOCS_SCHEMA), model),
        reference,
        rows,
    )

    assert all(0 < discounts[0] < 1 for discounts in model.summary.discounts)
    for history in [
        (),
        (START,),
        ("always",),
        ("wb", "wb"),
        ("ha", "ha"),
        ("never", "seen"),
    ]:
        oov_mass = model.summary.unknown_words * reference.probability(
            history, "unheard-of"
        )
        vocab_mass = math.fsum(
            reference.probability(history, word) for word in reference.seen(())
        )
        assert vocab_mass + oov_mass == pytest.approx(1, abs=1e-12)


def test_small_model_scores_large_corpus(spark, folder, as_if_large):
    rows = corpus()
    model, _ = fit_and_score(
        spark.createDataFrame(rows[:30], DOCS_SCHEMA),
        lit(True),
        folder / "model",
        order=2,
    )
    reference = ReferenceKatz([text for _, text in rows[:30]], 2)
    assert_scores(
        score_documents(spark.createDataFrame(rows, DOCS_SCHEMA), model),
        reference,
        rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_training_set(spark, folder, rows):
    model, scores = fit_and_score(
        spark.createDataFrame(rows, DOCS_SCHEMA), lit(False), folder / "model", order=2
    )
    assert model.summary.tokens == 0
    assert collect_sorted_rows(
        scores, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)] * len(rows)


def test_discounts_match_good_turing_formula_and_skip_irregular_counts():
    assert good_turing_discounts([100, 30, 15, 12, 5, 2]) == pytest.approx(
        [0.48 / 0.88, 0.63 / 0.88, 1.0, (25 / 48 - 0.12) / 0.88, 0.36 / 0.88]
    )
    assert good_turing_discounts([0, 4, 0, 0, 0, 0]) == [1.0] * 5
