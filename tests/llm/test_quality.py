import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, rand

from barflow.llm.quality import (
    RiskGuarantee,
    Rule,
    apply_cutoffs,
    binomial_tail,
    calibrate,
    compute_text_metrics,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "A ", "<é#> ", "\n", "\n", "\r\n", " \n"]
    rows = [
        *((index, "".join(rng.choices(fragments, k=index))) for index in range(150)),
        *EDGE_CASE_DOCS,
    ]
    metrics = compute_text_metrics(
        spark.createDataFrame(rows, DOCS_SCHEMA).withColumn("n_words", lit("x"))
    )
    assert collect_sorted_rows(metrics, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(("errors", "trials"), [(0, 0), (0, 60), (3, 200), (50, 1000)])
def test_binomial_tail_matches_exact_cdf(errors, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(errors + 1)
    )
    assert binomial_tail(errors, trials, 0.05) == pytest.approx(expected, rel=1e-9)


def test_calibration_selects_only_rules_supported_by_stratum_labels(spark):
    """Symbols indicate low quality in prose but are normal in code. The null-language stratum has too few labels."""
    rng = random.Random(8)
    rows = []
    labels = [(None, 0), (0, None), (1, 0)]
    for lang, n_good, n_bad in (("prose", 400, 40), ("code", 400, 40), (None, 30, 10)):
        for index in range(n_good + n_bad):
            suffix = "#$" if index >= n_good or lang == "code" else ""
            labels.append((len(rows), int(index < n_good)))
            rows.append(
                (len(rows), " ".join(word + suffix for word in prose(rng, 30)), lang)
            )
    rows += [
        (None, rows[-1][1], "unlabelled"),
        (5000, "too short", "prose"),
        *rows[2:3] * 3,
    ]
    metrics = compute_text_metrics(
        spark.createDataFrame(rows, f"{DOCS_SCHEMA}, lang string").withColumn(
            "kept", lit("x")
        )
    )
    calibration = calibrate(metrics, spark.createDataFrame(labels, LABELS_SCHEMA))

    actual = {
        row.stratum: (row.cutoffs, row.n_good, row.n_bad_rejected)
        for row in calibration.collect()
    }
    assert actual == {
        '{"lang":"prose"}': ({"symbols": 1.0}, 399, 40),
        '{"lang":"code"}': ({}, 400, 0),
        "{}": ({}, 30, 0),
    }
    rejected = apply_cutoffs(metrics, calibration).where(~col("kept"))
    assert collect_sorted_rows(rejected, "doc_id", "failed_rules") == [
        *((doc_id, ["symbols"]) for doc_id in range(400, 440)),
        (5000, []),
    ]


def test_false_rejection_rate_is_within_risk_bound_in_every_stratum(spark):
    """Good values are uniform on [0, 1], so cutoff c rejects 1 - c of them. Bad values cluster near 1, favouring lower cutoffs."""
    is_good = col("id") % 2
    metrics = spark.range(0, 60_000, 1, 4).select(
        *(col("id").alias(name) for name in ("doc_id", "text_hash")),
        expr("id div 2000").alias("lang"),
        (1 - rand(1) * (0.2 + 0.8 * is_good)).alias("value"),
        lit(1).alias("one"),
        lit(False).alias("base_failed"),
        is_good.alias("quality"),
    )
    rule = Rule("value", "value", "one", [1 - step / 100 for step in range(1, 21)])
    calibration_rows = calibrate(
        metrics.drop("quality"),
        metrics,
        rules=[rule],
        guarantee=RiskGuarantee(risk=0.1),
    ).collect()
    assert len(calibration_rows) == 30
    assert all(
        0.02 < 1 - row.cutoffs["value"] <= row.risk_bound <= 0.1
        for row in calibration_rows
    )
