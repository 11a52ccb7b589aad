"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from barflow.llm.pii import Bootstrap, extract_identifiers, find_personal_data, redact
from barflow.llm.pii.formats import (
    candidate_spans,
    to_code_point_offsets,
    validated_spans,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    prose,
    collect_sorted_rows,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_terms = [
            digit * (1 + position % 2) for position, digit in enumerate(digits)
        ]
        return (
            13 <= len(digits) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@. -+()é😀1",
    "x.y",
    "0255",
    "256",
    "1.2",
    "4111 1111",
    "11111111",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    data = text.encode()
    validated = validated_spans(data)
    assert to_code_point_offsets(data, validated) == find_reference_spans(text)
    assert all(
        end <= valid_start or valid_end <= start
        for _, start, end in candidate_spans(data, validated)
        for _, valid_start, valid_end in validated
    )


def test_long_repetitive_input_scans_in_linear_time():
    start_time = time.monotonic()
    for fragment in (b"a", b"1", b"1 ", b"a@", b"+1", b"0.", b"@a."):
        text = fragment * 300_000 + b" @x.y"
        list(candidate_spans(text, validated_spans(text)))
    assert time.monotonic() - start_time < 20


def corpus():
    """Build a corpus where seeds yield the pattern "ring _", whose new matches yield "fax _", which matches one more number."""
    rng = random.Random(3)
    unseen_numbers = [f"(030) 555-01{index:02}" for index in range(10)]
    lines = [f"Ring: +1 202 555 01{index:02}" for index in range(40)]
    lines += [
        f"{keyword} {number}"
        for keyword in ("ring", "fax")
        for number in unseen_numbers
    ]
    lines += [
        "fax 555/77-8899",
        "password=hunter2hunter2",
        "wb 2024-01-05",
        "order 12345678",
        "badge AB-1234",
    ]
    lines += [f"wb 10.0.0.{index}" for index in range(6)]
    return list(
        enumerate(
            " ".join(["é", *prose(rng, 80), line, *prose(rng, 80)]) for line in lines
        )
    )


def collect_unvalidated_spans(annotated_docs):
    return {
        (s.kind, row.text[s.start : s.end])
        for row in annotated_docs.collect()
        for s in row.spans
        if not s.validated
    }


def test_bootstrap_learns_patterns_iteratively_and_ignores_common_words(
    spark, any_size
):
    rows = [*corpus(), *EDGE_CASE_DOCS]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"spans": lit(1), "row": lit(2), "found": lit(3)}
    )
    extraction = extract_identifiers(docs)
    patterns = {row.pattern for row in extraction.patterns.collect()}
    assert {"ring _", "fax _"} <= patterns and not {"wb _", "order _"} & patterns

    annotated_docs = find_personal_data(docs, extraction).cache()
    phones = {("phone", f"(030) 555-01{index:02}") for index in range(10)}
    assert collect_unvalidated_spans(annotated_docs) == {
        *phones,
        ("phone", "555/77-8899"),
        ("secret", "hunter2hunter2"),
    }
    assert collect_sorted_rows(
        annotated_docs, "doc_id", "text", "row", "found"
    ) == sort_rows((*row, 2, 3) for row in rows)
    for row in annotated_docs.where(length("text") < 10_000).collect():
        assert [
            span[:3] for span in row.spans if span.validated
        ] == find_reference_spans(row.text)
    annotated_docs.unpersist()


def test_single_iteration_with_custom_seeds(spark):
    docs = spark.createDataFrame(corpus(), DOCS_SCHEMA)
    seeds = spark.createDataFrame(
        [("ab-1234", "badge"), (None, "badge")], "instance string, kind string"
    )
    actual = collect_unvalidated_spans(
        find_personal_data(
            docs, extract_identifiers(docs, Bootstrap(1, seed_patterns={}), seeds)
        )
    )
    assert actual == {
        ("badge", "AB-1234"),
        *(("phone", f"(030) 555-01{index:02}") for index in range(10)),
    }


def test_redaction_merges_overlapping_spans_and_preserves_text_without_pii(spark):
    rows = [
        (1, "é to a@1.2.3.4 or 4111 1111 1111 1111, token: a1b2c3d4."),
        (2, "version 2.0"),
        (3, None),
        (4, ""),
    ]
    redacted = redact(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (1, "é to <EMAIL> or <CARD>, token: <SECRET>."),
        *rows[1:],
    ]
