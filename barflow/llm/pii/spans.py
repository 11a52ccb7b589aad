"""PII detection and redaction for documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    struct,
    transform,
)

from barflow.llm.batches import Columns, append_columns, clean_text_column
from barflow.llm.joins import join_row_results, unique_column_name
from barflow.llm.pii.bootstrap import Extraction, extract_identifiers
from barflow.llm.pii.formats import (
    VALIDATED_KINDS,
    Span,
    to_code_point_offsets,
    texts_to_scan,
    validated_spans,
)

_SPANS = "spans array<struct<kind: string, start: long, end: long, validated: boolean>>"


def find_personal_data(
    docs: DataFrame, extraction: Extraction | None = None
) -> DataFrame:
    """Add ``spans`` to ``docs`` (``doc_id``, ``text``): all validated entities and all discovered identifiers.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``validated`` flag. Spans are
    ordered by kind (kinds with a validated format first) and then by start; spans of different kinds may overlap.
    A null or empty text has no spans. All rows are preserved, including duplicates and null ids, and an existing
    ``spans`` column is replaced. ``extraction`` defaults to the result of ``extract_identifiers`` on these documents.
    """
    found_col = unique_column_name()
    discovered = (extraction or extract_identifiers(docs)).spans.withColumnRenamed(
        "found", found_col
    )
    validated = append_columns(
        docs, _detect_validated_spans, _SPANS, clean_text_column()
    )
    spans = coalesce(_sort_spans(concat("spans", found_col)), "spans")
    return (
        join_row_results(validated, discovered)
        .withColumn("spans", spans)
        .drop(found_col)
    )


def redact(docs: DataFrame, extraction: Extraction | None = None) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a kind tag like ``<EMAIL>``, and add ``n_redacted``.

    Overlapping spans are merged and take the tag of the earliest span, or the longest on a tie. A text without spans
    is left unchanged, even if null.
    """
    found_col = unique_column_name()
    output_col = unique_column_name()
    joined = join_row_results(
        docs,
        (extraction or extract_identifiers(docs)).spans.withColumnRenamed(
            "found", found_col
        ),
    )

    def redact_batch(texts: pa.Array, discovered: pa.Array) -> Columns:
        redacted_texts = [None] * len(texts)
        counts = [0] * len(texts)
        for index, text in texts_to_scan(texts):
            spans = to_code_point_offsets(text, validated_spans(text))
            spans += [
                Span(span["kind"], span["start"], span["end"])
                for span in discovered[index].as_py() or []
            ]
            if spans:
                redacted_texts[index], counts[index] = _redact_spans(
                    text.decode(), spans
                ), len(spans)
        return {output_col: redacted_texts, "n_redacted": counts}

    redacted = append_columns(
        joined,
        redact_batch,
        f"{output_col} string, n_redacted long",
        clean_text_column(),
        col(found_col),
    )
    return redacted.withColumn("text", coalesce(output_col, "text")).drop(
        found_col, output_col
    )


def _detect_validated_spans(texts: pa.Array) -> Columns:
    spans = [[] for _ in range(len(texts))]
    for index, text in texts_to_scan(texts):
        spans[index] = [
            (*span, True) for span in to_code_point_offsets(text, validated_spans(text))
        ]
    return {"spans": spans}


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(VALIDATED_KINDS)), span["kind"])
        return struct(
            (kind_rank == 0).alias("other"),
            kind_rank.alias("place"),
            span.alias("span"),
        )

    return array_sort(transform(spans, add_sort_key))["span"]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
