"""Tests for each pipeline stage in isolation, using edge-case rows and input columns that conflict with those it adds."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from barflow.llm import jobs
from corpus_pipeline import DOCUMENT_COLUMNS
from tests.llm.corpus import EDGE_CASE_DOCS, sort_rows, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "row",
    "is_first",
    "contaminated",
    "spans",
    "n_redacted",
    "token_ids",
    "decoded",
)


def make_edge_case_docs(spark, lang):
    docs = spark.createDataFrame(
        [(*row, lang, None, None) for row in EDGE_CASE_DOCS], jobs.TABLES["documents"]
    )
    return docs.coalesce(2).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_retained_docs(result, rows):
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(rows)


@pytest.mark.parametrize("lang", ["en", None])
def test_language_stage_keeps_docs_containing_letters_even_without_labels(spark, lang):
    result = corpus_pipeline.keep_known_languages(
        spark, make_edge_case_docs(spark, lang), ""
    )
    assert_retained_docs(
        result,
        [(doc_id, text) for doc_id, text in EDGE_CASE_DOCS if text and text.strip()],
    )


def test_deduplication_stage_removes_exact_and_case_insensitive_duplicates(spark):
    result = corpus_pipeline.drop_near_duplicates(
        spark, make_edge_case_docs(spark, None), ""
    )
    assert_retained_docs(result, set(EDGE_CASE_DOCS) - {(9005, "oNE")})


def test_decontamination_stage_drops_only_contaminated_row_for_duplicate_id(
    spark, tmp_path
):
    contaminated_text = "another text under the same id as those"
    benchmark = spark.createDataFrame(
        [(None, contaminated_text), (1, None), (2, "")], jobs.TABLES["benchmark"]
    )
    benchmark.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.drop_benchmark_overlaps(
        spark, make_edge_case_docs(spark, None), str(tmp_path)
    )
    assert_retained_docs(
        result, [row for row in EDGE_CASE_DOCS if row[1] != contaminated_text]
    )


def test_redaction_stage_preserves_edge_case_rows(spark):
    assert_retained_docs(
        corpus_pipeline.redact_personal_data(
            spark, make_edge_case_docs(spark, None), ""
        ),
        EDGE_CASE_DOCS,
    )


def test_encoding_stage_produces_tokens_for_every_non_empty_doc(spark):
    result = corpus_pipeline.encode_tokens(spark, make_edge_case_docs(spark, None), "")
    assert collect_sorted_rows(result, "doc_id", col("n_tokens") > 0) == sort_rows(
        (doc_id, bool(text)) for doc_id, text in EDGE_CASE_DOCS
    )
