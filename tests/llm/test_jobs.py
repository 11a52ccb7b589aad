"""End-to-end tests for the jobs and the pipeline on a full dataset and on empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barflow.llm import jobs
from tests.llm import test_bpe, test_jaccard, test_pii, test_quality
from tests.llm.corpus import apply_random_edits, prose, collect_sorted_rows, split_words

JOBS = [
    jobs.archive_pages,
    jobs.katz_scores,
    jobs.personal_data,
    jobs.document_languages,
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.benchmark_contamination,
    jobs.balanced_shards,
    corpus_pipeline.run,
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_tables(spark, output_dir, **rows):
    for name, schema in jobs.TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_near_duplicates(spark, data_dir, docs):
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, data_dir), "*"
    ) == test_jaccard.brute_force(docs)


def test_personal_data(spark, data_dir, docs):
    for row, (_, text) in zip(
        collect_sorted_rows(jobs.personal_data(spark, data_dir), "*"), docs, strict=True
    ):
        spans = test_pii.find_reference_spans(text)
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, _, _ in spans)
        assert row[1:6] == (
            *(kind_counts[kind] for kind in test_pii.PII_PATTERNS),
            sha256_hex(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row[6].split(","))


def test_quality_verdicts(spark, data_dir, docs):
    actual = collect_sorted_rows(
        jobs.quality_verdicts(spark, data_dir),
        "doc_id",
        *test_quality.METRIC_COLUMNS,
        "kept",
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *test_quality.brute_force(text)) for doc_id, text in docs
    ]
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_token_round_trip(spark, data_dir, docs):
    encoded_docs = [
        test_bpe.whole_text_encoding().encode_ordinary(text) for _, text in docs
    ]
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for (doc_id, text), token_ids in zip(docs, encoded_docs)
    ]
    assert collect_sorted_rows(jobs.token_round_trip(spark, data_dir), "*") == expected


def test_language_model_beats_baseline_on_held_out_docs(spark, data_dir, docs):
    held_out = jobs.katz_scores(spark, data_dir).where("held_out").collect()
    training_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    ]
    assert len(held_out) == len(docs) - len(training_texts)
    assert {row.train_tokens for row in held_out} == {
        sum(len(split_words(text)) + 1 for text in training_texts)
    }
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


def test_language_identification_accuracy_on_held_out_docs(spark, data_dir):
    labelled = jobs.load(spark, data_dir, "documents")
    predictions = (
        jobs.document_languages(spark, data_dir)
        .where("held_out")
        .join(labelled, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in predictions.collect()]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = [" ".join(prose(rng, 100)) for _ in range(6)]
    benchmark_text = " ".join(prose(rng, 30))
    texts = {
        **dict(enumerate(clean_texts[:3])),
        10: " ".join(apply_random_edits(rng, clean_texts[0].split(), 1)),
        11: clean_texts[1],
        12: f"{clean_texts[3]} {benchmark_text}",
        13: f"{clean_texts[4]} someone@example.com",  # synthetic email address
        14: "12 34 !!",
        15: None,
        None: clean_texts[5],
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows + rows[2:3], benchmark=[(1, benchmark_text)]
    )
    expected_docs = [
        (None, clean_texts[5]),
        *enumerate(clean_texts[:3]),
        (13, f"{clean_texts[4]} <EMAIL>"),
    ]
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    )
    assert actual == [(doc_id, sha256_hex(text)) for doc_id, text in expected_docs]
