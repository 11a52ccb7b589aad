"""Convert raw documents to token IDs: language filtering, near-duplicate removal, decontamination, redaction, encoding.

Each stage takes ``(spark, docs, sf_dir)``, fits any model it needs on its input, and returns the retained documents
with the columns of ``documents``. Other columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from barflow.llm import decontamination, jaccard, jobs, language, pii
from barflow.llm.scratch import Scratch, keep

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Below this score, a text is more likely to be in an unknown language than in the predicted one.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no labelled language. Fill null ``lang`` with the prediction.

    If no text is labelled, no language can be ruled out, so every text containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = language.identify_language(docs, model)
    identified_docs = predictions.where(
        (col("lang_pred") != language.UNDETERMINED)
        & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return identified_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), jobs.load(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted = pii.redact(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_redacted") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token IDs with digests of the IDs and of the decoded text."""
    return jobs.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("personal_data", redact_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = jobs.load(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch() as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir), *previous_outputs)
            previous_outputs = [docs]
        return keep(STAGES[-1][1](spark, docs, sf_dir))
