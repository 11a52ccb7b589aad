"""Predefined jobs that each apply one operator to a table in the data directory and return one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from barflow.llm import (
    bpe,
    decontamination,
    jaccard,
    katz,
    language,
    pii,
    quality,
    sharding,
    urls,
    warc,
)
from barflow.llm.batches import clean_text_column
from barflow.llm.scratch import keep
from barflow.sources.tables import input_location, read_table
from barflow.sources.workspace import output_folder

__all__ = [
    "archive_pages",
    "url_verdicts",
    "document_languages",
    "quality_verdicts",
    "near_duplicates",
    "benchmark_contamination",
    "personal_data",
    "katz_scores",
    "token_round_trip",
    "balanced_shards",
]

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_table(
        input_location(spark, data_dir, name),
        TABLES[name],
        f"This job needs the table '{name}'.",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as an indexed WARC archive, and read each back through the index."""
    pages = load(spark, data_dir, "pages")
    archive = warc.write_archive(pages, output_folder(spark, out_dir, "archive"))
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    captures = archive.fetch(archive.find_pages(pages))
    return captures.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def katz_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Train a Katz backoff model on a 90% split and score every document."""
    docs = load(spark, data_dir, "documents")
    model_dir = output_folder(spark, out_dir, "katz")
    model, scores = katz.fit_and_score(docs, ~_in_fold(0, of=10), model_dir, order)
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    held_out = (~col("trained_on")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated PII entities per document and list all detected spans, including unvalidated ones."""
    annotated = pii.find_personal_data(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    validated = F.filter("spans", lambda span: span["validated"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_entities(kind: str) -> Column:
        return (
            size(F.filter(validated, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(validated), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_entities, pii.VALIDATED_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a two-thirds split and predict every document's language."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language.fit_language_model(docs.where(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and number of direct matches."""
    clustered = jaccard.find_similar_documents(load(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow/block rules to each page's URL and its aliases."""
    pages = load(spark, data_dir, "pages")
    verdicts = urls.apply_url_rules(
        pages, urls.rule_table(spark, URL_RULES), urls.extract_page_links(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag each document as kept or rejected using cutoffs calibrated per language."""
    docs = load(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = keep(quality.compute_text_metrics(docs).drop("text"))
    verdicts = quality.apply_cutoffs(
        metrics, quality.calibrate(metrics, load(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    flagged = decontamination.flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "matched_words")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one, co-locating identical texts where they fit.

    ``law`` identifies this balance guarantee. ``grown_shard`` is null because, with bounded-load consistent hashing,
    a row's shard depends on the other rows.
    """
    text = clean_text_column()
    doc_metadata = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        doc_metadata, sharding.Ring(shards), col("text_hash"), col("doc_id")
    )
    balance_guarantee = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_guarantee, "shard", "slot", grown_shard
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run every document through a tokenizer encode/decode round trip."""
    return tokenize(load(spark, data_dir, "documents"), tokenizer_dir).drop("token_ids")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the IDs and the decoded bytes."""
    tokenizer = bpe.Tokenizer.from_file(RANK_FILE, tokenizer_dir)
    return bpe.encode_texts(
        docs.select("doc_id", "text"), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to string. Null IDs belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
