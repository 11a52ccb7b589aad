"""Bootstrapped extraction of context patterns and identifiers (based on Agichtein and Gravano, "Snowball", 2000).

A pattern is the one or two words before an identifier, or the word after it: ``call _``, ``me at _``, ``_ now``.
Case and punctuation are ignored. Patterns and distinct identifiers form a bipartite graph, stored as an edge table.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    inline,
    lit,
    lower,
    product,
    struct,
    try_element_at,
)

from barflow.llm.arrays import segment_ids, window_hashes
from barflow.llm.batches import Columns, map_slices, clean_text_column
from barflow.llm.bloom import BloomFilter
from barflow.llm.joins import ROW_KEY, lookup_join, row_key
from barflow.llm.pii.formats import (
    Span,
    candidate_spans,
    to_code_point_offsets,
    texts_to_scan,
    validated_spans,
)
from barflow.llm.scratch import Scratch, keep
from barflow.llm.words import as_bytes, split_words

# Initial trusted patterns, for kinds that have no validated format to supply seed identifiers.
SEED_PATTERNS = {
    "password _": "secret",
    "passwd _": "secret",
    "token _": "secret",
    "api key _": "secret",
    "secret key _": "secret",
    "ssn _": "id_number",
    "passport number _": "id_number",
    "account number _": "id_number",
    "iban _": "id_number",
}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# Size of the context window on each side of an identifier.
_CONTEXT_BYTES = 100

_MENTION = """struct<instance: string, kind: string, start: long, end: long,
    patterns: array<struct<pattern: string, cue: long>>>"""


@dataclass(frozen=True)
class Bootstrap:
    """Settings for scoring and accepting patterns."""

    iterations: int = 3
    least_confidence: float = 0.5
    # Minimum number of distinct identifiers that a pattern must extract.
    least_support: int = 3
    # Smoothing pseudocount of unknown identifiers, so that a few chance matches give low confidence.
    doubt: float = 2.0
    # Minimum factor by which a pattern's words must raise the odds of an identifier. Excludes stop words like "the".
    least_odds_ratio: float = 20.0
    seed_patterns: Mapping[str, str] = field(default_factory=lambda: SEED_PATTERNS)
    seed_confidence: float = 0.9


class Extraction(NamedTuple):
    """The patterns, identifiers and spans extracted from a corpus."""

    patterns: DataFrame  # pattern, kind, confidence
    identifiers: DataFrame  # instance (lowercased), kind, confidence; includes seeds
    spans: DataFrame  # row (a ``row_key``), found: the spans of identifiers without a validated format


def extract_identifiers(
    docs: DataFrame, settings: Bootstrap = Bootstrap(), seeds: DataFrame | None = None
) -> Extraction:
    """Learn patterns from all documents, and find every mention of the identifiers that they extract.

    ``seeds`` may add known identifiers (``instance``, ``kind``); rows with a null are ignored. Duplicate mentions add
    no evidence, as the graph has one edge per pattern and identifier. Ties go to the kind that sorts last by name.
    """
    with Scratch() as scratch:
        texts = docs.select(clean_text_column().alias("text"), row_key().alias("row"))
        mentions = map_slices(
            texts, _extract_mentions, f"row {ROW_KEY}, mention {_MENTION}"
        ).select("row", "mention.*")
        mentions = scratch.store(mentions)
        edges = scratch.store(
            _specific_edges(mentions, texts.select("text"), settings, scratch)
        )
        known = mentions.select("instance", "kind")
        known = (
            known
            if seeds is None
            else known.union(seeds.select(lower("instance"), "kind"))
        )
        known = scratch.store(
            known.dropna().distinct().withColumn("confidence", lit(1.0))
        )

        patterns = _seed_patterns(edges, settings).distinct()
        identifiers, n_patterns = scratch.store(_combine_evidence(known)), None
        for _ in range(settings.iterations):
            patterns = scratch.store(_score_patterns(edges, identifiers, settings))
            extracted = lookup_join(
                edges, patterns, ["pattern"], col("instance")
            ).select(*known.columns)
            identifiers = scratch.store(
                _combine_evidence(known.union(extracted)), identifiers
            )
            prev_n_patterns, n_patterns = n_patterns, patterns.count()
            if n_patterns in (0, prev_n_patterns):
                break

        candidates = mentions.where(col("kind").isNull()).drop("kind")
        matched = lookup_join(candidates, identifiers, ["instance"], col("row"))
        span = struct("kind", "start", "end", lit(False).alias("validated"))
        spans = matched.groupBy("row").agg(collect_set(span).alias("found"))
        return Extraction(keep(patterns), keep(identifiers), keep(spans))


def _extract_mentions(texts: pa.Array, rows: pa.Array) -> Columns:
    row_indices, mentions = [], []
    for index, text in texts_to_scan(texts):
        spans = validated_spans(text)
        spans += list(candidate_spans(text, spans))
        for span, char_span in zip(spans, to_code_point_offsets(text, spans)):
            row_indices.append(index)
            mentions.append(
                (
                    text[span.start : span.end].decode().lower(),
                    *char_span,
                    list(_context_patterns(text, span)),
                )
            )
    return {"row": rows.take(pa.array(row_indices, pa.int64())), "mention": mentions}


def _context_patterns(text: bytes, span: Span) -> Iterator[tuple[str, int]]:
    """Yield each context pattern of a span with its cue (the hash of the pattern's words)."""
    ctx_start = max(span.start - _CONTEXT_BYTES, 0)
    ctx_end = span.end + _CONTEXT_BYTES
    # Drop the outermost word, which may be truncated, unless the window reaches the text boundary.
    before = (
        text[ctx_start : span.start]
        .translate(_NORMALIZATION_TABLE)
        .split()[ctx_start > 0 :]
    )
    after = (
        text[span.end : ctx_end]
        .translate(_NORMALIZATION_TABLE)
        .split()[: -1 if ctx_end < len(text) else None]
    )
    for words, size, template in (
        (before[-1:], 1, "{} _"),
        (before[-2:], 2, "{} _"),
        (after[:1], 1, "_ {}"),
    ):
        if len(words) == size:
            hashes = np.array(
                [xxhash.xxh3_64_intdigest(word) for word in words], np.uint64
            )
            yield template.format(b" ".join(words).decode()), int(
                window_hashes(hashes, range(size)).view(np.int64)[0]
            )


def _seed_kind(settings: Bootstrap) -> Column:
    kind_by_pattern = create_map(
        *(lit(part) for entry in settings.seed_patterns.items() for part in entry)
    )
    return try_element_at(kind_by_pattern.cast("map<string, string>"), col("pattern"))


def _seed_patterns(edges: DataFrame, settings: Bootstrap) -> DataFrame:
    confidence = lit(settings.seed_confidence).alias("confidence")
    seeded = edges.select("pattern", _seed_kind(settings).alias("kind"), confidence)
    return seeded.dropna()


def _specific_edges(
    mentions: DataFrame, texts: DataFrame, settings: Bootstrap, scratch: Scratch
) -> DataFrame:
    """Return the edges of seed patterns and of patterns that meet the minimum support and odds ratio."""
    edges = scratch.store(mentions.select("instance", inline("patterns")).distinct())
    is_seed = _seed_kind(settings).isNotNull()
    supported = edges.groupBy("pattern", "cue").agg(count("*").alias("degree"))
    supported = scratch.store(
        supported.where(is_seed | (col("degree") >= settings.least_support))
    )
    cue_counts = scratch.store(_count_cues(texts, BloomFilter(supported, "cue")))

    n_words = cue_counts.where(col("cue").isNull()).agg(F.sum("uses")).first()[0] or 0
    n_instances = mentions.select("instance").distinct().count()
    min_odds = settings.least_odds_ratio * n_instances / max(n_words - n_instances, 1)
    is_specific = col("degree") >= min_odds * (coalesce("uses", lit(0)) - col("degree"))
    specific = (
        supported.join(cue_counts, "cue", "left")
        .where(is_seed | is_specific)
        .select("pattern", "degree")
    )
    return lookup_join(
        edges.drop("cue"), scratch.store(specific), ["pattern"], col("instance")
    )


def _count_cues(texts: DataFrame, cue_filter: BloomFilter) -> DataFrame:
    """Count the unigrams and bigrams that pass the Bloom filter. The row with a null cue holds the total word count."""

    def count_batch(texts: pa.Array) -> Columns:
        words = split_words(
            pa.array(
                [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)],
                pa.large_string(),
            )
        )
        hashes = words.hashes()
        doc_ids = segment_ids(words.lengths)
        cues = np.concatenate(
            [
                window_hashes(hashes, (0,)),
                window_hashes(hashes, (0, 1))[doc_ids[1:] == doc_ids[:-1]],
            ]
        )
        cues, counts = np.unique(
            cues[cue_filter.passing(cues)].view(np.int64), return_counts=True
        )
        return {"cue": [*cues.tolist(), None], "uses": np.append(counts, len(hashes))}

    return (
        map_slices(texts, count_batch, "cue long, uses long")
        .groupBy("cue")
        .agg(F.sum("uses").alias("uses"))
    )


def _score_patterns(
    edges: DataFrame, identifiers: DataFrame, settings: Bootstrap
) -> DataFrame:
    """Return the patterns that meet the minimum confidence, each with its highest-scoring kind.

    A kind's score is the summed confidence of the pattern's identifiers of that kind, divided by its smoothed degree.
    """
    score = F.sum("confidence") / (col("degree") + settings.doubt)
    grouped = lookup_join(edges, identifiers, ["instance"], col("pattern")).groupBy(
        "pattern", "kind", "degree"
    )
    scores = (
        grouped.agg(F.round(score, 9).alias("confidence"))
        .drop("degree")
        .union(_seed_patterns(edges, settings))
    )
    best = scores.groupBy("pattern").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.where(col("best.confidence") >= settings.least_confidence).select(
        "pattern", "best.*"
    )


def _combine_evidence(evidence: DataFrame) -> DataFrame:
    """Combine each identifier's confidences with a noisy-OR, taking the kind from its highest-confidence row."""
    kind = F.max(struct("confidence", "kind"))["kind"]
    confidence = F.round(1 - product(1 - col("confidence")), 9)
    return evidence.groupBy("instance").agg(
        kind.alias("kind"), confidence.alias("confidence")
    )
