"""Detect exact and approximate benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed mask selects which positions of a window are hashed. Masks are chosen so that every allowed combination of
substitution positions is avoided by at least one mask. Joining documents to benchmark items on seed hash therefore has
no false negatives. Each candidate match is then verified by comparing the surrounding words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from barflow.llm.arrays import (
    coverage_mask,
    segment_ids,
    segment_offsets,
    window_hashes,
)
from barflow.llm.batches import Columns, map_slices, clean_text_column
from barflow.llm.bloom import BloomFilter
from barflow.llm.joins import ROW_KEY, join_row_results, lookup_join, row_key
from barflow.llm.scratch import Scratch, keep
from barflow.llm.words import Words, split_words

Mask = tuple[int, ...]

_SEEDS = "words array<long>, seeds array<long>, positions array<long>"
_OVERLAP = (
    f"row {ROW_KEY}, item_id long, start_word long, end_word long, matched_words long"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Matching thresholds: an overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    Each mask hashes ``weight`` words. Items shorter than the window must match exactly and in full. Items with fewer
    than ``weight`` words are too short to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 3
    weight: int = 7

    def __post_init__(self) -> None:
        if (
            self.substitutions < 0
            or not 0 < self.weight <= self.window - self.substitutions
        ):
            raise ValueError(
                "The weight must be positive and leave room in the window for the substitutions."
            )

    def masks(self) -> list[Mask]:
        """Select seed masks by greedy set cover of all substitution patterns, starting with the contiguous mask."""

        def covered_patterns(mask: Mask) -> np.ndarray:
            shifted = sum(1 << offset for offset in mask) << np.arange(
                self.window - mask[-1]
            )
            return (patterns[:, None] & shifted == 0).any(axis=1)

        position_sets = combinations(range(self.window), self.substitutions)
        patterns = np.array(
            [
                sum(1 << position for position in positions)
                for positions in position_sets
            ]
        )
        masks = [
            (0, *rest) for rest in combinations(range(1, self.window), self.weight - 1)
        ]
        coverage = np.array([covered_patterns(mask) for mask in masks])
        selected = [0]
        while (uncovered := ~coverage[selected].any(axis=0)).any():
            selected.append(coverage[:, uncovered].sum(axis=1).argmax())
        return [masks[index] for index in selected]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Find every span of a document (``doc_id``, ``text``) that overlaps a benchmark item (``item_id``, ``text``).

    Words are lowercased, stripped to letters, marks and digits, and compared by 64-bit hash. Returns ``row`` (the
    document's ``row_key``), ``item_id``, the word offsets ``start_word`` and ``end_word`` (exclusive), and
    ``matched_words``. Null and empty texts never match, and duplicate rows in either input are counted once.
    """
    masks = tolerance.masks()
    with Scratch() as scratch:
        items = benchmark.select(
            clean_text_column().alias("text"), col("item_id").cast("long")
        ).distinct()
        items = map_slices(
            items, partial(_compute_item_seeds, masks), f"item_id long, {_SEEDS}"
        )
        items = scratch.store(items.withColumn("item", monotonically_increasing_id()))
        item_seeds = scratch.store(_explode_seeds(items, "item", "item_position"))

        texts = docs.select(clean_text_column().alias("text"), row_key().alias("row"))
        find_regions = partial(
            _find_candidate_regions,
            masks,
            tolerance.window,
            BloomFilter(item_seeds, "seed"),
        )
        regions = map_slices(
            texts, find_regions, f"row {ROW_KEY}, start long, {_SEEDS}"
        )
        regions = scratch.store(
            regions.withColumn("region", monotonically_increasing_id())
        )

        hits = lookup_join(
            _explode_seeds(regions, "region", "position"),
            item_seeds,
            ["seed"],
            col("region"),
        )
        shifts = collect_set(col("position") - col("item_position")).alias("shifts")
        pairs = scratch.store(hits.groupBy("region", "item").agg(shifts)).join(
            regions, "region"
        )
        pairs = lookup_join(
            pairs,
            items.selectExpr("item", "item_id", "words AS item_words"),
            ["item"],
            col("region"),
        )
        pairs = pairs.select("words", "item_words", "shifts", "start", "row", "item_id")
        return keep(
            map_slices(
                pairs, partial(_verify_candidates, tolerance), _OVERLAP
            ).distinct()
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (distinct items matched) and ``matched_words`` (best overlap) to every row.

    Existing columns with these names are replaced. All items with a null ID count as a single item.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, tolerance).groupBy("row")
    aggs = {
        "n_items": count_distinct(struct("item_id")),
        "matched_words": F.max("matched_words"),
    }
    flagged = join_row_results(
        docs, keep(overlaps.agg(*(expr.alias(name) for name, expr in aggs.items())))
    )
    filled_counts = {name: coalesce(name, lit(0)) for name in aggs}
    return flagged.withColumns(
        {"contaminated": col("n_items").isNotNull(), **filled_counts}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    return join_row_results(
        docs,
        find_benchmark_overlaps(docs, benchmark, tolerance).select("row"),
        "left_anti",
    )


def _normalize_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    normalized = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_non_alnum), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_non_alnum, stripped)
    return words._replace(vocabulary=normalized).only(pc.not_equal(normalized, ""))


def _explode_seeds(df: DataFrame, key_col: str, position_col: str) -> DataFrame:
    return df.select(
        key_col,
        inline(
            arrays_zip(col("seeds").alias("seed"), col("positions").alias(position_col))
        ),
    )


def _compute_item_seeds(
    masks: Sequence[Mask], texts: pa.Array, item_ids: pa.Array
) -> Columns:
    words = _normalize_words(texts)
    items = np.split(words.hashes().view(np.int64), np.cumsum(words.lengths)[:-1])
    seeds = [
        [window_hashes(item, mask).view(np.int64) for mask in masks] for item in items
    ]
    return {
        "item_id": item_ids,
        "words": items,
        "seeds": [np.concatenate(item_seeds) for item_seeds in seeds],
        "positions": [
            np.concatenate([np.arange(len(hashes)) for hashes in item_seeds])
            for item_seeds in seeds
        ],
    }


def _find_candidate_regions(
    masks: Sequence[Mask],
    window: int,
    wanted: BloomFilter,
    texts: pa.Array,
    rows: pa.Array,
) -> Columns:
    """Extract text regions within one window of a Bloom filter hit. The task emits only these regions."""
    words = _normalize_words(texts)
    hashes = words.hashes()
    word_to_doc = segment_ids(words.lengths)

    def find_seed_hits(mask: Mask) -> np.ndarray:
        seeds = window_hashes(hashes, mask)
        positions = wanted.passing(seeds)
        positions = positions[
            word_to_doc[positions] == word_to_doc[positions + mask[-1]]
        ]
        return np.stack([positions, seeds[positions].view(np.int64)])

    hits = np.hstack([find_seed_hits(mask) for mask in masks])
    positions, seeds = hits[:, np.argsort(hits[0])]
    doc_idx = word_to_doc[positions]
    first_hit = np.flatnonzero(
        (np.diff(doc_idx, prepend=-1) != 0)
        | (np.diff(positions, prepend=0) > 2 * window)
    )
    last_hit = np.append(first_hit, len(positions))[1:] - 1
    doc_start = segment_offsets(words.lengths)[doc_idx[first_hit]]
    doc_end = np.cumsum(words.lengths)[doc_idx[first_hit]]
    start = np.maximum(positions[first_hit] - window, doc_start)
    end = np.minimum(positions[last_hit] + window, doc_end)
    return {
        "row": rows.take(doc_idx[first_hit]),
        "start": start - doc_start,
        "words": [hashes[low:high].view(np.int64) for low, high in zip(start, end)],
        "seeds": [seeds[low : high + 1] for low, high in zip(first_hit, last_hit)],
        "positions": [
            positions[low : high + 1] - offset
            for low, high, offset in zip(first_hit, last_hit, start)
        ],
    }


def _verify_candidates(
    tolerance: OverlapSettings,
    regions: pa.Array,
    items: pa.Array,
    shifts: pa.Array,
    *carried: pa.Array,
) -> Columns:
    matches = [
        (index, *span)
        for index, (region, item, pair_shifts) in enumerate(
            zip(regions, items, shifts.to_pylist())
        )
        for shift in pair_shifts
        for span in _find_overlap_spans(
            region.values.to_numpy(), item.values.to_numpy(), shift, tolerance
        )
    ]
    pair_idx, start, end, matched_words = np.array(matches, np.int64).reshape(-1, 4).T
    region_start, rows, item_ids = (column.take(pair_idx) for column in carried)
    region_start = region_start.to_numpy()
    span_columns = {
        "start_word": region_start + start,
        "end_word": region_start + end,
        "matched_words": matched_words,
    }
    return {"row": rows, "item_id": item_ids, **span_columns}


def _find_overlap_spans(
    region: np.ndarray, item: np.ndarray, shift: int, tolerance: OverlapSettings
) -> Iterator[tuple[int, ...]]:
    """Align the item at ``shift`` and yield each run of matching windows, trimmed to its first and last matching word."""
    width, max_mismatches = (
        (tolerance.window, tolerance.substitutions)
        if len(item) >= tolerance.window
        else (len(item), 0)
    )
    low = max(shift, 0)
    high = min(shift + len(item), len(region))
    if high - low < width:
        return
    is_match = region[low:high] == item[low - shift : high - shift]
    window_starts = np.flatnonzero(
        np.convolve(is_match, np.ones(width, int), "valid") >= width - max_mismatches
    )
    bounds = np.flatnonzero(
        np.diff(
            coverage_mask(window_starts, window_starts + width, len(is_match)),
            prepend=False,
            append=False,
        )
    )
    for start, end in bounds.reshape(-1, 2):
        match_positions = low + start + np.flatnonzero(is_match[start:end])
        yield match_positions[0], match_positions[-1] + 1, len(match_positions)
