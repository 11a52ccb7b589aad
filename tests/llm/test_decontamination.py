import random
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from barflow.llm.decontamination import (
    OverlapSettings,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    apply_random_edits,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalise_words(text):
    return np.array(
        [
            normalised
            for word in split_words(text)
            if (normalised := regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.lower()))
        ]
    )


def find_overlaps(text, item):
    """Return whether the text overlaps the benchmark item, comparing all window pairs by brute force."""
    words = normalise_words(text)
    item = normalise_words(item)
    window_size, min_matches = (13, 10) if len(item) >= 13 else (len(item), len(item))
    if len(item) < 7 or len(words) < window_size:
        return False
    match_matrix = (words[:, None] == item).astype(int)
    num_text_windows = len(words) - window_size + 1
    num_item_windows = len(item) - window_size + 1
    return bool(
        (
            sum(
                match_matrix[i : i + num_text_windows, i : i + num_item_windows]
                for i in range(window_size)
            )
            >= min_matches
        ).any()
    )


@pytest.mark.parametrize(
    "tolerance",
    [OverlapSettings(), OverlapSettings(8, 0, 8), OverlapSettings(10, 2, 5)],
)
def test_masks_tolerate_substitutions_at_any_positions(tolerance):
    window = tolerance.window
    masks = tolerance.masks()
    shifted_masks = [
        {shift + offset for offset in mask}
        for mask in masks
        for shift in range(window - mask[-1])
    ]
    assert all(
        any(mask.isdisjoint(positions) for mask in shifted_masks)
        for positions in combinations(range(window), tolerance.substitutions)
    )
    assert len(masks) < 16 and {len(mask) for mask in masks} == {tolerance.weight}


def test_contamination_flags_match_brute_force(spark, any_size):
    rng = random.Random(6)
    items = [prose(rng, length) for length in (3, 7, 9, 13, 13, 14, 20, 40)]
    texts = []
    for item in items * 25:
        passage = apply_random_edits(rng, item, rng.randrange(len(item) // 2 + 1))[
            rng.choice([0, 0, 1, 5]) :
        ]
        texts.append(
            " ".join(
                [
                    *prose(rng, rng.choice([0, 40])),
                    *passage,
                    *prose(rng, rng.choice([0, 40])),
                ]
            )
        )
    texts += [
        " -- ".join(items[7]).upper() + "!",
        " ".join(items[6] + prose(rng, 60) + items[7]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS, (None, texts[-1])]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (20, None),
        (21, ""),
        (None, "Ha, " * 15),
    ]

    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"n_items": lit("x"), "row": lit(1)}
    )
    flagged = flag_contaminated(
        docs, spark.createDataFrame(benchmark * 2, ITEMS_SCHEMA)
    )
    overlap_counts = [
        sum(find_overlaps(text, item) for _, item in benchmark) for _, text in rows
    ]
    expected = [(*row, count > 0, count) for row, count in zip(rows, overlap_counts)]
    assert collect_sorted_rows(
        flagged, "doc_id", "text", "contaminated", "n_items"
    ) == sort_rows(expected)
    assert 40 < sum(count > 0 for count in overlap_counts) < 160


def test_locates_and_drops_passage_with_every_fifth_word_replaced(spark):
    item = [f"item{index}" for index in range(32)]
    passage = ["other" if index % 5 == 4 else word for index, word in enumerate(item)]
    docs = spark.createDataFrame(
        [(1, " ".join(["filler"] * 100 + passage + ["filler"] * 50)), (2, "clean")],
        DOCS_SCHEMA,
    )
    benchmark = spark.createDataFrame([(8, " ".join(item))], ITEMS_SCHEMA)
    overlaps = find_benchmark_overlaps(docs, benchmark)
    assert collect_sorted_rows(
        overlaps, "row.doc_id", "item_id", "start_word", "end_word", "matched_words"
    ) == [(1, 8, 100, 132, 26)]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "*") == [
        (2, "clean")
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 2
