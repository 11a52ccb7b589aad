import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barflow.llm import jaccard
from barflow.llm.jaccard import (
    GROUP_TOKENS,
    SimilaritySettings,
    drop_near_duplicates,
    find_similar_documents,
)
from tests.compare import tuned
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    apply_random_edits,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(rows, similarity=SimilaritySettings()):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {
                " ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return sort_rows(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def corpus():
    rng = random.Random(5)
    base = prose(rng, 120)
    passage = prose(rng, 80)
    revision = prose(rng, 100)
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
    texts += [passage + prose(rng, rng.randrange(30)) for _ in range(60)]
    texts += [prose(rng, rng.randrange(1, 60)) for _ in range(40)]
    for _ in range(15):
        texts.append(revision := apply_random_edits(rng, revision, 2))
    # One pair is exactly at the threshold (12 of 16 shingles), and the other is just below it.
    at_threshold, below_threshold = (
        [f"{prefix}{index}" for index in range(20)] for prefix in "ab"
    )
    texts += [at_threshold, at_threshold[:16], below_threshold, below_threshold[:15]]
    return [
        *zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)),
        *EDGE_CASE_DOCS,
    ]


def test_links_and_components_match_brute_force(spark, any_size):
    docs = spark.createDataFrame(corpus(), DOCS_SCHEMA).withColumns(
        {"size": lit("x"), "row": lit(1)}
    )
    assert collect_sorted_rows(find_similar_documents(docs), *COLUMNS) == brute_force(
        corpus()
    )


def test_custom_threshold_and_shingle_size(spark):
    similarity = SimilaritySettings(shingle_words=2, percent=40)
    result = find_similar_documents(
        spark.createDataFrame(corpus(), DOCS_SCHEMA), similarity
    )
    assert collect_sorted_rows(result, *COLUMNS) == brute_force(corpus(), similarity)


@given(
    st.integers(1, 100),
    st.integers(1, 60),
    st.lists(st.sets(st.integers(0, 80), max_size=12), max_size=6),
)
def test_sets_close_to_same_centre_meet_threshold(percent, centre_size, diffs):
    similarity = SimilaritySettings(percent=percent)
    centre = set(range(centre_size))
    close_sets = [
        centre ^ diff
        for diff in diffs
        if similarity.is_close(len(centre ^ diff), len(diff))
    ]
    assert all(
        100 * len(left & right) >= percent * len(left | right)
        for left, right in combinations(close_sets, 2)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_group_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_related_groups = jaccard._related_groups
    counts = []

    def related_groups_spy(groups, scratch):
        pairs = original_related_groups(groups, scratch)
        counts.extend([groups.count(), pairs.count()])
        return pairs

    base = prose(rng, 200)
    rows = [(index, " ".join([*base, f"visitor{index // 2}"])) for index in range(4000)]
    # Document 4000 links to the whole cluster, although its distance from the centre does not guarantee that.
    rows += [(4000, " ".join(base[:160])), (4001, " ".join(base[:120]))]
    monkeypatch.setattr(jaccard, "_related_groups", related_groups_spy)
    with tuned(spark, {GROUP_TOKENS: 20_000}):
        actual = collect_sorted_rows(
            find_similar_documents(spark.createDataFrame(rows, DOCS_SCHEMA)),
            "doc_id",
            "component_id",
            "n_links",
        )
    assert actual == [*((index, 0, 4000) for index in range(4001)), (4001, 4001, 0)]
    n_groups, n_pairs = counts
    assert n_groups >= 50 and n_pairs <= 2 * n_groups


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(prose(random.Random(1), 60))
    rows = [
        (3, text, "c"),
        *[(2, text + " more", "b")] * 2,
        (None, text, "d"),
        (7, None, "e"),
        (8, "", "f"),
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOCS_SCHEMA}, component_id string")
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "component_id") == [
        (2, "b"),
        (7, "e"),
        (8, "f"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilaritySettings(percent=0)
