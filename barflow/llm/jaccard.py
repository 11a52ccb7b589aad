"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Compute each shingle's document frequency. Drop shingles unique to one document, since they cannot contribute to an
   overlap, and prune documents with too few shared shingles to match. Deduplicate identical shingle sets.
2. Partition the remaining sets into bounded-size groups of similar documents, and store each group's token union.
3. Generate candidate group pairs from the matrix columns of the rarest tokens (prefix filtering).
4. Use each document's overlap with a group's union as an upper bound, and search only the groups that could match.

Document pairs are materialized only as a matrix product within a task, which returns link counts and a spanning forest.
Groups known to be fully connected (see ``cliques``) skip pairwise comparison, so a large cluster of near-duplicates is
processed in linear time. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from barflow.llm.arrays import (
    combine_hashes,
    segment_ids,
    concat_ranges,
    segment_offsets,
    sums,
    window_hashes,
)
from barflow.llm.cliques import clique_links, find_cliques
from barflow.llm.components import connected_components
from barflow.llm.joins import ROW_KEY, lookup_join, row_key, unique_column_name
from barflow.llm.packed import Row, concat_column, map_cogroups, map_groups, map_rows
from barflow.llm.routes import Keys, Routes, gather_responses, shard_of
from barflow.llm.scratch import Scratch, keep
from barflow.llm.word_blocks import build_word_blocks
from barflow.settings import Setting

# Target total token count across the members of a group.
GROUP_TOKENS = Setting("spark.barflow.llm.groupTokens", 500_000)

# Each member counts as at least this many tokens, which also bounds the number of members per group.
_MEMBER_TOKENS = 500
# For parallelism, even a family that fits in one group is split into up to this many groups of this target size.
_SPREAD_GROUPS, _SPREAD_MEMBERS = 16, 64
# Tokens per matrix product.
_PRODUCT_WIDTH = 4096

_PROFILES = f"""labels array<{ROW_KEY}>, fingerprint array<string>, size array<long>, n_shared array<long>,
    family array<long>, tokens array<binary>"""
_GROUP = """group long, members array<string>, sizes binary, copies binary, union binary, lengths binary, places binary,
    clique long, probes array<long>, leading array<boolean>"""
_GROUP_FIELDS = ("group", "members", "sizes", "copies", "union", "lengths", "places")


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked when their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to match a set of any size."""
        return -(-self.percent * size // 100)

    def least_overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required to match a set of equal or greater size."""
        return -(-2 * self.percent * size // (100 + self.percent))

    def is_close(self, size: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Check whether a set is close enough to a clique centre to match every other set that passes this check."""
        return (100 + self.percent) * difference <= (100 - self.percent) * size


def find_similar_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates, one row per input row.

    Only A-Z are lowercased. A text shorter than one shingle is treated as a single shingle. Null texts and texts with
    no words have no shingles and never match. Duplicate rows count as ordinary copies. Other columns are ignored.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the component, null only if all
    are null), ``n_links`` (the number of other rows matched directly), ``is_first`` (whether the document is its
    component's representative) and ``row`` (its ``row_key``).
    """
    with Scratch() as scratch:
        profiles = _build_profiles(docs, similarity, scratch)
        sort_key = struct(col("row.doc_id").isNull().alias("unnamed"), "row")
        sets = scratch.store(
            profiles.where(col("size") > 0)
            .groupBy("fingerprint", "size", "n_shared")
            .agg(
                count("*").alias("copies"),
                F.min(sort_key).alias("first"),
                *_any_value_aggs("family", "tokens"),
            )
        )
        candidates = sets.where(col("family").isNotNull())
        cliques = find_cliques(
            candidates,
            _find_large_families(candidates, scratch),
            similarity.is_close,
            scratch,
        )
        groups = scratch.store(_build_groups(candidates, cliques, similarity, scratch))
        links = scratch.store(
            _find_links(groups, similarity, scratch).unionByName(
                clique_links(cliques, scratch)
            )
        )
        clustered = lookup_join(
            profiles,
            _resolve_components(sets, links, scratch),
            ["fingerprint"],
            col("row"),
            "left",
        )
        representative = coalesce("first.row", "row")
        return keep(
            clustered.select(
                "row.doc_id",
                col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                (representative == col("row")).alias("is_first"),
                "row",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component, preserving all columns."""
    key_col = unique_column_name()
    row_num_col = unique_column_name()
    duplicates = (
        find_similar_documents(docs, similarity)
        .where(~col("is_first"))
        .select(col("row").alias(key_col))
    )
    key_window = Window.partitionBy(key_col).orderBy(key_col)
    numbered = docs.withColumn(key_col, row_key()).withColumn(
        row_num_col, row_number().over(key_window)
    )
    return (
        numbered.where(col(row_num_col) == 1)
        .join(duplicates, key_col, "left_anti")
        .drop(key_col, row_num_col)
    )


def _any_value_aggs(*names: str) -> list:
    """Build any-value aggregates. Only a set's first copy in each block populates these columns, and all values agree."""
    return [
        first(when(col("family").isNotNull(), col(name)), ignorenulls=True).alias(name)
        for name in names
    ]


class _ShingleSets(NamedTuple):
    """The shingle sets of a block's documents."""

    shingles: np.ndarray  # distinct hashes, sorted ascending
    places: (
        np.ndarray
    )  # indices into ``shingles`` for each document's set, concatenated
    sizes: np.ndarray
    fingerprints: list[str]
    is_first: np.ndarray  # True for the first occurrence of each set in the block


def _build_shingle_sets(block: Row, shingle_words: int) -> _ShingleSets:
    lengths = block["lengths"]
    # Zero-pad short texts so that each produces exactly one shingle.
    padded_lengths = np.maximum(lengths, shingle_words)
    words = np.zeros(padded_lengths.sum(), np.uint64)
    words[concat_ranges(segment_offsets(padded_lengths), lengths)] = block["hashes"][
        block["codes"]
    ]
    n_windows = np.where(lengths > 0, padded_lengths - shingle_words + 1, 0)
    hashes = window_hashes(words, range(shingle_words))[
        concat_ranges(segment_offsets(padded_lengths), n_windows)
    ]
    shingles, indices = np.unique(hashes, return_inverse=True)

    packed_pairs = np.sort(segment_ids(n_windows) << 32 | indices)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    indices, sizes = packed_pairs & 0xFFFFFFFF, np.bincount(
        packed_pairs >> 32, minlength=len(lengths)
    )
    fingerprints = [
        xxhash.xxh3_128_hexdigest(doc_set)
        for doc_set in np.split(shingles[indices], np.cumsum(sizes)[:-1])
    ]
    is_first = np.zeros(len(lengths), bool)
    is_first[np.unique(fingerprints, return_index=True)[1]] = True
    return _ShingleSets(shingles, indices, sizes, fingerprints, is_first)


def _build_profiles(
    docs: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Compute each document's set size, fingerprint and, for match candidates, shared tokens sorted rarest first."""
    blocks = scratch.store(build_word_blocks(docs, row_key()))
    routes = Routes.of(blocks)

    def count_block_shingles(block: Row) -> Row:
        sets = _build_shingle_sets(block, similarity.shingle_words)
        doc_freqs = np.bincount(sets.places[np.repeat(sets.is_first, sets.sizes)])
        return {
            "shards": shard_of(sets.shingles, routes.shards),
            "shingles": sets.shingles,
            "holders": doc_freqs,
        }

    def sum_doc_freqs(request: Row) -> Row:
        _, indices = np.unique(request["shingles"], return_inverse=True)
        return {
            "holders": np.bincount(indices, request["holders"]).astype(np.int64)[
                indices
            ]
        }

    shingle_keys = Keys(blocks, count_block_shingles, "shingles binary, holders binary")
    answers = scratch.store(routes.ask(shingle_keys, sum_doc_freqs, "holders binary"))
    profiles = map_cogroups(
        blocks,
        answers,
        "block",
        partial(_profile_block, similarity),
        _PROFILES,
        routes.blocks,
    )
    exploded = profiles.select(inline(arrays_zip(*profiles.columns))).withColumnRenamed(
        "labels", "row"
    )
    return scratch.store(exploded, blocks, answers)


def _profile_block(
    similarity: SimilaritySettings, blocks: list[Row], answers: list[Row]
) -> Iterator[Row]:
    (block,) = blocks
    sets = _build_shingle_sets(block, similarity.shingle_words)
    doc_freqs = gather_responses(answers, "holders")[sets.places]
    n_shared = sums(doc_freqs > 1, sets.sizes)
    min_overlap = similarity.least_overlap(sets.sizes)
    starts = segment_offsets(sets.sizes)
    families = [None] * len(starts)
    tokens = [None] * len(starts)
    for doc in np.flatnonzero(
        sets.is_first & (sets.sizes > 0) & (n_shared >= min_overlap)
    ):
        doc_slice = slice(starts[doc], starts[doc] + sets.sizes[doc])
        tokens[doc] = sets.shingles[sets.places[doc_slice]][
            np.argsort(doc_freqs[doc_slice], kind="stable")[-n_shared[doc] :]
        ]
        # Near-duplicates differ in their rare tokens, so key each family on two MinHashes of the most frequent ones.
        frequent_tokens = tokens[doc][-min_overlap[doc] :]
        families[doc] = (
            int(frequent_tokens.min() ^ combine_hashes([frequent_tokens]).min()) >> 1
        )
    yield {
        "labels": block["labels"],
        "fingerprint": sets.fingerprints,
        "size": sets.sizes,
        "n_shared": n_shared,
        "family": families,
        "tokens": tokens,
    }


def _find_large_families(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return families (MinHash buckets) that need multiple groups, with their ``members`` and ``parts`` counts."""
    parts_for_memory = ceil(
        F.sum(greatest("n_shared", lit(_MEMBER_TOKENS)))
        / GROUP_TOKENS.of(sets.sparkSession)
    )
    parts_for_parallelism = least(
        ceil(count("*") / _SPREAD_MEMBERS), lit(_SPREAD_GROUPS)
    )
    aggs = count("*").alias("members"), greatest(
        parts_for_memory, parts_for_parallelism
    ).alias("parts")
    return scratch.store(sets.groupBy("family").agg(*aggs).where(col("parts") > 1))


def _build_groups(
    sets: DataFrame,
    cliques: DataFrame,
    similarity: SimilaritySettings,
    scratch: Scratch,
) -> DataFrame:
    """Hash-partition each family into bounded-size groups, keeping clique members separate from other sets.

    The partitioning does not affect the resulting links, but more homogeneous groups allow more pruning.
    """
    sets = sets.join(cliques.drop("copies"), "fingerprint", "left").withColumn(
        "family", xxhash64("family", "clique")
    )
    group = xxhash64("family", pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))))
    sets_with_parts = lookup_join(
        sets,
        _find_large_families(sets, scratch),
        ["family"],
        col("fingerprint"),
        "left",
    )
    members = sets_with_parts.select(
        group.alias("group"), "clique", "fingerprint", "size", "copies", "tokens"
    )
    return map_groups(members, "group", partial(_build_group, similarity), _GROUP)


def _build_group(similarity: SimilaritySettings, members: list[Row]) -> Iterator[Row]:
    """Build one row of the token-group matrix, encoding each member's set as indices into the token union.

    Matching sets share a token that is in the rarest-first prefix of both (``probes``) and in a shorter prefix of the
    smaller set (``leading``).
    """
    sizes = np.array([member["size"] for member in members])
    lengths = np.array([len(member["tokens"]) for member in members])
    union, indices = np.unique(concat_column(members, "tokens"), return_inverse=True)

    def build_prefix_mask(min_overlap: np.ndarray) -> np.ndarray:
        prefix_indices = indices[
            concat_ranges(
                segment_offsets(lengths), np.maximum(lengths - min_overlap + 1, 0)
            )
        ]
        return np.bincount(prefix_indices, minlength=len(union)) > 0

    is_probe = build_prefix_mask(similarity.least_overlap(sizes))
    yield {
        "group": members[0]["group"],
        "clique": members[0]["clique"],
        "members": [member["fingerprint"] for member in members],
        "sizes": sizes,
        "copies": np.array([member["copies"] for member in members]),
        "union": union,
        "lengths": lengths,
        "places": indices,
        "probes": union[is_probe].view(np.int64),
        "leading": build_prefix_mask(similarity.least_overlap_with_larger(sizes))[
            is_probe
        ],
    }


def _related_groups(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Return group pairs that share a probe token and differ in ``party`` (the clique ID if set, else the group ID)."""
    party = coalesce("clique", "group").alias("party")
    postings = groups.select(
        "group", party, inline(arrays_zip(col("probes").alias("token"), "leading"))
    )
    # Tokens from the same passage have identical matrix columns, so keep one token per column signature.
    signature = struct(
        F.min("group"), F.max("group"), bit_xor(xxhash64("group", "leading"))
    )
    token_stats = postings.groupBy("token").agg(
        signature.alias("signature"), count("*").alias("height")
    )
    deduped_tokens = (
        token_stats.where(col("height") > 1)
        .groupBy("signature")
        .agg(F.min("token").alias("token"))
    )
    postings = scratch.store(
        lookup_join(
            postings,
            scratch.store(deduped_tokens.select("token")),
            ["token"],
            col("group"),
        )
    )
    leading = postings.where("leading").selectExpr(
        "token", "group AS other", "party AS other_party"
    )
    # Join at party level before expanding to groups to avoid generating pairs within a clique.
    pairs = lookup_join(
        leading,
        scratch.store(postings.select("token", "party").distinct()),
        ["token"],
        col("other"),
    )
    pairs = lookup_join(
        pairs.where(col("party") != col("other_party")),
        postings,
        ["token", "party"],
        col("other"),
    )
    pair_cols = least("group", "other").alias("query_group"), greatest(
        "group", "other"
    ).alias("target_group")
    return scratch.store(pairs.select(*pair_cols).distinct())


def _find_links(
    groups: DataFrame, similarity: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Return the number of matching documents and a spanning forest edge for each set and group searched."""

    def prefix_columns(role: str) -> list:
        return [col(name).alias(f"{role}_{name}") for name in _GROUP_FIELDS]

    cross_pairs = _related_groups(groups, scratch)
    cross_pairs = lookup_join(
        cross_pairs,
        groups.select(prefix_columns("query")),
        ["query_group"],
        col("target_group"),
    )
    cross_pairs = lookup_join(
        cross_pairs,
        groups.select(prefix_columns("target")),
        ["target_group"],
        col("query_group"),
    )
    self_pairs = groups.where((F.size("members") > 1) & col("clique").isNull()).select(
        *prefix_columns("query"), *prefix_columns("target")
    )
    schema = "fingerprint array<string>, partners array<long>, reaches array<string>"
    links = map_rows(
        self_pairs.unionByName(cross_pairs), partial(_search_group, similarity), schema
    )
    return links.select(inline(arrays_zip(*links.columns)))


def _search_group(similarity: SimilaritySettings, pair: Row) -> Iterator[Row]:
    query, target = (
        {name: pair[f"{role}_{name}"] for name in _GROUP_FIELDS}
        for role in ("query", "target")
    )
    _, query_common, target_common = np.intersect1d(
        query["union"], target["union"], assume_unique=True, return_indices=True
    )
    query_coords = _incidence_indices(query, query_common)
    upper_bound = np.bincount(query_coords[0], minlength=len(query["sizes"])).clip(
        max=target["sizes"].max()
    )
    is_candidate = similarity.holds(
        upper_bound, query["sizes"], upper_bound.clip(min=target["sizes"].min())
    )
    if not is_candidate.any():
        return

    target_coords = _incidence_indices(target, target_common)
    overlap = np.zeros((len(query["sizes"]), len(target["sizes"])), np.int64)
    for start in range(0, len(query_common), _PRODUCT_WIDTH):
        width = min(_PRODUCT_WIDTH, len(query_common) - start)
        query_matrix = _to_dense_matrix(query_coords, overlap.shape[0], start, width)[
            is_candidate
        ]
        overlap[is_candidate] += (
            query_matrix
            @ _to_dense_matrix(target_coords, overlap.shape[1], start, width).T
        ).astype(np.int64)
    left, right = np.nonzero(
        similarity.holds(overlap, query["sizes"][:, None], target["sizes"])
    )

    if query["group"] == target["group"]:
        yield _summarise_links(
            query["members"], query["copies"], left[left < right], right[left < right]
        )
    else:
        copies = np.concatenate([query["copies"], target["copies"]])
        yield _summarise_links(
            query["members"] + target["members"], copies, left, right + overlap.shape[0]
        )


def _incidence_indices(
    group: Row, common_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (member, token) coordinates of the incidence matrix for the tokens at ``common_indices``."""
    token_to_column = np.full(len(group["union"]), -1)
    token_to_column[common_indices] = np.arange(len(common_indices))
    columns = token_to_column[group["places"]]
    return segment_ids(group["lengths"])[columns >= 0], columns[columns >= 0]


def _to_dense_matrix(
    coords: tuple[np.ndarray, np.ndarray], height: int, start: int, width: int
) -> np.ndarray:
    members, columns = coords
    in_range = (columns >= start) & (columns < start + width)
    matrix = np.zeros((height, width), np.float32)
    matrix[members[in_range], columns[in_range] - start] = 1
    return matrix


def _summarise_links(
    members: list[str], copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Row:
    """Reduce an edge list to each member's match count and the smallest fingerprint in its connected component."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    match_counts = np.bincount(src, copies[dst], len(members)).astype(np.int64)
    fingerprints = np.array(members)
    sort_order = np.argsort(fingerprints)
    labels = np.argsort(sort_order)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, sort_order[labels[src]], labels[dst])
        labels = labels[sort_order[labels]]
    has_match = match_counts > 0
    return {
        "fingerprint": fingerprints[has_match].tolist(),
        "partners": match_counts[has_match],
        "reaches": fingerprints[sort_order[labels[has_match]]].tolist(),
    }


def _resolve_components(
    sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the per-document link count and component representative for each set with a duplicate or a match."""
    components = connected_components(
        links.select("fingerprint", "reaches"), scratch
    ).toDF("fingerprint", "component")
    match_counts = (
        links.groupBy("fingerprint")
        .agg(F.sum("partners").alias("partners"))
        .join(components, "fingerprint")
    )
    linked = scratch.store(
        sets.join(match_counts, "fingerprint", "left")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    representatives = scratch.store(
        linked.groupBy("component").agg(F.min("first").alias("first"))
    )
    return scratch.store(
        lookup_join(
            linked.drop("first"), representatives, ["component"], col("fingerprint")
        ).drop("component")
    )
