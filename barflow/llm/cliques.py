"""Find cliques of near-duplicates without pairwise comparisons.

The size of the symmetric difference between token sets satisfies the triangle inequality. All sets close enough to one
centroid therefore form a clique, whose edges can be counted in time linear in its size, without a similarity search.
The edges are exact for any centroid; a good centroid just avoids more comparisons.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, pmod, size, struct, xxhash64

from barflow.llm.batches import Columns, map_slices
from barflow.llm.joins import lookup_join
from barflow.llm.packed import Row, concat_column, map_groups, unpack
from barflow.llm.scratch import Scratch

# Takes set sizes and the sizes of their symmetric differences from a centroid. Returns a mask of the sets close enough.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_cliques(
    sets: DataFrame,
    families: DataFrame,
    is_close: SimilarityPredicate,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``fingerprint``, ``copies`` and ``clique`` of each set that is close to its family's centroid.

    ``sets`` also has ``family``, ``size`` and the packed ``tokens`` that a set shares with any other. ``families`` is a
    materialised table of candidate families, with their counts of ``members`` and of task-sized partitions (``parts``).
    """
    joined = lookup_join(
        sets,
        _merge_centroids(_compute_centroids(sets, families, scratch), scratch),
        ["family"],
        col("fingerprint"),
    )
    # No set is close to a centroid over twice its size. Filtering avoids copying a large centroid to many small rows.
    joined = joined.where(col("centre_size") <= 2 * col("size"))
    candidates = joined.select(
        "tokens", "size", "centre", "centre_size", "fingerprint", "copies", "clique"
    )
    schema = "fingerprint string, copies long, clique long"
    return scratch.store(
        map_slices(candidates, partial(_filter_close_sets, is_close), schema)
    )


def clique_links(members: DataFrame, scratch: Scratch) -> DataFrame:
    """For each set sharing a clique, count the other sets' documents (``partners``) and add the clique representative."""
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("documents"), F.min("fingerprint").alias("reaches")
    )
    joined = lookup_join(members, scratch.store(totals), ["clique"], col("fingerprint"))
    partner_count = (col("documents") - col("copies")).alias("partners")
    return joined.select("fingerprint", partner_count, "reaches").where(
        col("partners") > 0
    )


def _compute_centroids(
    sets: DataFrame, families: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each family's centroid: the tokens present in a majority of the sets in its first hash partition."""

    def compute_centroid(rows: list[Row]) -> Iterator[Row]:
        tokens, counts = np.unique(concat_column(rows, "tokens"), return_counts=True)
        centroid = tokens[2 * counts > len(rows)]
        yield {**rows[0], "centre": centroid, "listed": centroid.view(np.int64)}

    members = lookup_join(sets, families, ["family"], col("fingerprint"))
    sample = members.where(pmod(xxhash64("fingerprint"), "parts") == 0).select(
        "family", "members", "tokens"
    )
    schema = "family long, members long, centre binary, listed array<long>"
    return scratch.store(map_groups(sample, "family", compute_centroid, schema))


def _merge_centroids(centroids: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge centroids so that near-duplicates split across several families can still form one clique.

    Each centroid token votes for the largest family whose centroid contains it. A family adopts the top-voted centroid.
    """
    centroid_tokens = centroids.select(
        "family", "members", explode("listed").alias("token")
    )
    largest_family = centroid_tokens.groupBy("token").agg(
        F.max(struct("members", "family"))["family"].alias("clique")
    )
    votes = (
        lookup_join(
            centroid_tokens, scratch.store(largest_family), ["token"], col("family")
        )
        .groupBy("family", "clique")
        .count()
    )
    assignments = votes.groupBy("family").agg(
        F.max(struct("count", "clique"))["clique"].alias("clique")
    )
    clique_centroids = centroids.select(
        col("family").alias("clique"), "centre", size("listed").alias("centre_size")
    )
    return scratch.store(assignments.join(clique_centroids, "clique"))


def _filter_close_sets(
    is_close: SimilarityPredicate,
    tokens: pa.Array,
    sizes: pa.Array,
    centres: pa.Array,
    centre_sizes: pa.Array,
    *kept: pa.Array
) -> Columns:
    unpack_tokens = partial(unpack, decompressor=zstandard.ZstdDecompressor())
    unpack_centroid = lru_cache(16)(unpack_tokens)

    def count_overlap(token_set: np.ndarray, centroid: np.ndarray) -> int:
        return np.count_nonzero(
            centroid.take(centroid.searchsorted(token_set), mode="clip") == token_set
        )

    overlaps = map(
        count_overlap,
        map(unpack_tokens, tokens.to_pylist()),
        map(unpack_centroid, centres.to_pylist()),
    )
    distances = (
        sizes.to_numpy()
        + centre_sizes.to_numpy()
        - 2 * np.fromiter(overlaps, np.int64, len(tokens))
    )
    close_mask = is_close(sizes.to_numpy(), distances)
    return {
        name: column.filter(close_mask)
        for name, column in zip(("fingerprint", "copies", "clique"), kept)
    }
