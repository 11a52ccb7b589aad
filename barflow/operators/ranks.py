"""Exact order statistics without sorting a group.

The value at a given rank is found by iterative histogram refinement. Rows are counted in coarse buckets, and only
the bucket containing the rank is subdivided and recounted, down to individual values. Every step uses partial
aggregation before the shuffle, so neither a large group nor a heavily duplicated value causes task skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    signum,
    struct,
    when,
)

from barflow.functions.windows import so_far
from barflow.operators.lookups import join_summary, broadcast_or_materialize
from barflow.settings import BLOCK_ROWS

# Number of log-scale buckets per power of two, from coarse to fine.
_STEPS_PER_DOUBLING = (2**6, 2**22)
# Exceeds -log2 of the smallest positive double, so shifted exponents are always positive.
_EXPONENT_OFFSET = 1100


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    ranks_fn: Callable[[Column], Mapping[str, Column]],
    buckets: Sequence[Column],
) -> DataFrame:
    """Return one row per group with its size in ``rows`` and the value at each named rank in ascending order.

    ``ranks_fn`` maps the group size to zero-based ranks; an out-of-range rank yields null. ``buckets`` are expressions
    ordered from coarse to fine, each non-decreasing in ``value``. Finer levels are skipped when no longer needed.
    """
    keys = list(keys)
    rank_names = list(ranks_fn(lit(0)))
    levels = [f"_level_{depth}" for depth in range(len(buckets) + 1)]
    bucketed_df = df.select(
        *keys, *(expr.alias(level) for expr, level in zip([*buckets, value], levels))
    )
    rows_before = F.sum("count").over(
        so_far(Window.partitionBy(*keys, "_name").orderBy("_bucket"))
    ) - col("count")

    def find_buckets(counts_df: DataFrame, level: str) -> DataFrame:
        ranked_df = counts_df.withColumn("_bucket", col(level)).withColumn(
            "_rank", col("_rank") - rows_before
        )
        return ranked_df.where(col("_rank").between(0, col("count") - 1)).drop(
            "_bucket"
        )

    targets = [
        struct(lit(name).alias("_name"), r.alias("_rank"))
        for name, r in ranks_fn(col("rows")).items()
    ]
    histogram = (
        bucketed_df.groupBy(*keys, levels[0])
        .count()
        .withColumn("rows", F.sum("count").over(Window.partitionBy(*keys)))
    )
    rank_buckets = find_buckets(
        histogram.select("*", inline(array(*targets))), levels[0]
    )

    level = levels[0]
    while level != levels[-1]:
        rank_buckets = broadcast_or_materialize(rank_buckets)
        fits_in_block = rank_buckets.where(
            col("count") > BLOCK_ROWS.of(df.sparkSession)
        ).isEmpty()
        next_level = levels[-1] if fits_in_block else levels[levels.index(level) + 1]
        candidates = join_summary(
            bucketed_df, rank_buckets.drop("count"), [*keys, level]
        )
        rank_buckets = find_buckets(
            candidates.groupBy(*keys, "rows", "_name", "_rank", next_level).count(),
            next_level,
        )
        level = next_level

    rank_values = (
        F.max(when(col("_name") == name, col(level))).alias(name) for name in rank_names
    )
    return rank_buckets.groupBy(*keys, "rows").agg(*rank_values)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact named quantiles of a numeric column per group, interpolating linearly between adjacent values."""

    def get_bounding_ranks(size: Column) -> dict[str, Column]:
        rounding = {"below": floor, "above": ceil}
        return {
            f"{name}_{side}": fn((size - 1) * q)
            for name, q in quantiles.items()
            for side, fn in rounding.items()
        }

    def interpolate(name: str, q: float) -> Column:
        fractional_rank = (col("rows") - 1) * q
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (
            lower + (upper - lower) * (fractional_rank - floor(fractional_rank))
        ).alias(name)

    value = col(value_col).cast("double")
    signed_log2 = coalesce(
        signum(value) * (log2(F.abs(value)) + _EXPONENT_OFFSET), lit(0.0)
    )
    buckets = [floor(signed_log2 * resolution) for resolution in _STEPS_PER_DOUBLING]
    bounds_df = values_at_ranks(
        df.dropna(subset=[value_col]), keys, value, get_bounding_ranks, buckets
    )
    return bounds_df.select(
        *keys, *(interpolate(name, q) for name, q in quantiles.items())
    )
