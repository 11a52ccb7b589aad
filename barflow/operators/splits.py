"""Chronological train, validation and test splits with exact sizes.

The rows are never sorted or shuffled. Split boundaries are found from aggregated counts, and each row is then
compared against them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    struct,
    when,
)

from barflow.functions.times import day_of, time_literal
from barflow.operators.blocks import Blocks
from barflow.operators.features import LABEL, LABEL_TIME
from barflow.operators.lookups import join_summary
from barflow.operators.ranks import values_at_ranks
from barflow.operators.shards import series_sizes
from barflow.series import BY_SYMBOL, Series

TRAIN, VAL, TEST = "train", "val", "test"


@dataclass(frozen=True)
class Shares:
    """Training and validation fractions. Row counts are rounded down, and the remainder is the test set."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.val) < 0 or self.train + self.val > 1:
            raise ValueError("Shares must not be negative or add up to more than 1.")

    def starts(self, rows: Column) -> dict[str, Column]:
        """Return the zero-based start positions of the validation and test splits."""
        train_size = floor(rows * self.train)
        return {VAL: train_size, TEST: train_size + floor(rows * self.val)}


def chronological_split(
    features: DataFrame, shares: Shares = Shares(), series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``split``, splitting each series independently. Use this when training one model per series."""
    time_col = col(series.time)
    boundaries = values_at_ranks(
        features, series.keys, time_col, shares.starts, [day_of(time_col)]
    )
    joined_df = join_summary(
        features,
        boundaries.select(*series.keys, struct(VAL, TEST).alias("_starts")),
        series.keys,
        "left",
    )
    split = (
        when(time_col >= col("_starts")[TEST], TEST)
        .when(time_col >= col("_starts")[VAL], VAL)
        .otherwise(TRAIN)
    )
    return joined_df.select(*features.columns, split.alias("split"))


def pooled_split(
    features: DataFrame, shares: Shares = Shares(), series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``split`` by global time order, breaking ties by key. Use this when training one model for all series."""
    return features.withColumn(
        "split", _pooled_period(features, (TRAIN, VAL, TEST), shares.starts, series)
    )


def assign_pooled_folds(
    features: DataFrame, n_folds: int = 5, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add a zero-based ``fold`` index that divides rows into equal-sized, consecutive folds in global time order."""

    def get_fold_starts(rows: Column) -> dict[str, Column]:
        return {
            f"fold_{k}": call_function("div", rows * k + (n_folds - 1), lit(n_folds))
            for k in range(1, n_folds)
        }

    return features.withColumn(
        "fold", _pooled_period(features, range(n_folds), get_fold_starts, series)
    )


def only(rows: DataFrame, *splits: str) -> DataFrame:
    """Filter rows to the given splits."""
    return rows.where(col("split").isin(*splits))


def split_with_position(
    features: DataFrame, shares: Shares = Shares(), series: Series = BY_SYMBOL
) -> DataFrame:
    """Like ``chronological_split``, but add ``pos``, the zero-based row index per series, and split on it."""
    blocks = Blocks.cut(features, series)
    boundaries = shares.starts(col("row_count"))
    split = (
        when(col("pos") >= boundaries[TEST], TEST)
        .when(col("pos") >= boundaries[VAL], VAL)
        .otherwise(TRAIN)
    )
    indexed_df = blocks.with_columns({"pos": blocks.position}).merge()
    counted_df = join_summary(indexed_df, series_sizes(features, series), series.keys)
    return counted_df.select(*features.columns, "pos", split.alias("split"))


def mark_purged(split_df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Flag label leakage in pooled splits: ``purged`` is true if the label time is at or after a later split starts."""
    start_times = (
        F.min(when(col("split") == name, col(series.time))).alias(f"_{name}")
        for name in (VAL, TEST)
    )
    next_start = when(col("split") == TRAIN, least("_val", "_test")).when(
        col("split") == VAL, col("_test")
    )
    is_purged = (col(LABEL_TIME) >= next_start).eqNullSafe(True)
    return join_summary(split_df, split_df.agg(*start_times), []).select(
        *split_df.columns, is_purged.alias("purged")
    )


def split_sizes(split_df: DataFrame) -> DataFrame:
    return split_df.groupBy("split").agg(count("*").alias("row_count"))


def purge_summary(flagged_df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Count kept and purged rows per split, and report the time range and class balance of the kept rows."""
    is_kept = ~col("purged")
    return flagged_df.groupBy("split").agg(
        count_if(is_kept).alias("kept_rows"),
        count_if("purged").alias("purged_rows"),
        F.min(when(is_kept, col(series.time))).alias("first_time"),
        F.max(when(is_kept, col(series.time))).alias("last_time"),
        avg(when(is_kept, col(LABEL))).alias("up_share"),
    )


def _pooled_period(
    features: DataFrame,
    names: Sequence[str | int],
    ranks_fn: Callable[[Column], Mapping[str, Column]],
    series: Series,
) -> Column:
    """Return each row's period name in global time order. ``ranks_fn`` gives the start of every period but the first."""
    time_col = col(series.time)
    boundaries = values_at_ranks(
        features, [], struct(*series.time_order), ranks_fn, [day_of(time_col), time_col]
    ).first()
    period = lit(names[0])
    for name, rank_name in zip(names[1:], ranks_fn(lit(0))):
        period = when(
            _at_or_after(boundaries and boundaries[rank_name], series), name
        ).otherwise(period)
    return period


def _at_or_after(boundary: Row | None, series: Series) -> Column:
    """Build a predicate for rows at or after ``boundary`` in global time order; false if ``boundary`` is None."""
    if boundary is None:
        return lit(False)
    predicate = lit(True)
    for name in reversed(series.time_order):
        bound = (
            time_literal(boundary[name]) if name == series.time else lit(boundary[name])
        )
        predicate = (col(name) > bound) | ((col(name) == bound) & predicate)
    return predicate
