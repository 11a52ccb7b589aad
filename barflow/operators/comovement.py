"""Pairwise correlations between symbol returns.

A self-join on timestamp would produce one row per minute and symbol pair. Instead, a few days of returns are pivoted
into a matrix, and matrix products compute the sums for all pairs at once. Symbols are hash-partitioned into tiles, so
a task holds at most two tiles for a few days in memory.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from barflow.functions.scalar import clamp
from barflow.functions.times import day_of
from barflow.operators.indicators import minute_returns

_PERIOD_DAYS = 4
_SUM_COLUMNS = ("minutes", "a", "b", "aa", "bb", "ab")

# A centred sum of squares this small relative to the raw one is rounding error, so the series counts as constant.
_ROUNDING_TOLERANCE = 1e-13


def symbol_correlations(
    bars: DataFrame, min_minutes: int = 30, tile_symbols: int = 400
) -> DataFrame:
    """Compute the Pearson correlation of one-minute returns for each symbol pair over their overlapping minutes.

    The correlation is null if either symbol's returns are constant over those minutes.
    """
    num_tiles = max(
        1, math.ceil(bars.select("symbol").distinct().count() / tile_symbols)
    )
    # Pair each tile with every tile, including itself. The ID is symmetric so both sides get the same grouping key.
    tile_pair_id = least("tile", "partner") * num_tiles + greatest("tile", "partner")
    tiled_df = (
        minute_returns(bars)
        .withColumn("tile", pmod(F.hash("symbol"), num_tiles))
        .withColumn("partner", explode(lit(list(range(num_tiles)))))
        .withColumns(
            {
                "meeting": tile_pair_id,
                "period": floor(unix_date(day_of("timestamp")) / _PERIOD_DAYS),
            }
        )
    )

    def comoment(x: str, y: str) -> Column:
        return col(x + y) - col(x) * col(y) / col("minutes")

    has_variance = (comoment("a", "a") > _ROUNDING_TOLERANCE * col("aa")) & (
        comoment("b", "b") > _ROUNDING_TOLERANCE * col("bb")
    )
    correlation = when(
        has_variance,
        try_divide(comoment("a", "b"), sqrt(comoment("a", "a") * comoment("b", "b"))),
    )
    output_schema = ", ".join(
        [
            "symbol_a string",
            "symbol_b string",
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    return (
        tiled_df.groupBy("period", "meeting")
        .applyInArrow(_compute_pair_sums, output_schema)
        .groupBy("symbol_a", "symbol_b")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where(col("minutes") >= min_minutes)
        .withColumn("correlation", clamp(correlation, -1.0, 1.0))
        .select("symbol_a", "symbol_b", col("minutes").cast("bigint"), "correlation")
    )


def _compute_pair_sums(returns: pa.Table) -> pa.Table:
    """Compute partial sums per symbol pair for one period and tile pair, skipping timestamps with only one return."""
    timestamps, counts = returns["timestamp"].value_counts().flatten()
    timestamps = timestamps.filter(pc.greater(counts, 1))
    returns = returns.filter(pc.is_in(returns["timestamp"], timestamps))
    symbols = returns["symbol"].unique().sort()
    time_idx = pc.index_in(returns["timestamp"], timestamps).to_numpy()
    symbol_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    values, mask = np.zeros((2, len(timestamps), len(symbols)))
    values[time_idx, symbol_idx], mask[time_idx, symbol_idx] = returns["log_return"], 1
    tile, paired_tile = np.zeros((2, len(symbols)), dtype=int)
    tile[symbol_idx], paired_tile[symbol_idx] = returns["tile"], returns["partner"]

    pair_counts = mask.T @ mask
    sums = values.T @ mask
    sums_sq = (values * values).T @ mask
    a, b = np.nonzero(np.triu(pair_counts, k=1) * np.equal.outer(paired_tile, tile))
    pair_sums = (
        pair_counts[a, b],
        sums[a, b],
        sums[b, a],
        sums_sq[a, b],
        sums_sq[b, a],
        (values.T @ values)[a, b],
    )
    return pa.table(
        {
            "symbol_a": symbols.take(a),
            "symbol_b": symbols.take(b),
            **dict(zip(_SUM_COLUMNS, pair_sums)),
        }
    )
