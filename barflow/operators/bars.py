"""Aggregate trades into OHLCV bars and resample bars to longer timeframes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from barflow.functions.scalar import is_finite, is_positive
from barflow.functions.times import period_start, timeframe_length
from barflow.schemas import OHLCV, PRICES
from barflow.series import BY_SYMBOL, Series

# Partial bars keep their first and last trade so they can be merged in any order.
BOUNDARY_TRADES = ("first_trade", "last_trade")
BOUNDARY_TRADE_TYPE = "struct<time: timestamp_ntz, trade_id: bigint, price: double>"


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    return trades.where(is_positive("price", "amount"))


def build_bars(
    trades: DataFrame, timeframe: str = "1m", series: Series = BY_SYMBOL
) -> DataFrame:
    """Build bars with ``trade_count``, dropping invalid and duplicate trades. Periods without trades have no bar."""
    deduplicated = (
        filter_valid_trades(trades)
        .select("trade_id", *series.row_key, "price", "amount")
        .distinct()
    )
    return partial_bars(deduplicated, timeframe, series).drop(*BOUNDARY_TRADES)


def partial_bars(
    trades: DataFrame, timeframe: str = "1m", series: Series = BY_SYMBOL
) -> DataFrame:
    """Aggregate valid, deduplicated trades into partial bars that ``combine_bars`` can merge with later ones."""
    trade = struct(col(series.time).alias("time"), "trade_id", "price")
    single_trade_bars = trades.select(
        *series.keys,
        period_start(series.time, timeframe).alias("_period"),
        *(col("price").alias(name) for name in PRICES),
        col("amount").alias("volume"),
        lit(1).alias("trade_count"),
        *(trade.alias(name) for name in BOUNDARY_TRADES),
    )
    return combine_bars(
        single_trade_bars.withColumnRenamed("_period", series.time), series
    )


def combine_bars(parts: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Merge partial bars of the same series and period."""
    first_trade = F.min("first_trade")
    last_trade = F.max("last_trade")
    aggregates = {
        "open": first_trade["price"],
        "high": F.max("high"),
        "low": F.min("low"),
        "close": last_trade["price"],
        "volume": F.sum("volume"),
        "trade_count": F.sum("trade_count"),
        "first_trade": first_trade,
        "last_trade": last_trade,
    }
    merged = parts.groupBy(*series.time_order).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return merged.select(*series.row_key, *aggregates)


def resample_bars(
    bars: DataFrame,
    timeframes: Sequence[str] = ("5m", "1h", "1d"),
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Resample bars with finite OHLCV values to each timeframe; the ``bars`` column counts the source bars used.

    Each timeframe is built from the longest shorter one that divides it, so the input is shuffled once.
    """
    source = bars.where(is_finite(*OHLCV)).select(
        *series.row_key, *OHLCV, lit(1).alias("bars")
    )
    resampled: dict[str, DataFrame] = {}
    for timeframe in sorted(timeframes, key=timeframe_length):
        divisors = [
            df
            for name, df in resampled.items()
            if not timeframe_length(timeframe) % timeframe_length(name)
        ]
        resampled[timeframe] = (
            (divisors[-1] if divisors else source)
            .withColumn("_period", period_start(series.time, timeframe))
            .groupBy(*series.keys, "_period")
            .agg(*_ohlcv_aggregates(series.time))
            .select(
                *series.keys,
                lit(timeframe).alias("timeframe"),
                "_period",
                *OHLCV,
                "bars",
            )
            .withColumnRenamed("_period", series.time)
        )
    return reduce(DataFrame.unionByName, resampled.values())


def _ohlcv_aggregates(time_col: str) -> list[Column]:
    return [
        min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_col).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("bars").alias("bars"),
    ]
