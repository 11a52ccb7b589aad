"""Backtest forecast-driven strategies using DataFrame transformations.

A strategy is long one unit of capital while its latest forecast is above the threshold, and flat otherwise. It trades
at the close of the forecast's bar. Returns are log returns unless stated otherwise, so they are additive.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barflow.functions.scalar import is_positive, log_ratio
from barflow.functions.times import MINUTE, day_of, elapsed
from barflow.functions.windows import previous, so_far
from barflow.operators.blocks import Blocks
from barflow.operators.evaluation import latest_forecasts
from barflow.operators.markets import with_market
from barflow.series import BY_STRATEGY, BY_SYMBOL, Series

# Transaction costs per order, as fractions. A listed fee outside 0 to MAX_FEE is treated as invalid.
DEFAULT_FEE = 0.001
MAX_FEE = 0.1
SLIPPAGE = 0.0001
MAX_IMPACT = 0.05

DAYS_PER_YEAR = 365
_LARGEST_EXPONENT = 700
_SMALLEST_RISK = 1e-12


def tradable_signals(
    forecasts: DataFrame, bars: DataFrame, bar_columns: Sequence[str] = ("close",)
) -> DataFrame:
    """Return the latest valid forecasts whose bar has a positive close, joined with that bar's ``bar_columns``."""
    valid_bars = bars.where(is_positive("close")).select(
        *BY_SYMBOL.row_key, *bar_columns
    )
    tradable = latest_forecasts(forecasts).join(valid_bars, BY_SYMBOL.time_order)
    return tradable.select(*BY_STRATEGY.row_key, "probability", *bar_columns)


def with_cost(
    rows: DataFrame, markets: DataFrame, slippage: float = SLIPPAGE
) -> DataFrame:
    """Add ``cost``: the market's taker fee plus slippage."""
    fee = when(col("taker_fee").between(0, MAX_FEE), col("taker_fee")).otherwise(
        DEFAULT_FEE
    )
    return with_market(rows, markets, "taker_fee").select(
        *rows.columns, (fee + slippage).alias("cost")
    )


def signal_returns(
    signals: DataFrame, threshold: float = 0.5, series: Series = BY_STRATEGY
) -> DataFrame:
    """Add ``position``, the previous position (``held``) and returns to materialized signals that have a ``cost``."""
    return _strategy_returns(signals, threshold, series).merge()


def equity_curve(
    signals: DataFrame, threshold: float = 0.5, series: Series = BY_STRATEGY
) -> DataFrame:
    """Return ``signal_returns`` with cumulative returns and the fractional ``drawdown`` from the running peak."""
    return (
        _strategy_returns(signals, threshold, series)
        .running_sum({"log_equity": "net_return", "log_buy_hold": "market_return"})
        .running_max({"_peak": greatest("log_equity", lit(0.0))})
        .merge()
        .withColumn("drawdown", 1 - exp(col("log_equity") - col("_peak")))
        .drop("_peak")
    )


def strategy_performance(curve: DataFrame, series: Series = BY_STRATEGY) -> DataFrame:
    """Summarise each ``equity_curve``: simple returns, CAGR, max drawdown and annualised Sharpe and Sortino ratios."""
    daily = curve.groupBy(*series.keys, day_of(series.time).alias("day")).agg(
        F.sum("net_return").alias("net"),
        F.sum("market_return").alias("market"),
        F.max("drawdown").alias("drawdown"),
    )

    def annualised_ratio(risk: Column) -> Column:
        is_defined = (count("*") > 1) & (risk >= _SMALLEST_RISK)
        return when(is_defined, try_divide(math.sqrt(DAYS_PER_YEAR) * avg("net"), risk))

    annual_log_return = (
        F.sum("net") * DAYS_PER_YEAR / (datediff(F.max("day"), F.min("day")) + 1)
    )
    downside = least("net", lit(0.0))
    return daily.groupBy(*series.keys).agg(
        count("*").alias("days"),
        expm1(F.sum("net")).alias("total_return"),
        expm1(F.sum("market")).alias("buy_hold_return"),
        when(annual_log_return <= _LARGEST_EXPONENT, expm1(annual_log_return)).alias(
            "cagr"
        ),
        F.max("drawdown").alias("max_drawdown"),
        annualised_ratio(stddev_samp("net")).alias("sharpe"),
        annualised_ratio(sqrt(avg(downside * downside))).alias("sortino"),
    )


def portfolio_returns(returns: DataFrame) -> DataFrame:
    """Compute each model's equal-weighted portfolio return for every day with a signal.

    A market is active from its first day to its last. Active markets without a signal that day are only counted,
    using a running sum of markets started minus markets ended.
    """
    by_market = Window.partitionBy("model", "symbol")
    by_day = Window.partitionBy("model").orderBy("day")
    active_count = F.sum(col("begun") - col("ended")).over(so_far(by_day)) + col(
        "ended"
    )
    idle_count = col("active_markets") - col("trading")
    peak = greatest(F.max("log_equity").over(so_far(by_day)), lit(0.0))
    return (
        returns.groupBy("model", "symbol", day_of("timestamp").alias("day"))
        .agg(exp(F.sum("net_return")).alias("growth"))
        .withColumns(
            {
                "first": F.min("day").over(by_market),
                "last": F.max("day").over(by_market),
            }
        )
        .groupBy("model", "day")
        .agg(
            F.sum("growth").alias("growth"),
            count("*").alias("trading"),
            count_if(col("day") == col("first")).alias("begun"),
            count_if(col("day") == col("last")).alias("ended"),
        )
        .withColumn("active_markets", active_count)
        .withColumn("growth", (col("growth") + idle_count) / col("active_markets"))
        .withColumn("log_equity", F.sum(log("growth")).over(so_far(by_day)))
        .select(
            "model",
            "day",
            "active_markets",
            (col("growth") - 1).alias("daily_return"),
            "log_equity",
        )
        .withColumn("drawdown", 1 - exp(col("log_equity") - peak))
    )


def compare_histories(
    signals: DataFrame, histories: tuple[str, str], threshold: float = 0.5
) -> DataFrame:
    """Compare the materialized signals of two ``history`` values per strategy: counts, position flips and returns."""
    returns = signal_returns(signals, threshold, Series(("history", *BY_STRATEGY.keys)))
    return_sums = (
        F.sum(when(col("history") == name, col("net_return"))).alias(name)
        for name in histories
    )
    return (
        returns.groupBy(*BY_STRATEGY.row_key)
        .agg(
            *return_sums,
            (count("*") > 1).alias("shared"),
            (F.min("position") < F.max("position")).alias("flipped"),
        )
        .groupBy(*BY_STRATEGY.keys)
        .agg(
            *(count(name).alias(f"{name}_signals") for name in histories),
            *(
                count_if(name).alias(f"{name}_signals")
                for name in ("shared", "flipped")
            ),
            *(
                coalesce(F.sum(name), lit(0.0)).alias(f"{name}_log_return")
                for name in histories
            ),
        )
    )


def total_returns(returns: DataFrame, series: Series = BY_STRATEGY) -> DataFrame:
    """Compute each strategy's total simple return and its buy-and-hold benchmark."""
    return returns.groupBy(*series.keys).agg(
        expm1(F.sum("net_return")).alias("total_return"),
        expm1(F.sum("market_return")).alias("buy_hold_return"),
    )


def round_trips(
    signals: DataFrame, threshold: float = 0.5, series: Series = BY_STRATEGY
) -> DataFrame:
    """Return completed trades; ``net_return`` is the simple return after entry and exit costs."""
    position, held = col("position"), col("held")
    entry = when(
        position > held, struct(col(series.time).alias("time"), "close", "cost")
    )
    net_log_return = (
        log_ratio("close", "_entry.close")
        + log(1 - col("_entry.cost"))
        + log(1 - col("cost"))
    )
    return (
        _strategy_returns(signals, threshold, series)
        .where(position != held)
        .forward_fill({"_entry": entry})
        .merge()
        .where(position < held)
        .select(
            *series.keys,
            col("_entry.time").alias("entry_time"),
            col(series.time).alias("exit_time"),
            elapsed("_entry.time", series.time, MINUTE).alias("holding_minutes"),
            expm1(net_log_return).alias("net_return"),
            col("_entry.close").alias("entry_close"),
        )
    )


def cost_sensitivity(
    signals: DataFrame,
    thresholds: Sequence[float] = (0.5, 0.55, 0.6),
    costs: Sequence[float] = (0.0, 0.0005, 0.001),
    series: Series = BY_STRATEGY,
) -> DataFrame:
    """Compute order count and total return per strategy, threshold and cost in one pass over materialized signals."""

    def aggregate_for_threshold(threshold: float) -> Column:
        position = _position("probability", threshold)
        held = _position("_last_probability", threshold)
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(position != held).alias("orders"),
            F.sum(held * col("market_return")).alias("gross"),
        )

    net_return = col("gross") + col("orders") * log(1 - col("cost"))
    return (
        compute_market_returns(signals, series)
        .merge()
        .groupBy(*series.keys)
        .agg(array(*map(aggregate_for_threshold, thresholds)).alias("outcomes"))
        .select(*series.keys, inline("outcomes"))
        .withColumn("cost", explode(lit([float(cost) for cost in costs])))
        .select(
            *series.keys, "threshold", "cost", "orders", net_return.alias("log_return")
        )
    )


def order_size_sensitivity(
    signals: DataFrame,
    order_values: Sequence[float] = (100, 10_000, 1_000_000),
    threshold: float = 0.5,
    max_impact: float = MAX_IMPACT,
    series: Series = BY_STRATEGY,
) -> DataFrame:
    """Compute each strategy's total return after market impact for each order value, given in the quote asset.

    Signals must include ``cost`` and their bar's high, low and volume. Impact follows the square-root law: the bar's
    relative range times the square root of the order's share of the bar's turnover. It is capped at ``max_impact``,
    which also applies when the bar has no valid range or volume. ``clipped_orders`` counts the orders charged the
    cap; if it is non-zero, the reported return overstates the true result.
    """
    if not 0 < max_impact < 1:
        raise ValueError("max_impact is a share of the order, above 0 and below 1.")
    is_valid_bar = is_positive("high", "low", "volume")
    relative_range = F.abs(col("high") - col("low")) / col("close")
    participation_rate = try_divide("order_value", col("volume") * col("close"))
    impact = least(
        when(is_valid_bar, relative_range * sqrt(participation_rate)), lit(max_impact)
    )
    return (
        signal_returns(signals, threshold, series)
        .withColumn(
            "order_value", explode(lit([float(value) for value in order_values]))
        )
        .withColumn("impact", when(col("position") != col("held"), impact))
        .groupBy(*series.keys, "order_value")
        .agg(
            count("impact").alias("orders"),
            count_if(col("impact") == max_impact).alias("clipped_orders"),
            avg("impact").alias("mean_impact"),
            F.sum(col("net_return") + coalesce(log1p(-col("impact")), lit(0.0))).alias(
                "log_return"
            ),
        )
    )


def compute_market_returns(signals: DataFrame, series: Series) -> Blocks:
    """Split materialized signals into blocks and add the ``market_return`` since the previous signal."""
    blocks = Blocks.cut(signals, series, back=1)
    log_return = coalesce(
        log_ratio("close", previous("close", blocks.window)), lit(0.0)
    )
    return blocks.with_columns(
        {
            "_last_probability": previous("probability", blocks.window),
            "market_return": log_return,
        }
    )


def _position(probability_col: str, threshold: float) -> Column:
    return when(col(probability_col) > threshold, 1).otherwise(0)


def _strategy_returns(signals: DataFrame, threshold: float, series: Series) -> Blocks:
    position = _position("probability", threshold)
    held = _position("_last_probability", threshold)
    net_return = held * col("market_return") + when(
        position != held, log(1 - col("cost"))
    ).otherwise(0.0)
    blocks = compute_market_returns(signals, series).with_columns(
        {"position": position, "held": held, "net_return": net_return}
    )
    return blocks.drop("_last_probability")
