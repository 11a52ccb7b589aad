"""Round-trip trade analysis, with stop-loss and take-profit simulation.

These operators scan ``backtest.round_trips`` more than once, so pass a materialized table. Returns are fractions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from barflow.functions.scalar import is_positive, relative_change
from barflow.functions.times import MICROSECOND, interval
from barflow.operators.blocks import Blocks
from barflow.operators.lookups import join_summary
from barflow.operators.ranks import exact_quantiles
from barflow.operators.smoothing import average_true_range
from barflow.schemas import PRICES
from barflow.series import BY_STRATEGY, Series


def join_holding_period_bars(
    trips: DataFrame, bars: DataFrame, series: Series = BY_STRATEGY
) -> DataFrame:
    """Join each ``trip`` to the bars in ``(entry_time, exit_time]``, with non-positive prices set to null.

    Every trip also has one row with null prices. Trips and bars are unioned into one timeline per strategy, and the
    latest trip is forward-filled onto each bar. This as-of join is linear in the row count, whereas a range join would
    compare each trip with every bar of its market.
    """
    time = col(series.time)
    bounds = trips.groupBy(*series.keys).agg(
        F.min("entry_time").alias("_from"), F.max("exit_time").alias("_to")
    )
    prices = (
        join_summary(bars, bounds, ["symbol"])
        .where((time > col("_from")) & (time <= col("_to")))
        .select(
            *series.row_key,
            *(when(is_positive(name), col(name)).alias(name) for name in PRICES),
        )
    )
    just_after_entry = col("entry_time") + interval(MICROSECOND)
    trip_struct = struct(*(name for name in trips.columns if name not in series.keys))
    entries = trips.select(
        *series.keys, just_after_entry.alias(series.time), trip_struct.alias("trip")
    )
    timeline = Blocks.by_calendar(
        prices.unionByName(entries, allowMissingColumns=True), series
    )
    return (
        timeline.forward_fill({"trip": "trip"})
        .merge()
        .where(time <= col("trip.exit_time"))
    )


def with_max_adverse_excursion(
    trips: DataFrame, bars: DataFrame, series: Series = BY_STRATEGY
) -> DataFrame:
    """Add ``worst_dip``, the return from the entry close to the lowest low of the holding period, capped at 0."""
    excursion = least(relative_change("low", "trip.entry_close"), lit(0.0))
    lows = (
        join_holding_period_bars(trips, bars, series)
        .groupBy(*series.keys, "trip")
        .agg(F.min("low").alias("low"))
    )
    return lows.select(*series.keys, "trip.*", excursion.alias("worst_dip"))


def with_entry_atr(trips: DataFrame, bars: DataFrame, rows: int = 14) -> DataFrame:
    """Add ``entry_atr``, the average true range (ATR) at the entry bar, or null if unavailable."""
    atr = average_true_range(
        join_summary(bars, trips.select("symbol").distinct(), ["symbol"]), rows
    )
    entry_atr = atr.select(
        col("timestamp").alias("entry_time"),
        "symbol",
        col(f"atr_{rows}").alias("entry_atr"),
    )
    return trips.join(entry_atr, ["entry_time", "symbol"], "left")


def bracket_exits(
    trips: DataFrame,
    bars: DataFrame,
    stop: float = 2.0,
    take_profit: float = 3.0,
    series: Series = BY_STRATEGY,
) -> DataFrame:
    """Simulate stop-loss and take-profit exits at the given ATR multiples from the entry close.

    ``trips`` must have ``entry_atr`` and ``cost`` columns. A trip exits on the first bar to touch a level, filling at
    that level, or at the open if the bar gapped past it. The stop takes precedence if a bar touches both. A trip that
    touches neither, or has no positive ATR, keeps its original signal exit.
    """
    atr = when(col("trip.entry_atr") > 0, col("trip.entry_atr"))
    stop_price = col("trip.entry_close") - stop * atr
    target_price = col("trip.entry_close") + take_profit * atr

    def build_exit(reason: str, price: Column) -> Column:
        return struct(
            col(series.time).alias("time"),
            lit(reason).alias("reason"),
            price.alias("price"),
        )

    exit_event = when(
        col("low") <= stop_price, build_exit("stop", least("open", stop_price))
    )
    exit_event = exit_event.when(
        col("high") >= target_price,
        build_exit("take_profit", greatest("open", target_price)),
    )
    bracket_return = _net_return(
        col("first.price") / col("trip.entry_close"), col("trip.cost")
    )
    return (
        join_holding_period_bars(trips, bars, series)
        .groupBy(*series.keys, "trip")
        .agg(F.min(exit_event).alias("first"))
        .select(
            *series.keys,
            "trip.entry_time",
            coalesce("first.time", "trip.exit_time").alias("exit_time"),
            coalesce("first.reason", lit("signal")).alias("exit_reason"),
            coalesce(bracket_return, "trip.net_return").alias("net_return"),
            col("trip.net_return").alias("net_return_without"),
        )
    )


def stop_loss_sweep(
    trips: DataFrame,
    stops: Sequence[float] = (0.001, 0.0025, 0.005, 0.01),
    by: Sequence[str] = ("model",),
) -> DataFrame:
    """Simulate trip returns for each stop-loss distance, given as a fraction of the entry price.

    ``trips`` must have ``worst_dip`` and ``cost`` columns. A trip that breaches the stop exits at the stop price, with
    no re-entry before the next trip. A real order may fill lower on a price gap, so this is a best-case estimate.
    """
    # Round so that floating-point error cannot trigger the stop on an excursion of exactly the stop distance.
    is_stopped = F.round("worst_dip", 12) < -col("stop")
    net_return = when(is_stopped, _net_return(1 - col("stop"), col("cost"))).otherwise(
        col("net_return")
    )
    return (
        trips.withColumn("stop", explode(lit([float(stop) for stop in stops])))
        .groupBy(*by, "stop")
        .agg(
            count("*").alias("trips"),
            count_if(is_stopped).alias("stopped"),
            count_if(is_stopped & (col("net_return") > 0)).alias("winners_stopped"),
            avg(net_return).alias("mean_return"),
            avg("net_return").alias("mean_return_without"),
        )
    )


def round_trip_stats(trips: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute the win rate, profit factor and exact quantiles of trip returns and holding times."""
    net_return = col("net_return")
    gross_profit = F.sum(greatest(net_return, lit(0.0)))
    gross_loss = -F.sum(when(net_return < 0, net_return))
    totals = trips.groupBy(*by).agg(
        count("*").alias("trips"),
        avg((net_return > 0).cast("double")).alias("win_rate"),
        try_divide(gross_profit, gross_loss).alias("profit_factor"),
        avg(net_return).alias("mean_return"),
    )
    measures = trips.unpivot(
        list(by), ["net_return", "holding_minutes"], "measure", "value"
    )
    quantiles = exact_quantiles(
        measures, [*by, "measure"], "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )

    def get_quantile(measure: str, name: str) -> Column:
        return F.max(when(col("measure") == measure, col(name)))

    pivoted_quantiles = quantiles.groupBy(*by).agg(
        *(
            get_quantile("net_return", name).alias(f"return_{name}")
            for name in ("p05", "p50", "p95")
        ),
        get_quantile("holding_minutes", "p50").alias("median_holding_minutes"),
    )
    return totals.join(pivoted_quantiles, list(by))


def _net_return(price_ratio: Column, cost: Column) -> Column:
    return price_ratio * (1 - cost) * (1 - cost) - 1
