"""Per-bar volume and price indicators with no look-ahead. Window lengths are measured in bars, not minutes."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide

from barflow.functions import arrays
from barflow.functions.scalar import (
    CONSTANT_TOLERANCE,
    clamp,
    finite_or_null,
    is_finite,
    is_positive,
    log_ratio,
    relative_change,
    relative_volume,
)
from barflow.functions.times import MINUTE, day_of, interval
from barflow.functions.windows import (
    diff,
    pct_change,
    previous,
    rolling_mean,
    rolling_std,
    rolling_sum,
    so_far,
)
from barflow.operators.blocks import Blocks
from barflow.operators.cleaning import select_finite_values
from barflow.operators.features import (
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    price_volume_products,
    spike_flag,
)
from barflow.series import BY_SYMBOL, Series


def spike_baseline(
    window: WindowSpec, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> dict[str, Column]:
    """Return the spike baseline: rolling mean and sample standard deviation of volume, including the current bar."""
    return {
        "volume_ma_spike": rolling_mean("volume", window, spec.spike_bars),
        "volume_std_spike": rolling_std("volume", window, spec.spike_bars),
    }


def rolling_volume_stats(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute rolling mean, standard deviation, relative volume, z-score and spike flag, keeping warm-up rows."""
    blocks = Blocks.cut(
        select_finite_values(bars, series, "volume"),
        series,
        back=max(spec.mean_bars, spec.spike_bars),
    )
    mean = rolling_mean("volume", blocks.window, spec.mean_bars)
    return (
        blocks.with_columns(
            {spec.mean_name: mean, **spike_baseline(blocks.window, spec)}
        )
        .merge()
        .select(
            *series.row_key,
            spec.mean_name,
            relative_volume("volume", spec.mean_name).alias(spec.relative_name),
            "volume_ma_spike",
            "volume_std_spike",
            try_divide(
                col("volume") - col("volume_ma_spike"), "volume_std_spike"
            ).alias("volume_zscore"),
            spike_flag(spec).alias("volume_spike"),
        )
    )


def volume_spikes(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Return the bars flagged as volume spikes, with their baseline statistics."""
    blocks = Blocks.cut(
        bars.withColumn("volume", finite_or_null("volume")),
        series,
        back=spec.spike_bars,
    )
    return (
        blocks.with_columns(spike_baseline(blocks.window, spec))
        .merge()
        .where(spike_flag(spec) == 1)
    )


def volume_rate_of_change(
    bars: DataFrame, periods: Sequence[int] = (1, 10), series: Series = BY_SYMBOL
) -> DataFrame:
    """Compute the relative change in volume for each lag in ``periods``, forward-filling missing volumes."""
    lags = {
        "volume_change" if lag == 1 else f"volume_roc_{lag}": lag for lag in periods
    }
    blocks = Blocks.cut(
        select_finite_values(bars, series, "volume"), series, back=max(periods)
    )
    # Lag and forward fill commute. Lagging first needs no rows beyond the block's look-back overlap.
    return (
        blocks.with_columns(
            {name: previous("volume", blocks.window, lag) for name, lag in lags.items()}
        )
        .forward_fill({name: name for name in ("volume", *lags)})
        .merge()
        .select(
            *series.row_key,
            *(relative_change("volume", name).alias(name) for name in lags),
        )
        .withColumns({name: finite_or_null(name) for name in lags})
    )


def lag_features(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute lagged volume, price change and relative volume for each lag in ``spec.lags``."""
    blocks = Blocks.cut(
        select_finite_values(bars, series, "close", "volume"),
        series,
        back=spec.mean_bars + max(spec.lags),
    )
    window = blocks.window
    return (
        blocks.with_columns({"_mean": rolling_mean("volume", window, spec.mean_bars)})
        .with_columns(
            {
                "price_change": diff("close", window),
                spec.relative_name: relative_volume("volume", "_mean"),
            }
        )
        .with_columns(
            {
                name: previous(source, window, lag)
                for name, (source, lag) in spec.lagged.items()
            }
        )
        .merge()
        .select(*series.row_key, *spec.lagged)
    )


def price_volume_features(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute the close-to-close change and return, the candle body, and the volume-weighted change and body."""
    blocks = Blocks.cut(
        select_finite_values(bars, series, "open", "close", "volume"), series, back=1
    )
    changes = {
        "price_change": diff("close", blocks.window),
        "price_return": pct_change("close", blocks.window),
    }
    products = price_volume_products()
    return (
        blocks.with_columns(changes)
        .merge()
        .withColumns(products)
        .select(*series.row_key, *changes, *products)
    )


def minute_returns(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute ``log_return`` between consecutive bars that are exactly one minute apart and have positive closes."""
    blocks = Blocks.cut(bars.select(*series.row_key, "close"), series, back=1)
    lag_cols = {
        "_time": previous(series.time, blocks.window),
        "_close": previous("close", blocks.window),
    }
    return (
        blocks.with_columns(lag_cols)
        .merge()
        .where(
            is_positive("close", "_close")
            & (col("_time") + interval(MINUTE) == col(series.time))
        )
        .select(*series.row_key, log_ratio("close", "_close").alias("log_return"))
    )


def vwap_deviation(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute the cumulative VWAP within each UTC day and the close's relative deviation from it."""
    day_window = so_far(Window.partitionBy(*series.keys, "_day").orderBy(series.time))
    typical_price = (col("high") + col("low") + col("close")) / 3
    return (
        bars.where(
            is_positive("high", "low", "close")
            & is_finite("volume")
            & (col("volume") >= 0)
        )
        .withColumns(
            {"_day": day_of(series.time), "_turnover": typical_price * col("volume")}
        )
        .withColumn(
            "vwap",
            try_divide(
                F.sum("_turnover").over(day_window), F.sum("volume").over(day_window)
            ),
        )
        .select(
            *series.row_key,
            "vwap",
            relative_change("close", "vwap").alias("vwap_deviation"),
        )
    )


def range_volume_correlation(
    bars: DataFrame, rows: int = 20, series: Series = BY_SYMBOL
) -> DataFrame:
    """Compute the rolling Pearson correlation of price range and volume; null if either is incomplete or constant."""
    output_col = f"range_volume_corr_{rows}"
    ranges_df = select_finite_values(
        bars.withColumn("range", F.abs(col("high") - col("low"))),
        series,
        "range",
        "volume",
    )
    correlate = partial(_trailing_correlation, name=output_col, rows=rows)
    blocks = Blocks.cut(ranges_df, series, back=rows).with_arrays(
        correlate, "range", "volume"
    )
    return blocks.merge().select(*series.row_key, output_col)


def on_balance_volume(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute the running total of volume, added when the close rises and subtracted when it falls."""
    valid_df = bars.where(is_finite("close", "volume")).select(
        *series.row_key, "close", "volume"
    )
    blocks = Blocks.cut(valid_df, series, back=1)
    direction = coalesce(signum(diff("close", blocks.window)).cast("int"), lit(0))
    return (
        blocks.with_columns({"direction": direction})
        .running_sum({"obv": col("direction") * col("volume")})
        .merge()
        .select(*series.row_key, "direction", "obv")
    )


def money_flow(
    bars: DataFrame, rows: int = 20, series: Series = BY_SYMBOL
) -> DataFrame:
    """Compute the accumulation/distribution line ``adl`` and the Chaikin money flow over ``rows`` bars.

    A bar's flow is its volume, weighted from -1 to 1 by where the close lies between low and high.
    """
    output_col = f"cmf_{rows}"
    high, low, close, volume = map(col, ("high", "low", "close", "volume"))
    flow = coalesce(
        try_divide(volume * ((close - low) - (high - close)), high - low), lit(0.0)
    )
    valid_df = bars.where(
        is_finite("high", "low", "close", "volume")
        & close.between(low, high)
        & (volume >= 0)
    )
    blocks = Blocks.cut(
        valid_df.select(*series.row_key, "volume", flow.alias("flow")),
        series,
        back=rows,
    )
    cmf = try_divide(
        rolling_sum("flow", blocks.window, rows),
        rolling_sum("volume", blocks.window, rows),
    )
    return (
        blocks.with_columns({output_col: cmf})
        .running_sum({"adl": "flow"})
        .merge()
        .select(
            *series.row_key, "adl", clamp(col(output_col), -1.0, 1.0).alias(output_col)
        )
    )


def _trailing_correlation(
    x: np.ndarray, y: np.ndarray, name: str, rows: int
) -> dict[str, np.ndarray]:
    def has_variance(windows: np.ndarray) -> np.ndarray:
        low = windows.min(axis=0)
        high = windows.max(axis=0)
        return high - low > CONSTANT_TOLERANCE * np.maximum(abs(low), abs(high))

    xs = arrays.trailing_windows(x, rows)
    ys = arrays.trailing_windows(y, rows)
    dx = arrays.center_windows(xs)
    dy = arrays.center_windows(ys)
    norm = np.sqrt(arrays.sum_of_products(dx, dx)) * np.sqrt(
        arrays.sum_of_products(dy, dy)
    )
    return {
        name: np.clip(
            arrays.sum_of_products(dx, dy)
            / np.where(has_variance(xs) & has_variance(ys), norm, np.nan),
            -1,
            1,
        )
    }
