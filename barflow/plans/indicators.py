"""Jobs that compute per-bar indicators and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import indicators, labels, smoothing
from barflow.operators.features import FeatureSpec
from barflow.sources.tables import load

__all__ = [
    "average_true_range",
    "forward_labels",
    "lag_features",
    "money_flow",
    "on_balance_volume",
    "price_volume_features",
    "range_volume_correlation",
    "rolling_volume_stats",
    "volume_ema",
    "volume_rate_of_change",
    "vwap_deviation",
]


def rolling_volume_stats(spark: SparkSession, data_dir: str, **spec) -> DataFrame:
    """Compute rolling volume statistics: mean, standard deviation, relative volume, z-score and spike flag."""
    return indicators.rolling_volume_stats(
        load(spark, data_dir, "bars"), FeatureSpec(**spec)
    )


def volume_ema(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute fast and slow exponential moving averages of volume."""
    return smoothing.ema(load(spark, data_dir, "bars"), "volume", **options)


def volume_rate_of_change(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the volume rate of change over one and ten bars."""
    return indicators.volume_rate_of_change(load(spark, data_dir, "bars"), **options)


def lag_features(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Compute lagged volume, price change and relative volume."""
    return indicators.lag_features(
        load(spark, data_dir, "bars"), FeatureSpec(lags=tuple(lags))
    )


def price_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and volume-weighted price change and candle body for every bar, including incomplete ones."""
    return indicators.price_volume_features(load(spark, data_dir, "bars"))


def vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday volume-weighted average price (VWAP) and the close's deviation from it."""
    return indicators.vwap_deviation(load(spark, data_dir, "bars"))


def range_volume_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the 20-bar rolling correlation between price range and volume."""
    return indicators.range_volume_correlation(load(spark, data_dir, "bars"), **options)


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV), the cumulative sum of volume signed by price direction."""
    return indicators.on_balance_volume(load(spark, data_dir, "bars"))


def money_flow(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the accumulation/distribution line and the Chaikin money flow."""
    return indicators.money_flow(load(spark, data_dir, "bars"), **options)


def average_true_range(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the average true range (ATR), a volatility measure used to set stop distances."""
    return smoothing.average_true_range(load(spark, data_dir, "bars"), **options)


def forward_labels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the future close, direction and return at several horizons."""
    return labels.forward_labels(load(spark, data_dir, "bars"), **options)
