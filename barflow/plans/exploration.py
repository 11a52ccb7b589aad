"""Jobs for exploratory analysis of volume and price."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import comovement, distributions, labels
from barflow.operators.bars import build_bars
from barflow.sources.tables import load
from barflow.sources.workspace import materialize

__all__ = [
    "price_volume_density",
    "spike_breakouts",
    "symbol_correlations",
    "trade_spike_outcomes",
    "volume_histogram",
    "volume_quantiles",
    "volume_regime_moves",
]


def volume_histogram(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute a histogram of bar volume for each market."""
    return distributions.volume_histogram(load(spark, data_dir, "bars"), **options)


def volume_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute bar volume quantiles for each market, per year and overall."""
    return distributions.volume_quantiles(load(spark, data_dir, "bars"), **options)


def price_volume_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of price change against volume change."""
    return distributions.price_volume_density(load(spark, data_dir, "bars"))


def volume_regime_moves(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise price moves in high, normal and low volume regimes."""
    return distributions.volume_regime_moves(load(spark, data_dir, "bars"), **options)


def symbol_correlations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute pairwise correlations of one-minute returns between markets."""
    return comovement.symbol_correlations(load(spark, data_dir, "bars"), **options)


def spike_breakouts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare price rise and breakout rates after volume spikes with those after other bars."""
    return labels.spike_breakouts(load(spark, data_dir, "bars"), **options)


def trade_spike_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars and label each volume spike by whether price was higher five bars later."""
    bars = build_bars(load(spark, data_dir, "trades")).select(
        "symbol", "timestamp", "volume", "close"
    )
    return labels.spike_outcomes(materialize(bars))
