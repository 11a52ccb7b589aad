"""Distributions of volume and price changes for exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    lpad,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    year,
)

from barflow.functions.scalar import (
    clamp,
    flag,
    is_finite,
    is_positive,
    relative_change,
)
from barflow.functions.times import day_of
from barflow.functions.windows import diff, previous, rolling_mean
from barflow.operators.blocks import Blocks
from barflow.operators.cleaning import select_finite_values
from barflow.operators.lookups import join_summary
from barflow.series import BY_SYMBOL, Series

# Limits the quantile sketch's rank error to 0.1% of the group size.
SKETCH_ACCURACY = 1000


def volume_histogram(
    bars: DataFrame, bins: int = 50, series: Series = BY_SYMBOL
) -> DataFrame:
    """Count finite volumes in equal-width bins between each series' minimum and maximum."""
    volumes_df = bars.where(is_finite("volume")).select(*series.keys, "volume")
    bounds_df = volumes_df.groupBy(*series.keys).agg(
        F.min("volume").alias("low"), (F.max("volume") - F.min("volume")).alias("width")
    )
    min_volume = col("low")
    volume_range = col("width")
    bin_idx = col("bin")
    scaled_volume = coalesce(
        try_divide(bins * (col("volume") - min_volume), volume_range), lit(0)
    )
    return (
        join_summary(volumes_df, bounds_df, series.keys)
        .groupBy(
            *series.keys,
            "low",
            "width",
            floor(least(scaled_volume, lit(bins - 1))).cast("int").alias("bin"),
        )
        .agg(count("*").alias("bars"))
        .select(
            *series.keys,
            "bin",
            (min_volume + bin_idx * volume_range / bins).alias("bin_low"),
            (min_volume + (bin_idx + 1) * volume_range / bins).alias("bin_high"),
            "bars",
        )
    )


def volume_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute approximate percentiles of finite volume per calendar year and overall (period ``all``)."""
    quantiles = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return (
        bars.where(is_finite("volume"))
        .select(
            *series.keys,
            "volume",
            explode(array(year(day_of(series.time)), lit(None))).alias("year"),
        )
        .groupBy(*series.keys, "year")
        .agg(count("*").alias("bars"), quantiles.alias("estimates"))
        .select("*", posexplode("estimates").alias("pos", "volume"))
        .select(
            *series.keys,
            coalesce(lpad(col("year").cast("string"), 4, "0"), lit("all")).alias(
                "period"
            ),
            get(lit(list(percentiles)), "pos").alias("percentile"),
            "bars",
            "volume",
        )
    )


def price_volume_density(bars: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Build a 2D histogram of price change (0.05% bins) against volume change (25% bins) across all series.

    The bins span -1% to 1% for price and -100% to 500% for volume; larger changes are clamped to the edge bins.
    """

    def bin_change(name: str, bins_per_unit: int, min_bin: int, max_bin: int) -> Column:
        return floor(
            clamp(relative_change(name, f"_{name}") * bins_per_unit, min_bin, max_bin)
        ).cast("int")

    blocks = Blocks.cut(bars.select(*series.row_key, "close", "volume"), series, back=1)
    return (
        blocks.with_columns(
            {f"_{name}": previous(name, blocks.window) for name in ("close", "volume")}
        )
        .merge()
        .where(is_finite("close", "volume") & is_positive("_close", "_volume"))
        .groupBy(
            bin_change("close", 2000, -20, 19).alias("price_bin"),
            bin_change("volume", 4, -4, 19).alias("volume_bin"),
        )
        .agg(count("*").alias("bars"))
        .withColumn("share", col("bars") / F.sum("bars").over(Window.partitionBy()))
    )


def volume_regime_moves(
    bars: DataFrame,
    high: float = 2.0,
    low: float = 0.5,
    mean_bars: int = 20,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Aggregate price changes by volume regime: high, normal or low relative to the rolling mean volume."""
    blocks = Blocks.cut(
        select_finite_values(bars, series, "close", "volume"), series, back=mean_bars
    )
    window_cols = {
        "mean": rolling_mean("volume", blocks.window, mean_bars),
        "change": diff("close", blocks.window),
    }
    # Round so that a volume of exactly twice or half the mean stays on the threshold regardless of summation order.
    volume_ratio = F.round(try_divide("volume", "mean"), 9)
    regime = (
        when(col("relative") > high, "high")
        .when(col("relative") < low, "low")
        .otherwise("normal")
    )
    return (
        blocks.with_columns(window_cols)
        .merge()
        .where((col("mean") > 0) & col("change").isNotNull())
        .withColumn("relative", volume_ratio)
        .groupBy(*series.keys, regime.alias("regime"))
        .agg(
            count("*").alias("bars"),
            avg("change").alias("mean_change"),
            avg(F.abs("change")).alias("mean_abs_change"),
            avg(flag(col("change") > 0)).alias("up_share"),
        )
    )
