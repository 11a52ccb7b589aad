"""Forward-looking price labels at multiple horizons, and price outcomes after volume spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from barflow.functions.scalar import direction_label, flag, is_positive, relative_change
from barflow.functions.windows import lead
from barflow.operators.blocks import Blocks
from barflow.operators.cleaning import select_finite_values
from barflow.operators.features import (
    LABEL,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    spike_flag,
)
from barflow.operators.indicators import spike_baseline
from barflow.series import BY_SYMBOL, Series

RETURN_LABEL = "return_pct"


def forward_labels(
    bars: DataFrame,
    horizons: Sequence[int] = (5, 15, 60),
    threshold: float = 0.001,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute the future close, direction label and forward return for each bar and horizon.

    ``move`` is the sign of the return if its magnitude exceeds ``threshold``, and 0 if it does not.
    """
    blocks = Blocks.cut(
        select_finite_values(bars, series, "close"), series, ahead=max(horizons)
    )
    horizon_structs = [
        struct(
            lit(horizon).alias("horizon"),
            lead("close", blocks.window, horizon).alias("future_close"),
        )
        for horizon in horizons
    ]
    future_return = when(col("close") > 0, relative_change("future_close", "close"))
    move = (
        when(future_return > threshold, 1)
        .when(future_return < -threshold, -1)
        .when(future_return.isNotNull(), 0)
    )
    return (
        blocks.with_columns({"_futures": array(*horizon_structs)})
        .merge()
        .select(*series.row_key, "close", inline("_futures"))
        .withColumns(
            {
                LABEL: direction_label("future_close"),
                "future_return": future_return,
                "move": move,
            }
        )
        .drop("close")
    )


def with_return_label(features: DataFrame) -> DataFrame:
    """Filter to rows with a positive close and add the forward percentage return as a label."""
    return features.where(col("close") > 0).withColumn(
        RETURN_LABEL, 100 * relative_change("future_close", "close")
    )


def outcomes(
    bars: DataFrame,
    horizon: int = DEFAULT_FEATURE_SPEC.horizon,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Return each bar's close and its realised direction label.

    ``decided`` is true if the bar ``horizon`` rows later exists. ``target`` is null unless both closes are finite.
    """
    blocks = Blocks.cut(
        select_finite_values(bars, series, "close"), series, ahead=horizon
    )
    lead_cols = {
        "future_close": lead("close", blocks.window, horizon),
        "decided": lead(series.time, blocks.window, horizon).isNotNull(),
    }
    label = (col("future_close") > col("close")).cast("bigint")
    return (
        blocks.with_columns(lead_cols)
        .merge()
        .select(*series.row_key, "close", "decided", label.alias(LABEL))
    )


def spike_outcomes(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Return volume spikes that have a non-null future close, labelled by whether the price rose."""
    finite_df = select_finite_values(bars, series, "volume", "close")
    blocks = Blocks.cut(finite_df, series, back=spec.spike_bars, ahead=spec.horizon)
    future_close = lead("close", blocks.window, spec.horizon)
    return (
        blocks.with_columns(
            {**spike_baseline(blocks.window, spec), "future_close": future_close}
        )
        .merge()
        .where((spike_flag(spec) == 1) & col("future_close").isNotNull())
        .select(
            *finite_df.columns,
            "future_close",
            direction_label("future_close").alias(LABEL),
        )
    )


def spike_breakouts(
    bars: DataFrame,
    breakout_ratio: float = 1.002,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compare price outcomes of spike and non-spike bars in each series.

    ``up_share`` is the fraction of bars with a higher close at the horizon. ``breakout_share`` is the fraction whose
    maximum close within the horizon exceeds ``breakout_ratio`` times the current close.
    """
    finite_df = select_finite_values(bars, series, "volume", "close")
    blocks = Blocks.cut(finite_df, series, back=spec.spike_bars, ahead=spec.horizon)
    lead_cols = {
        f"_close_{offset}": lead("close", blocks.window, offset)
        for offset in range(1, spec.horizon + 1)
    }
    max_close = array_max(array(*lead_cols))
    return (
        blocks.with_columns({**spike_baseline(blocks.window, spec), **lead_cols})
        .merge()
        .where(col("volume_ma_spike").isNotNull() & is_positive("close", *lead_cols))
        .groupBy(*series.keys, spike_flag(spec).alias("volume_spike"))
        .agg(
            count("*").alias("bars"),
            avg(direction_label(f"_close_{spec.horizon}")).alias("up_share"),
            avg(flag(try_divide(max_close, "close") > breakout_ratio)).alias(
                "breakout_share"
            ),
        )
    )
