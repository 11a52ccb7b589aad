"""From bars to the feature table: volume and price features, the future close and the direction label."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col

from barflow.functions import arrays
from barflow.functions.scalar import (
    body_abs,
    direction_label,
    quote_identifier,
    relative_change,
    volume_spike,
    volume_weighted,
)
from barflow.functions.windows import lead
from barflow.operators.blocks import Arrays, Blocks
from barflow.operators.cleaning import drop_incomplete, nullify_non_finite
from barflow.operators.slices import latest_rows
from barflow.operators.smoothing import EmaRecurrence, ema_alpha
from barflow.schemas import BARS_SCHEMA
from barflow.series import BY_SYMBOL, Series

LABEL = "target"
LABEL_TIME = "label_time"

# Columns that describe the future or the experiment. A model that saw them would be cheating.
NON_INPUT_COLUMNS = (LABEL, LABEL_TIME, "future_close", "return_pct", "split", "fold")

# The state of the exponential average before a bar: the bars since the last volume, and the average itself. Bars may
# have these columns, and a series whose first bar does goes on from there instead of starting afresh.
EMA_STATE = ("ema_gap", "ema_before")
_NEXT_STATE = tuple(f"_{name}" for name in EMA_STATE)


@dataclass(frozen=True)
class ExtraFeature:
    """A feature of the caller's own.

    ``build`` gets the window that orders a series, and ``look_back`` is the number of earlier rows it reads. It may use
    the bar values and the extras before it. With ``on_features`` it is built last and may use the standard features
    too; a window over those costs a second shuffle.
    """

    name: str
    build: Callable[[WindowSpec], Column]
    look_back: int = 0
    on_features: bool = False


@dataclass(frozen=True)
class FeatureSpec:
    """The settings of the feature table. Lengths count bars, not minutes."""

    mean_bars: int = 10
    ema_span: int = 10
    spike_bars: int = 20
    spike_deviations: float = 2.0
    lags: tuple[int, ...] = (1,)
    horizon: int = 5
    extras: tuple[ExtraFeature, ...] = ()

    @property
    def mean_name(self) -> str:
        return f"volume_sma_{self.mean_bars}"

    @property
    def ema_name(self) -> str:
        return f"volume_ema_{self.ema_span}"

    @property
    def relative_name(self) -> str:
        return f"relative_volume_{self.mean_bars}"

    @property
    def lagged(self) -> dict[str, tuple[str, int]]:
        """The name of each lag feature, with the column it shifts and by how much."""
        bases = ("volume", "price_change", self.relative_name)
        return {f"{base}_lag_{lag}": (base, lag) for base in bases for lag in self.lags}

    @property
    def names(self) -> list[str]:
        """All features in table order."""
        volume = [self.mean_name, self.ema_name, "volume_change", self.relative_name]
        spike = ["volume_ma_spike", "volume_std_spike", "volume_spike"]
        price = ["price_change", "price_change_vol", "body_abs", "body_abs_vol"]
        return [
            *volume,
            *spike,
            *price,
            *self.lagged,
            *(extra.name for extra in self.extras),
        ]

    @property
    def look_back(self) -> int:
        """How many earlier bars decide the features of a bar, given the state of the exponential average."""
        standard = max(self.spike_bars, self.mean_bars + max(self.lags, default=0))
        return standard + sum(extra.look_back for extra in self.extras)


DEFAULT_FEATURE_SPEC = FeatureSpec()


def feature_schema(
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC, bars: str = BARS_SCHEMA
) -> str:
    """The schema of the feature table that is built from bars with the given schema."""
    columns = [*spec.names, "future_close", LABEL]
    kinds = {"volume_spike": "bigint", LABEL: "bigint"}
    return ", ".join(
        [
            bars,
            *(
                f"{quote_identifier(name)} {kinds.get(name, 'double')}"
                for name in columns
            ),
        ]
    )


def build_features(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
    label_time: bool = False,
) -> DataFrame:
    """Add the features, ``future_close`` and ``target`` to the bars, and keep the complete rows.

    Cleaning comes last, so a dropped bar still feeds its neighbours. ``label_time`` adds the time of the bar that
    decides the label, which tells when the label became known.
    """
    blocks = Blocks.cut(
        nullify_non_finite(bars), series, back=spec.look_back, ahead=spec.horizon
    )
    if label_time:
        blocks = blocks.with_columns(
            {LABEL_TIME: lead(series.time, blocks.window, spec.horizon)}
        )
    future = ["future_close", LABEL_TIME] if label_time else ["future_close"]
    rows = (
        _with_features(blocks, spec)
        .select(*bars.columns, *spec.names, *future)
        .drop(*EMA_STATE)
    )
    return drop_incomplete(rows).withColumn(LABEL, direction_label("future_close"))


def build_unlabelled_features(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """The complete feature rows without a label. They need no later bars, so the newest bars have them too."""
    blocks = Blocks.cut(nullify_non_finite(bars), series, back=spec.look_back)
    return drop_incomplete(
        _with_features(blocks, spec).select(*bars.columns, *spec.names).drop(*EMA_STATE)
    )


def get_tails_with_state(
    bars: DataFrame,
    rows: int,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """The last bars of each series with their ``EMA_STATE``. Put before later bars, they stand for all history."""
    seed = [name for name in EMA_STATE if name in bars.columns]
    states = (
        Blocks.cut(nullify_non_finite(bars), series)
        .with_recurrence(_EmaStateRecurrence.of(spec), "volume", seed=seed)
        .merge()
    )
    renamed = (col(new).alias(name) for new, name in zip(_NEXT_STATE, EMA_STATE))
    return latest_rows(
        states.select(*bars.drop(*EMA_STATE).columns, *renamed), rows, series
    )


def input_columns(
    features: DataFrame, series: Series = BY_SYMBOL, exclude: Sequence[str] = ()
) -> list[str]:
    """The model inputs: every column except keys, labels and look-ahead. An added feature is picked up by itself."""
    left_out = {*series.row_key, *NON_INPUT_COLUMNS, *exclude}
    return [name for name in features.columns if name not in left_out]


def select_features(
    features: DataFrame, series: Series = BY_SYMBOL, exclude: Sequence[str] = ()
) -> DataFrame:
    """Narrow a feature table to its key, the model inputs and the label."""
    return features.select(
        *series.row_key, *input_columns(features, series, exclude), LABEL
    )


def spike_flag(spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> Column:
    """The spike flag of rows that hold the trailing mean and deviation of their volume."""
    return volume_spike(
        "volume", "volume_ma_spike", "volume_std_spike", spec.spike_deviations
    )


def price_volume_products() -> dict[str, Column]:
    """The features that weigh a bar's price move by its volume, for rows that hold their ``price_change``."""
    return {
        "price_change_vol": volume_weighted("price_change"),
        "body_abs": body_abs(),
        "body_abs_vol": volume_weighted(body_abs()),
    }


def _with_features(blocks: Blocks, spec: FeatureSpec) -> DataFrame:
    of_volume = {
        "volume_change": relative_change("volume", "_previous_volume"),
        "volume_spike": spike_flag(spec),
    }
    seed = [name for name in EMA_STATE if name in blocks.rows.columns]
    standard = (
        _with_extras(blocks, [extra for extra in spec.extras if not extra.on_features])
        .with_recurrence(_FeatureRecurrence.of(spec), "volume", "close", seed=seed)
        .with_columns(of_volume | price_volume_products())
    )
    return _with_extras(
        standard, [extra for extra in spec.extras if extra.on_features]
    ).merge()


def _with_extras(blocks: Blocks, extras: Sequence[ExtraFeature]) -> Blocks:
    for extra in extras:
        blocks = blocks.with_columns(
            {extra.name: extra.build(blocks.window).cast("double")}
        )
    return blocks


@dataclass(frozen=True)
class _VolumeAverage(EmaRecurrence):
    """The exponential average of the feature table. Volume is its first input and the only one that it carries."""

    spec: FeatureSpec

    @classmethod
    def of(cls, spec: FeatureSpec) -> "_VolumeAverage":
        return cls({spec.ema_name: ema_alpha(spec.ema_span)}, replace(spec, extras=()))

    def summarise(self, volume: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return super().summarise(volume)


class _FeatureRecurrence(_VolumeAverage):
    def resume(
        self, state: np.ndarray, volume: np.ndarray, close: np.ndarray
    ) -> Arrays:
        return super().resume(state, volume) | _compute_window_features(
            volume, close, self.spec
        )


class _EmaStateRecurrence(_VolumeAverage):
    def resume(self, state: np.ndarray, volume: np.ndarray) -> Arrays:
        place = np.arange(len(volume))
        gap = place - np.maximum.accumulate(
            np.where(np.isnan(volume), -1 - state[0], place)
        )
        after = (gap, super().resume(state, volume)[self.spec.ema_name])
        return {
            name: np.append(first, values[:-1])
            for name, first, values in zip(_NEXT_STATE, state, after)
        }


def _compute_window_features(
    volume: np.ndarray, close: np.ndarray, spec: FeatureSpec
) -> Arrays:
    """The values of one block that depend on nearby rows.

    The block passes through NumPy for its exponential average anyway, and this saves stacking windows over wide rows.
    """
    mean = arrays.trailing_windows(volume, spec.mean_bars).mean(axis=0)
    baseline = arrays.trailing_windows(volume, spec.spike_bars)
    values = {
        spec.mean_name: mean,
        spec.relative_name: np.divide(
            volume, mean, out=np.zeros(len(mean)), where=mean > 0
        ),
        "volume_ma_spike": baseline.mean(axis=0),
        "volume_std_spike": arrays.sample_std(baseline),
        "price_change": close - arrays.shift(close, 1),
        "future_close": arrays.shift(close, -spec.horizon),
        "_previous_volume": arrays.shift(volume, 1),
    }
    bases = {"volume": volume, **values}
    return values | {
        name: arrays.shift(bases[base], lag)
        for name, (base, lag) in spec.lagged.items()
    }
