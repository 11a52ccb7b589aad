"""Recursive moving averages, for which Spark has no built-in window function."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, least, when

from barflow.functions import arrays
from barflow.functions.scalar import is_positive
from barflow.functions.windows import previous, so_far
from barflow.operators.blocks import Blocks
from barflow.operators.cleaning import select_finite_values
from barflow.series import BY_SYMBOL, Series


def ema_alpha(span: float) -> float:
    """Return the EMA smoothing factor (the weight of the latest value) for ``span``."""
    if span <= 1:
        raise ValueError("The span of an exponential average must be above 1.")
    return 2 / (span + 1)


def ema(
    bars: DataFrame,
    value: str = "volume",
    spans: Sequence[int] = (10, 1440),
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Compute exponential moving averages ``<value>_ema_<span>`` over the full history of each series.

    Each EMA is seeded with the first value and forward-filled over missing values. With ``a = 2 / (span + 1)``, a value
    x after g missing values updates it from y to ``(b * y + a * x) / (b + a)``, where ``b = (1 - a) ** (g + 1)``.
    """
    recurrence = EmaRecurrence(
        {f"{value}_ema_{span}": ema_alpha(span) for span in spans}
    )
    blocks = Blocks.cut(select_finite_values(bars, series, value), series)
    return blocks.with_recurrence(recurrence, value).merge().drop(value)


def average_true_range(
    bars: DataFrame, rows: int = 14, series: Series = BY_SYMBOL
) -> DataFrame:
    """Compute the true range and Wilder's ATR, seeded with the simple mean of the first ``rows`` true ranges."""
    price_cols = ("high", "low", "close")
    valid_df = bars.where(
        is_positive(*price_cols) & (col("low") <= col("high"))
    ).select(*series.row_key, *price_cols)
    blocks = Blocks.cut(valid_df, series, back=rows)
    prev_close = previous("close", blocks.window)
    true_range = greatest("high", prev_close) - least("low", prev_close)
    seed = avg("true_range").over(so_far(blocks.window))
    ema_input = when(col("_pos") == rows - 1, seed).when(
        col("_pos") >= rows, col("true_range")
    )
    return (
        blocks.with_columns({"true_range": true_range, "_pos": blocks.position})
        .with_columns({"_averaged": ema_input})
        .drop(*price_cols, "_pos")
        .without_reach()
        .with_recurrence(EmaRecurrence({f"atr_{rows}": 1 / rows}), "_averaged")
        .merge()
        .drop("_averaged")
    )


@dataclass(frozen=True)
class EmaRecurrence:
    """A ``Recurrence`` for EMAs. The state holds the row count since the last non-missing value, then each EMA.

    After a block's first non-missing value, an EMA is a linear function of its value at that row, so a weight and an
    offset summarise the whole block.
    """

    alphas: dict[str, float]

    def start(self) -> np.ndarray:
        return np.append(0.0, np.full(len(self.alphas), np.nan))

    def summarise(self, values: np.ndarray) -> np.ndarray:
        valid_indices = np.flatnonzero(~np.isnan(values))
        if not len(valid_indices):
            return np.array([len(values)], dtype=float)
        first_idx = valid_indices[0]
        impulse = values[first_idx:] * 0
        zero_seeded = values[first_idx:].copy()
        impulse[0], zero_seeded[0] = 1, 0
        coeffs = [
            arrays.ema(signal, alpha)[-1]
            for signal in (impulse, zero_seeded)
            for alpha in self.alphas.values()
        ]
        return np.array(
            [first_idx, len(values) - 1 - valid_indices[-1], values[first_idx], *coeffs]
        )

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        if len(summary) == 1:
            return np.append(state[0] + summary[0], state[1:])
        leading_nans, trailing_nans, first_value = summary[:3]
        weights, offsets = summary[3:].reshape(2, -1)
        return np.append(
            trailing_nans,
            weights * self._step(state, leading_nans, first_value) + offsets,
        )

    def resume(self, state: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
        first_idx = np.argmin(np.isnan(values))
        seeds = self._step(state, first_idx, values[first_idx])
        emas = {}
        for (name, alpha), prev_ema, seed in zip(self.alphas.items(), state[1:], seeds):
            block_ema = arrays.ema(
                np.concatenate([values[:first_idx], [seed], values[first_idx + 1 :]]),
                alpha,
            )
            emas[name] = np.where(np.isnan(block_ema), prev_ema, block_ema)
        return emas

    def _step(
        self, state: np.ndarray, missing_count: float, value: float
    ) -> np.ndarray:
        alpha = np.array(list(self.alphas.values()))
        decay = (1 - alpha) ** (state[0] + missing_count + 1)
        return np.where(
            np.isnan(state[1:]),
            value,
            (decay * state[1:] + alpha * value) / (decay + alpha),
        )
