"""Vectorised helpers for one block of a series, in time order, with NaN for missing values."""

import numpy as np
import pandas as pd


def shift(values: np.ndarray, periods: int) -> np.ndarray:
    """Lag values by ``periods`` rows, or lead them if it is negative, padding with NaN."""
    padding = np.full(abs(periods), np.nan)
    start = abs(periods) - periods
    return np.concatenate([padding, values, padding])[start : start + len(values)]


def trailing_windows(values: np.ndarray, rows: int) -> np.ndarray:
    """Return a view whose columns are the trailing windows ending at each value. Partial windows are NaN-padded."""
    padded = np.concatenate([np.full(rows - 1, np.nan), values])
    return np.lib.stride_tricks.sliding_window_view(padded, len(values))


def center_windows(windows: np.ndarray) -> np.ndarray:
    """Subtract each window's mean. Subtracting the last value first makes a constant window exactly zero."""
    deviations = windows - windows[-1]
    deviations -= deviations.mean(axis=0)
    return deviations


def sum_of_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each pair of corresponding windows."""
    return np.einsum("ij,ij->j", left, right)


def sample_std(windows: np.ndarray) -> np.ndarray:
    deviations = center_windows(windows)
    return np.sqrt(sum_of_products(deviations, deviations) / (len(windows) - 1))


def ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Return the exponential moving average, seeded with the first value. Weights decay across missing values."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
