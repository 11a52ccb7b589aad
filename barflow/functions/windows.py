"""Window functions. Frames are row-based, not time-based, and end at the current row.

A rolling result is null until its frame is full, and whenever the frame contains a null.

Spark recomputes a sliding aggregate for every row. The rolling functions therefore split a frame of n rows into
segments of about sqrt(n) rows: each row aggregates the segment ending at it, and a frame combines a few lagged partial
aggregates. For 20 rows this takes a third of the time, and unlike a running total it accumulates no rounding error.
"""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from barflow.functions.scalar import column, relative_change, total


def previous(value: Column | str, window: WindowSpec, periods: int = 1) -> Column:
    """Return the value ``periods`` rows earlier."""
    return F.lag(value, periods).over(window)


def lead(value: Column | str, window: WindowSpec, horizon: int = 5) -> Column:
    """Return the value ``horizon`` rows later."""
    return F.lead(value, horizon).over(window)


def diff(value: Column | str, window: WindowSpec, periods: int = 1) -> Column:
    return column(value) - previous(value, window, periods)


def pct_change(value: Column | str, window: WindowSpec, periods: int = 1) -> Column:
    """Return the fractional change from ``periods`` rows earlier, or null if the earlier value is zero."""
    return relative_change(value, previous(value, window, periods))


def so_far(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    """Return an expanding window ending at the current row, or at the previous row if ``inclusive`` is false."""
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def rolling_sum(value: Column | str, window: WindowSpec, rows: int) -> Column:
    segments = _window_segments(rows)
    sums = {
        length: total([column(value), *_lagged_values(value, window, length - 1)])
        for length in dict(segments)
    }
    return total(previous(sums[length], window, offset) for length, offset in segments)


def rolling_mean(value: Column | str, window: WindowSpec, rows: int) -> Column:
    return rolling_sum(value, window, rows) / rows


def rolling_std(value: Column | str, window: WindowSpec, rows: int) -> Column:
    """Compute the rolling sample standard deviation from within-segment and between-segment sums of squares.

    Values are shifted by the current row's value. This preserves precision when they are large and close together,
    and gives exactly 0 when they are equal.
    """
    if rows < 2:
        raise ValueError("A sample deviation needs a frame of at least two rows.")
    value = column(value)
    segments = _window_segments(rows)

    means, sums_of_squares = {}, {}
    for length in dict(segments):
        deltas = [
            lagged - value for lagged in _lagged_values(value, window, length - 1)
        ] or [value - value]
        delta_sum = total(deltas)
        means[length] = value + delta_sum / length
        sums_of_squares[length] = (
            total(delta * delta for delta in deltas) - delta_sum * delta_sum / length
        )

    ss_within = total(
        previous(sums_of_squares[length], window, offset) for length, offset in segments
    )
    deltas = [
        (previous(means[length], window, offset) - value, length)
        for length, offset in segments
    ]
    delta_sum = total(delta * length for delta, length in deltas)
    ss_between = (
        total(delta * delta * length for delta, length in deltas)
        - delta_sum * delta_sum / rows
    )
    return sqrt((ss_within + ss_between) / (rows - 1))


def _window_segments(rows: int) -> list[tuple[int, int]]:
    """Split a frame into ``(length, offset)`` segments, each ending ``offset`` rows before the current row."""
    if rows < 1:
        raise ValueError("A frame needs at least one row.")
    length = math.ceil(math.sqrt(rows))
    return [(min(length, rows - offset), offset) for offset in range(0, rows, length)]


def _lagged_values(value: Column | str, window: WindowSpec, rows: int) -> list[Column]:
    return [previous(value, window, lag) for lag in range(1, rows + 1)]
