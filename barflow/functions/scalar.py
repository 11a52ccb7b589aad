"""Row-wise column expressions. Throughout the library, missing values are always represented as null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, log, translate, try_divide, when

# A column is treated as constant if it varies by no more than this fraction of its magnitude.
CONSTANT_TOLERANCE = 1e-9


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Return the sum of the terms, or null if any term is null."""
    return reduce(operator.add, terms)


def is_not_null(*names: str) -> Column:
    """Return true if none of the columns is null."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names))


def is_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(
        " AND ".join(f"abs({quote_identifier(name)}) < double('inf')" for name in names)
    )


def is_positive(*names: str) -> Column:
    """Return true if all the columns are finite and greater than zero."""
    return expr(
        " AND ".join(
            f"{quote_identifier(name)} > 0 AND {quote_identifier(name)} < double('inf')"
            for name in names
        )
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is zero."""
    return try_divide(value, base) - 1


def log_ratio(value: Column | str, base: Column | str) -> Column:
    return log(try_divide(value, base))


def relative_volume(volume: Column | str, mean: Column | str) -> Column:
    """Return volume divided by its trailing mean, or 0 if the mean is null or not positive."""
    return when(column(mean) > 0, try_divide(volume, mean)).otherwise(0.0)


def volume_spike(
    volume: Column | str, mean: Column | str, std: Column | str, num_std: float = 2.0
) -> Column:
    """Return 1 if volume exceeds its mean by more than ``num_std`` standard deviations, otherwise 0.

    A constant window is never a spike, even if rounding puts its mean just below the volume.
    """
    std = column(std)
    return flag((std > 0) & (column(volume) > column(mean) + num_std * std))


def body_abs(
    open_price: Column | str = "open", close: Column | str = "close"
) -> Column:
    """Return the absolute size of the candle body."""
    return F.abs(column(close) - column(open_price))


def volume_weighted(value: Column | str, volume: Column | str = "volume") -> Column:
    """Multiply a price measure by the volume traded in the bar."""
    return column(value) * column(volume)


def direction_label(
    future_close: Column | str, close: Column | str = "close"
) -> Column:
    """Return 1 if the future close is higher than the close, and 0 if it is lower, equal or either is null."""
    return flag(column(future_close) > column(close))


def series_name(
    symbol: Column | str = "symbol", timeframe: Column | str = "timeframe"
) -> Column:
    """Build a series name without slashes, such as ``AAA_BBB_1m`` for one-minute bars of ``AAA/BBB``."""
    return concat_ws("_", translate(symbol, "/", "_"), timeframe)
