"""Casting to the bar schema and handling missing or non-finite values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DoubleType, FloatType, LongType, TimestampType

from barflow.functions.scalar import finite_or_null, is_finite
from barflow.functions.times import (
    EPOCH,
    MICROSECOND,
    from_epoch_ms,
    interval,
    time_literal,
)
from barflow.schemas import OHLCV
from barflow.series import BY_SYMBOL, Series


def cast_to_bar_schema(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Cast the time column to UTC ``timestamp_ntz`` and OHLCV to double, dropping rows with a null timestamp.

    The time column may be epoch milliseconds, ``timestamp`` or ``timestamp_ntz``. Other columns pass through.
    """
    time_col = col(series.time)
    time_type = df.schema[series.time].dataType
    if isinstance(time_type, LongType):
        utc_time = from_epoch_ms(time_col)
    elif isinstance(time_type, TimestampType):
        utc_time = time_literal(EPOCH) + interval(MICROSECOND) * unix_micros(time_col)
    else:
        utc_time = time_col.cast("timestamp_ntz")
    ohlcv_cols = {name: col(name).cast("double") for name in OHLCV}
    return df.where(time_col.isNotNull()).withColumns(
        {series.time: utc_time, **ohlcv_cols}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {name: finite_or_null(name) for name in _floating_columns(df)}
    )


def select_finite_values(bars: DataFrame, series: Series, *columns: str) -> DataFrame:
    """Select the row key and the given columns, replacing NaN and infinities with null."""
    return bars.select(
        *series.row_key, *(finite_or_null(name).alias(name) for name in columns)
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any column."""
    float_cols = _floating_columns(df)
    non_null_df = df.dropna(
        subset=[name for name in df.columns if name not in float_cols]
    )
    return non_null_df.where(is_finite(*float_cols)) if float_cols else non_null_df


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
