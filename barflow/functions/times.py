"""Arithmetic on timezone-naive UTC timestamps.

Spark's ``timestamp_millis``, ``unix_millis``, ``date_trunc`` and ``timestampdiff`` all convert through the session
time zone. These functions use intervals instead, so their results do not depend on that setting.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, window

from barflow.functions.scalar import column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)

_TIMEFRAME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def timeframe_length(timeframe: str) -> timedelta:
    """Parse a timeframe such as ``1m``, ``4h`` or ``1d`` into a duration."""
    match = re.fullmatch(r"([1-9][0-9]*)([smhd])", timeframe)
    if match is None:
        raise ValueError(
            f"Unknown timeframe {timeframe!r}; expected a count followed by s, m, h or d."
        )
    return timedelta(**{_TIMEFRAME_UNITS[match[2]]: int(match[1])})


def time_literal(timestamp: datetime | None) -> Column:
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", column(end) - column(start), interval(unit))


def from_epoch_ms(milliseconds: Column | str) -> Column:
    return time_literal(EPOCH) + interval(MILLISECOND) * column(milliseconds)


def to_epoch_ms(timestamp: Column | str) -> Column:
    return elapsed(time_literal(EPOCH), timestamp, MILLISECOND)


def day_of(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def period_start(timestamp: Column | str, timeframe: str) -> Column:
    """Return the start of the period containing ``timestamp``. Periods are aligned to the Unix epoch."""
    start = window(
        timestamp, f"{timeframe_length(timeframe).total_seconds():.0f} seconds"
    )["start"]
    # F.window already drops null timestamps. A non-nullable result lets chained rollups reuse their first shuffle.
    return coalesce(start, time_literal(EPOCH))
