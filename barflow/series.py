"""Key and time column definitions for time series tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Series:
    """The key columns that identify a series and the time column that orders it.

    Keys and timestamps are never null, and timestamps are timezone-naive UTC (``timestamp_ntz``). Without keys the
    whole table is one series.
    """

    keys: tuple[str, ...] = ("symbol",)
    time: str = "timestamp"

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def time_order(self) -> list[str]:
        """The row key with the time column first, for chronological ordering across all series.

        Joins and sorts use this order too: Spark compares the first column fastest, and times tie less often than keys.
        """
        return [self.time, *self.keys]


BY_SYMBOL = Series(("symbol",))
BY_FEED = Series(("exchange", "symbol", "timeframe"))
BY_STRATEGY = Series(("model", "symbol"))
