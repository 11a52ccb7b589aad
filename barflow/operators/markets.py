"""Symbol lookups against the market catalogue, which may not list every symbol."""

from pyspark.sql import DataFrame

from barflow.operators.lookups import join_summary

UNKNOWN_EXCHANGE = "unknown"


def with_market(rows: DataFrame, markets: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue columns on ``symbol``. Unlisted symbols get nulls."""
    return join_summary(rows, markets.select("symbol", *columns), ["symbol"], "left")


def with_exchange(rows: DataFrame, markets: DataFrame) -> DataFrame:
    return with_market(rows, markets, "exchange").fillna(UNKNOWN_EXCHANGE, ["exchange"])
