"""Deduplication, incremental loading and upserts for duplicate, late and revised candle deliveries.

Deliveries follow the bar schema (see ``cast_to_bar_schema``) and have one or more arrival columns that order them
without ties.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from barflow.functions.scalar import any_of, is_finite
from barflow.operators.blocks import Blocks
from barflow.operators.lookups import join_summary
from barflow.schemas import OHLCV
from barflow.series import BY_SYMBOL, Series

ARRIVAL = "arrival_seq"
CURSOR = "_cursor"


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches without deduplicating, recording their order in ``batch_seq``."""
    numbered_batches = (
        batch.withColumn("batch_seq", lit(index)) for index, batch in enumerate(batches)
    )
    return reduce(DataFrame.unionByName, numbered_batches)


def dedup_bars(
    deliveries: DataFrame,
    series: Series = BY_SYMBOL,
    arrival: Sequence[str] = (ARRIVAL,),
    keep: str = "first",
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the ``first`` or ``last`` row to arrive regardless of its values.

    Spark also applies the rank limit map-side, so a heavily duplicated bar shuffles only one row per task.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}.")
    window = Window.partitionBy(*series.time_order).orderBy(
        *map(asc if keep == "first" else desc, arrival)
    )
    return (
        deliveries.withColumn("_copy", row_number().over(window))
        .where(col("_copy") == 1)
        .drop("_copy")
    )


def summarise_deliveries(
    deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return each bar's first delivery, its delivery count, and whether any later delivery had different values."""

    def has_conflicting_values(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | ~F.min(name).eqNullSafe(F.max(name))

    return deliveries.groupBy(*series.row_key).agg(
        *(min_by(name, ARRIVAL).alias(name) for name in (ARRIVAL, *OHLCV)),
        count("*").alias("deliveries"),
        any_of(map(has_conflicting_values, OHLCV)).alias("revised"),
    )


def cursors(stored_df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return the cursor (latest stored timestamp) of each series."""
    return stored_df.groupBy(*series.keys).agg(F.max(series.time).alias(series.time))


def with_cursor(
    rows: DataFrame, stored_df: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add the ``CURSOR`` column: the latest stored timestamp of the row's series, or null for a new series."""
    return join_summary(
        rows,
        cursors(stored_df, series).withColumnRenamed(series.time, CURSOR),
        series.keys,
        "left",
    )


def is_after_cursor(series: Series = BY_SYMBOL) -> Column:
    return col(CURSOR).isNull() | (col(series.time) > col(CURSOR))


def filter_after_cursor(
    rows: DataFrame, stored_df: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Keep rows newer than the latest stored timestamp of their series."""
    return (
        with_cursor(rows, stored_df, series).where(is_after_cursor(series)).drop(CURSOR)
    )


def drop_out_of_order_bars(
    first_arrivals: DataFrame, series: Series = BY_SYMBOL, arrival: str = ARRIVAL
) -> DataFrame:
    """Drop bars that arrived after a bar with a later timestamp, as a reader with a forward-only cursor would.

    Bars with the same ``arrival`` came together (e.g. on one page) and are never out of order relative to each other.
    """
    blocks = Blocks.by_calendar(first_arrivals, series).running_min(
        {"_soonest": arrival}, backward=True
    )
    return blocks.merge().where(col(arrival) == col("_soonest")).drop("_soonest")


def incremental_bars(
    stored_df: DataFrame, deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return the bars to append: first arrivals after their series' cursor. Earlier gaps are not backfilled."""
    return dedup_bars(
        filter_after_cursor(deliveries, stored_df, series), series
    ).select(*series.row_key, *OHLCV)


def find_new_bars(
    stored_df: DataFrame, deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return the first delivery of each bar that is not yet stored, regardless of its age."""
    return filter_new_keys(stored_df, dedup_bars(deliveries, series), series).select(
        *series.row_key, *OHLCV
    )


def get_latest_complete_deliveries(
    deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return each bar's latest delivery in which all OHLCV values are finite."""
    return dedup_bars(deliveries.where(is_finite(*OHLCV)), series, keep="last").select(
        *series.row_key, *OHLCV
    )


def find_changed_bars(
    stored_df: DataFrame, deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return the rows from ``get_latest_complete_deliveries`` that are new or differ from the stored bar."""
    actions_df = with_upsert_action(
        stored_df, get_latest_complete_deliveries(deliveries, series), series
    )
    return actions_df.where(col("action") != "unchanged").drop("action")


def joining_candles(
    existing_df: DataFrame, deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return the deliveries to append to a live series: those newer than all existing bars and earlier arrivals."""
    return drop_out_of_order_bars(
        filter_after_cursor(dedup_bars(deliveries, series), existing_df, series), series
    )


def with_upsert_action(
    stored_df: DataFrame, bars: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``action``: whether each bar is ``inserted``, ``updated`` or ``unchanged`` relative to the stored bars."""
    matched_df = get_matching_stored_rows(stored_df, bars, series).select(
        *series.row_key, struct(*OHLCV).alias("_stored")
    )
    action = when(col("_stored") == struct(*OHLCV), "unchanged").when(
        col("_stored").isNull(), "inserted"
    )
    return bars.join(matched_df, series.time_order, "left").select(
        *bars.columns, action.otherwise("updated").alias("action")
    )


def with_origin(
    stored_df: DataFrame, bars: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``origin``: whether each bar's key was already ``stored``, ``backfilled`` into a gap or ``appended``."""
    origin = when(col("action") != "inserted", "stored").when(
        is_after_cursor(series), "appended"
    )
    actions_df = with_cursor(
        with_upsert_action(stored_df, bars, series), stored_df, series
    )
    return actions_df.select(
        *bars.columns, origin.otherwise("backfilled").alias("origin")
    )


def upsert_rows(
    stored_df: DataFrame, changes_df: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return ``stored_df`` with ``changes_df`` upserted by series and timestamp."""
    return changes_df.unionByName(
        stored_df.join(changes_df, series.time_order, "left_anti")
    )


def filter_new_keys(
    stored_df: DataFrame, rows: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Keep rows whose key is not in ``stored_df``."""
    return rows.join(
        get_matching_stored_rows(stored_df, rows, series),
        series.time_order,
        "left_anti",
    ).select(*rows.columns)


def get_matching_stored_rows(
    stored_df: DataFrame, rows: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Return the stored rows whose key occurs in ``rows``.

    An outer or anti join would shuffle the full history. With this semi join as a pre-filter, the history is scanned
    without a shuffle whenever ``rows`` is small enough for Spark to broadcast.
    """
    return stored_df.join(
        rows.select(*series.row_key), series.time_order, "left_semi"
    ).select(*stored_df.columns)
