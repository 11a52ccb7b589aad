"""Skew-aware joins of per-series summaries back onto their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType

from barflow.settings import BROADCAST_VALUES
from barflow.sources.workspace import materialize

# Estimated array length. Arrays in a summary hold at most one value per model input.
_VALUES_PER_ARRAY = 32

# After excluding this many hot keys, no remaining key accounts for more than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def broadcast_or_materialize(summary: DataFrame) -> DataFrame:
    """Broadcast a summary if it is small enough, otherwise materialize it, to avoid recomputing it on each use."""
    broadcast_df = _broadcast_if_small(summary)
    return materialize(summary) if broadcast_df is None else broadcast_df


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one or a few rows per key onto ``rows``, avoiding skew from hot keys.

    A small summary is broadcast. For a large one, the most frequent keys use a broadcast join and the rest use a
    shuffle join. With no join keys, the summary must have at most one row, whose values are added to every row.
    """
    join_keys = list(join_keys)
    if not join_keys:
        global_summary = broadcast_or_materialize(summary)
        return rows.withColumns(
            {
                name: global_summary.select(name).scalar()
                for name in global_summary.columns
            }
        )

    broadcast_df = _broadcast_if_small(summary)
    if broadcast_df is not None:
        return rows.join(broadcast_df, join_keys, how)

    materialized_df = materialize(summary)
    top_key_counts = (
        rows.groupBy(*join_keys).count().orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_key_counts.select(*join_keys)))
    hot_summary = broadcast(materialized_df.join(hot_keys, join_keys, "left_semi"))
    hot_joined_df = rows.join(hot_keys, join_keys, "left_semi").join(
        hot_summary, join_keys, how
    )
    return hot_joined_df.unionByName(
        rows.join(hot_keys, join_keys, "left_anti").join(
            materialized_df, join_keys, how
        )
    )


def _broadcast_if_small(summary: DataFrame) -> DataFrame | None:
    spark = summary.sparkSession
    values_per_row = sum(
        _VALUES_PER_ARRAY if isinstance(field.dataType, ArrayType) else 1
        for field in summary.schema
    )
    max_rows = BROADCAST_VALUES.of(spark) // values_per_row
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(spark.createDataFrame(arrow_table, summary.schema))
