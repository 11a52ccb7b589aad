"""Hash partitioning of each series into shards of bounded size, for order-independent processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from barflow.operators.lookups import join_summary
from barflow.series import BY_SYMBOL, Series
from barflow.settings import TASK_ROWS

SHARD = "_shard"
SHARD_COUNT = "_shards"


def series_sizes(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    return rows.groupBy(*series.keys).agg(count("*").alias("row_count"))


def filter_series_by_min_rows(
    rows: DataFrame, min_rows: int, series: Series = BY_SYMBOL
) -> DataFrame:
    """Keep only the series that have at least ``min_rows`` rows."""
    counted_df = join_summary(rows, series_sizes(rows, series), series.keys)
    return counted_df.where(col("row_count") >= min_rows).select(*rows.columns)


def shard_counts(rows: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Compute ``SHARD_COUNT`` per series: the number of shards needed for each shard to fit in one task."""
    num_shards = ceil(col("row_count") / TASK_ROWS.of(rows.sparkSession))
    return series_sizes(rows, series).select(
        *series.keys, num_shards.alias(SHARD_COUNT)
    )


def with_shard(
    rows: DataFrame, counts: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Add ``SHARD_COUNT`` from ``shard_counts`` and assign ``SHARD`` by timestamp hash.

    Each shard spans the full time range of its series.
    """
    return join_summary(rows, counts, series.keys).withColumn(
        SHARD, pmod(xxhash64(series.time), col(SHARD_COUNT))
    )
