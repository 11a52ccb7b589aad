"""Storage layouts for bars: Parquet partitioned by series and optionally year, and CSV exports for other tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from barflow.functions.scalar import finite_or_null
from barflow.functions.times import day_of, from_epoch_ms, to_epoch_ms
from barflow.schemas import OHLCV, OHLCV_FIELDS
from barflow.series import BY_FEED
from barflow.sources.files import Location
from barflow.sources.tables import (
    decode_partition_values,
    require_exists,
    encode_partition_values,
    write_partitioned,
)

YEAR_PARTITION_COLUMNS = (*BY_FEED.keys, "year")


def write_bars(bars: DataFrame, store: Location) -> DataFrame:
    """Write bars partitioned by exchange, symbol and timeframe, overwriting only the partitions in ``bars``."""
    return write_partitioned(bars, store, BY_FEED.keys)


def write_bars_by_year(bars: DataFrame, store: Location) -> DataFrame:
    """Like ``write_bars``, but also partition by UTC year so that each year can be overwritten independently."""
    return write_partitioned(
        bars.withColumn("year", year(day_of("timestamp"))),
        store,
        YEAR_PARTITION_COLUMNS,
    )


def write_bars_csv(bars: DataFrame, folder: Location) -> None:
    """Overwrite a CSV export partitioned by symbol, with epoch milliseconds and empty fields for missing values."""
    columns = [
        to_epoch_ms("timestamp").alias("timestamp"),
        *(finite_or_null(name).alias(name) for name in OHLCV),
    ]
    df = encode_partition_values(bars.select("symbol", *columns), ["symbol"]).hint(
        "rebalance", "symbol"
    )
    writer = df.sortWithinPartitions("symbol", "timestamp").write.partitionBy("symbol")
    writer.option("partitionOverwriteMode", "static").csv(
        folder.path, mode="overwrite", header=True
    )


def read_bars_csv(folder: Location) -> DataFrame:
    """Read bars from a CSV export. Malformed records raise an error instead of being parsed as nulls."""
    require_exists(folder, "Export the bars first.")
    schema = f"timestamp bigint, {OHLCV_FIELDS}, symbol string"
    df = decode_partition_values(
        folder.spark.read.csv(folder.path, schema, header=True, mode="FAILFAST"),
        ["symbol"],
    )
    return df.select("symbol", from_epoch_ms("timestamp").alias("timestamp"), *OHLCV)
