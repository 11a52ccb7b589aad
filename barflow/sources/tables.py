"""Read and write Parquet tables with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from barflow import schemas
from barflow.sources.files import Location


class MissingInputError(FileNotFoundError):
    """Raised when a job's input has not been written yet."""


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_exists(location: Location, advice: str = "") -> None:
    """Raise ``MissingInputError`` if ``location`` does not exist."""
    if not location.exists():
        raise MissingInputError(f"No data found at {location}. {advice}".strip())


def is_complete(location: Location) -> bool:
    """Return whether Spark finished writing the table at ``location``."""
    return (location / "_SUCCESS").exists()


def read_table(
    location: Location, schema: str | StructType | None = None, advice: str = ""
) -> DataFrame:
    """Read a Parquet table. ``advice`` tells the user how to produce it if it is missing."""
    require_exists(location, advice)
    reader = location.spark.read
    return (reader if schema is None else reader.schema(schema)).parquet(location.path)


def input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    advice = f"This job needs the table '{name}'; store it there first."
    return read_table(
        input_location(spark, data_dir, name), schemas.TABLE_SCHEMAS[name], advice
    )


def check_schema(df: DataFrame, schema: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` has every column of ``schema`` with the exact name and type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in empty_table(df.sparkSession, schema).dtypes
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame, location: Location, folders: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``location`` and read it back. ``folders`` lists any low-cardinality partition columns."""
    _parquet_writer(df).partitionBy(*folders).option(
        "partitionOverwriteMode", "static"
    ).save(location.path)
    return read_table(location, df.schema)


def write_partitioned(
    df: DataFrame, location: Location, partition_cols: Sequence[str]
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols`` and read the whole table back.

    Dynamic partition overwrite replaces only the partitions present in ``df``. Rows are rebalanced first, so a small
    partition gets one file and a very large one is written by many tasks.
    """
    writer = _parquet_writer(
        encode_partition_values(df, partition_cols).hint("rebalance", *partition_cols)
    ).partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").save(location.path)
    return read_partitioned(location, df.schema, partition_cols).select(*df.columns)


def read_partitioned(
    location: Location,
    schema: str | StructType,
    partition_cols: Sequence[str],
    advice: str = "",
) -> DataFrame:
    """Read a table written by ``write_partitioned``. Filters on ``partition_cols`` prune partitions."""
    return decode_partition_values(read_table(location, schema, advice), partition_cols)


def encode_partition_values(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Percent-encode non-ASCII partition values, since a JVM without a UTF-8 locale cannot use them in paths."""

    def encode(column: Column) -> Column:
        return when(
            (octet_length(column) > length(column)) | column.contains("%"),
            url_encode(column),
        ).otherwise(column)

    return df.withColumns(
        {name: encode(col(name)) for name in _string_columns(df, partition_cols)}
    )


def decode_partition_values(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Reverse ``encode_partition_values``. Keys are never null, so a null read by Spark was an empty string."""

    def decode(column: Column) -> Column:
        return when(column.contains("%"), url_decode(column)).otherwise(
            coalesce(column, lit(""))
        )

    return df.withColumns(
        {name: decode(col(name)) for name in _string_columns(df, partition_cols)}
    )


def _string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    # Prices and features rarely repeat, so dictionary encoding only adds overhead.
    no_dictionary_options = {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in df.schema
        if isinstance(field.dataType, DoubleType)
    }
    return df.write.format("parquet").mode("overwrite").options(**no_dictionary_options)
