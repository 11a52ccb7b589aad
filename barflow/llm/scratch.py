"""Intermediate tables materialized in the shared folder and deleted as soon as a job no longer needs them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.files import Location
from barflow.sources.workspace import new_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These tables hold hashes, which do not benefit from dictionary encoding, and some have multi-megabyte rows.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def materialize(df: DataFrame, folder: Location) -> DataFrame:
    """Write a DataFrame as Parquet, clean up its shuffle files, and read it back. ``folder`` must not exist yet."""
    with _shuffle_cleanup_enabled(folder.spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and return the stored copy, which is deleted when the application exits."""
    folder = new_folder(df.sparkSession, "corpus")
    materialized = materialize(df, folder)
    folder.delete_on_exit()
    return materialized


class Scratch:
    """Manages temporary tables, which last until dropped or the ``with`` block exits. They survive executor loss."""

    def __init__(self) -> None:
        self._stored: dict[int, tuple[DataFrame, Location]] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.drop(*(df for df, _ in self._stored.values()))

    def store(self, df: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize a DataFrame, then drop the ``superseded`` tables, which may be among its inputs."""
        folder = new_folder(df.sparkSession, "corpus")
        materialized = materialize(df, folder)
        self._stored[id(materialized)] = materialized, folder
        self.drop(*superseded)
        return materialized

    def drop(self, *dfs: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for df in dfs:
            self._stored.pop(id(df))[1].delete()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
