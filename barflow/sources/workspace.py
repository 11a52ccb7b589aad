"""Folders for outputs and intermediate tables, under the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.files import Location
from barflow.sources.tables import write_table


def shared_root(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared directory."""
    return shared_root(spark) / "barflow" / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> Location:
    """Return a job's output location: ``out_dir`` if given, otherwise a new unique path."""
    return (
        new_folder(spark, prefix) if out_dir is None else Location(spark, str(out_dir))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss.

    The copy is Parquet, so later reads benefit from column pruning. It is deleted when the application exits.
    """
    scratch_dir = new_folder(df.sparkSession, "scratch")
    materialized_df = write_table(df, scratch_dir)
    scratch_dir.delete_on_exit()
    return materialized_df
