"""Tuning settings, read from the Spark session config, that control how work is distributed across tasks."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Series longer than this are split into blocks of about this many rows, which are sorted independently.
BLOCK_ROWS = Setting("spark.barflow.blockRows", 50_000)

# Number of rows that one task is expected to hold in memory.
TASK_ROWS = Setting("spark.barflow.taskRows", 400_000)

# Maximum number of values (rows times columns) in a broadcast table.
BROADCAST_VALUES = Setting("spark.barflow.broadcastValues", 2_000_000)
