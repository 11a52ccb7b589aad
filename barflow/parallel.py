"""Helpers for sizing Spark stages and running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barflow.settings import TASK_ROWS

T = TypeVar("T")

# Below this row count, the overhead of another task outweighs the added parallelism.
_MIN_TASK_ROWS = 10_000
# Above this task count, tracking shuffle metadata costs more than letting each task spill.
_MAX_TASKS = 100_000
_MAX_CONCURRENT_ACTIONS = 8


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to fit each in memory and, given enough rows, to use every core."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_TASK_ROWS)
    )
    return max(1, min_tasks, min(math.ceil(rows / TASK_ROWS.of(spark)), _MAX_TASKS))


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. No-op with at least as many files as cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    num_files = len(df.inputFiles()) or num_partitions
    return (
        df.repartition(max(num_cores, num_partitions)) if num_files < num_cores else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
