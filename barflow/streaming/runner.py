"""Run a job over a landing directory in bounded, checkpointed micro-batches.

Spark's checkpoint gives a retried batch the same ID and the same rows. Each job reads only what earlier batches
wrote and overwrites the current batch's output, so batches are idempotent and an interrupted one can be rerun.

Jobs keep their state in tables rather than in a per-key state store. A state store sends all of a symbol's rows in a
batch to one task; a table lets the batch operators distribute them across tasks.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.sources.files import Location
from barflow.sources.tables import empty_table, read_table, require_exists, write_table


def read_landing(
    folder: Location, schema: str | StructType, files_per_batch: int = 1
) -> DataFrame:
    """Stream the Parquet files of a landing directory in arrival order."""
    require_exists(folder, "Create the landing folder first.")
    return (
        folder.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )


@dataclass(frozen=True)
class State:
    """State carried between batches. Writes alternate between two directories, so a retry finds its input intact."""

    folder: Location
    schema: str | StructType

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return empty_table(self.folder.spark, self.schema)
        return read_table(
            self._turn(batch_id - 1),
            self.schema,
            "It must be kept together with the checkpoint.",
        )

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return write_table(rows, self._turn(batch_id))

    def _turn(self, batch_id: int) -> Location:
        return self.folder / ("odd" if batch_id & 1 else "even")


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint, state and output tables in a dedicated directory."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output table."""

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._start(stream, availableNow=True).awaitTermination()
        return self.result()

    def follow(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process new files at the trigger interval ``every`` until the returned query is stopped."""
        return self._start(stream, processingTime=every)

    def _start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()
