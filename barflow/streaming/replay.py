"""Replay a stored table as a stream to backfill a streaming job's tables."""

import math
import time

from pyspark.sql import DataFrame

from barflow.parallel import task_count
from barflow.sources.files import Location
from barflow.sources.tables import write_table
from barflow.streaming.runner import read_landing

_MAX_FILES_PER_BATCH = 2000


def replay(
    df: DataFrame, order: str, folder: Location, num_batches: int = 3
) -> DataFrame:
    """Range-partition a Parquet table by the ``order`` column and stream it in about ``num_batches`` micro-batches.

    A very large table takes more batches, to keep batch size bounded. Files are written to ``<folder>/replayed`` and
    reused if already present, so an interrupted replay resumes.
    """
    landing_dir = folder / "replayed"
    completion_marker = landing_dir / "_LANDED"
    if not completion_marker.exists():
        num_files = max(num_batches, task_count(df.sparkSession, df.count()))
        # Use the row index as a tiebreaker, so even a heavily duplicated row is spread over several files.
        write_table(
            df.repartitionByRange(num_files, order, "_metadata.row_index"), landing_dir
        )
        # File names follow range order, but the file source reads in modification time order.
        now = int(time.time())
        for age_seconds, name in enumerate(
            reversed(_list_data_files(landing_dir)), start=1
        ):
            (landing_dir / name).set_modified((now - age_seconds) * 1000)
        completion_marker.write_text("")
    files_per_batch = max(
        1, math.ceil(len(_list_data_files(landing_dir)) / num_batches)
    )
    return read_landing(
        landing_dir, df.schema, min(files_per_batch, _MAX_FILES_PER_BATCH)
    )


def _list_data_files(folder: Location) -> list[str]:
    return [name for name in folder.names() if name.endswith(".parquet")]
