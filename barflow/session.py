"""Spark session defaults tuned for these jobs. Job results do not depend on these settings."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Large enough for one block of a series to fit in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Sketches are aggregated per symbol, and the symbol count exceeds the default threshold of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Unix domain sockets to the Python workers save tens of milliseconds per task. They stay disabled on clusters, where
# temporary folder paths may exceed the socket path length limit.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    local_conf = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("barflow").config(
        map={**DEFAULTS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
