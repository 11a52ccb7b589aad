"""Join helpers that handle skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from barflow.settings import Setting

# Maximum size of a broadcast table in bytes, estimated from its JSON serialization.
BROADCAST_BYTES = Setting("spark.barflow.llm.broadcastBytes", 8_000_000)

ROW_KEY = "struct<doc_id: long, text_hash: long>"

# Hash table overhead per row, in bytes.
_ROW_BYTES = 32


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or reused. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY)


def join_row_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, unique on ``row`` (a ``row_key``), onto the documents, replacing columns of the same name."""
    key_col = unique_column_name()
    results = results.withColumnRenamed("row", key_col)
    return (
        docs.withColumn(key_col, row_key())
        .drop(*set(results.columns) - {key_col})
        .join(results, key_col, how)
        .drop(key_col)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table with few rows per key onto ``rows``, which may be heavily skewed.

    Small lookup tables are broadcast. Otherwise ``rows`` is salted by ``salt_by`` and each lookup row is replicated
    only for the salts that occur with its key, spreading hot keys across all tasks without replicating rare ones.
    """
    join_keys = list(join_keys)
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    salt_col = unique_column_name()
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(salt_col, pmod(xxhash64(salt_by), lit(n_salts)))
    salted_lookup = (
        salted_rows.select(*join_keys, salt_col).distinct().join(lookup, join_keys)
    )
    return salted_rows.join(salted_lookup, [*join_keys, salt_col], how).drop(salt_col)


def _is_broadcastable(df: DataFrame) -> bool:
    row_count = df.count()
    available_bytes = BROADCAST_BYTES.of(df.sparkSession) - row_count * _ROW_BYTES
    if available_bytes < 0 or not row_count:
        return not row_count
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] <= available_bytes
    )
