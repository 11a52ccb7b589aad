"""Helpers for applying vectorised functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep slices small, because intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2_000_000

# Fixed overhead per row, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

# Spark sends text to Python in batches of up to 64 MB, and both sides hold several off-heap copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000

Columns = Mapping[str, object]


def clean_text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size, unless it is already configured. This does not affect results."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the size of their first column, which must hold non-null text or lists."""
    for batch in batches:
        values = batch.column(0)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        ends = np.cumsum(lengths.to_numpy().astype(np.int64) + _ROW_BYTES)
        if len(ends):
            slice_size = ends[-1] // max(1, round(ends[-1] / target_size)) + 1
            boundaries = np.flatnonzero(np.diff(ends // slice_size)) + 1
            yield from (
                batch.slice(start, stop - start)
                for start, stop in pairwise([0, *boundaries, len(ends)])
            )


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of each slice. It returns columns keyed by name, with any number of rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(func(*batch.columns), schema=output_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def append_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from ``inputs``. Each must have one value per input row."""
    new_schema = StructType.fromDDL(schema)
    new_arrow_schema = arrow_schema(schema)
    input_aliases = [f"input_{i}" for i in range(len(inputs))]
    column_aliases = [f"own_{i}" for i in range(len(df.columns))]
    passthrough = {
        alias: name
        for alias, name in zip(column_aliases, df.columns)
        if name.lower() not in new_schema.names
    }
    source_df = (
        df.select(*inputs, "*")
        .toDF(*input_aliases, *column_aliases)
        .select(*input_aliases, *passthrough)
    )
    n_inputs = len(inputs)
    output_names = [*passthrough, *new_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            computed = pa.RecordBatch.from_pydict(
                func(*batch.columns[:n_inputs]), schema=new_arrow_schema
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[n_inputs:], *computed.columns], output_names
            )

    limit_arrow_batch_size(df.sparkSession)
    result_df = source_df.mapInArrow(
        process_batches,
        StructType([*source_df.schema.fields[n_inputs:], *new_schema.fields]),
    )
    return result_df.toDF(*passthrough.values(), *new_schema.names)
