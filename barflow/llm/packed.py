"""Utilities for DataFrames that store compressed NumPy arrays in binary columns.

A corpus has on the order of 100 million n-grams per gigabyte. Shuffling one row per n-gram would move many times the
size of the text, so n-grams for the same shard are batched into one row. In this module, a ``binary`` column
holds one compressed array of 64-bit numbers, and an ``array<binary>`` column holds a list of them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from barflow.llm.batches import arrow_schema

Row = dict[str, object]

_TYPES = (np.dtype("<i8"), np.dtype("<u8"), np.dtype("<f8"))
# Checking a prefix of this length detects most unsorted arrays without a full scan.
_SAMPLE_SIZE = 256
# Keeps tasks and their output files at tens of megabytes regardless of corpus size.
_GROUPS_PER_TASK = 12


def pack(
    values: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress an array. Integers are delta-encoded if sorted, then split into byte planes."""
    values = np.ascontiguousarray(
        values, values.dtype if values.dtype in _TYPES else np.int64
    )
    if values.dtype.kind == "f":
        use_delta, planes = False, [values]
    else:
        bits = values.view(np.uint64)
        if use_delta := _is_sorted(bits[:_SAMPLE_SIZE]) and _is_sorted(bits):
            bits = np.concatenate([bits[:1], bits[1:] - bits[:-1]])
        max_value = int(bits.max(initial=1))
        bits = bits.astype(np.min_scalar_type(max_value), copy=False)
        planes = [
            (bits >> shift).astype(np.uint8)
            for shift in range(0, max_value.bit_length(), 8)
        ]
    stream = (compressor or _new_compressor()).compressobj(
        len(planes) * planes[0].nbytes
    )
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            bytes([_TYPES.index(values.dtype), use_delta, len(planes)]),
            *chunks,
            stream.flush(),
        ]
    )


def unpack(
    data: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> np.ndarray:
    dtype = _TYPES[data[0]]
    use_delta = data[1]
    num_planes = data[2]
    payload = np.frombuffer(
        (decompressor or zstandard).decompress(memoryview(data)[3:]), np.uint8
    )
    if dtype.kind == "f":
        return payload.view(dtype)
    *low_planes, high_plane = payload.reshape(num_planes, len(payload) // num_planes)
    bits = high_plane.astype(np.min_scalar_type(256**num_planes - 1), copy=False)
    for plane in reversed(low_planes):
        bits <<= 8
        bits |= plane
    bits = bits.astype(np.uint64, copy=False)
    return (np.cumsum(bits, out=bits) if use_delta else bits).view(dtype)


def concat_column(rows: Sequence[Row], name: str) -> np.ndarray | list[np.ndarray]:
    """Concatenate a column's arrays across rows."""
    values = [row[name] for row in rows]
    return (
        [np.concatenate(parts) for parts in zip(*values)]
        if isinstance(values[0], list)
        else np.concatenate(values)
    )


def to_table(rows: Iterable[Row], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        _convert_arrays(rows, schema, partial(pack, compressor=_new_compressor())),
        schema,
    )


def to_rows(table: pa.Table | pa.RecordBatch) -> list[Row]:
    _reuse_freed_memory()
    unpack_array = partial(unpack, decompressor=zstandard.ZstdDecompressor())
    return _convert_arrays(table.to_pylist(), table.schema, unpack_array)


def map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[Row]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, unpacking only one row at a time."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from to_table(
                    func(*to_rows(batch.slice(index, 1))), output_schema
                ).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[list[Row]], Iterable[Row]],
    schema: str,
    num_large_groups: int = 0,
) -> DataFrame:
    """Group by ``key`` and flat-map ``func`` over the groups. The caller must ensure that group sizes are bounded.

    If groups are megabytes each, pass their approximate count as ``num_large_groups`` to size the repartition.
    """
    output_schema = arrow_schema(schema)
    groups = _grouped(df, key, num_large_groups)
    return groups.applyInArrow(
        lambda group: to_table(func(to_rows(group)), output_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[list[Row], list[Row]], Iterable[Row]],
    schema: str,
    num_large_groups: int = 0,
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` as in ``map_groups``. Either list of rows may be empty."""
    output_schema = arrow_schema(schema)
    # toDF assigns new attribute ids, avoiding self-join ambiguity when one DataFrame is derived from the other.
    cogroups = _grouped(left, key, num_large_groups).cogroup(
        _grouped(right.toDF(*right.columns), key, num_large_groups)
    )
    return cogroups.applyInArrow(
        lambda lhs, rhs: to_table(func(to_rows(lhs), to_rows(rhs)), output_schema),
        schema,
    )


def _grouped(df: DataFrame, key: str, num_large_groups: int) -> GroupedData:
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-num_large_groups // _GROUPS_PER_TASK),
    )
    return (df.repartition(num_partitions, key) if num_large_groups else df).groupBy(
        key
    )


def _new_compressor() -> zstandard.ZstdCompressor:
    # Byte planes have few repeated sequences. Minimal match finding is faster and leaves more to the entropy coder.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=11, write_content_size=1
    )
    return zstandard.ZstdCompressor(compression_params=parameters)


def _reuse_freed_memory() -> None:
    """Allocate and free a large block to raise glibc's mmap threshold, so smaller allocations reuse freed memory."""
    np.empty(31 << 20, np.uint8)


def _is_sorted(bits: np.ndarray) -> bool:
    return not (bits[1:] < bits[:-1]).any()


def _convert_arrays(
    rows: Iterable[Row], schema: pa.Schema, convert: Callable
) -> list[Row]:
    """Project each row to the schema's columns, applying ``convert`` to binary and list-of-binary values."""

    def convert_nullable(value: object) -> object:
        return None if value is None else convert(value)

    def get_converter(data_type: pa.DataType) -> Callable:
        if pa.types.is_list(data_type) and _is_binary(data_type.value_type):
            return lambda values: list(map(convert_nullable, values))
        return convert_nullable if _is_binary(data_type) else lambda value: value

    converters = {field.name: get_converter(field.type) for field in schema}
    return [
        {name: converter(row[name]) for name, converter in converters.items()}
        for row in rows
    ]


def _is_binary(data_type: pa.DataType) -> bool:
    return pa.types.is_binary(data_type) or pa.types.is_large_binary(data_type)
