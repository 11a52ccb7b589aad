"""NumPy helpers for ragged arrays, stored as many short segments concatenated into one flat array."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# An odd number near 2^64 divided by the golden ratio, the usual multiplier of a polynomial hash.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges ``[start, start + length)``."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment independently of its neighbours. An empty segment sums to 0."""
    totals = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    totals[lengths > 0] = np.add.reduceat(
        values, segment_offsets(lengths)[lengths > 0], dtype=totals.dtype
    )
    return totals


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range ``[start, stop)``."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    if len(values):
        for start, stop in pairwise(
            [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        ):
            yield int(values[start]), slice(start, stop)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine 64-bit integer columns into one unsigned 64-bit hash per row."""
    hashes = columns[0].view(np.uint64) * _MULTIPLIER
    for column in columns[1:]:
        hashes += column.view(np.uint64)
        hashes *= _MULTIPLIER
    return hashes


def window_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the given ascending ``offsets`` within each complete sliding window."""
    count = max(len(values) - offsets[-1], 0)
    return combine_hashes([values[offset : offset + count] for offset in offsets])


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Find the distinct rows of non-negative integer columns by exact comparison.

    Returns the index of one occurrence of each distinct row, in lexicographic order, and every row's dense rank.
    """
    keys = columns[0].astype(np.int64)
    key_range = int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            key_range = len(_dense_rank_in_place(keys))
        keys *= radix
        keys += column
        key_range *= radix
    return _dense_rank_in_place(keys), keys


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative integer keys in ascending order, along with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    # Sorting keys with their index packed into the low bits is three times as fast as argsort.
    packed = keys.view(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed >> index_bits).view(np.int64), packed.view(np.int64) & (
        1 << index_bits
    ) - 1


def _dense_rank_in_place(keys: np.ndarray) -> np.ndarray:
    """Overwrite keys with their dense ranks, and return the index of one key of each rank."""
    sorted_keys, order = sort_keys(keys)
    is_new_key = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new_key[1:])
    sorted_keys[:] = is_new_key
    sorted_keys[:1] = 0
    keys[order] = np.cumsum(sorted_keys, out=sorted_keys)
    return order[np.flatnonzero(is_new_key)]
