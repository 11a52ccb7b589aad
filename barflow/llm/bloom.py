"""A fixed-size Bloom filter for discarding non-matching hashes before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# The filter has 2^27 bits (16 MiB). Each hash supplies three bit indices, read from the fields at these bit offsets.
_BITS = 27
_SHIFTS = (37, 18, 0)


class BloomFilter:
    """A Bloom filter over a hash column. False positives increase as it fills, so its size affects only speed."""

    def __init__(self, df: DataFrame, column: str) -> None:
        bit_indices = [
            shiftrightunsigned(column, shift).bitwiseAND((1 << _BITS) - 1)
            for shift in _SHIFTS
        ]
        words = (
            df.select(explode(array(*bit_indices)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(1 << _BITS - 6, "<i8")
        bits[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bytes = df.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the source column, with no false negatives."""
        candidates = np.flatnonzero(self._is_set(hashes, _SHIFTS[0]))
        for shift in _SHIFTS[1:]:
            candidates = candidates[self._is_set(hashes[candidates], shift)]
        return candidates

    def _is_set(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (hashes >> shift).view(np.int64) & (1 << _BITS) - 1
        return (
            self._bytes.value[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)
