"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**28

_BITS_PER_HASH = 64
# Each probe reads the hash starting at one of these bit offsets.
_SHIFTS = (0, 36, 12, 24)


@dataclass(frozen=True)
class BloomFilter:
    """A filter with no false negatives. Its size is capped at MAX_BITS, after which the false positive rate rises."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed bigint hashes. Scans `df` twice."""
        num_bits = min(_BITS_PER_HASH << df.count().bit_length(), MAX_BITS)
        probes = F.array(
            *(
                F.shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
                for shift in _SHIFTS
            )
        )
        set_bits = df.select(F.explode(probes.cast("array<int>")).alias("bit"))
        word_bits = F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits")
        nonzero_words = (
            set_bits.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(word_bits)
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit = (hashes >> np.uint64(shift)).view(np.int64) & (
                64 * len(self.words) - 1
            )
            hits = np.flatnonzero(self.words[bit >> 6] >> (bit & 63) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
