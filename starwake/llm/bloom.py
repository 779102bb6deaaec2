"""A fixed-size Bloom filter over 64-bit hashes, built with Spark and probed on executors."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr, shiftright

# 8 MB. The false positive rate is below 1% for up to five million hashes and rises beyond that. No false negatives.
_NUM_BITS = 1 << 26
_HASH_SHIFTS = (0, 19, 38)


def broadcast_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from the single column of ``hashes``. Collects at most one row per 64 bits."""
    value = col(hashes.columns[0])
    bit_positions = array(
        *(shiftright(value, shift).bitwiseAND(_NUM_BITS - 1) for shift in _HASH_SHIFTS)
    )
    by_word = hashes.select(explode(bit_positions).alias("bit")).groupBy(
        shiftright("bit", 6).alias("word")
    )
    nonzero_words = by_word.agg(
        bit_or(expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    ).toArrow()
    bitset = np.zeros(_NUM_BITS // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed ``hashes`` that the filter might contain. There are no false negatives."""
    indices = np.arange(len(hashes))
    for shift in _HASH_SHIFTS:
        bit_positions = (hashes[indices] >> shift) & (_NUM_BITS - 1)
        indices = indices[(bitset[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1]
    return indices
