"""A filter of fixed size for 64-bit values: it lets all given values through, and few others.

It is small whatever is put into it, so it can always be broadcast. With more
values than it was made for it only lets more others through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB.
BITS = 1 << 24
_PART_BYTES = 4096


def build(values: DataFrame) -> np.ndarray:
    """The filter for the single long column of `values`; the bits are set in Spark."""
    # Spark's bitmap functions count from 1.
    bit = F.pmod(F.col(values.columns[0]), F.lit(BITS)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for part, content in parts.toPandas().dropna().itertuples(index=False):
        bits[int(part - 1) * _PART_BYTES : int(part) * _PART_BYTES] = np.frombuffer(content, np.uint8)
    return bits


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the filter lets each of the values (unsigned) through."""
    bit = values & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
