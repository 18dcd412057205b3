"""Fixed-size Bloom filters that Spark builds and every task can hold.

The filter's size is a parameter and never follows the data. Beyond the number
of hashes it was sized for it lets more rows through, never fewer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB


def _places(hashed: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(hashed, F.lit(salt)), F.lit(bits)) for salt in (1, 2)]


def bloom_filter(df: DataFrame, column: str, times: int = 1, bits: int = BITS) -> np.ndarray:
    """A filter of the long hashes that may occur at least ``times`` times.

    Only counted bit places are shuffled, added up before the shuffle. The
    driver receives ``bits / 8`` bytes at most.
    """
    place = F.explode(F.array(*_places(F.col(column), bits)))
    often = df.select(place.alias("place")).groupBy("place").agg(F.count("*").alias("n")).filter(F.col("n") >= times)
    value = F.col("place") + 1
    parts = often.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bytes"))
    filled = np.zeros(-(-bits // 32768) * 4096, np.uint8)
    for row in parts.collect():
        filled[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bytes, np.uint8)
    return filled


def may_contain(df: DataFrame, column: str, filled: np.ndarray, bits: int = BITS) -> Column:
    """True where the filter may hold the hash; never false for one it holds."""
    shared = df.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        hit = np.ones(len(first), bool)
        for places in (first, second):
            at = places.to_numpy(zero_copy_only=False)
            hit &= (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return pa.array(hit)

    return test(*_places(F.col(column), bits))
