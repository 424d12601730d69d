"""A small filter that tells which ids may be in a table, to keep other rows out of a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter's size: 8 MB at any number of ids.  With very many ids it lets more rows through, but never loses one.
FILTER_BITS = 1 << 26


def _bits(ids: DataFrame, bit: Column) -> Broadcast:
    """The filter with a bit set for each row of `ids`; `bit` is from 0 to FILTER_BITS - 1."""
    bits = ids.select(bit.alias("bit"))
    found = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8 + 8192, np.uint8)
    for bucket, part in found.collect():
        bitmap[4096 * bucket : 4096 * (bucket + 1)] = np.frombuffer(part, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bitmap)


def _is_set(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    at = np.where(bit > 0, bit + 32767, 0)  # Spark counts a bitmap's buckets from 1, with 0 apart
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def may_hold(ids: DataFrame, name: str) -> Column:
    """A condition on the column `name` that is true for every value in `ids`, and false for most others."""
    bit = F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    sent = _bits(ids, bit)

    @F.pandas_udf("boolean")
    def known(place: pd.Series) -> pd.Series:
        return pd.Series(_is_set(sent.value, place.to_numpy()))

    return known(bit)


def may_hold_hash(hashes: DataFrame, name: str) -> Callable[[np.ndarray], np.ndarray]:
    """The same for a column of 64-bit hashes, as a function on arrays for use within a task."""
    sent = _bits(hashes, F.pmod(name, F.lit(FILTER_BITS)))
    return lambda values: _is_set(sent.value, (values & np.uint64(FILTER_BITS - 1)).astype(np.int64))
