"""A Bloom filter of variant positions, tested while a resource is scanned.

Resources hold billions of records and a cohort touches few of their positions.
Where the cohort's keys are too many to broadcast, a join would first shuffle
every record.  This filter is a bit array of bounded size; the scan drops the
records whose bit isn't set, so nearly all that leave it have a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varweave.session import materialize

#: Bits for each position, and the most 64-bit words altogether (8 MB).  With more keys the filter lets more through, but never loses one.
BITS_PER_KEY, MOST_WORDS = 32, 1 << 20


def near_keys(keys: DataFrame) -> Column:
    """A condition on the columns chrom and pos: true wherever `keys` (chrom, pos) has them, and false for most others.

    `keys` is read twice, so it should be a stored table.
    """
    wanted = keys.count() * BITS_PER_KEY // 64
    words = min(MOST_WORDS, 1 << max(6, wanted.bit_length()))
    bit = F.pmod(F.xxhash64("chrom", "pos"), F.lit(words * 64))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    set_bits = keys.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    spark = keys.sparkSession
    every = spark.range(words).join(set_bits, "id", "left").agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
    stored = materialize(every.select(F.col("words.bits").alias("words")), "key-filter")
    return F.getbit(F.get(stored.scalar(), word.cast("int")), place) == 1
