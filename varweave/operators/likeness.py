"""How alike samples are by their variants, to uncover duplicates, relatives and mix-ups.

Unrelated people share most of their common variants, so no filter can rule out
most pairs of samples; every pair has to be counted.  Pairs never become rows.
The samples are cut into blocks, and each pair of blocks is one task's tile: it
reads which samples of its two blocks have each variant, and adds to a matrix of
bounded size.  Only the best partner of each sample leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.operators.sizing import join_small
from varweave.session import materialize

#: The most samples in a block: a tile's matrix then takes 32 MB.
BLOCK = 2048
BEST = "sample int, likeness double, partner int, n_shared long"


def _best_partners(left: int, right: int, sizes: dict[int, np.ndarray], shared: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """For each sample of both blocks, its best partner in the other one; the first of equals."""
    for a, b, n in [(left, right, shared)] + ([(right, left, shared.T)] if left != right else []):
        likeness = n / np.maximum(sizes[a][:, None] + sizes[b][None, :] - n, 1)
        if a == b:
            np.fill_diagonal(likeness, 0)
        best = likeness.argmax(axis=1)
        rows = np.arange(len(best))
        found = likeness[rows, best] > 0
        columns = [a * block + rows, likeness[rows, best], b * block + best, n[rows, best]]
        types = [pa.int32(), pa.float64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c[found], t) for c, t in zip(columns, types, strict=True)], ["sample", "likeness", "partner", "n_shared"])


def closest_samples(keys: DataFrame, most: int = BLOCK) -> DataFrame:
    """sample_id, closest_sample, n_shared and likeness: each sample's most similar other one.

    `keys` has sample_id and any columns that make up a variant's key; rows with a
    null are left out, and repeated rows count once.  Likeness is the number of keys that both
    samples have over the number that either has.  On a tie, the first sample_id wins.
    Without a shared key the partner is null.  `most` bounds the samples of a block.
    """
    spark = keys.sparkSession
    key = [c for c in keys.columns if c != "sample_id"]
    own = materialize(keys.dropna().distinct(), "sample-keys")
    # one row that lists the samples: as long as the cohort has samples, whatever their variants
    listed = own.groupBy("sample_id").agg(F.count("*").alias("n")).agg(F.array_sort(F.collect_list(F.struct("sample_id", "n"))).alias("samples"))
    samples = materialize(listed.select(F.posexplode("samples").alias("sample", "s")).select("sample", "s.*"), "samples")
    count, tasks = samples.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = max(1, min(most, -(-count // int(np.ceil(np.sqrt(2 * tasks))))))

    carriers = join_small(own, samples.select("sample_id", "sample"), "sample_id").groupBy(*key).agg(F.array_sort(F.collect_list("sample")).alias("carriers"))
    # variants with the same carriers count together
    groups = carriers.where(F.size("carriers") > 1).groupBy("carriers").agg(F.count("*").alias("n"))
    of_block = lambda b: F.filter("carriers", lambda s: F.floor(s / block) == b)
    touched = F.array_distinct(F.transform("carriers", lambda s: F.floor(s / block).cast("int")))
    left = groups.select("carriers", "n", touched.alias("touched"), F.explode(touched).alias("left"))
    tiles = left.select("carriers", "n", "left", F.explode(F.filter("touched", lambda b: b >= F.col("left"))).alias("right"))
    shared = tiles.select("left", "right", of_block(F.col("left")).alias("a"), of_block(F.col("right")).alias("b"), "n")
    # each tile's first two rows bring the sizes of its blocks, with a null for n
    blocks = samples.groupBy(F.floor(F.col("sample") / block).cast("int").alias("own")).agg(F.array_sort(F.collect_list(F.struct("sample", "n")))["n"].alias("sizes"))
    last = -(-count // block) - 1
    sides = blocks.select("own", "sizes", F.explode(F.sequence(F.lit(0), F.lit(max(last, 0)))).alias("other"))
    none = F.lit(None)
    sizes = sides.select(F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), F.array("own").alias("a"), F.col("sizes").cast("array<int>").alias("b"), none.cast("long").alias("n"))

    def count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, known, matrix = None, {}, None
        for batch in batches:
            for i, j, a, b, n in zip(*(batch[c].to_pylist() if c in ("left", "right", "n") else batch[c] for c in ("left", "right", "a", "b", "n")), strict=True):
                if (i, j) != tile:
                    if matrix is not None:
                        yield from _best_partners(*tile, known, matrix, block)
                    tile, known, matrix = (i, j), {}, None
                a, b = a.values.to_numpy(), b.values.to_numpy()
                if n is None:
                    known[int(a[0])] = b
                    continue
                if matrix is None:
                    matrix = np.zeros((len(known[i]), len(known[j])), np.int64)
                matrix[np.ix_(a - i * block, b - j * block)] += n
        if matrix is not None:
            yield from _best_partners(*tile, known, matrix, block)

    placed = shared.unionByName(sizes).repartition(tasks, "left", "right").sortWithinPartitions("left", "right", F.asc_nulls_first("n"))
    best = placed.mapInArrow(count_tiles, BEST).groupBy("sample").agg(F.max(F.struct("likeness", (-F.col("partner")).alias("partner"), "n_shared")).alias("best"))
    names = samples.select((-F.col("sample")).alias("partner"), F.col("sample_id").alias("closest_sample"))
    named = samples.join(best, "sample", "left").select("sample_id", "best.*").join(names, "partner", "left")
    return named.select("sample_id", "closest_sample", F.coalesce("n_shared", F.lit(0).cast("long")).alias("n_shared"), F.coalesce("likeness", F.lit(0.0)).alias("likeness"))
