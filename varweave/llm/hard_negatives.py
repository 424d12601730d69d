"""Hard-negative mining: exact inner products of integer vectors by matrix multiplication in a residue number system.

Components become whole numbers.  For each of several small primes, the vectors'
remainders are multiplied as float32 matrices; the primes are small enough for
every sum to be exact there.  The Chinese remainder theorem puts the products
together to the exact signed score, whatever order the hardware adds in, so
equal vectors tie everywhere and thresholds hold to the last digit.

Anchors are the stated query set: they are searched in blocks of bounded size,
each against all rows, which stay where they are.  Every task keeps only the
best rows of each window of scores.  A first search of one row in sixteen gives
each window a floor that its final results reach for certain, so that the tasks
of the full search send few rows that are of no use.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varweave.session import materialize

#: Anchors per block, about: 16 MB of vectors with 256 components.
BLOCK_ANCHORS = 1 << 13
#: Rows multiplied at a time, and columns summed in one float32 product.
BLOCK_ROWS, BLOCK_COLUMNS = 1 << 11, 1 << 12
SAMPLED = 16
_LOWEST = -(1 << 62)


def primes(columns: int, bound: int) -> list[int]:
    """The largest primes whose remainders' products can be summed exactly over `columns`, as many as scores up to `bound` need."""
    half = int((2**24 / min(columns, BLOCK_COLUMNS)) ** 0.5)
    found, product, p = [], 1, min(2 * half + 1, 2039)
    while product <= 2 * bound:
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two int64 matrices; ArithmeticError if one might not fit a long."""
    norms = [float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0))) for x in (a, b)]
    bound = int(norms[0] * norms[1] * 1.001) + 1
    if bound >= 1 << 61:
        raise ArithmeticError("vectors are too long for scores of 64 bits")
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes(a.shape[1] or 1, bound):
        half = p // 2
        parts = [((x + half) % p - half).astype(np.float32) for x in (a, b)]
        columns = range(0, a.shape[1], BLOCK_COLUMNS)
        rest = sum(((parts[0][:, c : c + BLOCK_COLUMNS] @ parts[1][:, c : c + BLOCK_COLUMNS].T).astype(np.int64) for c in columns), np.zeros_like(total))
        # the next signed digit in mixed radix: what to add, in units of the primes before, to match this remainder as well
        digit = (rest - total) % p * pow(product, -1, p)
        total += ((digit + half) % p - half) * product
        product *= p
    return total


def vectors(batch: pa.RecordBatch, scale: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows that take part, and their vectors as whole numbers; shorter vectors are filled up with zeros."""
    lists = batch["embedding"]
    flat = pc.list_flatten(lists)
    values = np.asarray(pc.fill_null(flat.cast(pa.float64()), np.nan), dtype=float)
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    good = np.asarray(pc.and_(pc.is_valid(lists), pc.and_(pc.is_valid(batch["label"]), pc.is_valid(batch["vec_id"]))))
    good &= np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(np.isfinite(values), values, 0)
    scaled = np.floor(matrix[good] * scale)
    if np.abs(scaled).max(initial=0) >= 1 << 61:
        raise ArithmeticError("vectors are too long for scores of 64 bits")
    return batch.filter(pa.array(good)), scaled.astype(np.int64)


def _anchors(rows: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """anchor_id, label and vector of each anchor; of rows with the same id, the first by label and vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, matrix = vectors(batch, scale)
            yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["label"], pa.array(list(matrix), pa.list_(pa.int64()))], ["anchor_id", "label", "vector"])

    found = rows.where(is_anchor).mapInArrow(run, "anchor_id long, label long, vector array<long>")
    return found.groupBy("anchor_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("anchor_id", "v.*")


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (window, score, id): the first k different ones of each window, higher scores first, then smaller ids."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    found = found[np.r_[True, (found[1:] != found[:-1]).any(axis=1)][: len(found)]]
    start = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - start < k]


def _search(rows: DataFrame, windows: pd.DataFrame, k: int, same: bool, scale: int) -> DataFrame:
    """Each task's best k rows for every window: (window, score, vec_id).

    A window has an anchor, its label and vector, and the lowest and highest
    score asked for.  `same` tells whether rows of the anchor's label are meant
    (without the anchor itself) or those of other labels.
    """
    sent = rows.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        if asked.empty:
            return
        ids, first, anchor = np.unique(asked.anchor_id.to_numpy(), return_index=True, return_inverse=True)
        width = max(map(len, asked.vector), default=0)
        queries = np.array([np.pad(v, (0, width - len(v))) for v in asked.vector.iloc[first]], np.int64).reshape(len(ids), width)
        labels, window = asked.label.to_numpy()[first], asked.window.to_numpy()
        low, high = asked.low.to_numpy().copy(), asked.high.to_numpy()
        by_rank = [np.flatnonzero(asked.groupby("anchor_id").cumcount() == r) for r in range(asked.groupby("anchor_id").size().max())]
        best = np.zeros((0, 3), np.int64)
        for whole in batches:
            for lo in range(0, whole.num_rows, BLOCK_ROWS):
                kept, matrix = vectors(whole.slice(lo, BLOCK_ROWS), scale)
                own, row_ids = np.asarray(kept["label"]), np.asarray(kept["vec_id"])
                more = []
                # rows meet only anchors that want their label
                parts = [(np.flatnonzero(own == x), np.flatnonzero(labels == x)) for x in np.intersect1d(own, labels)] if same else [(np.arange(len(own)), np.arange(len(ids)))]
                for row, query in parts:
                    shared = min(width, matrix.shape[1])
                    scores = exact_products(queries[query, :shared], matrix[row, :shared])
                    wanted = row_ids[row] != ids[query, None] if same else own[row] != labels[query, None]
                    scores = np.where(wanted, scores, _LOWEST)
                    place = np.full(len(ids), -1)
                    place[query] = np.arange(len(query))
                    for w in by_rank:  # each anchor's first window, then its second, ...
                        w = w[place[anchor[w]] >= 0]
                        own_scores = scores[place[anchor[w]]]
                        i, j = np.nonzero((own_scores >= low[w, None]) & (own_scores <= high[w, None]))
                        more.append(np.c_[w[i], own_scores[i, j], row_ids[row[j]]])
                best = _best(np.concatenate([best, *more]), k)
                # a window that is full only needs rows as good as its last
                last = np.flatnonzero(np.bincount(best[:, 0], minlength=len(low)) >= k)
                low[last] = best[np.searchsorted(best[:, 0], last, side="right") - 1, 1]
        yield pa.RecordBatch.from_arrays([pa.array(window[best[:, 0]]), pa.array(best[:, 1]), pa.array(best[:, 2])], ["window", "score", "vec_id"])

    return rows.mapInArrow(run, "window long, score long, vec_id long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best k rows of each window over all tasks, with their rank from 1."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `rows` has vec_id, label and embedding.  A score is the inner product of two
    vectors whose components x became floor(scale * x).  An anchor's positives
    are the best other rows of its label; the hard negatives of each are the
    best rows of other labels whose score lies between the two percentages of
    the positive's score.  Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, take no part.  Vectors of different lengths are compared as if
    the shorter one ended in zeros.  Repeated rows count once.  Scores that might
    not fit a long raise an ArithmeticError.  Other columns are ignored.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    anchors = materialize(_anchors(rows, is_anchor, scale), "anchors")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    # stored, so that few tasks read it: each task sends its own best rows
    sample = materialize(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLED)) == 0), "sample")
    found = []
    for block in range(max(1, blocks)):
        own = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, blocks))) == block)
        asked = own.toPandas()  # about BLOCK_ANCHORS rows
        asked = asked.assign(window=asked.anchor_id, low=_LOWEST + 1, high=-_LOWEST)
        near = _ranked(_search(rows, asked, positives, True, scale), positives).toPandas()
        near = near.rename(columns={"window": "anchor_id", "score": "positive_score", "vec_id": "positive_id"}).drop(columns="rank")
        asked = asked[["anchor_id", "label", "vector"]].merge(near, on="anchor_id")
        low, high = -(-share[0] * asked.positive_score // 100), share[1] * asked.positive_score // 100
        asked = asked.assign(window=np.arange(len(asked)), low=low, high=high)
        floors = _ranked(_search(sample, asked, negatives, False, scale), negatives).where(F.col("rank") == negatives).toPandas()
        asked.loc[floors.window, "low"] = floors.score.to_numpy()
        best = _ranked(_search(rows, asked, negatives, False, scale), negatives)
        names = rows.sparkSession.createDataFrame(asked[["window", "anchor_id", "positive_id", "positive_score"]], "window long, anchor_id long, positive_id long, positive_score long")
        found.append(materialize(best.join(names, "window"), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return reduce(DataFrame.unionAll, found).select(*columns)
