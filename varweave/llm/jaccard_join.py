"""N-gram Jaccard join: links of texts whose sets of word n-grams are nearly equal, through a count-vector R-tree.

Every n-gram falls into a group by its hash, and a text's counts per group are
a point.  Two texts share at most the sum of the coordinates' minima, which
bounds their overlap for points and, with the corners of their boxes, for whole
tree nodes.  Pairs that the bound lets through are verified on the sets.

The tree's branches follow from the same grouping.  Texts that link differ in
at most d n-grams; with more than d groups, some groups hold the very same
n-grams in both, and one of them is among each text's rarest.  A branch is what
such rare equal groups connect; it is cut by its points into leaves of bounded
size, so that no task gets a whole branch and boxes of distant leaves rule each other out.  Texts with equal
sets are linked at once and take part in the search only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varweave.llm.components import components
from varweave.llm.membership import may_hold, may_hold_hash
from varweave.llm.wordhash import Words, chunks, mix
from varweave.session import materialize

#: Coordinates of the tree's boxes, and of the finer points within a leaf.
BOX_GROUPS, POINT_GROUPS = 16, 64
#: N-grams of all texts in a leaf together, and texts in a leaf, about.
LEAF_GRAMS, LEAF_TEXTS = 4_000_000, 2000
#: Bytes of text hashed at once; a worker needs about fifty times as much memory.
HASHED_BYTES = 1 << 20
_SIZE_STEP = 1.5
#: Parts, at most, into which one coordinate cuts a branch.
_CUTS = 256


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one after the other, and the offset of each text's set.

    Letters A-Z count as lower case.  A text with fewer than n words has its whole word sequence as its only n-gram.
    """
    words = Words(texts, fold_case=True)
    counts = words.counts()
    grams = words.windows(n)
    at = np.arange(len(grams))
    text = words.text_of(at)
    inside = at + n <= words.first[text + 1]
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [mix(words.hashes[words.first[i] : words.first[i + 1]] + np.arange(1, counts[i] + 1, dtype=np.uint64)).sum() for i in short]
    text = np.r_[text[inside], short]
    grams = np.r_[grams[inside], np.array(whole, np.uint64)]
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])][: len(grams)]
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _levels(size: int, least: float) -> list[tuple[int, int, int]]:
    """(level, groups, groups to meet in) at which a set of this size meets every set that may link with it.

    Sets meet at the level of the larger one, so a set also takes part in the
    next level if a partner may be there.  Linked sets of a level differ in at
    most d n-grams and so in at most d groups.  Of more than d groups each, put
    in one order for all sets, they share one of the first d + 1 even if
    as many others as there are spare groups are left out.
    """
    found = []
    for level in {int(math.log(s, _SIZE_STEP)) for s in (size, size / least)}:
        differ = int(2 * _SIZE_STEP ** (level + 1) * (1 - least) / (1 + least) + 1e-6)
        found.append((level, differ + differ // 4 + 3, differ + 1))
    return found


def _cells(grams: np.ndarray, least: float) -> list[tuple[int, int, np.ndarray]]:
    """Per level: the level, how many of the commonest cells to leave out, and the cells.

    A cell is a hash of (level, group, the set's n-grams in that group).  Empty
    groups count as the commonest cells; they take part only where a set has too few others.
    """
    # sets this small link only if they are equal
    if len(grams) < least / (1 - least) - 1e-9:
        return []
    found = []
    for level, groups, needed in _levels(len(grams), least):
        group = ((grams >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        content, filled = np.add.reduceat(mix(grams), first), group[first]
        if len(filled) < needed:
            empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), filled)[: needed - len(filled)]
            content, filled = np.r_[content, np.zeros(len(empty), np.uint64)], np.r_[filled, empty]
        found.append((level, len(filled) - needed, mix(content ^ mix(filled + np.uint64((level + 1) << 32)))))
    return found


def _points(texts: DataFrame, n: int) -> DataFrame:
    """Per text: size of its set, two hashes of the set, and its counts per group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, max_bytes=HASHED_BYTES):
                grams, at = gram_sets(batch["text"], n)
                sets = [grams[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                mixed = mix(grams)
                sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (mixed, mix(mixed))]
                keys = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
                counts = [np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=BOX_GROUPS) for s in sets]
                columns = [batch["doc_id"], pa.array(np.diff(at)), *keys, pa.array(counts, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_grams", "key1", "key2", "point"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, n_grams long, key1 long, key2 long, point array<int>")


def _all_cells(texts: DataFrame, n: int, least: float, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(doc_id, level, spare, cell) of all texts; of equal sets in a chunk of texts, only that with the lowest id.

    With `wanted`, only the cells for which it is true.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, max_bytes=HASHED_BYTES):
                grams, at = gram_sets(batch["text"], n)
                ids, seen, rows = np.asarray(batch["doc_id"]), set(), []
                for i in np.argsort(ids, kind="stable"):
                    grams_i = grams[at[i] : at[i + 1]]
                    if len(grams_i) and (key := grams_i.tobytes()) not in seen:
                        seen.add(key)
                        rows += [(ids[i], level, spare, cells if wanted is None else cells[wanted(cells)]) for level, spare, cells in _cells(grams_i, least)]
                if rows:
                    doc, level, spare, cells = zip(*rows, strict=True)
                    sizes = [len(x) for x in cells]
                    columns = [np.repeat(np.array(x, kind), sizes) for x, kind in ((doc, np.int64), (level, np.int32), (spare, np.int32))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(cells).view(np.int64))], ["doc_id", "level", "spare", "cell"])

    return texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "doc_id long, level int, spare int, cell long")


def _meetings(texts: DataFrame, n: int, least: float) -> DataFrame:
    """Pairs (a, b) that connect all texts which may link.

    Texts meet in their rarest cells only: a passage that very many texts share
    fills common cells, which are left out unless most of the text is common.
    """
    cells = _all_cells(texts, n, least)
    common = materialize(cells.groupBy("cell").agg(F.count("*").alias("texts")).where("texts > 1"), "cells")
    shared = _all_cells(texts, n, least, may_hold_hash(common, "cell")).join(common, "cell")
    rarest_last = Window.partitionBy("doc_id", "level").orderBy(F.desc("texts"), "cell")
    met = materialize(shared.withColumn("place", F.row_number().over(rarest_last)).where("place > spare").select("doc_id", "cell"), "met")
    first = met.groupBy("cell").agg(F.min("doc_id").alias("b"), F.count("*").alias("texts")).where("texts > 1")
    return met.join(first, "cell").select(F.col("doc_id").alias("a"), "b").where("a != b")


def _search(pair: pd.DataFrame, n: int, least: float) -> pd.DataFrame:
    """Links within one leaf, or between two: for each group of linked texts, its lowest id with each other id."""
    pair = pair.sort_values("doc_id", ignore_index=True)
    ids, sides = pair.doc_id.to_numpy(), pair.side.to_numpy()
    sets = []
    for part in chunks(pa.RecordBatch.from_arrays([pa.array(pair.text, pa.string())], ["text"]), max_bytes=HASHED_BYTES):
        grams, at = gram_sets(part["text"], n)
        sets += [grams[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=POINT_GROUPS) for s in sets], np.int32)
    root, one_leaf = np.arange(len(ids)), not sides.any()
    for i in range(len(ids)):
        # texts of one leaf are compared when that leaf is searched by itself
        other = np.flatnonzero((root[:i] != root[i]) & (one_leaf | (sides[:i] != sides[i])))
        shared = np.minimum(points[other], points[i]).sum(axis=1)
        near = (1 + least) * shared >= least * (sizes[other] + sizes[i]) - 1e-6
        for j in other[near][np.argsort(-shared[near], kind="stable")]:
            if root[i] != root[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if both * 1000 >= round(least * 1000) * (sizes[i] + sizes[j] - both):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _place_in_leaves(branches: DataFrame) -> DataFrame:
    """Add `leaf` to the texts of branches with two or more: texts with near points share a leaf.

    A branch that is too large for one leaf is cut by set size first, so that
    leaves of equally many texts hold about as many n-grams.  Then it is cut at
    quantiles of the coordinate that varies most, and each part at quantiles of
    the one that varies most there.  Hashes divide equal coordinates, so that a leaf stays small
    however many texts are alike.
    """
    leaves = F.ceil(F.greatest(F.sum("n_grams") / LEAF_GRAMS, F.count("*") / LEAF_TEXTS))
    size = branches.groupBy("branch").agg(leaves.alias("leaves"), F.count("*").alias("texts")).where("texts > 1")
    placed = materialize(branches.join(size, "branch").drop("texts"), "branches")
    whole = placed.where("leaves = 1").drop("leaves").withColumn("leaf", F.lit(0).cast("long"))
    large = placed.where("leaves > 1").drop("leaves").withColumn("leaf", F.floor(F.log(_SIZE_STEP, F.col("n_grams"))))

    size = large.groupBy("branch", "leaf").agg(leaves.alias("leaves"))
    first = F.least(F.ceil(F.sqrt("leaves")), F.lit(_CUTS))
    second = F.least(F.ceil(F.col("leaves") / first), F.lit(_CUTS))
    size = size.select("branch", "leaf", F.array(first, second).alias("parts"), F.ceil(F.col("leaves") / (first * second)).alias("rest"))
    large = large.join(materialize(size, "leaf-sizes"), ["branch", "leaf"])
    spread = F.array_max(F.array(*[F.struct(F.stddev_pop(F.col("point")[i]), F.lit(i).alias("axis")) for i in range(BOX_GROUPS)]))
    for k in range(2):
        axes = large.groupBy("branch", "leaf").agg(spread["axis"].alias("axis"))
        at = F.get("point", "axis") + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1 << 20)) / (1 << 20)
        large = large.join(materialize(axes, "axes"), ["branch", "leaf"]).withColumn("at", at).drop("axis")
        cuts = large.groupBy("branch", "leaf").agg(F.percentile_approx("at", [i / _CUTS for i in range(1, _CUTS)]).alias("cuts"))
        part = F.floor(F.size(F.filter("cuts", lambda c: c < F.col("at"))) * F.get("parts", F.lit(k)) / _CUTS)
        large = large.join(materialize(cuts, "cuts"), ["branch", "leaf"]).withColumn("leaf", F.col("leaf") * _CUTS + part).drop("cuts")
    # what is larger still than that many leaves is divided by hashes alone
    large = large.withColumn("leaf", F.col("leaf") * (1 << 30) + F.pmod(F.xxhash64("doc_id"), "rest"))
    return whole.unionByName(large.select(*whole.columns))


def _visitors(branches: DataFrame, least: float) -> DataFrame:
    """The texts that each search needs: leaves of a branch with themselves, and pairs of leaves whose boxes may hold a link.

    `branches` has branch, doc_id, n_grams and point; the result has branch,
    one, two (the leaves), side and doc_id.
    """
    placed = materialize(_place_in_leaves(branches), "leaves")
    corners = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("least", F.min), ("most", F.max)) for i in range(BOX_GROUPS)]
    boxes = placed.groupBy("branch", "leaf").agg(F.min("n_grams").alias("smallest"), F.max("n_grams").alias("largest"), *corners)
    a, b = boxes.alias("a"), boxes.alias("b")
    overlap = sum(F.least(F.col(f"a.most{i}"), F.col(f"b.most{i}")) for i in range(BOX_GROUPS))
    near = (1 + least) * overlap >= least * (F.col("a.smallest") + F.col("b.smallest")) - 1e-6
    fits = (F.col("a.largest") >= least * F.col("b.smallest")) & (F.col("b.largest") >= least * F.col("a.smallest"))
    nodes = a.join(b, (F.col("a.branch") == F.col("b.branch")) & (F.col("a.leaf") <= F.col("b.leaf")) & near & fits)
    sides = F.when(F.col("a.leaf") == F.col("b.leaf"), F.array(F.struct(F.col("a.leaf").alias("leaf"), F.lit(0).alias("side")))).otherwise(F.array(F.struct(F.col("a.leaf").alias("leaf"), F.lit(0).alias("side")), F.struct(F.col("b.leaf").alias("leaf"), F.lit(1).alias("side"))))
    visits = nodes.select(F.col("a.branch").alias("branch"), F.col("a.leaf").alias("one"), F.col("b.leaf").alias("two"), F.inline(sides))
    return placed.select("branch", "leaf", "doc_id").join(visits, ["branch", "leaf"]).drop("leaf")


def _links(branches: DataFrame, texts: DataFrame, n: int, least: float) -> DataFrame:
    """Verified links between texts of the same branch."""
    visitors = materialize(_visitors(branches, least), "visitors")
    searched = texts.select("doc_id", "text").where(may_hold(visitors, "doc_id")).join(visitors, "doc_id")
    return searched.groupBy("branch", "one", "two").applyInPandas(lambda pair: _search(pair, n, least), "a long, b long")


def near_duplicate_groups(docs: DataFrame, n: int = 3, least: float = 0.9) -> DataFrame:
    """doc_id, n_grams (size of the text's n-gram set) and component_id, the smallest doc_id reachable over links.

    Texts link when their sets' Jaccard similarity is `least` or more (to
    three decimals).  Texts without words link with nothing, and neither do
    rows without an id.  Rows that share an id count as one text, that with
    the smallest text hash, for the search.
    """
    points = materialize(_points(docs, n), "points")
    filled = points.where("n_grams > 0 and doc_id is not null")
    # one text stands for all with the same set
    same = filled.groupBy("key1", "key2", "n_grams").agg(F.min("doc_id").alias("first"))
    copies = filled.join(same, ["key1", "key2", "n_grams"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a > b")
    branch = components(_meetings(docs, n, least))
    alone = filled.join(same.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    branches = alone.join(branch.withColumnsRenamed({"node": "doc_id", "component": "branch"}), "doc_id").select("branch", "doc_id", "n_grams", "point")
    groups = components(copies.unionAll(_links(branches, docs, n, least)))
    found = points.select("doc_id", "n_grams").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_grams", F.coalesce("component", "doc_id").alias("component_id"))
