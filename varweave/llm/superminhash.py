"""Near-duplicate groups by SuperMinHash: signatures, banding, verification on the full sets, union-find.

Each word n-gram of a text writes to the signature's places in an order of its
own: in turn j it offers the value j + r, with r from 0 to 1, at the next place
of its permutation, and every place keeps its smallest value.  A text is done
when no later turn can lower a value, so long texts need one or two turns.  The
places depend on each other, which makes the estimate of two sets' similarity
closer than with independent places.

Bands of four values put texts into buckets.  Texts that link share several
buckets, so each text leaves out its commonest two: what a widespread passage
brings together stays apart, and linked texts still meet.  Texts connected
through buckets form a branch, which is cut into leaves of bounded size.  Within
a leaf, pairs whose signatures agree well enough are verified on their sets and
joined by union-find, until no pair of different groups is left.  Leaves of one
branch share a few pivots, so that a large group of copies grows together in
its leaves; only the texts left outside the branch's largest group are then
compared with the other leaves.

Texts with equal sets are linked at once, and only the first of them is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varweave.llm.components import components
from varweave.llm.jaccard_join import gram_sets
from varweave.llm.membership import may_hold
from varweave.llm.wordhash import chunks, mix
from varweave.session import materialize

#: Bands and values in each.  Two sets of similarity 0.8 share 20 of the 48 bands on average, and fewer than five once in two million pairs.
BANDS, BAND_VALUES = 48, 4
#: Buckets that each text leaves out, its commonest.
LEFT_OUT = 2
PLACES = BANDS * BAND_VALUES
#: N-grams of all texts in a leaf together, and texts in a leaf, about.
LEAF_GRAMS, LEAF_TEXTS = 4_000_000, 2000
PIVOTS = 8
#: Bytes of text hashed at once; a worker needs about fifty times as much memory.
HASHED_BYTES = 1 << 20
#: A pair is verified if its signatures agree in this much less of their places than the least similarity: seven standard deviations.
_MARGIN = 0.2


def signatures(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of PLACES values for each set grams[at[i]:at[i + 1]]; a value's high half is the turn that wrote it."""
    texts = len(at) - 1
    best = np.full((texts, PLACES), np.iinfo(np.int64).max)
    text = np.repeat(np.arange(texts), np.diff(at))
    order = None  # each n-gram's permutation, kept from the second turn on
    for turn in range(PLACES):
        code = mix(grams + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = turn + (((code & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - turn)) >> np.uint64(32)).astype(np.int64)
        place = pick if order is None else order[np.arange(len(text)), pick]
        np.minimum.at(best.reshape(-1), text * PLACES + place, (turn << 32) + (code >> np.uint64(32)).astype(np.int64))
        open_texts = best.max(axis=1) >= (turn + 1) << 32
        going = open_texts[text]
        if not going.any():
            break
        if order is None or going.mean() < 0.5:
            text, grams, pick = text[going], grams[going], pick[going]
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(text), 1)) if order is None else order[going]
        rows = np.arange(len(text))
        order[rows, pick] = order[rows, turn]
    return best


def _described(docs: DataFrame, n: int) -> DataFrame:
    """Per row: doc_id, the size of its set, two hashes of the set, and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole, max_bytes=HASHED_BYTES):
                grams, at = gram_sets(batch["text"], n)
                size, mixed = np.diff(at), mix(grams)
                sums = [np.r_[np.uint64(0), np.cumsum(x, dtype=np.uint64)] for x in (mixed, mix(mixed))]
                keys = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
                values = mix(signatures(grams, at).astype(np.uint64))
                bands = values.reshape(len(size), BANDS, BAND_VALUES) * np.array([1, 3, 5, 7], np.uint64)
                buckets = mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                columns = [batch["doc_id"], pa.array(size), *keys, pa.array(list(buckets), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key1", "key2", "buckets"])

    schema = "doc_id long, n_shingles long, key1 long, key2 long, buckets array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _branches(texts: DataFrame) -> DataFrame:
    """(node, component): texts that are connected through buckets, with their branch."""
    held = texts.select("doc_id", F.explode("buckets").alias("bucket"))
    common = materialize(held.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "buckets")
    commonest_first = Window.partitionBy("doc_id").orderBy(F.desc("texts"), "bucket")
    # a text's buckets that nobody else is in are its rarest, so leaving out the commonest of the others is enough
    met = held.join(common, "bucket").withColumn("place", F.row_number().over(commonest_first)).where(F.col("place") > LEFT_OUT)
    met = materialize(met.select("doc_id", "bucket"), "met")
    first = met.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    return components(met.join(first, "bucket").select(F.col("doc_id").alias("a"), "b").where("a != b"))


def _search(group: pd.DataFrame, n: int, least: float) -> pd.DataFrame:
    """Links of one leaf: each linked text with the first text of its group.

    With visitors from other leaves (side 1), only pairs of a visitor and a text of the leaf are compared.
    """
    group = group.sort_values(["doc_id", "side"], ignore_index=True)
    ids, sides = group.doc_id.to_numpy(), group.side.to_numpy()
    sets, marks = [], []
    for part in chunks(pa.RecordBatch.from_arrays([pa.array(group.text, pa.string())], ["text"]), max_bytes=HASHED_BYTES):
        grams, at = gram_sets(part["text"], n)
        sets += [grams[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        marks.append((mix(signatures(grams, at).astype(np.uint64)) >> np.uint64(56)).astype(np.uint8))
    sizes, marks = np.array([len(s) for s in sets]), np.concatenate(marks)
    # texts that are in one group already need no comparison
    known = group.known.to_numpy()
    root = np.unique(known, return_index=True)[1][np.unique(known, return_inverse=True)[1]]
    before = root.copy()
    alone = not sides.any()
    for i in np.flatnonzero(sizes):
        other = np.flatnonzero((root[:i] != root[i]) & (alone | (sides[:i] != sides[i])) & (np.minimum(sizes[:i], sizes[i]) >= (least - 1e-6) * np.maximum(sizes[:i], sizes[i])))
        agree = (marks[other] == marks[i]).mean(axis=1)
        near = agree >= least - _MARGIN
        for j in other[near][np.argsort(-agree[near], kind="stable")]:
            if root[i] != root[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if both * 1000 >= round(least * 1000) * (sizes[i] + sizes[j] - both):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    linked = root != before
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _links(docs: DataFrame, visits: DataFrame, n: int, least: float) -> DataFrame:
    """Verified links (a, b) within each group (branch, leaf, block) of `visits`."""
    visits = materialize(visits, "visits")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(may_hold(visits, "doc_id"))
    found = texts.join(visits, "doc_id").groupBy("branch", "leaf", "block").applyInPandas(lambda group: _search(group, n, least), "a long, b long")
    return materialize(found, "links")


def near_copies(docs: DataFrame, n: int = 5, least: float = 0.8) -> DataFrame:
    """doc_id, n_shingles (size of the text's set of word n-grams), component_id (the smallest doc_id reachable over links) and kept.

    Texts link when their sets' Jaccard similarity is `least` or more (to three
    decimals).  `kept` marks one document of each group.  Texts without words
    (null ones too) link with nothing, and neither do rows without a doc_id,
    which are kept.  Rows that share a doc_id are one document: it links with
    whatever any of them links with.
    """
    rows = materialize(_described(docs, n), "signatures")
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    copies = filled.join(same.withColumnRenamed("doc_id", "b"), ["key1", "key2", "n_shingles"]).select(F.col("doc_id").alias("a"), "b").where("a > b")
    texts = filled.join(same, ["key1", "key2", "n_shingles", "doc_id"], "left_semi")

    branches = _branches(texts).withColumnsRenamed({"node": "doc_id", "component": "branch"})
    members = texts.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")).join(branches, "doc_id")
    sizes = members.groupBy("branch").agg(F.ceil(F.greatest(F.sum("n_shingles") / LEAF_GRAMS, F.count("*") / LEAF_TEXTS)).alias("leaves"))
    leaf = F.pmod(F.xxhash64("doc_id"), "leaves")
    members = materialize(members.join(sizes, "branch").select("branch", "doc_id", "leaves", leaf.alias("leaf")), "members")

    # each leaf with itself and the branch's pivots
    large = members.where("leaves > 1")
    pivots = large.groupBy("branch", "leaves", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIVOTS)).alias("pivot")).agg(F.min(F.struct("doc_id", "leaf")).alias("p"))
    pivots = pivots.select("branch", "p.doc_id", F.col("p.leaf").alias("home"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("leaves") - 1)).alias("leaf")).where("leaf != home")
    visits = members.select("branch", "leaf", "doc_id").unionByName(pivots.drop("home"))
    links = _links(docs, visits.select("*", F.lit(0).alias("block"), F.lit(0).alias("side"), F.col("doc_id").alias("known")), n, least)

    # texts outside a large branch's main group, with the branch's other leaves
    if not large.isEmpty():
        groups = components(links).withColumnRenamed("node", "doc_id")
        placed = materialize(large.join(groups, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component"), "placed")
        main = placed.groupBy("branch", "known").count().groupBy("branch").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
        outside = materialize(placed.join(main, "branch").where("known != main").drop("main"), "outside")
        blocks = outside.groupBy("branch").agg(F.ceil(F.count("*") / LEAF_TEXTS).alias("blocks"))
        pairs = placed.select("branch", "leaf").distinct().join(blocks, "branch").select("branch", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        residents = placed.join(pairs, ["branch", "leaf"]).select("branch", "leaf", "block", "doc_id", "known", F.lit(0).alias("side"))
        visitors = outside.join(blocks, "branch").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(2)), "blocks")).withColumnRenamed("leaf", "home").join(pairs, ["branch", "block"]).where("leaf != home")
        visitors = visitors.select("branch", "leaf", "block", "doc_id", "known", F.lit(1).alias("side"))
        links = links.unionAll(_links(docs, residents.unionByName(visitors), n, least))

    groups = components(copies.unionAll(links)).withColumnsRenamed({"node": "doc_id", "component": "first"})
    found = rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
