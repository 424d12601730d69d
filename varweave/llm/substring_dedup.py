"""Substring deduplication: remove every passage that already stands earlier in the corpus.

Seed: winnowing picks in every window of `length` words its smallest hash of half
as many words as the window's anchor, so equal windows share an anchor.  Extend:
only around anchors that occur more than once are the windows compared, to the
left and right of the anchor, each with the earliest one that equals it; the
others never leave their task.  The words that repeated windows cover are the
maximal repeats of at least `length` words.  No pairs of documents are formed: a passage that stands in n documents
costs n rows, and tasks send a passage only once, however often they read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varweave.llm.membership import may_hold_hash
from varweave.llm.wordhash import Words, chunks
from varweave.session import materialize

#: Bytes of text searched at once; a worker needs about a hundred times as much memory.
SEARCHED_BYTES = 2 << 20


def _segments(texts: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, the anchor's hash; and all window hashes."""
    seed = (length + 1) // 2  # shorter ones would often repeat by chance
    span = length - seed + 1
    seeds, whole = texts.windows(seed), texts.windows(length)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 2 + (whole, whole)
    at = np.arange(len(whole))
    anchor = at + np.lib.stride_tricks.sliding_window_view(seeds, span)[: len(whole)].argmin(axis=1)
    text = texts.text_of(at)
    inside = at + length <= texts.first[text + 1]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(whole)])
    keep = inside[first]
    return first[keep], count[keep], seeds[anchor[first[keep]]], whole


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The rows in pieces of bounded size, each in the order in which its texts count as earlier, and their words."""
    for whole in batches:
        for batch in chunks(whole, max_bytes=SEARCHED_BYTES):
            place = pa.Table.from_batches([batch.select(["doc_id", "tie"])])
            batch = batch.take(pc.sort_indices(place, [("doc_id", "ascending"), ("tie", "ascending")], null_placement="at_start"))
            yield batch, Words(batch["text"])


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of more than one run of windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _texts(batches):
            anchors, n = np.unique(_segments(texts, length)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    found = docs.select("doc_id", "tie", "text").mapInArrow(count, "anchor long, n long")
    return materialize(found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, tie, and the words at which a window starts that also starts earlier: a word and a bit mask from there on."""
    if not 1 <= length <= 120:
        raise ValueError("length must be from 1 to 120 words")
    repeats = may_hold_hash(_repeated_anchors(docs, length), "anchor")

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            first, count, anchor, windows = _segments(texts, length)
            first, count = first[repeats(anchor)], count[repeats(anchor)]
            if not len(first):
                continue
            # windows that an earlier text of this very chunk holds already
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            _, earliest, group = np.unique(windows[at], return_index=True, return_inverse=True)
            first_at = earliest[group]
            ids = np.asarray(pc.fill_null(batch["doc_id"], -(1 << 63)))
            document = np.cumsum(np.r_[True, (ids[1:] != ids[:-1]) | (np.diff(np.asarray(batch["tie"])) != 0)])
            text, word = texts.text_of(at), at - texts.first[texts.text_of(at)]
            known = (document[text[first_at]] != document[text]) | (word[first_at] != word)
            runs = np.cumsum(count) - count
            masks = np.add.reduceat(np.where(known, 1 << (at - np.repeat(first, count)), 0), runs)
            new = [windows[at[a : a + n]][~known[a : a + n]].view(np.int64) for a, n in zip(runs, count, strict=True)]
            places = [np.flatnonzero(~known[a : a + n]).astype(np.int32) for a, n in zip(runs, count, strict=True)]
            text = texts.text_of(first)
            columns = [batch["doc_id"].take(pa.array(text)), batch["tie"].take(pa.array(text)), pa.array((first - texts.first[text]).astype(np.int32)), pa.array(masks)]
            columns += [pa.array(places, pa.list_(pa.int32())), pa.array(new, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tie", "start", "known", "places", "windows"])

    runs = docs.select("doc_id", "tie", "text").mapInArrow(seeds, "doc_id long, tie long, start int, known long, places array<int>, windows array<long>")
    runs = materialize(runs, "runs")
    single = runs.select("doc_id", "tie", "start", F.inline(F.arrays_zip("places", "windows"))).select("doc_id", "tie", (F.col("start") + F.col("places")).alias("start"), F.col("windows").alias("window"))
    place = F.struct("doc_id", "tie", "start")
    earliest = single.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    later = single.join(earliest, "window").where(place != F.col("first")).select("doc_id", "tie", "start", F.lit(1).cast("long").alias("mask"))
    return later.unionAll(runs.where("known != 0").select("doc_id", "tie", "start", F.col("known").alias("mask")))


def _without(texts: Words, kept: list[str], starts: pa.Array, masks: pa.Array, length: int) -> tuple[list[str], np.ndarray]:
    """The texts without the words that windows cover, and how many words each loses."""
    covered = np.zeros(len(texts.starts) + 1, np.int64)
    owner = np.asarray(pc.list_parent_indices(starts), dtype=np.int64)
    begin = texts.first[owner] + np.asarray(pc.list_flatten(starts), dtype=np.int64)
    bits = np.asarray(pc.list_flatten(masks), dtype=np.int64)
    for bit in range(62):
        on = begin[(bits >> bit) & 1 == 1] + bit
        np.add.at(covered, on, 1)
        np.add.at(covered, on + length, -1)
    gone = np.cumsum(covered)[:-1] > 0
    sums = np.r_[0, np.cumsum(gone)]
    removed = sums[texts.first[1:]] - sums[texts.first[:-1]]
    for i in np.flatnonzero(removed):
        lo, hi = texts.first[i], texts.first[i + 1]
        ends = np.r_[texts.starts[lo + 1 : hi], texts.ends[hi - 1]]
        edge = np.flatnonzero(np.diff(np.r_[True, gone[lo:hi], True]))  # kept runs, as pairs of first word and first word after
        kept[i] = b"".join(texts.data[texts.starts[lo + a] : ends[b - 1]].tobytes() for a, b in zip(edge[::2], edge[1::2], strict=True)).decode()
    return kept, removed.astype(np.int64)


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Cut from each text every word in a run of `length` words that also starts earlier, and add n_words and n_removed.

    Earlier means in a text with a smaller doc_id, or at an earlier word of the
    same text.  Other columns stay, but for those named n_words and n_removed,
    which are replaced; the white space after a kept word stays.
    A null text has no words and becomes empty.  Texts that share an id are
    ordered by their checksum; exactly repeated rows are treated as one.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    others = F.struct(*rest, F.lit(0).alias("_")).alias("others")  # in one column, so that no name can clash
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), others).withColumns({"tie": F.crc32(F.col("text")), "code": F.xxhash64("doc_id")})
    found = materialize(repeated_windows(docs, length), "repeats")
    losing = may_hold_hash(found.select(F.xxhash64("doc_id").alias("code")), "code")
    runs = found.groupBy("doc_id", "tie").agg(F.collect_list("start").alias("starts"), F.collect_list("mask").alias("masks"))
    runs = runs.withColumnsRenamed({"doc_id": "of_id", "tie": "of_tie"})

    def part(batches: Iterator[pa.RecordBatch], loses: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(losing(np.asarray(batch["code"]).view(np.uint64)) == loses))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                texts = Words(batch["text"])
                kept, removed = _without(texts, batch["text"].to_pylist(), batch["starts"], batch["masks"], length)
                counts = [pa.array(texts.counts().astype(np.int64)), pa.array(removed)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["others"], pa.array(kept, pa.string()), *counts], out.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in part(batches, loses=False):
            for batch in chunks(whole):
                n = Words(batch["text"]).counts().astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["others"], batch["text"], pa.array(n), pa.array(np.zeros_like(n))], out.names)

    out = docs.select("doc_id", "others", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    some = docs.mapInArrow(lambda batches: part(batches, loses=True), docs.schema)
    some = some.join(runs, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("tie") == F.col("of_tie")), "left").drop("of_id", "of_tie")
    # most texts lose nothing and need no shuffle
    joined = some.mapInArrow(cut, out).unionAll(docs.mapInArrow(count, out))
    return joined.select("doc_id", *[F.col("others")[c].alias(c) for c in rest], "text", "n_words", "n_removed")


def words_only(text: str = "text") -> Column:
    """The words of a text, joined by single spaces."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
