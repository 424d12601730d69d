"""Benchmark decontamination: find documents that hold passages of benchmark items, word for word or lightly edited.

Items and texts are compared as lower-case letters and digits with single
spaces.  A passage is any PASSAGE neighbouring characters of an item, or all of
a shorter item.  One with up to EDIT_RATE of its characters edited and one more
word of up to WORD characters replaced is always found: of its runs of q
characters, each edit changes at most q and the word at most q + WORD - 1.  The
others stand in the text as well, on diagonals no further apart than there are
edits.  So shared runs are counted in overlapping bands of diagonals; only
regions that reach that number are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.llm.wordhash import chunks, mix, raw_bytes

#: Quotes of at least this many characters are found, wherever in an item they start.
PASSAGE = 100
#: Edits allowed per character of a passage, beside one replaced word.
EDIT_RATE = 0.05
WORD = 8
#: Shorter items are too likely to be met by chance and are not searched for.
SHORTEST = 40
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(128)]


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with A-Z lower-cased and each run of other ASCII characters as one space, and offsets."""
    data, at = raw_bytes(texts, "\n")
    data = _PLAIN[data]
    keep = np.r_[True, (data[1:] != 32) | (data[:-1] != 32)][: len(data)]
    return data[keep], np.r_[0, np.cumsum(keep)][at]


def run_length(size: int) -> int:
    """Length of the runs by which passages of a size are found: short enough that some stay whole in an edited one."""
    return 12 if size >= 80 else 8


def runs(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of q bytes, from 8 to 16."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    halves = [np.ndarray(len(data) - q + 1, "<u8", data, k, (1,)) for k in (0, q - 8)]
    return mix(halves[0] * np.uint64(0x9E3779B97F4A7C15) + halves[1] + np.uint64(q))


def edits_within(item: np.ndarray, region: np.ndarray, budget: int, size: int | None = None) -> int | None:
    """Fewest edits that turn any `size` neighbouring characters of the item (default: all) into some part of the region; None if over the budget.

    The region starts at the band's first diagonal, so cell j of a row stands for the region's character row + j.
    """
    size = size or len(item)
    width = len(region) - len(item) + 1
    differs = np.lib.stride_tricks.sliding_window_view(region, width) != item[:, None]
    start = np.arange(len(item) - size + 1)
    edits = np.zeros((len(start), width), np.int16)  # a passage may start anywhere in the band
    steps = np.arange(width, dtype=np.int16)
    for i in range(size):
        changed = edits + differs[start + i]
        np.minimum(changed[:, :-1], edits[:, 1:] + np.int16(1), out=changed[:, :-1])
        edits = np.minimum.accumulate(changed - steps, axis=1) + steps
        if i % 8 == 7:
            hopeful = edits.min(axis=1) <= budget
            start, edits = start[hopeful], edits[hopeful]
            if not len(start):
                return None
    fewest = int(edits.min())
    return fewest if fewest <= budget else None


class Passages:
    """An index of the items' character runs that is small enough to be sent to every task."""

    def __init__(self, items: list[tuple[int, str]]):
        data, at = plain(pa.array([t for _, t in items], pa.string()))
        self.items, self.texts = [], []
        for k, (item_id, _) in enumerate(items):
            text = data[at[k] : at[k + 1]]
            text = text[np.count_nonzero(text[:1] == 32) : -1]
            if len(text) >= SHORTEST:
                self.items.append(item_id)
                self.texts.append(text)
        self.sizes = np.array([min(len(t), PASSAGE) for t in self.texts], np.int64)
        self.q = np.array([run_length(n) for n in self.sizes], np.int64)
        single = (EDIT_RATE * self.sizes).astype(np.int64)
        self.budgets = single + WORD
        self.needed = self.sizes + 2 - WORD - self.q * (single + 2)
        found = [runs(t, int(q)) for t, q in zip(self.texts, self.q, strict=True)]
        codes = np.concatenate([*found, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(found)), [len(f) for f in found])
        place = np.concatenate([*(np.arange(len(f)) for f in found), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.item, self.place = codes[order], item[order], place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[codes >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, text: np.ndarray, at: np.ndarray, codes: np.ndarray) -> dict[int, int]:
        """Items of which the text holds a passage, with the fewest edits; `codes` are the runs that may be an item's, and `at` their places."""
        lo, hi = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, side="right")
        times = hi - lo
        hits = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place = self.item[hits], self.place[hits]
        diagonal = np.repeat(at, times) - place
        # bands start every e + 1 diagonals and are 2 * e + 1 wide, so one of them holds any e + 1 neighbours
        step = self.budgets[item] + 1
        band = diagonal // step
        fits = np.r_[np.ones(len(band), bool), diagonal - (band - 1) * step <= 2 * (step - 1)]
        item, band, place = np.r_[item, item][fits], np.r_[band, band - 1][fits], np.r_[place, place][fits]
        order = np.lexsort((place, band, item))
        item, band, place = item[order], band[order], place[order]
        # enough shared runs within one passage
        first = np.arange(len(item))
        last = first + self.needed[item] - 1
        first, last = first[last < len(item)], last[last < len(item)]
        enough = (item[first] == item[last]) & (band[first] == band[last]) & (place[last] - place[first] <= (self.sizes - self.q)[item[first]])
        first, last = first[enough], last[enough]
        if not len(first):
            return {}
        new = np.flatnonzero(np.r_[True, (np.diff(item[first]) != 0) | (np.diff(band[first]) != 0)])
        found: dict[int, int] = {}
        for a, b in zip(new, np.r_[new[1:], len(first)], strict=True):
            k = int(item[first[a]])
            if found.get(self.items[k]) == 0:
                continue
            budget, size = int(self.budgets[k]), int(self.sizes[k])
            # the part of the item in which passages hold these runs
            begin = max(0, int(place[last[a]] + self.q[k]) - size)
            part = self.texts[k][begin : int(place[first[b - 1]]) + size]
            start = int(band[first[a]]) * (budget + 1) - budget + begin
            region = np.zeros(len(part) + 4 * budget, np.uint8)
            inside = text[max(0, start) : max(0, start + len(region))]
            region[max(0, -start) : max(0, -start) + len(inside)] = inside
            edits = edits_within(part, region, budget, size)
            if edits is not None:
                found[self.items[k]] = min(edits, found.get(self.items[k], budget))
        return found

    def search(self, batch: pa.RecordBatch) -> list[dict[int, int]]:
        data, at = plain(batch["text"])
        found: list[dict[int, int]] = [{} for _ in range(batch.num_rows)]
        for q in np.unique(self.q):
            codes = runs(data, int(q))
            known = np.flatnonzero(self.maybe[codes >> np.uint64(64 - _FILTER_BITS)])
            text = np.searchsorted(at, known, side="right") - 1
            inside = known + q <= at[text + 1]
            known, text = known[inside], text[inside]
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for i in np.flatnonzero(np.diff(bounds)):
                own = known[bounds[i] : bounds[i + 1]]
                for item, edits in self.leaks(data[at[i] : at[i + 1]], own - at[i], codes[own]).items():
                    found[i][item] = min(edits, found[i].get(item, edits))
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's items (item_id, text) in blocks of bounded size, each of which is searched for in a pass of its own."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        yield Passages([tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for each document and each item of which it holds a passage.

    `edits` is the smallest number of edits of any such passage.  Null and
    empty texts and items match nothing; a repeated row gives repeated results.
    """

    def found(passages: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in chunks(whole):
                    rows = [(i, item, edits) for i, own in enumerate(passages.search(batch)) for item, edits in own.items()]
                    at, items, edits = zip(*rows, strict=True) if rows else ((), (), ())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "item_id", "edits"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits int")

    first, *rest = (found(p) for p in item_blocks(benchmark))
    for more in rest:
        first = first.unionAll(more)
    return first


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of any item, unchanged and without a shuffle."""
    for passages in item_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in chunks(whole):
                    yield batch.filter(pa.array([not own for own in passages.search(batch)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
