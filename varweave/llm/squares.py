"""Periodic runs: stretches of a text in which the same words come again and again, found by catching squares online.

A square is a piece of text followed at once by its copy.  For every power of
two b, each completed block of b words gets a catcher, which waits for a suffix
of the growing text that equals its block, at a distance from 2b to 4b - 1.  Two
catchers a level are waiting at any time, so each appended word costs two
comparisons of hashes a level.  A square with halves that long holds a caught
block, and catches of neighbouring blocks at one distance are one square moving
on: they merge into a run, whose period is the distance.

Texts are appended many at a time, and long ones in pieces; the result does not
depend on how they are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.llm.wordhash import Words, chunks, mix

#: Words appended at a time.
APPENDED = 1 << 18


class Catchers:
    """Catches the squares of texts that grow word by word."""

    def __init__(self, longest: int):
        """`longest`: no text has more words than this."""
        self.longest = longest
        self.words = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)  # of each word's text
        self.recent: list[np.ndarray] = []  # a level's hashes of the last windows, which the next level's build on
        self.blocks: list[np.ndarray] = []  # a level's hashes of completed blocks: the catchers
        self.caught: list[list[np.ndarray]] = []  # a level's catches, by distance in blocks and the suffix's first word

    def append(self, words: np.ndarray, first: np.ndarray) -> None:
        """Append word hashes; `first` marks those that begin a text."""
        known = len(self.words)
        self.words = np.r_[self.words, words]
        at = np.where(first, np.arange(known, len(self.words)), self.begins[-1] if known else 0)
        self.begins = np.r_[self.begins, np.maximum.accumulate(at)]
        level, b, fresh = 0, 1, words
        while 2 * b <= max(2, self.longest) and b <= len(self.words):
            if level == len(self.blocks):
                self.recent.append(np.zeros(0, np.uint64))
                self.blocks.append(np.zeros(0, np.uint64))
                self.caught.append([np.zeros(0, bool) for _ in self._distances(b)])
            start = len(self.words) - b + 1 - len(fresh)  # first word of the first new suffix
            self.blocks[level] = np.r_[self.blocks[level], fresh[-start % b :: b]]
            self._catch(level, b, start, fresh)
            # windows of 2b words that end within the new words
            windows = np.r_[self.recent[level], fresh]
            self.recent[level] = windows[-b:]
            fresh = mix(windows[:-b] * np.uint64(0x9E3779B97F4A7C15) + mix(windows[b:]))
            level, b = level + 1, 2 * b

    @staticmethod
    def _distances(b: int) -> tuple[int, ...]:
        return (1, 2, 3) if b == 1 else (2, 3)

    def _catch(self, level: int, b: int, start: int, fresh: np.ndarray) -> None:
        """Compare each new suffix of b words with the blocks that wait for it."""
        begins = self.begins[start + b - 1 :]
        nearest = self._distances(b)[0] * b
        place = np.flatnonzero(np.arange(start, start + len(fresh)) - begins >= nearest)
        for k, back in enumerate(self._distances(b)):
            block = (place + start) // b - back
            inside = block * b >= begins[place]
            here, block = place[inside], block[inside]
            hit = np.zeros(len(fresh), bool)
            hit[here] = fresh[here] == self.blocks[level][block]
            self.caught[level][k] = np.r_[self.caught[level][k], hit]

    def runs(self, least: int, times: int) -> np.ndarray:
        """Rows (first word, words, period) of the maximal runs of at least `least` words and `times` periods, in order."""
        ends = np.r_[np.flatnonzero(np.diff(self.begins)) + 1, len(self.words)]
        found = np.zeros((0, 3), np.int64)
        for level, caught in enumerate(self.caught):
            b = 1 << level
            for back, hit in zip(self._distances(b), caught, strict=True):
                # neighbouring blocks caught at one distance: rows of suffixes that start b words apart
                rows = np.zeros((-(-len(hit) // b) + 1, b), bool)
                rows.reshape(-1)[: len(hit)] = hit
                change = np.flatnonzero(np.diff(np.r_[False, rows.T.reshape(-1)]))
                (rest, row), after = np.divmod(change[::2], len(rows)), change[1::2] % len(rows)
                period = rest + back * b
                enough = (after - row) * b >= np.maximum(least, times * period) - period - 2 * b + 2
                row, after, period = row[enough], after[enough], period[enough]
                lo, hi = (row - back) * b, (after - back) * b
                # a square within a run of a smaller period belongs to that run
                order = np.argsort(found[:, 0], kind="stable")
                reach = np.r_[0, np.maximum.accumulate(found[order, 0] + found[order, 1])] if len(found) else np.zeros(1, np.int64)
                new = reach[np.searchsorted(found[order, 0], lo, side="right")] < hi + period
                more = [self._extended(*x, b, ends) for x in zip(lo[new].tolist(), hi[new].tolist(), period[new].tolist(), strict=True)]
                more = np.array(more, np.int64).reshape(-1, 3)
                found = np.r_[found, more[more[:, 1] >= np.maximum(least, times * more[:, 2])]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _extended(self, lo: int, hi: int, period: int, b: int, ends: np.ndarray) -> tuple[int, int, int]:
        """The run around words lo to hi - 1, which equal those a period later; fewer than b words are missing on either side."""
        words = self.words
        left = max(int(self.begins[lo]), lo - b)
        differ = np.flatnonzero(words[left:lo] != words[left + period : lo + period])
        lo = left + int(differ[-1]) + 1 if len(differ) else left
        right = min(int(ends[np.searchsorted(ends, hi - 1, side="right")]) - period, hi + b)
        differ = np.flatnonzero(words[hi:right] != words[hi + period : right + period])
        hi = hi + int(differ[0]) if len(differ) else right
        return lo, hi - lo + period, period


def text_runs(texts: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts, with first words counted from the start of the column, and the text of each."""
    catchers = Catchers(int(texts.counts().max(initial=0)))
    first = np.zeros(len(texts.hashes) + 1, bool)
    first[texts.first[:-1]] = True
    for lo in range(0, len(texts.hashes), APPENDED):
        catchers.append(texts.hashes[lo : lo + APPENDED], first[:-1][lo : lo + APPENDED])
    runs = catchers.runs(least, times)
    return runs, texts.text_of(runs[:, 0])


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """doc_id, runs and collapsed: where each text repeats itself, and the text with one period of each run.

    `runs` holds (start, length, period) in words, words numbered from 0, in
    order; a run has at least `least` words and `times` periods, its period is
    the smallest, and no neighbouring word continues it.  `collapsed` lacks
    every word that some run holds after its first period; one space stands for
    each gap.  A null text has no runs and is empty.  Each row is judged by
    itself, so repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                texts = Words(batch["text"])
                runs, owner = text_runs(texts, least, times)
                gone = np.zeros(len(texts.hashes) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
                gone = np.cumsum(gone) > 0
                kept = batch["text"].fill_null("").to_pylist()
                for i in np.unique(owner):
                    lo, hi = texts.first[i], texts.first[i + 1]
                    edge = np.flatnonzero(np.diff(np.r_[True, gone[lo:hi], True])) + lo
                    kept[i] = b" ".join(texts.data[texts.starts[a] : texts.ends[b - 1]].tobytes() for a, b in zip(edge[::2], edge[1::2], strict=True)).decode()
                offsets = pa.array(np.searchsorted(owner, np.arange(len(kept) + 1)).astype(np.int32))
                values = [runs[:, 0] - texts.first[owner], runs[:, 1], runs[:, 2]]
                items = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in values], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, items), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
