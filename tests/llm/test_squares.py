"""Periodic runs, against a search that tries every period at every word."""

import random

import numpy as np
import pytest

from tests.llm.conftest import WORD
from varweave.llm import squares
from varweave.llm.squares import Catchers, periodic_runs


def runs_by_trial(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least, times * period) and j > i:
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((*k, p) for k, p in found.items())


def repetitive(rng: random.Random) -> list[int]:
    """Word numbers made up for the test: repeated pieces within repeated pieces."""
    words = []
    for _ in range(rng.randrange(1, 5)):
        piece = [rng.randrange(rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 9, 16, 31, 60]))]
        piece = piece * rng.choice([1, 1, 2, 3]) + piece[:2]
        words += (piece * rng.choice([1, 2, 3, 4, 9]))[: rng.randrange(1, 400)]
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (2, 2), (5, 3)])
@pytest.mark.parametrize("step", [1, 7, 10**6])
def test_runs_of_texts_appended_in_pieces(least, times, step):
    rng = random.Random(step + least)
    texts = [repetitive(rng) for _ in range(6 if step == 1 else 60)] + [[1], [5] * 300]
    words = np.array([w for t in texts for w in t], np.uint64)
    first = np.zeros(len(words), bool)
    first[np.cumsum([0, *map(len, texts)])[:-1]] = True
    catchers = Catchers(max(map(len, texts)))
    for lo in range(0, len(words), step):
        catchers.append(words[lo : lo + step], first[lo : lo + step])
    expected, at = [], 0
    for t in texts:
        expected += [(at + s, n, p) for s, n, p in runs_by_trial(t, least, times)]
        at += len(t)
    assert [tuple(r) for r in catchers.runs(least, times).tolist()] == expected


def test_tables(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(squares, "APPENDED", 100)
    rng = random.Random(4)
    rows = {1000 + i: "\n ".join(f"w{w}" for w in repetitive(rng)) for i in range(60)}
    more = spark.createDataFrame([(k, v) for k, v in rows.items()], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "part").withColumnRenamed("part", "runs").unionByName(more, allowMissingColumns=True)
    found = periodic_runs(docs).collect()
    texts = rows | {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        words = WORD.findall(texts[r.doc_id] or "")
        expected = runs_by_trial(words, 24, 3)
        assert [tuple(x) for x in r.runs] == expected
        gone = {i for start, n, period in expected for i in range(start + period, start + n)}
        assert WORD.findall(r.collapsed) == [w for i, w in enumerate(words) if i not in gone]
        if not expected:
            assert r.collapsed == (texts[r.doc_id] or "")
    assert periodic_runs(docs.limit(0)).count() == 0
