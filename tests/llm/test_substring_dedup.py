"""Repeated passages, against a plain search over all windows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import WORD
from varweave.llm.substring_dedup import remove_repeats, words_only


def by_search(rows: list[tuple[int, str]], length: int) -> dict[int, tuple[int, int, str]]:
    seen, found = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t in rows}):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        found[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return found


@pytest.mark.parametrize("length", [20, 7, 50])
def test_same_words_go_as_in_a_plain_search(odd_docs, length):
    rows = remove_repeats(odd_docs, length).select("doc_id", "n_words", "n_removed", F.sha2(words_only(), 256), "part").collect()
    assert len(rows) == odd_docs.count()
    expected = by_search([(r.doc_id, r.text) for r in odd_docs.collect()], length)
    assert {r[0]: tuple(r[1:4]) for r in rows} == expected
    assert sum(v[1] for v in expected.values()) > 60


def test_empty_table(odd_docs):
    assert remove_repeats(odd_docs.limit(0)).count() == 0


def test_different_windows_with_alike_hashes_stay(spark):
    # words made up so that the two windows' hashes agree in 40 of their 64 bits
    one, two = (spark.createDataFrame([(i, f"green brown grey red blue w{n}")], "doc_id long, text string") for i, n in enumerate((223486, 2715895)))
    assert [r.n_removed for r in remove_repeats(one.unionAll(two), 6).collect()] == [0, 0]
