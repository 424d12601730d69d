"""Hard negatives, against a search with Python's whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from varweave.llm import hard_negatives as H


def by_hand(rows: list[tuple]) -> set[tuple]:
    good = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i, label, v in good:
        if i % 10:
            continue
        score = lambda r: sum(a * b for a, b in zip(v, r[2]))
        order = sorted(good, key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == label and r[0] != i][:5]:
            near = [r for r in order if r[1] != label and 30 * score(p) <= 100 * score(r) <= 90 * score(p)][:10]
            found |= {(i, p[0], k + 1, r[0], score(p), score(r)) for k, r in enumerate(near)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the test: ties, a frequent vector, odd components, missing values."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    found = [(i, (centres[i % 4] + rng.normal(size=12)).round(1).tolist(), int(rng.integers(0, 4))) for i in range(300)]
    found += [(300 + i, found[3][1], i % 3) for i in range(80)]
    found += [(400, None, 1), (None, found[0][1], 1), (410, found[0][1], None), (420, [0.1, None] * 6, 1), (430, [math.nan] * 12, 2), (440, [math.inf] * 12, 2)]
    return found + [(450, [0.0] * 12, 1), (451, [], 1), (460, [3.5, -2.25], 0), found[10], found[10]]


@pytest.mark.parametrize("block", [1 << 13, 9])
def test_same_as_by_hand(spark, rows, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("x")).repartition(5)
    found = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    # the table holds 32-bit numbers
    kept = [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_hand(kept)


@pytest.mark.parametrize(("columns", "size"), [(1, 10**9), (64, 300), (700, 10**6), (9000, 2**20), (3, 0)])
def test_products_are_exact(columns, size):
    rng = np.random.default_rng(columns)
    a, b = (rng.integers(-size, size + 1, (7, columns)) for _ in range(2))
    assert (H.exact_products(a, b) == a.astype(object) @ b.T.astype(object)).all()


def test_scores_beyond_a_long_are_an_error():
    with pytest.raises(ArithmeticError):
        H.exact_products(np.full((1, 4), 1 << 31), np.full((1, 4), 1 << 31))


def test_no_rows(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert H.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert H.mine_hard_negatives(table, F.lit(False)).count() == 0
