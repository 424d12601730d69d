"""Closest samples, against a comparison of all pairs in plain Python."""

import os
import random
from collections import defaultdict

import pytest

from varweave.operators.likeness import closest_samples


def by_pairs(rows):
    own = defaultdict(set)
    for sample, *key in rows:
        if sample is not None and None not in key:
            own[sample].add(tuple(key))
    found = {}
    for s, keys in own.items():
        best = (0.0, None, 0)
        for t in sorted(own):
            both = len(keys & own[t])
            if t != s and both / len(keys | own[t]) > best[0]:
                best = (both / len(keys | own[t]), t, both)
        found[s] = (best[1], best[2], best[0])
    return found


def as_dict(found):
    rows = found.collect()
    assert len(rows) == len({r.sample_id for r in rows})
    return {r.sample_id: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("most", [1, 3, 100])
def test_blocks(spark, most):
    draw = random.Random(most)
    rows = [(f"s{draw.randrange(23)}", "1", int(draw.paretovariate(0.5)) % 40) for _ in range(300)]
    rows += [("twin a", "2", 1), ("twin b", "2", 1), ("twin c", "2", 1), ("alone", "3", 1), (None, "1", 1), ("incomplete", None, 1)]
    found = as_dict(closest_samples(spark.createDataFrame(rows, "sample_id string, chrom string, pos int"), most))
    assert found == by_pairs(rows)
    assert found["twin a"] == ("twin b", 1, 1.0) and found["twin c"] == ("twin a", 1, 1.0) and found["alone"] == (None, 0, 0.0)


def test_no_samples(spark):
    assert closest_samples(spark.createDataFrame([], "sample_id string, pos int")).count() == 0
