"""The resource store: equal results, nothing moved, nothing read in vain."""

import os
import re
import uuid

import pytest
from varweave.operators.key_filter import near_keys
from varweave.sources import store as S
from varweave.sources.tables import read_table


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def above(text, leaf):
    """Names of the operators between the line that holds `leaf` and the root."""
    lines = [x for x in text.split("== Initial Plan ==")[0].splitlines() if x.strip()]
    (at,) = [i for i, x in enumerate(lines) if leaf in x]
    indent, names = re.search(r"\w", lines[at]).start(), []
    for line in reversed(lines[:at]):
        start = re.search(r"\w", line).start()
        if start < indent:
            indent = start
            names.append(line[start:].split("(")[0].split()[0])
    return names


def test_the_key_filter_loses_no_key_and_drops_others_before_a_shuffle(spark, no_broadcast):
    from varweave.operators.annotate import restrict_to_candidates

    keys = spark.range(0, 30000, 7).selectExpr("cast(id % 5 as string) chrom", "id pos", "'A' ref", "'C' alt")
    records = spark.range(30000).selectExpr("cast(id % 5 as string) chrom", "id pos", "'A' ref", "'C' alt")
    near = near_keys(keys)
    kept = records.where(near)
    assert kept.join(keys, ["chrom", "pos"], "left_semi").count() == keys.count()
    assert kept.count() < keys.count() * 1.3
    found = above(plan(restrict_to_candidates(records, keys, near)), "Range (0, 30000, step=1")
    assert found.index("Filter") < found.index("Exchange")
    assert records.where(near_keys(keys.limit(0))).count() == 0
