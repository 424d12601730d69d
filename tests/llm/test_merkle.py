"""Fingerprints and edited texts, against plain string work."""

import hashlib

from pyspark.sql import functions as F

from varweave.llm.merkle import differing_branches, fingerprint_edits, with_next_text, with_tree


def test_edits_and_next_documents(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = fingerprint_edits(docs, spark).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == len(texts)
    for r in rows:
        own, other = texts[r.doc_id], texts[after[r.doc_id]]
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert r.n_chars == len(own)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint == r.edited_fingerprint) == (own == edited) == (r.near_edited == 1)
        assert (r.near_next == 1) == (own == other)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len(set(prints.values())) == len(set(texts.values()))


def test_rows_with_shared_or_missing_ids(spark):
    rows = [(None, "none"), (5, "b"), (5, "a"), (5, "a"), (9, "top"), (None, None)]
    found = with_next_text(spark.createDataFrame(rows, "doc_id long, text string"), spark).collect()
    assert sorted(r.text for r in found) == sorted(r.next_text for r in found) == ["", "a", "a", "b", "none", "top"]
    one = with_next_text(spark.createDataFrame([(1, "x")], "doc_id long, text string"), spark).collect()
    assert [(r.text, r.next_text) for r in one] == [("x", "x")]
    nameless = with_next_text(spark.createDataFrame([(None, "x"), (None, "y")], "doc_id long, text string"), spark).collect()
    assert {(r.text, r.next_text) for r in nameless} == {("x", "y"), ("y", "x")}
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string"), spark).count() == 0


def test_edited_paragraph_is_located(spark):
    old = "Title.\nOne. Two. Three.\nLast line."
    df = spark.createDataFrame([(old, old.replace("Two", "2"), old)], "a string, b string, c string")
    for c in "abc":
        df = with_tree(df, c, f"tree_{c}")
    edited, same = df.select(differing_branches("tree_a", "tree_b"), differing_branches("tree_a", "tree_c")).first()
    assert [tuple(x) for x in edited] == [(1, 1)]
    assert same == []
    assert df.select(F.col("tree_a.root") == F.col("tree_c.root")).first()[0]
