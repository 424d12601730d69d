"""The whole pipeline over the small tables, and its stages on odd ones."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from varweave.session import materialize


def test_stages_keep_clean_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), "stage")
        assert docs.dtypes == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_stages_on_odd_rows(spark, data_dir, odd_docs):
    """Nulls, repeated rows, and columns named like the stages' own."""
    tables = os.path.join(data_dir, "sf0.001")
    names = ("score", "tie", "runs", "starts", "masks", "n_words", "label", "component_id", "others", "copy")
    clashing = odd_docs.withColumns({n: F.concat(F.lit(n), F.coalesce("doc_id", F.lit(0))) for n in names})
    for docs in (clashing, clashing.withColumn("lang", F.lit(None).cast("string")), clashing.limit(0)):
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES[1:-1] if before else corpus_pipeline.STAGES[:-1]:
            out = materialize(stage(spark, docs, tables), "stage")
            assert out.dtypes == docs.dtypes, name
            assert all(out.where(F.col(n) != F.concat(F.lit(n), "doc_id")).isEmpty() for n in names), name
            docs = out
        assert docs.count() == docs.select("doc_id").distinct().count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() == docs.count()
