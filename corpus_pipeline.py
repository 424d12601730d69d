"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and returns documents with the same columns; the last
one returns the pieces of the packed sequences.  Between stages the documents
are written to the session's shared folder and read again, so that a lost
executor costs no more than its share of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.llm.decontaminate import drop_leaking
from varweave.llm.jaccard_join import near_duplicate_groups
from varweave.llm.membership import may_hold
from varweave.llm.packing import pack
from varweave.llm.quality import fit_quality
from varweave.llm.queries import table, training_labels
from varweave.llm.substring_dedup import remove_repeats
from varweave.llm.tokens import tokenizer_file
from varweave.session import materialize


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns but doc_id and text in one, so that no stage's own columns clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0).alias("_")).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their own columns again."""
    return docs.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for junk."""
    model = fit_quality(docs, training_labels(spark, tables_dir))
    return _restored(model.score(_set_aside(docs)).where("score >= 0.5"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles, and repeated rows once."""
    groups = near_duplicate_groups(docs, n=5, least=0.8)
    seen = groups.groupBy("doc_id").agg((F.min("component_id") != F.col("doc_id")).alias("copy"), F.count("*").alias("rows"))
    others = materialize(seen.where("copy or rows > 1").select("doc_id", "copy"), "near-duplicates")
    doubtful = may_hold(others, "doc_id")
    kept = docs.where(doubtful).join(others.where("copy"), "doc_id", "left_anti").select(*docs.columns).distinct()
    return docs.where(~doubtful).unionAll(kept)  # most texts need no shuffle


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that already stand in an earlier document."""
    cut = _restored(remove_repeats(_set_aside(docs), length=50), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_leaking(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 2048."""
    return pack(docs, tokenizer_file(), end_id=1, length=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
