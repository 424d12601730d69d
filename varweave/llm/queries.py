"""Corpus preparation jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.llm.decontaminate import find_leaks
from varweave.llm.hard_negatives import mine_hard_negatives
from varweave.llm.jaccard_join import near_duplicate_groups
from varweave.llm.merkle import fingerprint_edits
from varweave.llm.packing import pack
from varweave.llm.quality import fit_quality
from varweave.llm.squares import periodic_runs
from varweave.llm.substring_dedup import remove_repeats, words_only
from varweave.llm.superminhash import near_copies
from varweave.llm.token_counts import count_tokens
from varweave.llm.token_files import read_token_files, write_token_files
from varweave.llm.tokens import tokenizer_file
from varweave.llm.url_filter import filter_urls
from varweave.llm.wrappers import extract_main_text
from varweave.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and label of the documents to learn quality from; those with crc32(doc_id) mod 3 = 1 are held out."""
    labels = table(spark, tables_dir, "labels").where("crc32(cast(doc_id as string)) % 3 != 1")
    return labels.select("doc_id", F.col("quality").alias("label"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a model of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = fit_quality(docs, training_labels(spark, tables_dir)).score(docs)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their urls alone."""
    return filter_urls(table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, and how alike they are."""
    return fingerprint_edits(table(spark, tables_dir, "documents"), spark)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 1024 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_file(), limit=1024)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    found = extract_main_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"), n=3, least=0.9)
    return found.withColumnRenamed("n_grams", "n_shingles")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer_file(), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to token files, and list the documents as the files give them."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), tokenizer_file(), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words or more, and a checksum of the others."""
    found = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words_only(), 256).alias("kept_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its five nearest of the same label, the ten hardest of other labels."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0, positives=5, negatives=10, share=(30, 90), scale=256)


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs' number and checksum, the most repetitive one, and a checksum of the text without their repeats."""
    found = periodic_runs(docs, least=24, times=3)
    more_periods = lambda best, r: F.when(best["length"].isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.reduce("runs", none, more_periods).alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(words_only("collapsed"), 256).alias("collapsed_sha256"))
    exponent = F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli")
    return best.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")


def keep_one_of_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which document of each group stays."""
    return near_copies(table(spark, tables_dir, "documents"), n=4, least=0.8)
