"""Annotation jobs over a folder of tables.

Each job reads the tables it needs from `tables_dir` and returns a DataFrame.
Jobs that have a durable output take an optional output folder and write it
there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.operators import annotate as A
from varweave.operators import enrich as E
from varweave.sources import resources as R
from varweave.sources.tables import read_table
from varweave.session import materialize, output_path
from varweave.sources.variants import normalized_variants, with_variant_keys


def variant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows with the reserved key columns."""
    return with_variant_keys(read_table(spark, tables_dir, "variant_rows"))


# ---------------------------------------------------------------- ingest and resources


def write_read(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Write `df` partitioned by one column and read it back with its own schema and column order."""
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_variant_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised key and gene of every variant row, written partitioned by sample.

    The stored table keeps every input column unchanged beside the derived
    chrom, pos, ref, alt and gene; the returned rows are read back from it.
    """
    rows = with_variant_keys(read_table(spark, tables_dir, "variant_rows"))
    stored = rows.select(
        *[c for c in rows.columns if not c.startswith("_")],
        F.col("_chrom").alias("norm_chrom"), F.col("_pos").alias("norm_pos"), F.col("_ref").alias("norm_ref"),
        F.col("_alt").alias("norm_alt"), F.col("_gene").alias("norm_gene"),
    )
    back = write_read(stored.repartitionByRange("sample_id", "line_no"), output_path(spark, out_dir, "variants"), "sample_id")
    return back.select(
        "call_id", "sample_id", F.col("norm_chrom").alias("chrom"), F.col("norm_pos").alias("pos"),
        F.col("norm_ref").alias("ref"), F.col("norm_alt").alias("alt"), F.col("norm_gene").alias("gene"),
    )


def load_gene_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label and evidence text per panel and gene."""
    return R.gene_panels(read_table(spark, tables_dir, "panel_genes"))


def load_missense_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One missense score per key, first row in file order; written partitioned by chromosome."""
    df = R.missense_scores(read_table(spark, tables_dir, "missense_scores"))
    return write_read(df.repartitionByRange("chrom", "pos"), output_path(spark, out_dir, "missense"), "chrom")


def load_am_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One pathogenicity score and class per key, first row wins; written partitioned by chromosome."""
    df = R.am_scores(read_table(spark, tables_dir, "am_scores"))
    return write_read(df.repartitionByRange("chrom", "pos"), output_path(spark, out_dir, "am"), "chrom")


def load_clinical_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical assertion records exploded to one row per ALT with INFO fields and genes."""
    return R.clinical_sites(read_table(spark, tables_dir, "clinical_sites"))


def load_population_sites(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-allele values of the 30 population fields, in long form.

    The per-allele table is written partitioned by chromosome and keeps the source file and line number
    (for first-match lookups) and is partitioned by chromosome.
    """
    sites = read_table(spark, tables_dir, "population_sites")
    wide = R.population_values(R.population_alleles(sites))
    stored = write_read(wide.repartitionByRange("chrom", "pos", "alt_index"), output_path(spark, out_dir, "population"), "chrom")
    return R.stack_population_fields(stored)


def load_splice_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum of each splice delta per key."""
    return R.splice_scores(read_table(spark, tables_dir, "splice_scores"))


def load_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based transcript intervals with exon coordinate arrays."""
    return R.transcripts(read_table(spark, tables_dir, "transcripts"))


# ---------------------------------------------------------------- candidate keys


def candidate_keys(spark: SparkSession, tables_dir: str, snv_only: bool = False) -> DataFrame:
    """Distinct complete variant keys of the cohort."""
    return A.candidate_keys(variant_rows(spark, tables_dir), snv_only=snv_only)


def restrict_missense_to_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missense score rows (repeats kept) whose key is a one-base cohort key."""
    keys = A.candidate_keys(variant_rows(spark, tables_dir), snv_only=True)
    rows = R.missense_score_rows(read_table(spark, tables_dir, "missense_scores"))
    return A.restrict_to_candidates(rows, keys).select("row_no")


def restrict_population_to_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population records with at least one allele among the cohort keys, before parsing INFO."""
    keys = A.candidate_keys(variant_rows(spark, tables_dir))
    alleles = R.population_alleles(read_table(spark, tables_dir, "population_sites")).select("site_id", "chrom", "pos", "ref", "alt")
    matched = alleles.join(keys, ["chrom", "pos", "ref", "alt"], "inner")
    return matched.groupBy("site_id").agg(F.count(F.lit(1)).cast("int").alias("matched_alleles"))


def chromosomes_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised chromosomes of the cohort with their row counts."""
    rows = variant_rows(spark, tables_dir)
    return rows.filter(F.col("_chrom").isNotNull()).groupBy(F.col("_chrom").alias("chrom")).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- annotators


def _one_source(spark: SparkSession, tables_dir: str, source: str, resource: DataFrame | None = None) -> DataFrame:
    """Variant rows annotated by one source, through the shared single-pass plan."""
    table = {"panels": "panel_genes", "revel": "missense_scores", "alphamissense": "am_scores",
             "clinvar": "clinical_sites", "gnomad": "population_sites", "splice": "splice_scores"}[source]
    arg = E.ARGUMENTS[source]
    skip = tuple(s for s in E.SOURCES if s != source)
    return E.annotate(read_table(spark, tables_dir, "variant_rows"), skip=skip, **{arg: read_table(spark, tables_dir, table) if resource is None else resource})


def annotate_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel labels and evidence of every variant row."""
    return _one_source(spark, tables_dir, "panels").select("call_id", *A.PANEL_COLUMNS, *A.EVIDENCE_COLUMNS)


def annotate_revel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missense score of every one-base variant row."""
    return _one_source(spark, tables_dir, "revel").select("call_id", "revel_score")


def annotate_alphamissense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pathogenicity score and class of every variant row."""
    return _one_source(spark, tables_dir, "alphamissense").select("call_id", "am_pathogenicity", "am_class")


def annotate_clinvar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical assertions of every variant row, matched on key and gene."""
    return _one_source(spark, tables_dir, "clinvar").select("call_id", *A.CLINVAR_COLUMNS)


def select_population_files(spark: SparkSession, tables_dir: str, chroms: list[str] | None = None) -> DataFrame:
    """Which population frequency files the cohort's chromosomes (or the given ones) need, and in which order they are read."""
    if chroms is None:
        chroms = sorted(r[0] for r in candidate_keys(spark, tables_dir).select("chrom").distinct().collect())
    return R.choose_population_files(read_table(spark, tables_dir, "population_sites"), chroms)


def annotate_gnomad(spark: SparkSession, tables_dir: str, chosen_files: bool = False, chroms: list[str] | None = None) -> DataFrame:
    """Population frequency fields of every variant row from the first matching record allele.

    With `chosen_files`, only from the files that `select_population_files` chooses.
    """
    sites = read_table(spark, tables_dir, "population_sites")
    if chosen_files:
        sites = sites.join(materialize(select_population_files(spark, tables_dir, chroms).where("chosen"), "files"), "source_file", "left_semi")
    return _one_source(spark, tables_dir, "gnomad", sites).select("call_id", *A.GNOMAD_COLUMNS)


def annotate_splice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported splice deltas and their grade for every variant row."""
    return _one_source(spark, tables_dir, "splice").select("call_id", *A.SPLICE_COLUMNS)


def relevant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows with panel labels, filtered to the clinically relevant ones."""
    return A.filter_clinically_relevant(_one_source(spark, tables_dir, "panels"))


def filter_clinically_relevant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """call_id of every clinically relevant variant row."""
    return relevant_rows(spark, tables_dir).select("call_id")


def panel_missense_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant variant rows with their Mendeliome label and missense score.

    Both sources run in one pass over the rows' distinct combinations; the
    relevance filter then applies to the labelled rows.
    """
    rows = E.annotate(
        read_table(spark, tables_dir, "variant_rows"),
        panels=read_table(spark, tables_dir, "panel_genes"),
        missense=read_table(spark, tables_dir, "missense_scores"),
        skip=("alphamissense", "clinvar", "gnomad", "splice"),
    )
    return A.filter_clinically_relevant(rows).select("call_id", "sample_id", F.col("_gene").alias("gene"), "mendeliome", "revel_score")
