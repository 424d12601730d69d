"""Site selection, validation and export jobs over a folder of tables.

Sites are the distinct clinically relevant variant keys that go to splice
scoring.  Exports (locus lists, the sites VCF) are written as text; jobs that
write take an optional output folder and, without one, only return the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.functions.keys import locus
from varweave.functions.text import strip
from varweave.operators import annotate as A
from varweave.operators import genome as G
from varweave.operators import sites as S
from varweave.operators.left_align import left_align
from varweave.operators.ordering import number_rows
from varweave.plans.annotation import variant_rows
from varweave.session import materialize, output_path
from varweave.sinks.files import write_lines, write_locus_lists
from varweave.sources.tables import read_table
from varweave.sources.variants import find_column, key_cells, with_variant_keys

def key_failure_reason() -> F.Column:
    """The first missing key part of a row with reserved key columns, or null."""
    return (
        F.when(F.col("_chrom").isNull() | (strip("_chrom") == ""), F.lit("chrom"))
        .when(F.col("_pos").isNull(), F.lit("pos"))
        .when(F.col("_ref").isNull(), F.lit("ref"))
        .when(F.col("_alt").isNull(), F.lit("alt"))
    )


def validate_variant_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows whose normalised key is incomplete, with the first failing reason.

    Fails (MissingKeyColumns) when the table lacks key columns altogether.
    Complete rows are written onward to `<out_dir>/valid` and the quarantine
    to `<out_dir>/quarantine`; the quarantine is read back and returned.
    """
    rows = with_variant_keys(read_table(spark, tables_dir, "variant_rows"))
    incomplete = F.col("_chrom").isNull() | F.col("_pos").isNull() | F.col("_ref").isNull() | F.col("_alt").isNull()
    bad = rows.filter(incomplete).select("call_id", "sample_id", key_failure_reason().alias("reason"))
    out = output_path(spark, out_dir, "validated")
    good = rows.filter(~incomplete).drop(*[c for c in rows.columns if c.startswith("_")])
    good.repartitionByRange("sample_id", "line_no").write.mode("overwrite").partitionBy("sample_id").parquet(f"{out}/valid")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def export_locus_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One 'chr<chrom>:<pos>' locus per variant row ('.' without a position), written as a text file per sample."""
    rows = variant_rows(spark, tables_dir)
    loci = rows.select("call_id", "sample_id", "line_no", locus(F.col("_chrom"), F.col("_pos")).alias("locus"))
    write_locus_lists(loci, output_path(spark, out_dir, "loci"))
    return loci


def relevant_site_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct relevant sites with first_call_id and their first occurrence `first`.

    Rows that agree in all cells that matter are reduced to the first of them before anything is looked up.
    """
    rows = read_table(spark, tables_dir, "variant_rows")
    cells = [*key_cells(rows.columns), *filter(None, [find_column(rows.columns, ["Panel_Category"])])]
    first = rows.groupBy(*cells).agg(F.min(F.struct("file_name", "line_no", "call_id")).alias("_o")).select(*cells, "_o.*")
    return S.distinct_relevant_sites(A.annotate_panels(with_variant_keys(first), read_table(spark, tables_dir, "panel_genes")))


def distinct_relevant_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """chrom, pos, ref, alt, first_call_id of every distinct clinically relevant site."""
    return relevant_site_table(spark, tables_dir).select(*S.SITE_KEY, "first_call_id")


def sites_vcf_lines(sites: DataFrame, contig_name=S.vcf_chrom, info: str | None = None, extra_header: tuple[str, ...] = ()) -> DataFrame:
    """line_no, line of a minimal VCF 4.2 of `sites` (which carry `first`).

    The file format line, any `extra_header` lines, one contig line per
    distinct (renamed) chromosome in string order, the column header, then the
    sites by first occurrence with INFO from column `info` ('.' without one).
    Lines are numbered by a range-partitioned sort, not a single-partition
    window.
    """
    named = sites.select(
        contig_name(F.col("chrom")).alias("_contig"), "pos", "ref", "alt", "first",
        (F.col(info) if info else F.lit(".")).alias("_info"),
    )
    first_type = sites.schema["first"].dataType
    none_first = F.lit(None).cast(first_type)
    body = named.select(
        F.lit(4).alias("_sec"),
        F.lit(None).cast("string").alias("_c"),
        F.col("first").alias("_f"),
        F.concat_ws("\t", "_contig", F.col("pos").cast("string"), F.lit("."), "ref", "alt", F.lit("."), F.lit("."), "_info").alias("line"),
    )
    contigs = named.select("_contig").distinct().select(
        F.lit(2).alias("_sec"), F.col("_contig").alias("_c"), none_first.alias("_f"), F.concat(F.lit("##contig=<ID="), "_contig", F.lit(">")).alias("line")
    )
    spark = sites.sparkSession
    fixed_rows = [(0, "", "##fileformat=VCFv4.2")] + [(1, f"{i:09d}", h) for i, h in enumerate(extra_header)]
    fixed_rows.append((3, "", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"))
    fixed = spark.createDataFrame(fixed_rows, "_sec int, _c string, line string").select("_sec", "_c", none_first.alias("_f"), "line")
    lines = fixed.unionByName(contigs).unionByName(body)
    return number_rows(lines, ["_sec", "_c", "_f"], name="line_no").select("line_no", "line")


def export_sites_vcf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The relevant distinct sites as a minimal VCF 4.2 (line_no, line), written as one text file."""
    lines = sites_vcf_lines(materialize(relevant_site_table(spark, tables_dir)))
    write_lines(lines, output_path(spark, out_dir, "sites-vcf"))
    return lines


def contig_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the reference genome names contigs 'chr1' ('chr') or '1' ('plain'); one row."""
    return G.contig_style(read_table(spark, tables_dir, "genome_tiles"))


def restyle_sites_for_genome(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relevant sites with chromosomes renamed to the genome's style.

    The style is one value decided from the genome's contig list, the only
    thing brought to the driver.  A VCF of the renamed sites is written, its
    contig lines built from the new names.
    """
    style = G.contig_style(read_table(spark, tables_dir, "genome_tiles")).first()["style"]
    sites = materialize(relevant_site_table(spark, tables_dir))
    renamed = S.restyle_sites(sites, style)
    write_lines(sites_vcf_lines(renamed, contig_name=lambda c: c), output_path(spark, out_dir, "restyled-vcf"))
    return renamed.select(*S.SITE_KEY)


def reference_mismatch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows whose REF differs from the reference genome, with the genome's bases."""
    return G.reference_mismatches(variant_rows(spark, tables_dir), read_table(spark, tables_dir, "genome_tiles"))


def left_align_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct variant key with its shortest, leftmost spelling, so that indels written differently meet the same records."""
    return left_align(A.candidate_keys(variant_rows(spark, tables_dir)), read_table(spark, tables_dir, "genome_tiles"))
