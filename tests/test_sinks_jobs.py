"""File outputs round-trip in order, and whole-cohort runs agree with per-sample runs."""

import glob
import os

from pyspark.sql import functions as F

from varweave.plans import sites
from varweave.sources.tables import read_table


def read_parts(folder):
    """Lines of an output that must be a single file."""
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    with open(part, encoding="utf-8") as f:
        return f.read().splitlines()


def test_locus_lists_follow_line_order(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    loci = sites.export_locus_list(spark, tables, scratch)
    one = loci.select("sample_id").distinct().orderBy("sample_id").first()["sample_id"]
    expected = [r["locus"] for r in loci.filter(F.col("sample_id") == one).orderBy("line_no").collect()]
    assert read_parts(os.path.join(scratch, f"sample_id={one}")) == expected
    for folder in glob.glob(os.path.join(scratch, "sample_id=*")):
        assert len(glob.glob(os.path.join(folder, "part-*"))) == 1


def test_sites_vcf_lines(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    lines = [r["line"] for r in sites.export_sites_vcf(spark, tables, scratch).orderBy("line_no").collect()]
    assert lines[0] == "##fileformat=VCFv4.2"
    contigs = [x for x in lines if x.startswith("##contig")]
    names = [x[len("##contig=<ID="):-1] for x in contigs]
    assert names == sorted(names) and len(names) == len(set(names))
    header = lines.index("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO")
    assert header == 1 + len(contigs)
    body = lines[header + 1:]
    first = sites.relevant_site_table(spark, tables).orderBy("first").collect()
    assert body == ["\t".join(["chr" + r["chrom"], str(r["pos"]), ".", r["ref"], r["alt"], ".", ".", "."]) for r in first]
    assert read_parts(scratch) == lines


def test_missing_source_fills_dots_and_skipped_source_adds_nothing(spark, data_dir):
    from varweave.operators import enrich as E
    from varweave.sources.variants import with_variant_keys

    tables = os.path.join(data_dir, "sf0.001")
    rows = with_variant_keys(read_table(spark, tables, "variant_rows"))
    out = E.annotate(rows, panels=None, missense=read_table(spark, tables, "missense_scores"), skip=("alphamissense", "clinvar", "gnomad", "splice"))
    cols = set(out.columns)
    assert {"mendeliome", "paediatric_evidence", "revel_score", "locus"} <= cols
    assert not {"am_class", "clinvar_id", "gnomad_af", "spliceai_max"} & cols
    assert {r["mendeliome"] for r in out.select("mendeliome").collect()} == {"."}


def test_validation_splits_rows_into_valid_and_quarantine(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir), "odd")
    bad = sites.validate_variant_rows(spark, tables, scratch)
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    total = read_table(spark, tables, "variant_rows").count()
    assert bad.count() + valid.count() == total
    assert bad.join(valid, "call_id").count() == 0
    assert {r["reason"] for r in bad.collect()} <= {"chrom", "pos", "ref", "alt"}
