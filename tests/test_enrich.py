"""The single-pass annotation on small tables built here (genes and records are made up)."""

import re

import pytest

from varweave.operators import enrich as E

ROWS = "call_id long, sample_id string, gene string, chr string, coordinate string, ref string, alt string, variant string"
SITES = "site_id long, source_file string, line_no long, chrom string, pos long, vid string, ref string, alt string, qual string, filter string, info string"


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sources_with_one_key_are_joined_without_moving_the_variants_again(spark, no_broadcast):
    """Also: rows without a gene or a readable key, repeated rows and a repeated record keep their place and values."""
    cells = [("GA", "1", "10", "A"), ("GA", "1", "10", "A"), (None, "1", "10", "A"), (".", "1", "10", "A"), ("GB;ga", "chr1", "10", "a"), ("GA", "1", None, "A"), ("GA", None, "10", "A"), ("GA", "1", "10", None), ("GA", "1", "11", "A")]
    rows = spark.createDataFrame([(i, "s", gene, chrom, pos, ref, "G", None) for i, (gene, chrom, pos, ref) in enumerate(cells)], ROWS)
    am = spark.createDataFrame([(2, "chr1", 10, "A", "G", 0.2, "later"), (1, "chr1", 10, "A", "G", 0.9, "first")], "row_no long, chrom string, pos long, ref string, alt string, am_pathogenicity double, am_class string")
    clinical = [(i, "f", i, "1", 10, f"v{i}", "A", "G", ".", ".", f"CLNSIG={sig};GENEINFO=GA:1") for i, sig in enumerate(("Benign", "Other"))]
    population = [(1, "p.vcf.gz", 1, "1", 10, ".", "A", "G", ".", "PASS", "AF=0.5"), (2, "p.vcf.gz", 2, "1", 11, ".", "A", "G", ".", "PASS", "AF=0.1")]
    found = E.annotate(rows, am=am, clinical=spark.createDataFrame(clinical, SITES), population=spark.createDataFrame(population, SITES), skip=("panels", "revel", "splice"))
    hit, no_gene, none = ("first", "Benign | Other", "0.5"), ("first", ".", "0.5"), (None, ".", ".")
    expected = [hit, hit, no_gene, no_gene, hit, none, none, none, (None, ".", "0.1")]
    assert sorted(map(tuple, found.select("call_id", "am_class", "clinvar_clnsig", "gnomad_af").collect())) == [(i, *x) for i, x in enumerate(expected)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    moves = re.findall(r"Exchange hashpartitioning\(([^)]*)\), ENSURE_REQUIREMENTS", plan)
    assert sum("_chrom" in x for x in moves) == 1
