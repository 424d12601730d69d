"""Hand-worked cases of key normalisation, including odd spellings."""

from pyspark.sql import functions as F

from varweave.functions.keys import normalize_chrom, parse_position, row_alleles, splice_alleles, variant_class
from varweave.sources.variants import MissingKeyColumns, with_variant_keys

import pytest


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_chromosome_spellings(spark):
    got = one_col(spark, ["1", "chr1", "Chr1", "CHR1", " 1", "\t2 ", "MT", "M", "chrM", "chrMT", "mt", "chrm", None, "X"], normalize_chrom)
    assert got == ["1", "1", "1", "1", "1", "2", "MT", "MT", "MT", "MT", "mt", "m", None, "X"]


def test_positions(spark):
    got = one_col(spark, ["123", "123.0", " 77 ", "", "NA", "12.5", None], parse_position)
    assert got == [123, 123, 77, None, None, None, None]


def test_alleles_from_genotype_text(spark):
    rows = [
        (None, None, "C>C/T"),
        (None, None, "C>T/T"),
        (None, None, "C>T/C"),
        (None, None, "C>T/G"),
        (None, None, "C>C/C"),
        (None, None, "a>a/ g "),
        (None, None, "ACGT"),
        ("g", "a", "C>C/T"),
        ("G", None, "C>C/T"),
    ]
    df = spark.createDataFrame(rows, "ref string, alt string, variant string")
    r, a = row_alleles(F.col("ref"), F.col("alt"), F.col("variant"))
    got = [(x[0], x[1]) for x in df.select(r, a).collect()]
    assert got == [("C", "T"), ("C", "T"), ("C", "T"), ("C", "T"), ("C", None), ("A", "G"), ("ACGT", None), ("G", "A"), ("C", "T")]


def test_splice_alleles_differ_on_reference_only_calls(spark):
    df = spark.createDataFrame([(None, None, "A>A/A"), (None, None, "C>C/T"), (None, None, "C>T/G"), (None, None, "AC")], "ref string, alt string, variant string")
    r, a = splice_alleles(F.col("ref"), F.col("alt"), F.col("variant"))
    assert [(x[0], x[1]) for x in df.select(r, a).collect()] == [("A", "A"), ("C", "T"), ("C", "T"), (None, None)]


def test_variant_class(spark):
    df = spark.createDataFrame([("A", "G"), ("A", "AG"), ("AG", "A"), ("AG", "TC"), (None, "A")], "r string, a string")
    assert [x[0] for x in df.select(variant_class("r", "a")).collect()] == ["SNV", "insertion", "deletion", "substitution", "insertion"]


def test_input_columns_pass_through_and_aliases_resolve(spark):
    df = spark.createDataFrame([("chr7", "100.0", "T>T/G", "GA ", "x")], "Chr string, Coordinate string, Variant string, Gene string, other string")
    out = with_variant_keys(df).collect()[0]
    assert (out["Chr"], out["Coordinate"], out["Gene"], out["other"]) == ("chr7", "100.0", "GA ", "x")
    assert (out["_chrom"], out["_pos"], out["_ref"], out["_alt"], out["_gene"]) == ("7", 100, "T", "G", "GA")


def test_missing_key_columns_fail_with_their_names(spark):
    df = spark.createDataFrame([("1", "A")], "Gene string, Variant string")
    with pytest.raises(MissingKeyColumns, match="Chr.*Coordinate"):
        with_variant_keys(df)
