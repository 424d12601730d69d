"""Hand-worked cases of INFO parsing, score patterns and panel labels."""

from pyspark.sql import functions as F

from varweave.functions.info import field_map, geneinfo_symbols, info_map, per_allele_text
from varweave.functions.scores import delta_score, first_parenthesised, panel_label, splice_impact, splice_info_deltas
from varweave.functions.text import gene_tokens, strip


def test_info_last_repeat_wins_and_flags_are_null(spark):
    df = spark.createDataFrame([("A=1;DB;;B=x=y;A=2",)], "info string")
    m = df.select(info_map("info").alias("m")).collect()[0]["m"]
    assert m == {"A": "2", "DB": None, "B": "x=y"}


def test_per_allele_values(spark):
    df = spark.createDataFrame(
        [("AC=3,4;AN=10;AF=0.1, 0.2;nhomalt=1,2,3;lcr", 1, 2), ("AC=5;AF=", 0, 1)], "info string, alt_index int, n_alts int"
    )
    m = field_map("info", ["AC", "AN", "AF", "nhomalt", "lcr"], per_allele_text(F.col("alt_index"), F.col("n_alts")))
    got = [r["m"] for r in df.select(m.alias("m")).collect()]
    assert got[0] == {"AC": "4", "AN": "10", "AF": "0.2", "nhomalt": "1,2,3", "lcr": "TRUE"}
    assert got[1] == {"AC": "5", "AF": "."}


def test_geneinfo_symbols(spark):
    df = spark.createDataFrame([("ga:1|GB:2||ga:3",), (None,)], "g string")
    got = [r[0] for r in df.select(geneinfo_symbols("g")).collect()]
    assert got == [["GA", "GB"], []]


def test_delta_scores_are_found_by_pattern(spark):
    # 0.12346 is not a decimal tie; ties (0.12345) round half-even on the decimal text
    cells = ["0.1&0.7", "-0.30", "1e-05", "2.0", ".5", "10", ".", None, "0.12346", "1.000", "0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(delta_score("c")).collect()]
    assert got == [0.7, 0.3, 1.0, 0.0, None, None, None, None, 0.1235, 1.0, 0.0]


def test_splice_info_records_for_the_allele(spark):
    info = "SpliceAI=T|G1|0.10|0.20|0.30|0.40|1|2|3|4,C|G1|0.90|0.9|0.9|0.9|1|2|3|4,|G2|0.50|0.00|0.00|0.00|1|2|3|4,T|G3|0.01"
    df = spark.createDataFrame([(info, "t")], "i string, a string")
    d = splice_info_deltas(F.col("i"), F.col("a"))
    r = df.select(*[d[k].alias(k) for k in ("acceptor_gain", "acceptor_loss", "donor_gain", "donor_loss")]).collect()[0]
    assert (r[0], r[1], r[2], r[3]) == (0.5, 0.2, 0.3, 0.4)


def test_impact_grades(spark):
    df = spark.createDataFrame([(0.2,), (0.199,), (0.05,), (0.0,), (None,)], "x double")
    assert [r[0] for r in df.select(splice_impact(F.col("x"))).collect()] == ["High", "Medium", "Medium", "Low", None]


def test_panel_labels_and_evidence(spark):
    rows = [("AD (imprinted)", "4"), ("AR", "3"), (None, "2"), ("XL", None), ("AD", "Amber"), ("AD", " 3")]
    df = spark.createDataFrame(rows, "moi string, status string")
    labels = [r[0] for r in df.select(panel_label("moi", "status")).collect()]
    assert labels == ["AD (imprinted) (Red/Low)", "AR (Green)", ". (Amber)", "XL (Unknown)", "AD (Amber)", "AD (Green)"]
    ev = spark.createDataFrame([(x,) for x in labels + ["() (Green)", "none"]], "l string")
    assert [r[0] for r in ev.select(first_parenthesised("l")).collect()] == [
        "imprinted", "Green", "Amber", "Unknown", "Amber", "Green", "Green", ".",
    ]


def test_gene_tokens_and_strip(spark):
    df = spark.createDataFrame([(" ga, gb;;|gc ",), (" x　",)], "g string")
    assert [r[0] for r in df.select(gene_tokens("g")).collect()][0] == ["GA", "GB", "GC"]
    assert [r[0] for r in df.select(strip("g")).collect()][1] == "x"
