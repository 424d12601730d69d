"""Hand-worked cases of the annotators on small tables built here (gene symbols and records are made up)."""

from pyspark.sql import functions as F

from varweave.operators import annotate as A
from varweave.sources.variants import with_variant_keys


def rows(spark, cells):
    data = [(i, "S1", "f.tsv", i + 1, cell, "1", "100", "A>A/G") for i, cell in enumerate(cells)]
    df = spark.createDataFrame(data, "call_id long, sample_id string, file_name string, line_no long, Gene string, Chr string, Coordinate string, Variant string")
    return with_variant_keys(df)


def test_clinical_levels_keep_whole_strings_distinct(spark):
    sites = spark.createDataFrame(
        [
            (1, "1", 100, "11", "A", "G", ".", ".", "CLNSIG=Benign;GENEINFO=GA:1|GB:2"),
            (2, "1", 100, "12", "A", "G", ".", ".", "CLNSIG=Pathogenic;GENEINFO=GA:1"),
            (3, "1", 100, "13", "A", "T", ".", ".", "CLNSIG=Other;GENEINFO=GA:1"),
            (4, "chr1", 100, "14", "a", "g", ".", ".", "CLNSIG=Benign;GENEINFO=GC:3"),
        ],
        "site_id long, chrom string, pos long, vid string, ref string, alt string, qual string, filter string, info string",
    )
    out = {r["call_id"]: r for r in A.annotate_clinvar(rows(spark, ["GA,GB", "gb", "GC;GA", ".", None, "GX"]), sites).collect()}
    assert out[0]["clinvar_clnsig"] == "Benign | Pathogenic | Benign"
    assert out[0]["clinvar_id"] == "11 | 12 | 11"
    assert out[1]["clinvar_clnsig"] == "Benign"
    assert out[2]["clinvar_clnsig"] == "Benign | Benign | Pathogenic"
    for i in (3, 4, 5):
        assert out[i]["clinvar_clnsig"] == "." and out[i]["clinvar_info"] == "."


def test_panel_labels_per_token_and_relevance(spark):
    panels = spark.createDataFrame(
        [
            (1, "Mendeliome", "GA", "AD", "3"),
            (2, "Mendeliome", "GB", None, None),
            (3, "Mendeliome", "GA", "AR (biallelic)", "2"),
            (4, "Incidentalome", "GC ", "AD", "3"),
        ],
        "entry_id long, panel string, gene_symbol string, model_of_inheritance string, gel_status string",
    )
    out = {r["call_id"]: r for r in A.annotate_panels(rows(spark, ["GX;GB", "ga", " . ", "gc", "GA|GA"]), panels).collect()}
    assert out[0]["mendeliome"] == ".; . (Unknown)" and out[0]["mendeliome_evidence"] == "Unknown"
    assert out[1]["mendeliome"] == "AR (biallelic) (Amber)" and out[1]["mendeliome_evidence"] == "biallelic"
    assert out[2]["mendeliome"] == "." and out[2]["incidentalome"] == "."
    # a panel gene with a trailing space matches nothing
    assert out[3]["incidentalome"] == "."
    assert out[4]["mendeliome"] == "AR (biallelic) (Amber); AR (biallelic) (Amber)"
    kept = {r["call_id"] for r in A.filter_clinically_relevant(A.annotate_panels(rows(spark, ["GX;GB", "ga", " . ", "gc", "GX"]), panels)).collect()}
    # row 0's incidentalome label is '.; .', which counts as relevant; a lone miss ('.') does not
    assert kept == {0, 1}


def test_blank_gene_cells_are_spread(spark):
    """Rows without a gene keep their place in the result and do not share one join partition."""
    rows = spark.range(400).selectExpr("if(id % 10 = 0, 'GA', if(id % 2 = 0, '.', null)) _cell", "'1' _chrom", "id _pos", "'A' _ref", "'C' _alt")
    panels = spark.createDataFrame([(1, "Mendeliome", "GA", "AR", "3")], "entry_id long, panel string, gene_symbol string, model_of_inheritance string, gel_status string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = A.annotate_panels(rows, panels)
        sizes = found.where("_cell is null or _cell = '.'").groupBy(F.spark_partition_id()).count().collect()
        assert found.count() == 400 and found.where("mendeliome != '.'").count() == 40
        assert len(sizes) > 4 and max(r["count"] for r in sizes) < 180
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
