"""Annotation resources reduced to their join keys.

Each loader takes the resource as a DataFrame (a Parquet table, or a raw file
read into the same columns) and returns it in the shape the annotators join:
normalised keys, typed values, and where a key repeats, one row chosen by
file order.  "First row wins" is a `min_by` over the row number, which Spark
aggregates partially on each partition before the shuffle, so a repeated key
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varweave.functions.info import field_map, flag_or_text, geneinfo_symbols, per_allele_text
from varweave.functions.keys import normalize_chrom
from varweave.functions.scores import delta_score, first_parenthesised, panel_label, splice_info_deltas
from varweave.functions.text import strip, strip_or_null, upper_strip

# Panel names of the three curated gene lists, and the output name of each.
PANELS = {
    "mendeliome": "Mendeliome",
    "incidentalome": "Incidentalome",
    "paediatric": "Additional findings_Paediatric",
}

# Clinical assertion INFO keys reported per record, in output order.
CLINICAL_FIELDS = ["ALLELEID", "CLNSIG", "CLNREVSTAT", "CLNDN", "CLNDISDB", "CLNHGVS", "CLNVC", "MC", "ORIGIN", "GENEINFO", "RS"]

# Population frequency INFO keys, matched case-sensitively, in output order:
# totals, then count/number/frequency per population, then popmax fields.
POPULATIONS = ["AFR", "AMR", "ASJ", "EAS", "FIN", "NFE", "OTH", "SAS"]
POPULATION_FIELDS = (
    ["AC", "AN", "AF", "nhomalt"]
    + [f"{stat}_{p}" for p in POPULATIONS for stat in ("AC", "AN", "AF")]
    + ["popmax", "faf95_popmax"]
)

DELTAS = ["acceptor_gain", "acceptor_loss", "donor_gain", "donor_loss"]
_TABLE_DELTA_COLUMNS = {"acceptor_gain": "ds_ag", "acceptor_loss": "ds_al", "donor_gain": "ds_dg", "donor_loss": "ds_dl"}


# ---------------------------------------------------------------- panels


def gene_panels(panels: DataFrame) -> DataFrame:
    """panel, gene, label, evidence: one row per panel and gene.

    Null genes are dropped; the gene is upper-cased but not stripped, so a
    symbol with a trailing space matches nothing.  The last entry of a gene in
    a panel wins.
    """
    p = panels.filter(F.col("gene_symbol").isNotNull())
    p = p.groupBy("panel", F.upper("gene_symbol").alias("gene")).agg(
        F.max_by(F.struct("model_of_inheritance", "gel_status"), "entry_id").alias("_w")
    )
    label = panel_label(F.col("_w.model_of_inheritance"), F.col("_w.gel_status"))
    return p.select("panel", "gene", label.alias("label")).withColumn("evidence", first_parenthesised("label"))


def panel_labels_by_gene(panels: DataFrame) -> DataFrame:
    """gene, mendeliome, incidentalome, paediatric: the three labels side by side (null when unlisted)."""
    g = gene_panels(panels)
    aggs = [F.max(F.when(F.col("panel") == name, F.col("label"))).alias(out) for out, name in PANELS.items()]
    return g.filter(F.col("panel").isin(list(PANELS.values()))).groupBy("gene").agg(*aggs)


# ---------------------------------------------------------------- missense scores


def missense_score_rows(scores: DataFrame) -> DataFrame:
    """Score rows keyed as they join: row_no, chrom, pos, ref, alt, revel (text)."""
    return scores.select(
        "row_no",
        normalize_chrom("chr").alias("chrom"),
        F.col("hg19_pos").cast("long").alias("pos"),
        "ref",
        "alt",
        "revel",
    )


def first_missense(rows: DataFrame) -> DataFrame:
    """Reduce keyed score rows to chrom, pos, ref, alt, revel_score; smallest row_no wins, even with '.'."""
    first = rows.groupBy("chrom", "pos", "ref", "alt").agg(F.min_by("revel", "row_no").alias("revel"))
    return first.select("chrom", "pos", "ref", "alt", strip("revel").try_cast("double").alias("revel_score"))


def missense_scores(scores: DataFrame) -> DataFrame:
    """chrom, pos, ref, alt, revel_score: the first row per key in file order wins."""
    return first_missense(missense_score_rows(scores))


def am_score_rows(scores: DataFrame) -> DataFrame:
    """Pathogenicity rows keyed as they join: row_no, chrom, pos, ref, alt, am_pathogenicity, am_class."""
    return scores.select(
        "row_no", normalize_chrom("chrom").alias("chrom"), F.col("pos").cast("long").alias("pos"), "ref", "alt",
        F.col("am_pathogenicity").cast("double").alias("am_pathogenicity"), "am_class",
    )


def first_am(rows: DataFrame) -> DataFrame:
    """Reduce keyed pathogenicity rows to one per key; the smallest row_no supplies both values."""
    first = rows.groupBy("chrom", "pos", "ref", "alt").agg(F.min_by(F.struct("am_pathogenicity", "am_class"), "row_no").alias("_w"))
    return first.select("chrom", "pos", "ref", "alt", "_w.am_pathogenicity", "_w.am_class")


def am_scores(scores: DataFrame) -> DataFrame:
    """chrom, pos, ref, alt, am_pathogenicity, am_class: first row per key wins."""
    return first_am(am_score_rows(scores))


# ---------------------------------------------------------------- clinical assertions


def clinical_alleles(sites: DataFrame) -> DataFrame:
    """One row per record and ALT: site_id, alt_index, chrom, pos, ref, alt, info."""
    return sites.select(
        "site_id",
        normalize_chrom("chrom").alias("chrom"),
        F.col("pos").cast("long").alias("pos"),
        upper_strip("ref").alias("ref"),
        "vid",
        "info",
        F.posexplode(F.split("alt", ",", -1)).alias("alt_index", "_alt"),
    ).select(
        "site_id", F.col("alt_index").cast("int").alias("alt_index"), "chrom", "pos", "ref", upper_strip("_alt").alias("alt"), "vid", "info"
    )


def clinical_fields(alleles: DataFrame) -> DataFrame:
    """Parse INFO of clinical record alleles into the reported fields and gene symbols."""
    staged = alleles.withColumn("_m", field_map("info", CLINICAL_FIELDS))
    m = F.col("_m")
    cols = [
        F.when(F.map_contains_key(m, F.lit(k)), flag_or_text(F.try_element_at(m, F.lit(k)))).otherwise(F.lit(".")).alias(k.lower())
        for k in CLINICAL_FIELDS
    ]
    return staged.select(
        "site_id",
        "alt_index",
        "chrom",
        "pos",
        "ref",
        "alt",
        F.coalesce(strip_or_null("vid"), F.lit(".")).alias("vid"),
        *cols,
        F.coalesce(strip_or_null("info"), F.lit(".")).alias("info"),
        geneinfo_symbols(F.try_element_at(m, F.lit("GENEINFO"))).alias("genes"),
    )


def clinical_sites(sites: DataFrame) -> DataFrame:
    """Clinical assertions, one row per record allele, with INFO fields and upper-case gene symbols."""
    return clinical_fields(clinical_alleles(sites))


# ---------------------------------------------------------------- population frequencies


def file_rank(source_file: F.Column) -> F.Column:
    """Reading order of frequency files: '.gz' names first, then '.bgz', each by name."""
    return F.struct(F.when(source_file.endswith(".gz"), 0).when(source_file.endswith(".bgz"), 1).otherwise(2).alias("kind"), source_file.alias("name"))


def choose_population_files(files: DataFrame, chroms: list[str]) -> DataFrame:
    """source_file, chosen, read_order: which frequency files a cohort with these chromosomes needs, by their names.

    A file is chosen if its name gives no chromosome (`.chr<c>.`, in any case) or
    one of `chroms`; if that leaves none, all are.  Names that end neither in
    '.gz' nor '.bgz' are no frequency files.
    """
    name = F.lower("source_file")
    wanted = F.array(*[F.lit(f".chr{c.lower()}.") for c in chroms]).cast("array<string>")
    fits = ~F.contains(name, F.lit(".chr")) | F.exists(wanted, lambda c: F.contains(name, c))
    listed = files.select("source_file").distinct().where(F.col("source_file").endswith(".gz") | F.col("source_file").endswith(".bgz"))
    listed = listed.select("source_file", fits.alias("fits"))
    # one row for each file
    every = Window.partitionBy(F.lit(0))
    chosen = listed.select("source_file", (F.col("fits") | ~F.bool_or("fits").over(every)).alias("chosen"))
    place = F.row_number().over(Window.partitionBy("chosen").orderBy(file_rank(F.col("source_file"))))
    return chosen.select("source_file", "chosen", F.when(F.col("chosen"), place).alias("read_order"))


def population_alleles(sites: DataFrame) -> DataFrame:
    """One row per record and ALT, INFO unparsed: site_id, source_file, line_no, alt_index, n_alts,
    chrom, pos, ref, alt, filter, info."""
    return sites.select(
        "site_id",
        "source_file",
        "line_no",
        normalize_chrom("chrom").alias("chrom"),
        F.col("pos").cast("long").alias("pos"),
        upper_strip("ref").alias("ref"),
        "filter",
        "info",
        F.size(F.split("alt", ",", -1)).alias("n_alts"),
        F.posexplode(F.split("alt", ",", -1)).alias("alt_index", "_alt"),
    ).select(
        "site_id", "source_file", "line_no", F.col("alt_index").cast("int").alias("alt_index"), "n_alts",
        "chrom", "pos", "ref", upper_strip("_alt").alias("alt"), "filter", "info",
    )


def population_values(alleles: DataFrame, fields: list[str] = POPULATION_FIELDS) -> DataFrame:
    """Add one column per population field (named as the field), per allele; '.' when absent."""
    cols = alleles.columns
    values = field_map("info", fields, per_allele_text(F.col("alt_index"), F.col("n_alts")))
    staged = alleles.withColumn("_pm", values)
    vals = [F.coalesce(F.try_element_at(F.col("_pm"), F.lit(f)), F.lit(".")).alias(f) for f in fields]
    return staged.select(*cols, *vals)


def stack_population_fields(wide: DataFrame) -> DataFrame:
    """Per-allele field columns stacked into (field, value) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").alias("value")) for f in POPULATION_FIELDS]))
    return wide.select("site_id", "alt_index", "chrom", "pos", "alt", stacked.alias("_kv")).select(
        "site_id", "alt_index", "chrom", "pos", "alt", "_kv.field", "_kv.value"
    )


# ---------------------------------------------------------------- splice scores


def splice_score_keys(scores: DataFrame) -> DataFrame:
    """Splice predictor rows with a readable key (chrom, pos, ref, alt), delta texts still unparsed.

    Rows with blank key parts, or a position that is not an integer, are dropped.
    """
    pos = strip("pos")
    keyed = scores.select(
        normalize_chrom("chrom").alias("chrom"),
        F.when(pos.rlike(r"^[+-]?[0-9]+$"), pos.try_cast("long")).alias("pos"),
        upper_strip("ref").alias("ref"),
        upper_strip("alt").alias("alt"),
        "source_file", *_TABLE_DELTA_COLUMNS.values(), "spliceai_info",
    )
    return keyed.filter((F.col("chrom") != "") & F.col("pos").isNotNull() & (F.col("ref") != "") & (F.col("alt") != ""))


def splice_score_deltas(keyed: DataFrame) -> DataFrame:
    """Parse the delta texts of keyed splice rows into the four deltas.

    Table rows use the ds_* cells; rows from VCF output also use their
    `SpliceAI=` records; each delta is the larger of the two.
    """
    is_vcf = F.lower("source_file").rlike(r"\.vcf(\.b?gz)?$")
    rec = splice_info_deltas(F.col("spliceai_info"), F.col("alt"))
    deltas = []
    for name in DELTAS:
        table = delta_score(F.col(_TABLE_DELTA_COLUMNS[name]))
        deltas.append(F.when(is_vcf, F.greatest(table, rec[name])).otherwise(table).alias(name))
    return keyed.select("chrom", "pos", "ref", "alt", *deltas)


def splice_score_rows(scores: DataFrame) -> DataFrame:
    """Splice predictor rows with a readable key and their four deltas (before reduction)."""
    return splice_score_deltas(splice_score_keys(scores))


def splice_scores(scores: DataFrame) -> DataFrame:
    """chrom, pos, ref, alt and the maximum of each delta per key, nulls ignored."""
    rows = splice_score_rows(scores)
    return rows.groupBy("chrom", "pos", "ref", "alt").agg(*[F.max(d).alias(d) for d in DELTAS])


#: How each large resource becomes rows keyed as they join (chrom, pos, ref, alt), with its values still unparsed.
KEYED_ROWS = {
    "revel": missense_score_rows, "alphamissense": am_score_rows, "clinvar": clinical_alleles, "gnomad": population_alleles, "splice": splice_score_keys,
}


# ---------------------------------------------------------------- gene model and genome


def _coords(text: str) -> F.Column:
    parts = F.split(F.col(text), ",", -1)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: strip(x).try_cast("long"))


def transcripts(model: DataFrame) -> DataFrame:
    """1-based transcript intervals: starts get plus 1, the element after the last comma is dropped."""
    return model.select(
        "tx_name",
        "gene",
        "chrom",
        "strand",
        (F.col("tx_start").cast("long") + 1).alias("tx_start"),
        F.col("tx_end").cast("long").alias("tx_end"),
        F.transform(_coords("exon_starts"), lambda x: x + 1).alias("exon_starts"),
        _coords("exon_ends").alias("exon_ends"),
    )
