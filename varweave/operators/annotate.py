"""Row-preserving annotators: each adds one source's columns to a variant table.

Input rows carry the reserved key columns of `with_variant_keys`.  Every
annotator follows the same plan shape:

1. take the distinct keys (or gene cells) of the rows: a partial aggregation,
   so repeated loci collapse before any shuffle;
2. drop the large resource's other positions during its scan, by a Bloom filter
   of the keys, and semi-join what is left before parsing anything;
3. reduce the hits to one row per join key (file order decides);
4. left-join the rows to that one-row-per-key table.

The `*_hits` functions do steps 1 to 3.  They take the resource as keyed rows
(`varweave.sources.resources.KEYED_ROWS`), be they derived on the fly or stored in
buckets (`varweave.sources.store`), in which case no step moves them.

Step 4 keeps exactly one output row per input row.  Where one key or gene
holds a large share of the rows, adaptive execution splits the skewed
partitions of the row side; the other side has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.functions.keys import splice_alleles
from varweave.functions.scores import splice_impact
from varweave.functions.scores import first_parenthesised
from varweave.functions.text import BLANK_LABELS, gene_tokens, strip, strip_or_null
from varweave.operators.sizing import join_small
from varweave.sources import resources as R
from varweave.sources.variants import find_column

WORK_KEY = ["_chrom", "_pos", "_ref", "_alt"]
PANEL_COLUMNS = ["mendeliome", "incidentalome", "paediatric"]
EVIDENCE_COLUMNS = [c + "_evidence" for c in PANEL_COLUMNS]
CLINVAR_COLUMNS = ["clinvar_id"] + ["clinvar_" + f.lower() for f in R.CLINICAL_FIELDS] + ["clinvar_info"]
GNOMAD_COLUMNS = ["gnomad_filter"] + ["gnomad_" + f.lower() for f in R.POPULATION_FIELDS] + ["gnomad_source_file", "gnomad_info"]
SPLICE_COLUMNS = ["acceptor_loss", "donor_loss", "acceptor_gain", "donor_gain", "spliceai_max", "spliceai_impact"]

# Panel categories that mark a row as clinically relevant.
RELEVANT_CATEGORIES = [
    "Mendeliome (primary diagnostic panel)",
    "Paediatric Additional Findings (childhood-onset actionable)",
    "Incidentalome (adult-onset actionable)",
]


def _as_work_key(df: DataFrame) -> DataFrame:
    return (
        df.withColumnRenamed("chrom", "_chrom").withColumnRenamed("pos", "_pos").withColumnRenamed("ref", "_ref").withColumnRenamed("alt", "_alt")
    )


def field_of(name: str):
    """A one-argument lambda for higher-order functions that picks a struct field."""
    return lambda x: x[name]


def _replace(rows: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns a step is about to write, so re-running a step replaces them."""
    return rows.drop(*[n for n in names if n in rows.columns])


# ---------------------------------------------------------------- keys


def candidate_keys(rows: DataFrame, snv_only: bool = False) -> DataFrame:
    """Distinct complete keys (chrom, pos, ref, alt) of the rows; optionally one-base alleles only."""
    k = rows.select(
        F.col("_chrom").alias("chrom"), F.col("_pos").alias("pos"), F.col("_ref").alias("ref"), F.col("_alt").alias("alt")
    ).filter(F.col("chrom").isNotNull() & F.col("pos").isNotNull() & F.col("ref").isNotNull() & F.col("alt").isNotNull())
    if snv_only:
        k = k.filter((F.length("ref") == 1) & (F.length("alt") == 1))
    return k.distinct()


def restrict_to_candidates(resource: DataFrame, keys: DataFrame, near: F.Column | None = None) -> DataFrame:
    """Resource rows whose (chrom, pos, ref, alt) is among the keys; repeats kept.

    `near` is a filter that the scan applies first (`varweave.operators.key_filter.near_keys`).
    """
    resource = resource if near is None else resource.where(near)
    return resource.join(keys.select("chrom", "pos", "ref", "alt"), ["chrom", "pos", "ref", "alt"], "left_semi")


# ---------------------------------------------------------------- panels


def _names_gene() -> F.Column:
    """Whether a row's gene cell holds anything but blanks or '.'."""
    s = strip("_cell")
    return F.col("_cell").isNotNull() & (s != "") & (s != ".")


def panel_labels_by_cell(rows: DataFrame, panels: DataFrame) -> DataFrame:
    """One row per distinct non-blank gene cell with its three joined labels and evidence."""
    cells = rows.select("_cell").filter(_names_gene()).distinct()
    tokens = cells.select("_cell", F.posexplode(gene_tokens("_cell")).alias("_i", "_token"))
    labels = R.panel_labels_by_gene(panels).withColumnRenamed("gene", "_token")
    hit = join_small(tokens, labels, "_token", "left")
    agg = hit.groupBy("_cell").agg(
        F.sort_array(F.collect_list(F.struct("_i", *[F.coalesce(F.col(c), F.lit(".")).alias(c) for c in PANEL_COLUMNS]))).alias("_l")
    )
    joined = [F.array_join(F.transform("_l", field_of(c)), "; ").alias(c) for c in PANEL_COLUMNS]
    out = agg.select("_cell", *joined)
    # a cell whose tokens are all empty (such as ',;') has no entries: '.'
    out = out.select("_cell", *[F.when(F.col(c) == "", F.lit(".")).otherwise(F.col(c)).alias(c) for c in PANEL_COLUMNS])
    return out.select("_cell", *PANEL_COLUMNS, *[first_parenthesised(c).alias(e) for c, e in zip(PANEL_COLUMNS, EVIDENCE_COLUMNS)])


def with_panel_labels(rows: DataFrame, panels: DataFrame) -> DataFrame:
    """Rows with the labels and evidence of their gene cell, null for blank cells.

    Blank cells match nothing, so a second join column spreads them by their
    variant key; by the cell alone they would all meet in one task.
    """
    by_cell = panel_labels_by_cell(rows, panels).withColumn("_spread", F.xxhash64("_cell"))
    spread = F.when(_names_gene(), F.xxhash64("_cell")).otherwise(F.xxhash64(*WORK_KEY))
    return rows.withColumn("_spread", spread).join(by_cell, ["_cell", "_spread"], "left").drop("_spread")


def annotate_panels(rows: DataFrame, panels: DataFrame) -> DataFrame:
    """Add mendeliome, incidentalome, paediatric labels and their evidence; '.' for blank cells."""
    rows = _replace(rows, PANEL_COLUMNS + EVIDENCE_COLUMNS)
    return with_panel_labels(rows, panels).select(
        *rows.columns, *[F.coalesce(F.col(c), F.lit(".")).alias(c) for c in PANEL_COLUMNS + EVIDENCE_COLUMNS]
    )


def relevant_condition(rows: DataFrame) -> F.Column:
    """Row predicate: listed in a relevant panel category, else labelled by any panel."""
    cat = find_column(rows.columns, ["Panel_Category"])
    present = [c for c in PANEL_COLUMNS if c in rows.columns]
    by_label = F.lit(True) if not present else F.lit(False)
    for c in present:
        by_label = by_label | ~F.coalesce(strip(c), F.lit("")).isin(BLANK_LABELS)
    if cat is None:
        return by_label
    pc = F.col(f"`{cat}`")
    return F.when(pc.isNotNull(), strip(pc).isin(RELEVANT_CATEGORIES)).otherwise(by_label)


def filter_clinically_relevant(rows: DataFrame) -> DataFrame:
    """Rows that matter clinically (see `relevant_condition`); needs panel columns to decide by labels."""
    return rows.filter(relevant_condition(rows))


# ---------------------------------------------------------------- missense


def revel_hits(rows: DataFrame, scores: DataFrame, near: F.Column | None = None) -> DataFrame:
    """One score per one-base candidate key: score rows restricted to the keys, then first row wins."""
    return R.first_missense(restrict_to_candidates(scores, candidate_keys(rows, snv_only=True), near))


def annotate_revel(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Add revel_score for rows whose REF and ALT are one base each, by exact key."""
    rows = _replace(rows, ["revel_score"])
    hits = _as_work_key(revel_hits(rows, R.missense_score_rows(scores)))
    return rows.join(hits, WORK_KEY, "left").select(*rows.columns, "revel_score")


def am_hits(rows: DataFrame, scores: DataFrame, near: F.Column | None = None) -> DataFrame:
    """One pathogenicity score and class per candidate key."""
    return R.first_am(restrict_to_candidates(scores, candidate_keys(rows), near))


def annotate_alphamissense(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Add am_pathogenicity and am_class by exact key, any allele length."""
    rows = _replace(rows, ["am_pathogenicity", "am_class"])
    hits = _as_work_key(am_hits(rows, R.am_score_rows(scores)))
    return rows.join(hits, WORK_KEY, "left").select(*rows.columns, "am_pathogenicity", "am_class")


# ---------------------------------------------------------------- clinical assertions


def assertions_by_key(keys: DataFrame, alleles: DataFrame, near: F.Column | None = None) -> DataFrame:
    """Per candidate key, its assertion records in file order: an array of (genes, values), values as in CLINVAR_COLUMNS."""
    recs = R.clinical_fields(restrict_to_candidates(alleles, keys, near))
    values = F.array("vid", *[f.lower() for f in R.CLINICAL_FIELDS], "info").alias("values")
    ordered = F.sort_array(F.collect_list(F.struct("site_id", "alt_index", "genes", values)))
    return recs.groupBy("chrom", "pos", "ref", "alt").agg(ordered.alias("records"))


def _joined(values: F.Column, missing: str) -> F.Column:
    """The different values, but for `missing`, in order."""
    return F.array_join(F.array_distinct(F.filter(values, lambda v: v != missing)), " | ")


def clinvar_hits(rows: DataFrame, alleles: DataFrame, near: F.Column | None = None) -> DataFrame:
    """Per candidate key, the array `_records` of its assertion records, which `read_assertions` reads for each gene cell."""
    return assertions_by_key(candidate_keys(rows), alleles, near).withColumnRenamed("records", "_records")


def read_assertions(rows: DataFrame) -> DataFrame:
    """Rows with the 13 clinvar_* columns in place of `_records`: '' where no gene of the cell has a value, null without records.

    A fold over the key's few records: for each gene of the cell in turn, the
    different values of the records that name it; then the different results
    of the genes, compared as whole texts.
    """

    def of_gene(gene: F.Column, i: F.Column) -> F.Column:
        own = F.filter("_records", lambda r: F.array_contains(r["genes"], gene))
        return _joined(F.transform(own, lambda r: F.get(r["values"], i)), ".")

    places = F.sequence(F.lit(0), F.lit(len(CLINVAR_COLUMNS) - 1))
    merged = F.transform(places, lambda i: _joined(F.transform("_genes", lambda g: of_gene(g, i)), ""))
    found = rows.withColumn("_genes", F.array_distinct(gene_tokens("_cell")))
    found = found.withColumn("_v", F.when(F.col("_records").isNotNull() & _names_gene(), merged))
    return found.withColumns({c: F.get("_v", F.lit(i)) for i, c in enumerate(CLINVAR_COLUMNS)}).drop("_records", "_genes", "_v")


def or_dot(name: str) -> F.Column:
    """The column, with null and the empty text as '.'."""
    return F.when(F.col(name) != "", F.col(name)).otherwise(".").alias(name)


def annotate_clinvar(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the 13 clinvar_* columns; a record matches when key and one of the row's genes match."""
    rows = _replace(rows, CLINVAR_COLUMNS)
    hits = _as_work_key(clinvar_hits(rows, R.clinical_alleles(sites)))
    return read_assertions(rows.join(hits, WORK_KEY, "left")).select(*rows.columns, *map(or_dot, CLINVAR_COLUMNS))


# ---------------------------------------------------------------- population frequencies


def gnomad_hits(rows: DataFrame, alleles: DataFrame, near: F.Column | None = None, fields: list[str] = R.POPULATION_FIELDS) -> DataFrame:
    """Per candidate key, the first matching record allele in file order, with the wanted fields parsed."""
    alleles = restrict_to_candidates(alleles, candidate_keys(rows), near)
    order = F.struct(R.file_rank(F.col("source_file")).alias("f"), F.col("line_no"), F.col("alt_index"), F.col("site_id"))
    first = alleles.groupBy("chrom", "pos", "ref", "alt").agg(
        F.min_by(F.struct("site_id", "source_file", "line_no", "alt_index", "n_alts", "filter", "info"), order).alias("_w")
    )
    first = first.select("chrom", "pos", "ref", "alt", "_w.*")
    vals = R.population_values(first, fields)
    cols = [F.coalesce(strip_or_null("filter"), F.lit(".")).alias("gnomad_filter")]
    cols += [F.col(f"`{f}`").alias("gnomad_" + f.lower()) for f in fields]
    cols += [F.col("source_file").alias("gnomad_source_file"), F.coalesce(strip_or_null("info"), F.lit(".")).alias("gnomad_info")]
    return vals.select("chrom", "pos", "ref", "alt", *cols)


def annotate_gnomad(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the 33 gnomad_* columns from the first matching record allele; '.' on a miss."""
    rows = _replace(rows, GNOMAD_COLUMNS)
    hits = _as_work_key(gnomad_hits(rows, R.population_alleles(sites)))
    out = rows.join(hits, WORK_KEY, "left")
    return out.select(*rows.columns, *[F.coalesce(F.col(c), F.lit(".")).alias(c) for c in GNOMAD_COLUMNS])


# ---------------------------------------------------------------- splice scores


def with_splice_key(rows: DataFrame) -> DataFrame:
    """Add _sref, _salt: the alleles used to match splice scores."""
    if "_sref" in rows.columns:
        return rows
    c_ref = find_column(rows.columns, ["ref", "REF"])
    c_alt = find_column(rows.columns, ["alt", "ALT"])
    c_var = find_column(rows.columns, ["Variant"])
    null = F.lit(None).cast("string")
    ref, alt = splice_alleles(
        F.col(f"`{c_ref}`") if c_ref else null, F.col(f"`{c_alt}`") if c_alt else null, F.col(f"`{c_var}`") if c_var else null
    )
    return rows.select("*", ref.alias("_sref"), alt.alias("_salt"))


SPLICE_KEY = ["_chrom", "_pos", "_sref", "_salt"]


def splice_hits(rows: DataFrame, scores: DataFrame, near: F.Column | None = None) -> DataFrame:
    """The largest of each delta per splice key of the rows."""
    keys = (
        rows.select(F.col("_chrom").alias("chrom"), F.col("_pos").alias("pos"), F.col("_sref").alias("ref"), F.col("_salt").alias("alt"))
        .filter(F.col("chrom").isNotNull() & F.col("pos").isNotNull() & F.col("ref").isNotNull() & F.col("alt").isNotNull())
        .distinct()
    )
    # cut the predictor output to the cohort's keys before parsing any delta text
    hit_rows = R.splice_score_deltas(restrict_to_candidates(scores, keys, near))
    reduced = hit_rows.groupBy("chrom", "pos", "ref", "alt").agg(*[F.max(d).alias(d) for d in R.DELTAS])
    return reduced.select(
        F.col("chrom").alias("_chrom"), F.col("pos").alias("_pos"), F.col("ref").alias("_sref"), F.col("alt").alias("_salt"), *R.DELTAS
    )


def grade_splice(df: DataFrame) -> DataFrame:
    mx = F.greatest(*[F.col(d) for d in ["acceptor_loss", "donor_loss", "acceptor_gain", "donor_gain"]])
    return df.withColumn("spliceai_max", mx).withColumn("spliceai_impact", splice_impact(F.col("spliceai_max")))


def annotate_splice(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the four splice deltas of the row's key, the largest and its grade; every row, relevant or not."""
    rows = with_splice_key(_replace(rows, SPLICE_COLUMNS))
    hits = splice_hits(rows, R.splice_score_keys(scores))
    out = grade_splice(rows.join(hits, SPLICE_KEY, "left"))
    return out.select(*rows.columns, *SPLICE_COLUMNS)
