"""Per-sample variant call tables.

A variant table is one row per line of a sample's call file.  Its schema is
open: only the chromosome, position, alleles (or a `REF>A1/A2` genotype
string) and gene are interpreted, under any of several header spellings.  The
other columns pass through untouched.

`with_variant_keys` adds reserved working columns next to the input columns:

    _chrom, _pos, _ref, _alt   the normalised key (null when unreadable)
    _cell                      the raw gene cell, used to look up panels
    _gene                      the stripped gene cell

Working on reserved names keeps the original columns byte-for-byte, so an
annotated table can be written back in its input shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.functions.keys import normalize_chrom, parse_position, row_alleles
from varweave.functions.text import strip

# Header spellings, in priority order, for each interpreted field.
CHROM_ALIASES = ["Chr", "#CHROM", "CHROM", "Chromosome", "chrom", "chr"]
POS_ALIASES = ["Coordinate", "POS", "Position", "pos", "Start"]
REF_ALIASES = ["ref", "REF", "Reference", "reference"]
ALT_ALIASES = ["alt", "ALT", "Alternate", "alternate"]
GENE_ALIASES = ["Gene"]
VARIANT_ALIASES = ["Variant"]

WORK_COLUMNS = ["_chrom", "_pos", "_ref", "_alt", "_cell", "_gene"]


class MissingKeyColumns(KeyError):
    """The table has no column from which a key part can be read."""


def find_column(columns: Sequence[str], aliases: Iterable[str]) -> str | None:
    """First alias present: exact spelling first, then ignoring case."""
    aliases = list(aliases)
    for a in aliases:
        if a in columns:
            return a
    lower = {c.lower(): c for c in reversed(list(columns))}
    for a in aliases:
        if a.lower() in lower:
            return lower[a.lower()]
    return None


def key_cells(columns: Sequence[str]) -> list[str]:
    """The input columns that a row's keys are read from."""
    aliases = [CHROM_ALIASES, POS_ALIASES, REF_ALIASES, ALT_ALIASES, GENE_ALIASES, VARIANT_ALIASES, REF_ALIASES[:2], ALT_ALIASES[:2]]
    found = {find_column(columns, a) for a in aliases}
    return [c for c in columns if c in found]


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def with_variant_keys(df: DataFrame) -> DataFrame:
    """Add the reserved key and gene columns, resolving header aliases.

    Raises MissingKeyColumns, naming them, when the chromosome or position
    column is absent, or when neither REF/ALT nor a genotype column exists.
    """
    cols = df.columns
    c_chrom = find_column(cols, CHROM_ALIASES)
    c_pos = find_column(cols, POS_ALIASES)
    c_ref = find_column(cols, REF_ALIASES)
    c_alt = find_column(cols, ALT_ALIASES)
    c_var = find_column(cols, VARIANT_ALIASES)
    c_gene = find_column(cols, GENE_ALIASES)
    missing = []
    if c_chrom is None:
        missing.append("Chr")
    if c_pos is None:
        missing.append("Coordinate")
    if c_var is None and (c_ref is None or c_alt is None):
        missing += [n for n, c in (("ref", c_ref), ("alt", c_alt)) if c is None]
    if missing:
        raise MissingKeyColumns("variant table lacks key columns: " + ", ".join(missing))

    null = F.lit(None).cast("string")
    ref_c = _q(c_ref) if c_ref else null
    alt_c = _q(c_alt) if c_alt else null
    var_c = _q(c_var) if c_var else null
    ref, alt = row_alleles(ref_c, alt_c, var_c)
    cell = _q(c_gene).cast("string") if c_gene else F.lit(".")
    return df.select(
        "*",
        normalize_chrom(_q(c_chrom).cast("string")).alias("_chrom"),
        parse_position(_q(c_pos)).alias("_pos"),
        ref.alias("_ref"),
        alt.alias("_alt"),
        cell.alias("_cell"),
        strip(cell).alias("_gene"),
    )


def normalized_variants(df: DataFrame) -> DataFrame:
    """Key and gene per row: call_id, sample_id, chrom, pos, ref, alt, gene."""
    k = with_variant_keys(df)
    return k.select(
        "call_id",
        "sample_id",
        F.col("_chrom").alias("chrom"),
        F.col("_pos").alias("pos"),
        F.col("_ref").alias("ref"),
        F.col("_alt").alias("alt"),
        F.col("_gene").alias("gene"),
    )
