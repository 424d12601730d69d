"""The variant key (chromosome, position, REF, ALT) and its normalisation.

Every source spells the key its own way: `chr1`, `Chr1` or ` 1`; positions as
text, sometimes `123.0`; alleles in either case, or only inside a genotype
string such as `C>C/T`.  These expressions bring any spelling to one typed key:
chromosome text without prefix, a long position and upper-case alleles.  A key
part that cannot be read becomes null, and a null never matches in a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varweave.functions.text import col_, strip, strip_or_null, upper_strip

KEY = ["chrom", "pos", "ref", "alt"]


def normalize_chrom(c: Column | str) -> Column:
    """Strip, drop one leading 'chr' in any case, map exactly 'M' to 'MT'.

    Case is otherwise kept ('chrm' gives 'm'); null stays null.
    """
    s = strip(c)
    s = F.when(F.lower(F.substring(s, 1, 3)) == "chr", F.substr(s, F.lit(4))).otherwise(s)
    return F.when(s == "M", F.lit("MT")).otherwise(s)


def parse_position(c: Column | str) -> Column:
    """Read stripped text as a decimal; an integral value gives a long, else null."""
    d = strip(col_(c).cast("string")).try_cast("decimal(38,12)")
    return F.when(d == F.floor(d), d.try_cast("long"))


def genotype_alleles(variant: Column | str) -> tuple[Column, Column]:
    """REF and ALT from `REF>A1/A2` text, taking the first ALT that differs from REF.

    The REF is the text before the first '>'.  The ALT is the first allele
    after it that, stripped and upper-cased, is non-empty and differs from the
    stripped upper-cased REF; with none such, or without '>', ALT is null.
    """
    parts = F.split(col_(variant), ">", 2)
    ref = upper_strip(F.get(parts, 0))
    options = F.transform(F.split(F.get(parts, 1), "/", -1), lambda t: upper_strip(t))
    alt = F.get(F.filter(options, lambda t: (t != "") & (t != ref)), 0)
    return ref, alt


def row_alleles(ref: Column | str, alt: Column | str, variant: Column | str) -> tuple[Column, Column]:
    """Alleles of a variant row: its own REF/ALT cells if both are set, else parsed.

    Results are stripped and upper-cased; empty gives null.
    """
    ref, alt = col_(ref), col_(alt)
    have_both = ref.isNotNull() & alt.isNotNull()
    g_ref, g_alt = genotype_alleles(variant)
    out_ref = F.when(have_both, ref).otherwise(g_ref)
    out_alt = F.when(have_both, alt).otherwise(g_alt)
    return strip_or_null(F.upper(out_ref)), strip_or_null(F.upper(out_alt))


def splice_alleles(ref: Column | str, alt: Column | str, variant: Column | str) -> tuple[Column, Column]:
    """Alleles used when matching splice scores and choosing sites to score.

    Uses REF/ALT cells when both are set.  Otherwise parses `REF>A1/A2`: the
    non-empty alleles after '>' (stripped, upper-cased); ALT is the second one
    when there are several and the first equals REF, else the first.  So
    `A>A/A` gives ALT `A` here, where the row key gives null.
    """
    ref, alt = col_(ref), col_(alt)
    have_both = ref.isNotNull() & alt.isNotNull()
    parts = F.split(strip(variant), ">", 2)
    has_sep = F.size(parts) == 2
    g_ref = upper_strip(F.get(parts, 0))
    alts = F.filter(F.transform(F.split(F.get(parts, 1), "/", -1), lambda t: upper_strip(t)), lambda t: t != "")
    g_alt = F.when((F.size(alts) > 1) & (F.get(alts, 0) == g_ref), F.get(alts, 1)).otherwise(F.get(alts, 0))
    out_ref = F.when(have_both, upper_strip(ref)).when(has_sep, g_ref)
    out_alt = F.when(have_both, upper_strip(alt)).when(has_sep, g_alt)
    return strip_or_null(out_ref), strip_or_null(out_alt)


def variant_class(ref: Column | str, alt: Column | str) -> Column:
    """'SNV', 'insertion', 'deletion' or 'substitution'; a null allele counts as empty."""
    lr = F.coalesce(F.length(col_(ref)), F.lit(0))
    la = F.coalesce(F.length(col_(alt)), F.lit(0))
    return (
        F.when((lr == 1) & (la == 1), F.lit("SNV"))
        .when(lr < la, F.lit("insertion"))
        .when(lr > la, F.lit("deletion"))
        .otherwise(F.lit("substitution"))
    )


def locus(chrom: Column | str, pos: Column | str) -> Column:
    """'chr<chrom>:<pos>', or '.' when either part is missing."""
    return F.coalesce(F.concat(F.lit("chr"), col_(chrom), F.lit(":"), col_(pos).cast("string")), F.lit("."))


def genome_contig(chrom: Column | str) -> Column:
    """Contig name of the reference genome for a normalised chromosome: chr<c>, MT as chrM."""
    c = col_(chrom)
    return F.when(c == "MT", F.lit("chrM")).otherwise(F.concat(F.lit("chr"), c))
