"""Splice delta scores and panel labels as expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varweave.functions.text import col_, strip, upper_strip

# A delta score token: 0, 0.<digits>, 1 or 1.<zeros>, with no digit directly
# before or after.  Scores are found by this pattern rather than parsed, so
# '-0.30' reads as 0.3, '1e-05' as 1 and '2.0' as 0.
DELTA_TOKEN = r"(?<!\d)(?:0(?:\.\d+)?|1(?:\.0+)?)(?!\d)"

# Impact grades of the largest splice delta.
HIGH_FROM = 0.2
MEDIUM_FROM = 0.05


def delta_score(c: Column | str) -> Column:
    """Largest delta token in a cell, rounded to 4 places; null when there is none."""
    tokens = F.regexp_extract_all(col_(c).cast("string"), F.lit(DELTA_TOKEN), 0)
    return F.bround(F.array_max(F.transform(tokens, lambda t: t.cast("double"))), 4)


def _delta_at(index: int):
    return lambda parts: delta_score(F.get(parts, index))


def splice_info_deltas(info: Column | str, alt: Column | str) -> dict[str, Column]:
    """Maximum AG, AL, DG, DL over `SpliceAI=` records for this ALT.

    Records are comma-separated, fields pipe-separated:
    ALLELE|SYMBOL|DS_AG|DS_AL|DS_DG|DS_DL|DP_AG|DP_AL|DP_DG|DP_DL.  Only records
    with at least 6 fields whose allele (stripped, upper-cased) is the ALT or
    empty count.
    """
    body = F.regexp_replace(col_(info), r"^\s*SpliceAI=", "")
    records = F.transform(F.split(body, ",", -1), lambda r: F.split(r, r"\|", -1))
    a = upper_strip(alt)
    kept = F.filter(
        records,
        lambda p: (F.size(p) >= 6) & ((upper_strip(F.get(p, 0)) == "") | (upper_strip(F.get(p, 0)) == a)),
    )
    out = {}
    for name, idx in (("acceptor_gain", 2), ("acceptor_loss", 3), ("donor_gain", 4), ("donor_loss", 5)):
        out[name] = F.array_max(F.transform(kept, _delta_at(idx)))
    return out


def splice_impact(max_delta: Column) -> Column:
    return (
        F.when(max_delta.isNull(), F.lit(None).cast("string"))
        .when(max_delta >= HIGH_FROM, F.lit("High"))
        .when(max_delta >= MEDIUM_FROM, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def panel_status(gel_status: Column | str) -> Column:
    """Display status of a panel gene.

    An integer gives 'Green' for 3, 'Amber' for 2 and 'Red/Low' otherwise;
    null gives 'Unknown'; any other text passes through unchanged.
    """
    s = strip(gel_status)
    is_int = s.rlike(r"^[+-]?[0-9]+$")
    n = s.try_cast("decimal(38,0)")
    return (
        F.when(col_(gel_status).isNull(), F.lit("Unknown"))
        .when(is_int & (n == 3), F.lit("Green"))
        .when(is_int & (n == 2), F.lit("Amber"))
        .when(is_int, F.lit("Red/Low"))
        .otherwise(col_(gel_status))
    )


def panel_label(model_of_inheritance: Column | str, gel_status: Column | str) -> Column:
    """'<inheritance or .> (<status>)'."""
    return F.concat(F.coalesce(col_(model_of_inheritance), F.lit(".")), F.lit(" ("), panel_status(gel_status), F.lit(")"))


def first_parenthesised(label: Column | str) -> Column:
    """First non-empty text inside parentheses, else '.'."""
    e = F.regexp_extract(col_(label), r"\(([^)]+)\)", 1)
    return F.when(col_(label).isNull() | (e == ""), F.lit(".")).otherwise(e)
