"""Text helpers built from JVM-side expressions.

Variant files are hand-edited spreadsheets as often as machine output, so cells
carry padding, tabs, odd case and placeholder text.  These helpers give every
module the same idea of "stripped", "blank" and "missing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: ASCII white space, the
# information separators U+001C..U+001F, and the Unicode space characters.
_WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Placeholder text that reads as "no value" in panel label columns.
BLANK_LABELS = ["", ".", "nan", "NaN", "<NA>"]

# Separators between gene symbols inside one gene cell.
GENE_SEPARATORS = r"[,;|]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(col_(c), F.lit(_WHITE_SPACE))


def strip_or_null(c: Column | str) -> Column:
    """Strip, then turn the empty string into null."""
    s = strip(c)
    return F.when(s != "", s)


def upper_strip(c: Column | str) -> Column:
    return F.upper(strip(c))


def dot_if_missing(c: Column | str) -> Column:
    """Render a value for output: stripped text, with null or empty as '.'."""
    return F.coalesce(strip_or_null(F.col(c) if isinstance(c, str) else c.cast("string")), F.lit("."))


def is_present(c: Column | str) -> Column:
    """True when a rendered value is neither null nor '.'."""
    c = col_(c)
    return c.isNotNull() & (c.cast("string") != ".")


def gene_tokens(cell: Column | str) -> Column:
    """Split a gene cell on ',', ';' or '|'; tokens stripped, upper-cased, empties dropped.

    Order and repeats are kept.  A null cell gives null.
    """
    parts = F.split(col_(cell), GENE_SEPARATORS, -1)
    return F.filter(F.transform(parts, lambda t: upper_strip(t)), lambda t: t != "")


def distinct_gene_tokens(cell: Column | str) -> Column:
    """Gene tokens without '.', each once, for per-gene counting."""
    return F.array_distinct(F.filter(gene_tokens(cell), lambda t: t != "."))
