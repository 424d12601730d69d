"""The whole annotation of a variant table in one pass over its rows.

Annotating source by source joins the full row table once per source.  Here
every source is joined to the distinct (gene cell, key, splice key)
combinations of the rows instead, which collapses samples that share a variant
and repeated lines, and the rows are joined once, at the end, to that
one-row-per-combination table.  The result equals running the annotators of
`varweave.operators.annotate` one after another.

Input tables come as they are, without key columns: their keys are then read from
the distinct cells that hold them, not row by row.  Rows whose keys were derived
otherwise (VCF records) come with the reserved key columns.

Large resources come as tables or, with `keyed`, as rows keyed as they join,
which a resource store holds in buckets (`varweave.sources.store`).

A source passed as None is missing: its columns are added filled with '.'.
A source named in `skip` adds no columns at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varweave.functions.keys import locus
from varweave.functions.text import dot_if_missing
from varweave.operators import annotate as A
from varweave.operators.key_filter import near_keys
from varweave.session import materialize
from varweave.sources import resources as R
from varweave.sources.variants import key_cells, with_variant_keys

SOURCES = ["panels", "revel", "alphamissense", "clinvar", "gnomad", "splice"]
#: The argument of `annotate` that takes each source's table.
ARGUMENTS = {"panels": "panels", "revel": "missense", "alphamissense": "am", "clinvar": "clinical", "gnomad": "population", "splice": "splice"}
COLUMNS = {
    "panels": A.PANEL_COLUMNS + A.EVIDENCE_COLUMNS,
    "revel": ["revel_score"],
    "alphamissense": ["am_pathogenicity", "am_class"],
    "clinvar": A.CLINVAR_COLUMNS,
    "gnomad": A.GNOMAD_COLUMNS,
    "splice": A.SPLICE_COLUMNS,
}
COMBO = ["_cell", "_chrom", "_pos", "_ref", "_alt", "_sref", "_salt"]


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    names = {c: f"_r{i}" for i, c in enumerate(cols)}
    r = right.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], *[c for c in right.columns if c not in cols])
    cond = reduce(Column.__and__, [F.col(f"`{c}`").eqNullSafe(F.col(n)) for c, n in names.items()])
    return left.join(r, cond, how).drop(*names.values())


def annotate(
    rows: DataFrame,
    panels: DataFrame | None = None,
    missense: DataFrame | None = None,
    am: DataFrame | None = None,
    clinical: DataFrame | None = None,
    population: DataFrame | None = None,
    splice: DataFrame | None = None,
    skip: tuple[str, ...] = (),
    keyed: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Rows, with reserved key columns, plus `locus` and every source's columns.

    With `as_text`, the sources' columns are output text, as `render` makes it.  It is
    made once per combination, not for every row that shares it.
    """
    if "_chrom" in rows.columns:
        rows = A.with_splice_key(rows)
        by, derived, combos = COMBO, [], rows.select(*COMBO).distinct()
    else:
        by = key_cells(rows.columns)
        combos = A.with_splice_key(with_variant_keys(rows.select(*[F.col(f"`{c}`") for c in by]).distinct()))
        derived = [c for c in combos.columns if c not in by]
    given = {"panels": panels, "revel": missense, "alphamissense": am, "clinvar": clinical, "gnomad": population, "splice": splice}
    # every source works from the distinct combinations, computed once and shared
    combos = materialize(combos)
    table = combos
    if "panels" not in skip and panels is not None:
        table = A.with_panel_labels(table, panels)
    large = {k: v if keyed else R.KEYED_ROWS[k](v) for k, v in given.items() if k != "panels" and k not in skip and v is not None}
    near = near_keys(combos.select(F.col("_chrom").alias("chrom"), F.col("_pos").alias("pos"))) if large else None
    # a join by another key moves the whole table: it moves once for the splice key, then once for all sources with the variant key
    by_key = {"splice": A.splice_hits, "revel": A.revel_hits, "alphamissense": A.am_hits, "clinvar": A.clinvar_hits, "gnomad": A.gnomad_hits}
    for source, hits_of in by_key.items():
        if source in large:
            key = A.SPLICE_KEY if source == "splice" else A.WORK_KEY
            hits = A._as_work_key(hits_of(combos, large[source], near))
            # the few hits move too, so that each source is searched in tasks of its own; else one task would sort all sources at once
            table = table.join(hits.hint("rebalance", *key), key, "left")
    if "splice" in large:
        table = A.grade_splice(table)
    if "clinvar" in large:
        table = A.read_assertions(table)

    if as_text:
        names = [n for src in SOURCES if src not in skip and given[src] is not None for n in COLUMNS[src]]
        table = table.select(*[F.col(f"`{c}`") for c in by + derived], *[dot_if_missing(F.col(n)).alias(n) for n in names])
    out = _null_safe_join(rows, table, by)
    cols = [F.col(f"`{c}`") for c in rows.columns + derived] + [locus(F.col("_chrom"), F.col("_pos")).alias("locus")]
    for src in SOURCES:
        if src in skip:
            continue
        names = COLUMNS[src]
        if given[src] is None:
            cols += [F.lit(".").alias(n) for n in names]
            continue
        for n in names:
            if src in ("panels", "clinvar", "gnomad") and not as_text:
                cols.append(A.or_dot(n))
            else:
                cols.append(F.col(n))
    return out.select(*cols)


def render(df: DataFrame, columns: list[str]) -> DataFrame:
    """Annotation columns as output text: stripped, with null or empty as '.'."""
    return df.select(*[dot_if_missing(F.col(f"`{c}`")).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def annotation_columns(skip: tuple[str, ...] = ()) -> list[str]:
    return ["locus"] + [n for s in SOURCES if s not in skip for n in COLUMNS[s]]
