"""Comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "variant_rows", "vcf_lines", "panel_genes", "missense_scores", "am_scores", "clinical_sites", "population_sites",
    "splice_scores", "transcripts", "genome_tiles", "sample_manifest", "step_log",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, columns: list[str], places: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i], places) for i, c in enumerate(columns)) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, places: int = 9) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB), comparing by the SQL's column names."""
    names, drows = duckdb_rows(tables_dir, sql)
    srows = [r.asDict() for r in spark_df.select(*names).collect()]
    s = as_bag(srows, names, places)
    d = as_bag([dict(zip(names, r)) for r in drows], names, places)
    return s - d, d - s
