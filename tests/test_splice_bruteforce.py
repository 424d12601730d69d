"""Imported splice scores against a plain-Python version of the rules, row by row, on the given tables."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from varweave.plans import annotation

TOKEN = re.compile(r"(?<!\d)(?:0(?:\.\d+)?|1(?:\.0+)?)(?!\d)")
DELTAS = ["acceptor_gain", "acceptor_loss", "donor_gain", "donor_loss"]
CELLS = {"acceptor_gain": "ds_ag", "acceptor_loss": "ds_al", "donor_gain": "ds_dg", "donor_loss": "ds_dl"}


def chrom(c):
    if c is None:
        return None
    s = re.sub(r"^chr", "", c.strip(), flags=re.IGNORECASE)
    return "MT" if s == "M" else s


def delta(text):
    if text is None:
        return None
    found = [float(t) for t in TOKEN.findall(text)]
    return round(max(found), 4) if found else None


def biggest(values):
    values = [v for v in values if v is not None]
    return max(values) if values else None


def table_rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def expected_scores(tables):
    per_key = {}
    for r in table_rows(tables, "splice_scores"):
        pos = (r["pos"] or "").strip()
        ref, alt = (r["ref"] or "").strip().upper(), (r["alt"] or "").strip().upper()
        c = chrom(r["chrom"])
        if not re.fullmatch(r"[+-]?[0-9]+", pos) or not ref or not alt or not c:
            continue
        d = {k: delta(r[CELLS[k]]) for k in DELTAS}
        if r["source_file"].lower().endswith(".vcf") and r["spliceai_info"]:
            body = re.sub(r"^\s*SpliceAI=", "", r["spliceai_info"])
            for rec in body.split(","):
                f = rec.split("|")
                if len(f) >= 6 and f[0].strip().upper() in ("", alt):
                    for k, i in zip(DELTAS, range(2, 6)):
                        d[k] = biggest([d[k], delta(f[i])])
        key = (c, int(pos), ref, alt)
        old = per_key.get(key, {k: None for k in DELTAS})
        per_key[key] = {k: biggest([old[k], d[k]]) for k in DELTAS}
    return per_key


def row_key(r):
    c = chrom(r["chr"])
    p = (r["coordinate"] or "").strip()
    try:
        num = float(p) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", p) else None
    except ValueError:
        num = None
    pos = int(num) if num is not None and num == int(num) else None
    if r["ref"] is not None and r["alt"] is not None:
        ref, alt = r["ref"].strip().upper(), r["alt"].strip().upper()
    elif r["variant"] is not None and ">" in r["variant"]:
        left, right = r["variant"].strip().split(">", 1)
        ref = left.strip().upper()
        alts = [a.strip().upper() for a in right.split("/") if a.strip()]
        alt = alts[1] if len(alts) > 1 and alts[0] == ref else (alts[0] if alts else "")
    else:
        ref, alt = "", ""
    return c, pos, ref or None, alt or None


def close(a, b):
    # decimal ties may differ in the last place between text and binary rounding
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1.5e-4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_splice_scores_and_row_merge(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir), folder)
    exp = expected_scores(tables)
    got = {tuple(r[:4]): r for r in annotation.load_splice_scores(spark, tables).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert all(close(got[k][d], v[d]) for d in DELTAS), (k, got[k], v)
    merged = {r["call_id"]: r for r in annotation.annotate_splice(spark, tables).collect()}
    rows = table_rows(tables, "variant_rows")
    assert len(merged) == len(rows)
    for r in rows:
        key = row_key(r)
        want = exp.get(key) if None not in key else None
        have = merged[r["call_id"]]
        for d in DELTAS:
            assert close(have[d], want[d] if want else None), (r["call_id"], key, d)
        top = biggest([want[d] for d in DELTAS]) if want else None
        assert close(have["spliceai_max"], top)
        grade = None if top is None else ("High" if top >= 0.2 else "Medium" if top >= 0.05 else "Low")
        assert have["spliceai_impact"] == grade
