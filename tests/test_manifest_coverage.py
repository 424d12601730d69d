"""Batch sheet queries against plain-Python versions that read the sheet in file order, and coverage
counts against the single-source annotations they summarise."""

import os

import pyarrow.parquet as pq
import pytest

from varweave.operators import runs as U
from varweave.plans import runs


def sheet(tables):
    return pq.read_table(os.path.join(tables, "sample_manifest.parquet")).to_pylist()


def test_select_samples_by_status_and_id(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = sheet(tables)
    first_file = {}
    for r in rows:
        first_file.setdefault(r["sample_id"], r["vcf_file"])
    want = {r["sample_id"] for r in rows if r["status"] == "pending"}
    got = {r["sample_id"]: r["vcf_file"] for r in runs.select_manifest_samples(spark, tables).collect()}
    assert got == {s: first_file[s] for s in want}
    some = rows[0]["sample_id"]
    by_id = runs.select_manifest_samples(spark, tables, sample_id=some).collect()
    assert [(r["sample_id"], r["vcf_file"]) for r in by_id] == [(some, first_file[some])]


def latest(rows):
    best = {}
    for i, r in enumerate(rows):
        k = r["sample_id"]
        if k not in best or (r["submitted_at"], i) >= (best[k][0]["submitted_at"], best[k][1]):
            best[k] = (r, i)
    return {k: (v[0]["vcf_file"], (v[0]["status"] or "").strip().lower() if v[0]["status"] is not None else None, v[0]["submitted_at"]) for k, v in best.items()}


def test_resubmissions_keep_the_latest_row(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    got = {r["sample_id"]: (r["vcf_file"], r["status"], r["submitted_at"].replace(tzinfo=None) if r["submitted_at"] else None)
           for r in runs.merge_manifest_resubmissions(spark, tables, scratch).collect()}
    want = {k: (v[0], v[1], v[2].replace(tzinfo=None) if v[2] else None) for k, v in latest(sheet(tables)).items()}
    assert got == want


def test_sheet_and_log_disagreement(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    log_status = {r["sample_id"]: r["status"] for r in U.run_status(U.last_events(spark.read.parquet(os.path.join(tables, "step_log.parquet")))).collect()}
    want = {k: (v[1], log_status.get(k, "pending")) for k, v in latest(sheet(tables)).items() if v[1] != log_status.get(k, "pending")}
    got = {r["sample_id"]: (r["manifest_status"], r["log_status"]) for r in runs.manifest_log_disagreement(spark, tables).collect()}
    assert got == want
