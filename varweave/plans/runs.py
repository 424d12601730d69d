"""Batch sheet and runner-log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varweave.operators import runs as U
from varweave.session import output_path
from varweave.sinks.tables import upsert_by_key
from varweave.sources.tables import read_table


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.with_manifest_order(read_table(spark, tables_dir, "sample_manifest"))


def select_manifest_samples(spark: SparkSession, tables_dir: str, sample_id: str | None = None, status: str = "pending") -> DataFrame:
    """Samples a batch run should process, with their input file."""
    return U.select_samples(manifest(spark, tables_dir), sample_id=sample_id, status=status)


def merge_manifest_resubmissions(spark: SparkSession, tables_dir: str, stored_dir: str | None = None) -> DataFrame:
    """Latest submission per sample, merged into the stored sheet by sample_id; returns the stored sheet."""
    latest = U.latest_submissions(manifest(spark, tables_dir))
    return upsert_by_key(spark, latest, output_path(spark, stored_dir, "manifest"), ["sample_id"], prefer="submitted_at")


def log_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.run_status(U.last_events(read_table(spark, tables_dir, "step_log")))


def resume_failed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a restart of each failed sample resumes."""
    return U.resume_points(log_status(spark, tables_dir))


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per step attempt from start to outcome."""
    return U.step_durations(read_table(spark, tables_dir, "step_log"))


def step_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Started and failed attempts per step."""
    return U.step_failure_rates(read_table(spark, tables_dir, "step_log"))


def late_step_events(spark: SparkSession, tables_dir: str, allowance_seconds: float = 3600) -> DataFrame:
    """Runner events logged more than the allowance after they happened."""
    return U.late_events(read_table(spark, tables_dir, "step_log"), allowance_seconds)


def manifest_log_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose sheet status differs from the status the log implies."""
    sheet = U.latest_submissions(manifest(spark, tables_dir))
    return U.sheet_log_disagreement(sheet, log_status(spark, tables_dir))
