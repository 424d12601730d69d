"""The batch sheet and the batch runner's step events.

A batch run annotates the samples of a sheet (`sample_manifest`) one step
after another (panelapp, revel, alphamissense, clinvar, gnomad, vep,
spliceai) and logs an event per step start and outcome (`step_log`).  Events
arrive late and twice, so every question here is asked of de-duplicated
events ordered by when they happened, not when they were logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.functions.text import strip

# Steps of an annotation run, in run order.
STEPS = ["panelapp", "revel", "alphamissense", "clinvar", "gnomad", "vep", "spliceai"]
# Event statuses, in the order they break ties at equal time: an outcome wins over a start.
EVENT_STATUSES = ["started", "skipped", "failed", "completed"]
EVENT_KEY = ["sample_id", "step", "status", "event_time", "attempt"]


def _position(c: F.Column, values: list[str]) -> F.Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), c)


def with_manifest_order(manifest: DataFrame) -> DataFrame:
    """Add `_order`, the row's place in the sheet: file, then row within the file."""
    return manifest.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"))


def select_samples(manifest: DataFrame, sample_id: str | None = None, status: str | None = "pending") -> DataFrame:
    """Samples a run should process: by exact id if given, else by exact status.

    A sample's input file is that of its first row in sheet order.
    `manifest` must carry `_order` (see `with_manifest_order`).
    """
    if sample_id is not None:
        chosen = manifest.filter(F.col("sample_id") == sample_id)
    else:
        chosen = manifest.filter(F.col("status") == status)
    ids = chosen.select("sample_id").distinct()
    first = manifest.groupBy("sample_id").agg(F.min_by("vcf_file", "_order").alias("vcf_file"))
    return ids.join(first, "sample_id", "inner")


def latest_submissions(manifest: DataFrame) -> DataFrame:
    """One row per sample: its latest submission; a tie goes to the later row in sheet order."""
    best = manifest.groupBy("sample_id").agg(
        F.max_by(F.struct("vcf_file", "status", "submitted_at"), F.struct("submitted_at", "_order")).alias("_w")
    )
    return best.select(
        "sample_id", "_w.vcf_file", F.lower(strip("_w.status")).alias("status"), F.col("_w.submitted_at").cast("timestamp").alias("submitted_at")
    )


def unique_events(log: DataFrame) -> DataFrame:
    """Events equal in sample, step, status, event time and attempt count once."""
    return log.dropDuplicates(EVENT_KEY)


def event_rank(prefix: str = "") -> F.Column:
    """Order of events within a sample: time, attempt, step position, status position."""
    p = prefix
    return F.struct(
        F.col(p + "event_time").alias("t"),
        F.col(p + "attempt").alias("a"),
        _position(F.col(p + "step"), STEPS).alias("s"),
        _position(F.col(p + "status"), EVENT_STATUSES).alias("u"),
    )


def last_events(events: DataFrame) -> DataFrame:
    """Per sample, its last event (duplicates need not be removed first: the maximum is the same)."""
    best = events.groupBy("sample_id").agg(F.max(F.struct(event_rank().alias("r"), "step", "status", "attempt", "event_time")).alias("_w"))
    return best.select("sample_id", "_w.step", "_w.status", "_w.attempt", "_w.event_time")


def run_status(last: DataFrame) -> DataFrame:
    """Run status from each sample's last event."""
    status = (
        F.when((F.col("step") == "spliceai") & (F.col("status") == "completed"), F.lit("completed"))
        .when(F.col("status") == "failed", F.lit("failed"))
        .otherwise(F.lit("in_progress"))
    )
    return last.select(
        "sample_id",
        status.alias("status"),
        F.col("step").alias("last_step"),
        F.col("status").alias("last_event_status"),
        F.col("attempt").cast("int").alias("attempt"),
        F.col("event_time").cast("timestamp").alias("last_event_time"),
    )


def resume_points(status: DataFrame) -> DataFrame:
    """Samples whose last event failed: the step and attempt a restart resumes from."""
    return status.filter(F.col("last_event_status") == "failed").select(
        "sample_id", F.col("last_step").alias("resume_step"), (F.col("attempt") + 1).cast("int").alias("next_attempt")
    )


def step_durations(events: DataFrame) -> DataFrame:
    """Seconds from start to first outcome of every step attempt that has both."""
    ev = unique_events(events)
    keys = ["sample_id", "step", "attempt"]
    started = ev.filter(F.col("status") == "started").groupBy(*keys).agg(F.min("event_time").alias("_start"))
    outcome = (
        ev.filter(F.col("status").isin("completed", "failed"))
        .groupBy(*keys)
        .agg(F.min(F.struct("event_time", _position(F.col("status"), EVENT_STATUSES).alias("_u"), "status")).alias("_o"))
    )
    j = started.join(outcome, keys, "inner")
    secs = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_o.event_time")) / F.lit(1_000_000.0)
    return j.select("sample_id", "step", F.col("attempt").cast("int").alias("attempt"), F.col("_o.status").alias("outcome"), secs.alias("seconds"))


def step_failure_rates(events: DataFrame) -> DataFrame:
    """Per step with a start: attempts started, attempts failed and their ratio."""
    ev = unique_events(events)
    att = ev.filter(F.col("status").isin("started", "failed")).select("step", "status", "sample_id", "attempt").distinct()
    per = att.groupBy("step").agg(
        F.count_if(F.col("status") == "started").alias("started"), F.count_if(F.col("status") == "failed").alias("failed")
    )
    per = per.filter(F.col("started") > 0)
    return per.select("step", "started", "failed", (F.col("failed") / F.col("started")).alias("failure_rate"))


def late_events(log: DataFrame, allowance_seconds: float = 3600) -> DataFrame:
    """Events logged more than `allowance_seconds` after they happened; repeats included."""
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("logged_at")) / F.lit(1_000_000.0)
    return log.select("log_id", "sample_id", delay.alias("delay_seconds")).filter(F.col("delay_seconds") > allowance_seconds)


def sheet_log_disagreement(sheet: DataFrame, status: DataFrame) -> DataFrame:
    """Sheet samples whose status differs from the log's ('pending' when the log has no events)."""
    j = sheet.select("sample_id", F.col("status").alias("manifest_status")).join(
        status.select("sample_id", F.col("status").alias("log_status")), "sample_id", "left"
    )
    j = j.select("sample_id", "manifest_status", F.coalesce("log_status", F.lit("pending")).alias("log_status"))
    return j.filter(~F.col("manifest_status").eqNullSafe(F.col("log_status")))
