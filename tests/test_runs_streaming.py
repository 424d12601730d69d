"""Batch sheet and step log rules, and the streaming status job's restart behaviour."""

import datetime as dt
import os
import shutil

from varweave.operators import runs as U
from varweave.streaming.status import run_status_stream, sample_status_from_log

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def log(spark, rows):
    return spark.createDataFrame(
        [(i, s, st, stat, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t + lag), a) for i, (s, st, stat, t, lag, a) in enumerate(rows)],
        "log_id long, sample_id string, step string, status string, event_time timestamp, logged_at timestamp, attempt int",
    )


def test_last_event_ordering_and_status(spark):
    ev = log(spark, [
        ("s1", "panelapp", "started", 0, 0, 1),
        ("s1", "panelapp", "completed", 10, 0, 1),
        ("s1", "revel", "started", 10, 0, 1),  # same time: the later step wins
        ("s2", "spliceai", "started", 5, 0, 1),
        ("s2", "spliceai", "completed", 5, 0, 1),  # same time and step: an outcome wins over a start
        ("s3", "clinvar", "failed", 50, 0, 1),
        ("s3", "gnomad", "started", 20, 90000, 1),  # logged a day late, happened earlier
    ])
    got = {r["sample_id"]: r for r in U.run_status(U.last_events(ev)).collect()}
    assert (got["s1"]["status"], got["s1"]["last_step"]) == ("in_progress", "revel")
    assert got["s2"]["status"] == "completed"
    assert (got["s3"]["status"], got["s3"]["last_step"]) == ("failed", "clinvar")
    resume = U.resume_points(U.run_status(U.last_events(ev))).collect()
    assert [(r["sample_id"], r["resume_step"], r["next_attempt"]) for r in resume] == [("s3", "clinvar", 2)]


def test_durations_and_failure_rates_count_repeats_once(spark):
    ev = log(spark, [
        ("s1", "revel", "started", 0, 0, 1),
        ("s1", "revel", "started", 0, 5, 1),  # repeated event
        ("s1", "revel", "failed", 30, 0, 1),
        ("s1", "revel", "started", 40, 0, 2),
        ("s1", "revel", "completed", 100, 0, 2),
    ])
    d = {r["attempt"]: (r["outcome"], r["seconds"]) for r in U.step_durations(ev).collect()}
    assert d == {1: ("failed", 30.0), 2: ("completed", 60.0)}
    f = U.step_failure_rates(ev).collect()[0]
    assert (f["step"], f["started"], f["failed"], f["failure_rate"]) == ("revel", 2, 1, 0.5)
    late = U.late_events(ev, 3600).collect()
    assert late == []


def test_streaming_status_equals_batch_and_survives_restart(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    state = os.path.join(scratch, "state")
    first = sorted(tuple(r) for r in sample_status_from_log(spark, tables, state).collect())
    # a second run over the same state finds no new files and changes nothing
    again = sorted(tuple(r) for r in sample_status_from_log(spark, tables, state).collect())
    batch = sorted(tuple(r) for r in U.run_status(U.last_events(spark.read.parquet(os.path.join(tables, "step_log.parquet")))).collect())
    assert first == batch == again


def test_streaming_status_with_files_arriving_late(spark, scratch):
    # events arrive in two files; the second holds an event that happened earlier than the first file's
    src = os.path.join(scratch, "log")
    a = log(spark, [("s1", "revel", "started", 100, 0, 1)])
    b = log(spark, [("s1", "panelapp", "completed", 50, 9000, 1), ("s2", "vep", "skipped", 10, 0, 1)])
    a.write.parquet(os.path.join(src, "part1"))
    state = os.path.join(scratch, "state")
    stream = spark.readStream.schema(a.schema).option("recursiveFileLookup", "true").parquet(src)
    run_status_stream(spark, stream, state)
    b.write.parquet(os.path.join(src, "part2"))
    stream = spark.readStream.schema(a.schema).option("recursiveFileLookup", "true").parquet(src)
    got = {r["sample_id"]: r["last_step"] for r in run_status_stream(spark, stream, state).collect()}
    assert got == {"s1": "revel", "s2": "vep"}
    assert not os.path.exists(os.path.join(state, "missing"))
    shutil.rmtree(src)
