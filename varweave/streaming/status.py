"""Current run status of every sample from the runner's step events, as a stream.

Events arrive late and twice.  A sample's status depends only on its last
event in event-time order, and "the later of two events" is a maximum, which
is idempotent and order-free.  So each micro-batch reduces its events to one
per sample and merges them into the stored status table by taking the
maximum again: late events land where their event time puts them, repeated
events change nothing, and a micro-batch replayed after a restart rewrites the
same snapshot, so nothing is counted twice.

The stored table is a folder of snapshots `snapshot=<batch id>`, each the full
table after that micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.operators import runs as U
from varweave.session import output_path
from varweave.sinks.tables import read_current, snapshots
from varweave.streaming.sources import read_table_stream

STATE_COLUMNS = ["sample_id", "step", "status", "attempt", "event_time"]


def best_events(events: DataFrame) -> DataFrame:
    """One row per sample: the event that orders last (`_r` holds its rank)."""
    best = events.groupBy("sample_id").agg(F.max(F.struct(U.event_rank().alias("_r"), "step", "status", "attempt", "event_time")).alias("_w"))
    return best.select("sample_id", "_w._r", "_w.step", "_w.status", "_w.attempt", "_w.event_time")


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into the stored table, as snapshot `batch_id`."""
    earlier = [s for s in snapshots(spark, state_dir) if s < batch_id]
    incoming = best_events(batch)
    if earlier:
        prev = spark.read.parquet(os.path.join(state_dir, f"snapshot={earlier[-1]}"))
        incoming = best_events(prev.drop("_r").unionByName(incoming.drop("_r")))
    incoming.write.mode("overwrite").parquet(os.path.join(state_dir, f"snapshot={batch_id}"))


def run_status_stream(spark: SparkSession, events: DataFrame, state_dir: str) -> DataFrame:
    """Process every available event of a streaming DataFrame, then return the status table."""
    q = (
        events.writeStream.foreachBatch(lambda b, i: merge_batch(spark, state_dir, b, i))
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    current = read_current(spark, state_dir)
    if current is None:
        current = spark.createDataFrame([], "sample_id string, step string, status string, attempt int, event_time timestamp")
    return U.run_status(current.select(*STATE_COLUMNS))


def sample_status_from_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run status of every sample with events, from `step_log` read as a stream.

    `state_dir` holds the stored status table and the stream's checkpoint; a
    later run with the same folder resumes where the last one stopped.
    """
    state = output_path(spark, state_dir, "run-status")
    return run_status_stream(spark, read_table_stream(spark, tables_dir, "step_log"), state)
