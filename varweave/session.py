"""Session settings and shared storage locations.

Annotation jobs are joins and aggregations keyed on the variant key or the
gene.  Adaptive execution is what makes them hold at cohort scale: it turns a
join into a broadcast once the real size of a side is known, splits a skewed
partition (one gene can hold a tenth of all rows) and coalesces small shuffle
partitions.  `build_session` turns those on for local runs; on a cluster the
same settings belong in the cluster configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "varweave", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs and tests, with adaptive execution on."""
    b = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`.  Only a local-mode session without that
    setting gets a fresh temporary folder, set as the context's checkpoint
    folder; a cluster session without it is an error, as a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varweave-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one intermediate table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """`out_dir` when given, else a new folder for `name` under the shared folder."""
    return out_dir or scratch_path(spark, name)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute `df` once and cut its lineage, as a Parquet table written under the shared folder.

    For an intermediate (distinct keys, sites, numbered rows) that several
    branches of one plan read: without it each branch would recompute it from
    a full scan of its inputs.  A written table is computed in one pass (an
    eager checkpoint of an unpersisted plan computes it twice), and its file
    sizes let the optimizer size later joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
