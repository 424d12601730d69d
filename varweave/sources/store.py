"""A store of annotation resources, laid out for joins by variant key.

The large resources are the same for every cohort, so they are keyed and dealt
once.  Each becomes a table with one partition for each chromosome and, within it, a
fixed number of buckets by variant key.  A join then moves only the cohort's
keys: the resource stays where it is, however large, and chromosomes that the
cohort doesn't touch aren't read.

The tables stand in the session's catalog as `<name>_<source>`.  In a session with a
catalog of its own, `open_store` enters the files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varweave.sources.resources import KEYED_ROWS

KEY = ["chrom", "pos", "ref", "alt"]


def build_store(resources: dict[str, DataFrame], folder: str, name: str, buckets: int = 64) -> None:
    """Store the resources (by source, see KEYED_ROWS) under `folder`, a new path.

    Records without a complete key match nothing and are left out.  Choose
    `buckets` so that a bucket of the largest resource, over all chromosomes,
    fits a task, and not below the sessions' spark.sql.shuffle.partitions: for
    the sake of parallel work Spark would move tables with fewer buckets.
    """
    for source, table in resources.items():
        rows = KEYED_ROWS[source](table).dropna(subset=KEY).withColumn("shard", F.col("chrom"))
        dealt = rows.repartition(buckets, *KEY).sortWithinPartitions("shard", *KEY)
        writer = dealt.write.format("parquet").partitionBy("shard").bucketBy(buckets, *KEY).sortBy(*KEY)
        writer.option("path", f"{folder}/{source}").mode("errorifexists").saveAsTable(f"{name}_{source}")
    spark = next(iter(resources.values())).sparkSession
    spark.createDataFrame([(s, buckets) for s in resources], "source string, buckets int").coalesce(1).write.parquet(f"{folder}/layout")


def open_store(spark: SparkSession, folder: str, name: str) -> None:
    """Enter the tables under `folder` into the session's catalog, where they are missing."""
    for source, buckets in spark.read.parquet(f"{folder}/layout").collect():
        table, path = f"{name}_{source}", f"{folder}/{source}"
        if not spark.catalog.tableExists(table):
            schema = spark.read.parquet(path).drop("shard").schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            keys = ", ".join(KEY)
            spark.sql(
                f"CREATE TABLE {table} ({columns}, shard STRING) USING parquet PARTITIONED BY (shard) "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def stored_rows(spark: SparkSession, name: str, source: str, chroms: list[str] | None = None) -> DataFrame:
    """Keyed rows of a stored resource, of the given chromosomes only."""
    rows = spark.table(f"{name}_{source}")
    return (rows if chroms is None else rows.where(F.col("shard").isin(chroms))).drop("shard")


def chromosomes_of(rows: DataFrame) -> list[str]:
    """The chromosomes that variant rows touch: a few names, which decide what is read."""
    return sorted(r[0] for r in rows.select("_chrom").where(F.col("_chrom").isNotNull()).distinct().collect())
