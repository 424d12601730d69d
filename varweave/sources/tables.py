"""Access to a folder of Parquet tables, one `<name>.parquet` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))
