"""Incremental tables: append only unseen keys, or replace touched partitions.

Stored tables are Parquet folders. Appends never rewrite a file; refreshes
replace whole date partitions through dynamic partition overwrite, so the rest
of the table is untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def new_keys_only(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is absent from ``target``.

    A left anti join: unlike ``NOT IN`` it is not poisoned by a NULL key in the
    target, and it shuffles (or broadcasts, if AQE finds the target small) by
    key instead of forcing a broadcast of the whole target.
    """
    return source.join(target.select(key).distinct(), on=key, how="left_anti")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS")))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite the table at ``path``, one file per partition value."""
    df.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Rows are clustered by partition value first so that each replaced
    partition is written as one file instead of one file per task.
    """
    (df.repartition(*partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
