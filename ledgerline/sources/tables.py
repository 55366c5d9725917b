"""Stored tables: their schemas, reading them, and creating them if missing.

Every table is a Parquet folder (or file) named after the table inside one
folder per layer. Reads go through ``read_table`` so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TX7 = [
    T.StructField("tx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
]

LANDING_SCHEMA = T.StructType([
    *TX7[:2], T.StructField("amount", T.DecimalType(38, 18)), *TX7[3:],
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_STREAM_SCHEMA = T.StructType([
    *TX7,
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_BATCH_SCHEMA = T.StructType([
    *TX7,
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

USER15 = [
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income_bracket", T.StringType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("risk_profile", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registration_date", T.TimestampNTZType()),
    T.StructField("preferred_categories", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("source_system", T.StringType()),
]

RAW_USERS_SCHEMA = T.StructType([
    *USER15,
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "tx_landing": LANDING_SCHEMA,
    "raw_stream_tx": RAW_STREAM_SCHEMA,
    "raw_batch_tx": RAW_BATCH_SCHEMA,
    "raw_users": RAW_USERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def create_if_missing(spark: SparkSession, folder: str, name: str) -> str:
    """Create an empty table with its declared schema unless one exists."""
    from ledgerline.operators.incremental import table_exists

    path = table_path(folder, name)
    if not table_exists(spark, path):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.mode("overwrite").parquet(path)
    return path
