"""Staging: typed, deduplicated views of the raw tables.

* ``stg_transactions_batch``: newest load of each batch tx_id.
* ``stg_transactions_stream``: newest extract of each stream tx_id.
* ``stg_transactions_unified``: both in one shape, tagged by source.
* ``stg_users``: raw user rows with age group and region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import keys, rules
from ledgerline.operators.dedup import latest_per_key
from ledgerline.settings import ts_literal

TX_COLUMNS = ["tx_id", "user_id", "amount", "currency", "merchant", "category", "timestamp"]
STAGED_AMOUNT = "decimal(28,6)"

BATCH = "batch_csv"
STREAM = "streaming_kafka"

USER_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "age", "income_bracket", "customer_tier",
    "risk_profile", "city", "state", "country", "registration_date", "preferred_categories",
    "is_active", "source_system",
]

UNIFIED_COLUMNS = TX_COLUMNS + [
    "source_system", "ingested_at", "processed_at", "source_file", "hash_key"]


def _typed_tx(raw: DataFrame) -> list:
    return [
        F.col("tx_id").cast("string").alias("tx_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("amount").cast(STAGED_AMOUNT).alias("amount"),
        F.col("currency").cast("string").alias("currency"),
        F.col("merchant").cast("string").alias("merchant"),
        F.col("category").cast("string").alias("category"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    ]


def hashed_batch(raw_batch: DataFrame) -> DataFrame:
    """Typed batch rows with their row hash, dealt by tx_id.

    Rows are shuffled by tx_id before the row hash is computed: copies of a
    transaction arrive in different loads (files), so a partial top-1 before
    the shuffle would save little, while hashing after it spreads the work
    over all shuffle partitions even when the input has few splits. A
    window by tx_id then reuses that partitioning without a second exchange.
    """
    typed = raw_batch.select(
        *_typed_tx(raw_batch),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    ).repartition("tx_id")
    return typed.withColumn("hash_key", keys.row_hash(typed.schema, TX_COLUMNS + ["source_file"]))


def hashed_stream(raw_stream: DataFrame) -> DataFrame:
    """Typed stream rows with their row hash, dealt by tx_id."""
    typed = raw_stream.select(
        *_typed_tx(raw_stream),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    ).repartition("tx_id")
    return typed.withColumn("hash_key", keys.row_hash(typed.schema, TX_COLUMNS + ["ingested_at"]))


def stg_transactions_batch(raw_batch: DataFrame, strip_extension: bool = False, per: Sequence[Column] = ()) -> DataFrame:
    """Newest load per tx_id (and ``per``): latest ingested_at (NULL first), then smallest hash_key.

    ``month`` is the third '_'-separated part of the file name, extension
    included ('06.csv'); ``strip_extension`` drops a trailing '.csv'.
    """
    winners = latest_per_key(hashed_batch(raw_batch), ["tx_id", *per], [
        F.col("ingested_at").desc_nulls_first(), F.col("hash_key").asc()])
    return winners.select(
        *TX_COLUMNS, "source_file", "ingested_at",
        F.split_part("source_file", F.lit("_"), F.lit(1)).alias("data_source"),
        F.split_part("source_file", F.lit("_"), F.lit(2)).alias("year"),
        (F.regexp_replace(F.split_part("source_file", F.lit("_"), F.lit(3)), r"\.csv$", "")
         if strip_extension else F.split_part("source_file", F.lit("_"), F.lit(3))).alias("month"),
        "hash_key",
    )


def stg_transactions_stream(raw_stream: DataFrame, per: Sequence[Column] = ()) -> DataFrame:
    """Newest extract per tx_id (and ``per``): latest loaded_at (NULL first), then smallest hash_key."""
    winners = latest_per_key(hashed_stream(raw_stream), ["tx_id", *per], [
        F.col("loaded_at").desc_nulls_first(), F.col("hash_key").asc()])
    return winners.select(*TX_COLUMNS, "ingested_at", "loaded_at", "hash_key")


def align_batch(stg_batch: DataFrame) -> DataFrame:
    return stg_batch.select(
        *TX_COLUMNS, F.lit(BATCH).alias("source_system"), "ingested_at",
        F.col("ingested_at").alias("processed_at"), "source_file", "hash_key")


def align_stream(stg_stream: DataFrame) -> DataFrame:
    return stg_stream.select(
        *TX_COLUMNS, F.lit(STREAM).alias("source_system"), "ingested_at",
        F.col("loaded_at").alias("processed_at"),
        F.lit(None).cast("string").alias("source_file"), "hash_key")


def stg_transactions_unified(stg_batch: DataFrame, stg_stream: DataFrame) -> DataFrame:
    """Batch rows plus stream rows; a tx_id in both sources stays twice."""
    return align_batch(stg_batch).unionByName(align_stream(stg_stream))


def stg_users(raw_users: DataFrame, as_of=None) -> DataFrame:
    """Every raw user row, repeats kept, with ingested_at = as_of, age group and region.

    ``as_of`` may also be a Column, e.g. the row's own load time.
    """
    stamp = as_of.cast("timestamp_ntz") if isinstance(as_of, Column) else ts_literal(as_of)
    return raw_users.select(
        *USER_COLUMNS,
        stamp.alias("ingested_at"),
        rules.age_group("age").alias("age_group"),
        rules.state_region("state").alias("region"),
    )
