"""Which load changed which recorded value of a transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import timestamp_text
from ledgerline.operators.dedup import latest_per_key
from ledgerline.plans.staging import BATCH, STREAM, TX_COLUMNS, hashed_batch, hashed_stream

FIELDS = [c for c in TX_COLUMNS if c != "tx_id"]


def _text(field: str) -> Column:
    if field == "amount":
        return F.col(field).cast("decimal(38,2)").cast("string")
    return timestamp_text(F.col(field)) if field == "timestamp" else F.col(field)


def _loads(hashed: DataFrame, time: str, source: str, file: Column) -> DataFrame:
    """One row per tx_id and load time, with all fields as text."""
    rows = latest_per_key(hashed, ["tx_id", time], [F.col("hash_key").asc()])
    return rows.select("tx_id", F.col(time).alias("changed_at"), F.lit(source).alias("source_system"),
                       *[_text(f).alias(f) for f in FIELDS], file.cast("string").alias("source_file"))


def transaction_audit_trail(raw_batch: DataFrame, raw_stream: DataFrame) -> DataFrame:
    """Every value that differs from the transaction's load just before, and the file that brought it.

    At equal load times the batch load comes first. A first load changes nothing. A tx_id has
    few loads, so its history is small whatever the size of the tables.
    """
    loads = (_loads(hashed_batch(raw_batch), "ingested_at", BATCH, F.col("source_file"))
             .unionByName(_loads(hashed_stream(raw_stream), "loaded_at", STREAM, F.lit(None))))
    before = F.lag(F.struct(*FIELDS)).over(Window.partitionBy("tx_id").orderBy("changed_at", "source_system"))
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"before.{f}").alias("old_value"), F.col(f).alias("new_value")) for f in FIELDS])
    return (loads.withColumn("before", before).filter("before IS NOT NULL")
            .select("tx_id", "changed_at", "source_system", "source_file", F.inline(values))
            .filter("NOT old_value <=> new_value")
            .select("tx_id", "changed_at", "source_system", "field", "old_value", "new_value", "source_file"))
