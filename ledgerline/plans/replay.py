"""Replays of nightly builds over the history of raw loads.

A nightly build runs at 19:00 every day. Replaying ~1,000 builds one by one
would cost ~1,000 Spark jobs; instead each replay is computed in one pass:
a row version is seen by every build between its own load and the next load
that supersedes it, so "first build that sees it" is a window computation
per key, and per-key windows stay small (a tx_id has a handful of loads).

* ``load_replay``: the incremental transaction table as daily builds leave it.
* ``merchant_history``: type-2 history of merchant attributes over builds.
* ``refresh_metrics``: two builds of the daily metrics where the second
  recomputes every date touched by newly added rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar, keys, rules
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.incremental import new_keys_only, replace_partitions, write_partitioned
from ledgerline.plans import core, staging
from ledgerline.plans.staging import TX_COLUMNS
from ledgerline.plans.warehouse import Warehouse
from ledgerline.settings import as_datetime, new_work_folder


def _last_build(*times: DataFrame) -> dt.datetime | None:
    """19:00 on the last day holding any of the given times (one scalar)."""
    latest = None
    for t in times:
        v = t.agg(F.max(F.col(t.columns[0]))).collect()[0][0]
        if v is not None and (latest is None or v > latest):
            latest = v
    if latest is None:
        return None
    return dt.datetime.combine(latest.date(), dt.time(calendar.NIGHTLY_BUILD_HOUR))


def _typed_batch(raw: DataFrame) -> DataFrame:
    typed = raw.select(*[F.col(c) for c in TX_COLUMNS], "source_file", "ingested_at").withColumn(
        "amount", F.col("amount").cast(staging.STAGED_AMOUNT))
    return typed.withColumn("hash_key", keys.row_hash(typed.schema, TX_COLUMNS + ["source_file"]))


def _typed_stream(raw: DataFrame) -> DataFrame:
    typed = raw.select(*[F.col(c) for c in TX_COLUMNS], "ingested_at", "loaded_at").withColumn(
        "amount", F.col("amount").cast(staging.STAGED_AMOUNT))
    return typed.withColumn("hash_key", keys.row_hash(typed.schema, TX_COLUMNS + ["ingested_at"]))


def _seen_versions(typed: DataFrame, load: str, last_build: dt.datetime) -> DataFrame:
    """Each load's winning row with the first build that sees it, if any.

    At a build, a tx_id's winner is the smallest-hash row of its latest load
    so far; that row is seen by the first build at or after its load when
    that build comes before the tx_id's next load.
    """
    winners = latest_per_key(typed, ["tx_id", load], [F.col("hash_key").asc()])
    nxt = F.lead(load).over(Window.partitionBy("tx_id").orderBy(load))
    build = calendar.first_build_covering(F.col(load))
    seen = winners.select("*", build.alias("__build"), nxt.alias("__next"))
    last = F.lit(last_build).cast("timestamp_ntz")
    return seen.filter((F.col("__build") <= last) & (F.col("__next").isNull() | (F.col("__build") < F.col("__next"))))


def load_replay(w: Warehouse) -> DataFrame:
    """The incremental transaction table after one build per day at 19:00.

    A row version is added at the first build where it is the winner of its
    tx_id and its hash_key is new; it never changes afterwards.
    """
    batch = _typed_batch(w.raw("raw_batch_tx"))
    stream = _typed_stream(w.raw("raw_stream_tx"))
    last = _last_build(batch.select("ingested_at"), stream.select("loaded_at"))
    if last is None:
        return core.int_transactions(w.stg_transactions_unified, w.as_of).limit(0)
    b = _seen_versions(batch, "ingested_at", last)
    s = _seen_versions(stream, "loaded_at", last)
    ub = b.select(*TX_COLUMNS, F.lit(staging.BATCH).alias("source_system"), "ingested_at",
                  F.col("ingested_at").alias("processed_at"), "source_file", "hash_key", "__build")
    us = s.select(*TX_COLUMNS, F.lit(staging.STREAM).alias("source_system"), "ingested_at",
                  F.col("loaded_at").alias("processed_at"), F.lit(None).cast("string").alias("source_file"),
                  "hash_key", "__build")
    versions = latest_per_key(ub.unionByName(us), ["hash_key"], [F.col("__build").asc()])
    table = core.int_transactions(versions, w.as_of)
    return table.withColumn("built_at", F.col("__build")).select(*[c for c in table.columns if c != "__build"])


def merchant_history(w: Warehouse) -> DataFrame:
    """Type-2 history of (category, business type, risk rating) per merchant over nightly builds.

    Rows are first reduced per (merchant, first build that sees them) with a
    map-side-combined max, so a merchant holding a large share of rows is
    spread over many tasks; the running winner per merchant is then a window
    over its builds only.
    """
    u = w.stg_transactions_unified.filter(F.col("processed_at").isNotNull())
    last = _last_build(u.select("processed_at"))
    if last is None:
        return w.spark.createDataFrame([], "merchant_id string, merchant_category string, business_type string, "
                                           "risk_rating string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                           "is_current boolean")
    # Latest timestamp wins (NULL last), then the smallest hash: reversing the hex digits
    # turns "smallest hash" into "largest" so one max() orders everything.
    rev_hash = F.translate("hash_key", "0123456789abcdef", "fedcba9876543210")
    rank_key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), rev_hash, F.col("category").alias("c"))
    b = u.select("merchant", calendar.first_build_covering(F.col("processed_at")).alias("build"),
                 rank_key.alias("k")).filter(F.col("build") <= F.lit(last).cast("timestamp_ntz"))
    per_build = b.groupBy("merchant", "build").agg(F.max("k").alias("k"))
    running = Window.partitionBy("merchant").orderBy("build").rowsBetween(Window.unboundedPreceding, 0)
    state = per_build.select("merchant", "build", F.max("k").over(running).getField("c").alias("merchant_category"))
    bt = rules.merchant_business_type("merchant")
    state = state.select("merchant", "build", "merchant_category", bt.alias("business_type"),
                         rules.merchant_risk_rating(bt, F.col("merchant_category")).alias("risk_rating"))
    order = Window.partitionBy("merchant").orderBy("build")
    attrs = ["merchant_category", "business_type", "risk_rating"]
    changed = None
    for a in attrs:
        c = ~F.col(a).eqNullSafe(F.lag(a).over(order))
        changed = c if changed is None else (changed | c)
    starts = state.withColumn("__first", F.row_number().over(order) == 1).withColumn("__chg", changed)
    starts = starts.filter(F.col("__first") | F.col("__chg"))
    valid_to = F.lead("build").over(order)
    return starts.select(
        F.col("merchant").alias("merchant_id"), *attrs, F.col("build").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


class CutoffWarehouse(Warehouse):
    """The warehouse over raw rows loaded before ``cutoff`` only."""

    def __init__(self, spark: SparkSession, folder: str, cutoff, as_of=None):
        super().__init__(spark, folder, as_of)
        self.cutoff = as_datetime(cutoff)

    def raw(self, name: str) -> DataFrame:
        df = super().raw(name)
        c = F.lit(self.cutoff).cast("timestamp_ntz")
        if name == "raw_batch_tx":
            return df.filter(F.col("ingested_at") < c)
        if name == "raw_stream_tx":
            return df.filter(F.col("loaded_at") < c)
        return df


DEFAULT_CUTOFF = dt.datetime(2026, 7, 1)


def refresh_metrics(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of1=DEFAULT_CUTOFF,
                    as_of2=None, work_folder: str | None = None) -> DataFrame:
    """Daily metrics after a first build at ``as_of1`` over rows loaded before
    ``cutoff`` and a second build at ``as_of2`` over all rows.

    The second build appends the unseen hash keys to the stored transaction
    table and replaces, in the stored metrics table, exactly the date
    partitions touched by those new rows.
    """
    work = work_folder or new_work_folder(spark, "metrics-refresh")
    tx_path, metrics_path = os.path.join(work, "int_transactions"), os.path.join(work, "int_transactions_metrics")
    run1 = CutoffWarehouse(spark, folder, cutoff, as_of1)
    run1.int_transactions.write.mode("overwrite").parquet(tx_path)
    write_partitioned(core.int_transactions_metrics(spark.read.parquet(tx_path), as_of1), metrics_path,
                      ["transaction_date"])

    run2 = Warehouse(spark, folder, as_of2)
    stored = spark.read.parquet(tx_path)
    added = new_keys_only(run2.int_transactions, stored, "hash_key").checkpoint()
    added.write.mode("append").parquet(tx_path)
    all_tx = spark.read.parquet(tx_path)
    touched = added.select("transaction_date").distinct()
    hit = all_tx.join(touched, all_tx.transaction_date.eqNullSafe(touched.transaction_date), "left_semi")
    replace_partitions(core.int_transactions_metrics(hit, run2.as_of), metrics_path, ["transaction_date"])
    cols = core.int_transactions_metrics(run2.int_transactions, run2.as_of).columns
    return spark.read.parquet(metrics_path).select(*cols)

