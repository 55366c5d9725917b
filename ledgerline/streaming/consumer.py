"""Structured Streaming consumers of the transaction topic.

* ``topic_stream``: the topic as a streaming DataFrame, from a broker
  (earliest offsets) or, without one, from a folder of record files.
* ``LandingIngest``: decode, set rejects aside, repair timestamps and write
  the first record of each new tx_id into the keyed landing table. Seen keys
  live in the state store; every write lands in its batch's own partition,
  so a restart from the checkpoints writes nothing twice, and the landing
  table is never emptied.
* ``FirstRecords``: the first record per tx_id over the whole topic in the
  checkpointed state of a streaming aggregation, so any split of the topic
  into batches gives the same answer; optionally with running daily totals
  per currency kept as a per-batch delta log.
* ``WindowedDedup``: bounded-state de-duplication of repeats that arrive
  within one hour of a tx_id's first record; later repeats and late records
  pass.
* ``ingest_once`` / ``counters_once``: the same consumer over a batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.incremental import new_keys_only
from ledgerline.settings import path_status
from ledgerline.sources.tables import LANDING_SCHEMA
from ledgerline.streaming import decode as dec

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp")


def topic_stream(spark: SparkSession, bootstrap_servers: str | None = None, topic: str = "transactions",
                 folder: str | None = None, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's records as a stream, read from the earliest offset.

    With ``bootstrap_servers`` this is the Kafka source; otherwise the
    records are Parquet files in ``folder`` (``file_glob`` selects them).
    """
    if bootstrap_servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- landing ingest

class LandingIngest:
    """The consumer: topic -> decode -> rejects aside -> first per tx_id -> landing.

    Two streaming queries read the topic:

    * the keyed writer keeps, per tx_id, the earliest accepted record and the
      batch times of its arrival and of the key's first and last sighting in the
      state store. A record that became its key's earliest in this batch is
      written, unless the landing table already held the key when the consumer
      was set up. Only the batch's changed keys are looked at, never the whole
      landing table.
    * the side query writes refused records with their reason and the
      per-batch counts.

    Every write goes to a partition named after its batch, overwritten on
    replay, so a restart from the checkpoints writes nothing twice. The
    landing table is never emptied; ``table()`` reads the last row written for
    each key, so an earlier record that arrives in a later batch still wins.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of=None):
        self.spark = spark
        self.folder = folder
        self.landing = os.path.join(folder, "landing")
        self.seed_keys = os.path.join(folder, "seed_keys")
        self.rejects = os.path.join(folder, "rejects")
        self.counters = os.path.join(folder, "counters")
        self.written = os.path.join(folder, "written")
        self.checkpoint = os.path.join(folder, "checkpoint")
        self.as_of = as_of

    def seed_landing(self, landing: DataFrame) -> None:
        """Start from existing landing rows; their tx_ids are never written again."""
        rows = landing.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields])
        _write_batch(rows, self.landing, -1)
        rows.select("tx_id").filter(F.col("tx_id").isNotNull()).write.mode("overwrite").parquet(self.seed_keys)

    def table(self) -> DataFrame:
        stored = self.spark.read.parquet(self.landing)
        consumed = latest_per_tx(stored.filter(F.col("batch_id") >= 0))
        columns = [f.name for f in LANDING_SCHEMA.fields]
        return stored.filter(F.col("batch_id") < 0).select(*columns).unionByName(consumed.select(*columns))

    @staticmethod
    def key_state(records: DataFrame) -> DataFrame:
        acc = dec.accepted(dec.decode(records)).withColumn("__seen_at", F.current_timestamp())
        order = F.struct(*dec.RECORD_ORDER)
        payload = F.struct("user_id", "amount", "currency", "merchant", "category", "raw_timestamp")
        return acc.groupBy("tx_id").agg(F.min_by(payload, order).alias("first"),
                                        F.min_by("__seen_at", order).alias("arrived"),
                                        F.min("__seen_at").alias("first_seen"),
                                        F.max("__seen_at").alias("last_seen"))

    def _write_new_keys(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.filter(F.col("arrived") == F.col("last_seen")).select(
            "tx_id", "first.*", (F.col("first_seen") == F.col("last_seen")).alias("is_new"))
        if path_status(spark, self.seed_keys):
            fresh = new_keys_only(fresh, spark.read.parquet(self.seed_keys), "tx_id")
        fresh = fresh.persist()
        try:
            _write_batch(dec.landing_rows(fresh, self.as_of), self.landing, batch_id)
            _write_batch(fresh.agg(F.count_if("is_new").alias("written")), self.written, batch_id)
        finally:
            fresh.unpersist()

    def _write_side(self, batch: DataFrame, batch_id: int) -> None:
        decoded = dec.decode(batch).persist()
        try:
            _write_batch(dec.rejected(decoded), self.rejects, batch_id)
            _write_batch(decoded.agg(F.count(F.lit(1)).alias("records"),
                                     F.count_if("processed").alias("processed"),
                                     F.count_if(F.col("reason").isNotNull()).alias("rejected")),
                         self.counters, batch_id)
        finally:
            decoded.unpersist()

    def run(self, records: DataFrame) -> None:
        """Consume all available records (restartable from the checkpoints)."""
        keyed = (self.key_state(records).writeStream.outputMode("update").foreachBatch(self._write_new_keys)
                 .option("checkpointLocation", os.path.join(self.checkpoint, "keys"))
                 .trigger(availableNow=True).start())
        side = (records.writeStream.foreachBatch(self._write_side)
                .option("checkpointLocation", os.path.join(self.checkpoint, "side"))
                .trigger(availableNow=True).start())
        keyed.awaitTermination()
        side.awaitTermination()

    def totals(self) -> DataFrame:
        """Records, processed, rejected, written and duplicate counts over all batches."""
        zero = F.lit(0).cast("bigint")
        c = self.spark.read.parquet(self.counters).select(
            *[F.col(x).cast("bigint").alias(x) for x in ["records", "processed", "rejected"]], zero.alias("written"))
        w = self.spark.read.parquet(self.written).filter(F.col("batch_id") >= 0).select(
            zero.alias("records"), zero.alias("processed"), zero.alias("rejected"),
            F.col("written").cast("bigint").alias("written"))
        t = c.unionByName(w).agg(*[F.coalesce(F.sum(x), zero).alias(x)
                                   for x in ["records", "processed", "rejected", "written"]])
        return t.select("records", "processed", "rejected", "written",
                        (F.col("records") - F.col("rejected") - F.col("written")).alias("duplicates"))


def latest_per_tx(batches: DataFrame) -> DataFrame:
    """The row of each tx_id from the last batch that wrote one."""
    w = Window.partitionBy("tx_id").orderBy(F.col("batch_id").desc())
    return batches.withColumn("__n", F.row_number().over(w)).filter("__n = 1").drop("__n", "batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing it if the batch is replayed."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# ---------------------------------------------------------------- exact first record per tx_id

# What the logs of ``FirstRecords`` and ``WindowedDedup`` hold; a topic without records leaves them without files.
FIRST_LOG = (f"tx_id string, first struct<timestamp: timestamp, partition: int, offset: bigint, user_id: string, amount: {dec.AMOUNT_TYPE}, "
             "currency: string, raw_timestamp: string>, copies bigint, batch_id bigint")
DELTA_LOG = (f"event_date date, currency string, user_id string, d_count bigint, d_amount {dec.AMOUNT_TYPE}, d_amounts bigint, "
             "batch_id bigint")
RECORD_LOG = (f"tx_id string, partition int, offset bigint, timestamp timestamp, user_id string, amount {dec.AMOUNT_TYPE}, "
              "currency string, batch_id bigint")


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_status(spark, path) else spark.createDataFrame([], schema)


def first_record_state(records: DataFrame) -> DataFrame:
    """Streaming aggregation: per tx_id the earliest accepted record and its copies."""
    acc = dec.accepted(dec.decode(records))
    order = F.struct(*dec.RECORD_ORDER)
    payload = F.struct("timestamp", "partition", "offset", "user_id", "amount", "currency", "raw_timestamp")
    return acc.groupBy("tx_id").agg(F.min_by(payload, order).alias("first"),
                                    F.count(F.lit(1)).alias("copies"))


class FirstRecords:
    """Keeps the first record per tx_id in checkpointed state; each batch appends
    the changed keys to a log, and the current answer is the latest entry per key.

    With ``daily_totals`` each batch also appends to a delta log the change it
    makes to the daily per-currency totals: the key's previous winner is
    retracted and the new one added, per (event date, currency, user). The
    running totals are the sums of the deltas, so they stay exact when a late
    but earlier record replaces a winner, and replaying a batch rewrites only
    that batch's deltas.
    """

    def __init__(self, spark: SparkSession, folder: str, daily_totals: bool = False, as_of=None):
        self.spark = spark
        self.log = os.path.join(folder, "first_records")
        self.deltas = os.path.join(folder, "daily_deltas")
        self.checkpoint = os.path.join(folder, "first_records_checkpoint")
        self.daily_totals = daily_totals
        self.as_of = as_of

    def _contribution(self, winners: DataFrame, sign: int) -> DataFrame:
        f = F.col("first")
        return winners.select(
            F.to_date(dec.repair_timestamp(f.getField("raw_timestamp"), self.as_of)).alias("event_date"),
            f.getField("currency").alias("currency"), f.getField("user_id").alias("user_id"),
            F.lit(sign).cast("bigint").alias("d_count"),
            (f.getField("amount") * sign).cast(dec.AMOUNT_TYPE).alias("d_amount"),
            F.when(f.getField("amount").isNotNull(), F.lit(sign)).otherwise(0).cast("bigint").alias("d_amounts"))

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if self.daily_totals:
                previous = (latest_per_tx(_read_log(spark, self.log, FIRST_LOG).filter(F.col("batch_id") < batch_id))
                            if path_status(spark, self.log) else None)
                added = self._contribution(batch, 1)
                if previous is not None:
                    retracted = self._contribution(previous.join(batch.select("tx_id"), "tx_id", "left_semi"), -1)
                    added = added.unionByName(retracted)
                deltas = added.groupBy("event_date", "currency", "user_id").agg(
                    *[F.sum(c).alias(c) for c in ["d_count", "d_amount", "d_amounts"]])
                (deltas.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.deltas))
            (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.log))
        finally:
            batch.unpersist()

    def run(self, records: DataFrame) -> None:
        _run(first_record_state(records).writeStream.outputMode("update").foreachBatch(self._append),
             self.checkpoint)

    def current(self) -> DataFrame:
        return latest_per_tx(_read_log(self.spark, self.log, FIRST_LOG))

    def totals(self) -> DataFrame:
        """Daily transactions, amount and distinct users per currency from the delta log."""
        per_user = _read_log(self.spark, self.deltas, DELTA_LOG).groupBy("event_date", "currency", "user_id").agg(
            *[F.sum(c).alias(c) for c in ["d_count", "d_amount", "d_amounts"]])
        g = per_user.groupBy("event_date", "currency").agg(
            F.sum("d_count").alias("transaction_count"),
            F.sum("d_amount").alias("__amount"), F.sum("d_amounts").alias("__amounts"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("d_count") > 0)).alias("users"))
        return g.filter(F.col("transaction_count") > 0).select(
            "event_date", "currency", "transaction_count",
            F.when(F.col("__amounts") > 0, F.col("__amount")).cast(dec.AMOUNT_TYPE).alias("total_amount"),
            "users")


def dedup_first(current: DataFrame) -> DataFrame:
    return current.select("tx_id", "first.partition", "first.offset", "copies")


def daily_currency_metrics(current: DataFrame, as_of=None) -> DataFrame:
    """Per (event date, currency): transactions, amount total and distinct users."""
    r = current.select(
        F.to_date(dec.repair_timestamp(F.col("first.raw_timestamp"), as_of)).alias("event_date"),
        "first.currency", "first.amount", "first.user_id")
    return r.groupBy("event_date", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(dec.AMOUNT_TYPE).alias("total_amount"),
        F.countDistinct("user_id").alias("users"))


# ---------------------------------------------------------------- bounded-state de-duplication

class WindowedDedup:
    """Drop repeats of a tx_id that arrive within ``window`` of its first record.

    A key's first record is its first accepted record to arrive (by batch,
    then record timestamp, partition and offset). A later record of the key
    is dropped when its timestamp is at most ``window`` after the first
    one's; later repeats pass. The watermark trails the largest record
    timestamp seen by ``delay``; records older than it are late and pass
    without a look-up, so a key's first record is kept in state only until
    the watermark passes it by ``window``. State therefore holds about
    ``window + delay`` worth of keys, however long the topic runs.

    Each batch reads the previous batch's state and writes its own, and the
    output is written per batch, so a replayed batch gives the same result.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 3600, delay_seconds: int = 3600):
        self.spark = spark
        self.out = os.path.join(folder, "records")
        self.state = os.path.join(folder, "state")
        self.checkpoint = os.path.join(folder, "checkpoint")
        self.window = window_seconds
        self.delay = delay_seconds

    def _previous(self, batch_id: int):
        path = os.path.join(self.state, f"batch={batch_id - 1}")
        if batch_id == 0 or not path_status(self.spark, path):
            return None, None
        st = self.spark.read.parquet(path)
        wm = st.agg(F.max("watermark")).collect()[0][0]
        return st.filter(F.col("tx_id").isNotNull()).select("tx_id", "first_ts"), wm

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        recs = dec.accepted(dec.decode(batch)).select(
            "tx_id", "partition", "offset", "timestamp", "user_id", "amount", "currency")
        state, wm = self._previous(batch_id)
        late = F.col("timestamp") < F.lit(wm) if wm is not None else F.lit(False)
        recs = recs.withColumn("__late", F.coalesce(late, F.lit(False)))
        on_time = recs.filter(~F.col("__late"))
        if state is not None:
            on_time = on_time.join(state, "tx_id", "left")
        else:
            on_time = on_time.withColumn("first_ts", F.lit(None).cast("timestamp"))
        order = Window.partitionBy("tx_id").orderBy(*dec.RECORD_ORDER)
        on_time = on_time.withColumn("__n", F.row_number().over(order)).withColumn(
            "__first_ts", F.coalesce("first_ts", F.first("timestamp").over(order)))
        is_first = F.col("first_ts").isNull() & (F.col("__n") == 1)
        within = (F.unix_micros("timestamp") - F.unix_micros("__first_ts")) <= F.lit(self.window * 1_000_000)
        on_time = on_time.withColumn("__keep", is_first | ~within).persist()
        try:
            cols = ["tx_id", "partition", "offset", "timestamp", "user_id", "amount", "currency"]
            kept = on_time.filter("__keep").select(*cols).unionByName(recs.filter("__late").select(*cols))
            (kept.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.out))
            top = recs.agg(F.max("timestamp")).collect()[0][0]
            candidates = [v for v in [wm, top - dt.timedelta(seconds=self.delay) if top else None]
                          if v is not None]
            new_wm = max(candidates) if candidates else None
            firsts = on_time.filter(is_first).select("tx_id", F.col("timestamp").alias("first_ts"))
            new_state = firsts if state is None else state.unionByName(firsts)
            if new_wm is not None:
                cutoff = F.lit(new_wm) - F.expr(f"INTERVAL {self.window} SECONDS")
                new_state = new_state.filter(F.col("first_ts") >= cutoff)
            marker = self.spark.createDataFrame([(None, None, new_wm)], "tx_id string, first_ts timestamp, watermark timestamp")
            (new_state.withColumn("watermark", F.lit(new_wm).cast("timestamp")).unionByName(marker)
             .write.mode("overwrite").parquet(os.path.join(self.state, f"batch={batch_id}")))
        finally:
            on_time.unpersist()

    def run(self, records: DataFrame) -> None:
        _run(records.writeStream.foreachBatch(self._process), self.checkpoint)

    def records(self) -> DataFrame:
        return _read_log(self.spark, self.out, RECORD_LOG).drop("batch_id")


def counters_once(messages: DataFrame, landing: DataFrame) -> DataFrame:
    """Consumer counts for one run over ``messages`` against ``landing`` (batch form)."""
    d = dec.decode(messages)
    winners = dec.first_per_tx(dec.accepted(d))
    zero = F.lit(0).cast("bigint")
    per_record = d.select(F.lit(1).cast("bigint").alias("records"), F.col("processed").cast("bigint").alias("processed"),
                          F.col("reason").isNotNull().cast("bigint").alias("rejected"), zero.alias("written"))
    per_new_tx = new_keys_only(winners.select("tx_id"), landing, "tx_id").select(
        zero.alias("records"), zero.alias("processed"), zero.alias("rejected"),
        F.lit(1).cast("bigint").alias("written"))
    c = per_record.unionByName(per_new_tx).agg(*[F.coalesce(F.sum(x), zero).alias(x)
                                                 for x in ["records", "processed", "rejected", "written"]])
    return c.select("records", "processed", "rejected", "written",
                    (F.col("records") - F.col("rejected") - F.col("written")).alias("duplicates"))


def ingest_once(messages: DataFrame, landing: DataFrame, as_of=None) -> DataFrame:
    """The landing table after one run over ``messages`` (batch form of the consumer)."""
    winners = dec.first_per_tx(dec.accepted(dec.decode(messages)))
    new_rows = new_keys_only(dec.landing_rows(winners, as_of), landing, "tx_id")
    return landing.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields]).unionByName(new_rows)

