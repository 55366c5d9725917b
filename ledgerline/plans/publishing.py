"""Publish new transactions only when few enough of them are faulty.

Each run writes a source's new rows aside and checks them there. They join the live table
together, or not at all. Refused rows are checked again by the next run, along with what has been
loaded since. A run counts once it is committed, so a stopped run is simply run again.

Several runs in a row share one staging of the raw tables: it notes for each row which runs see it
as the newest of its tx_id, so that each run only reads its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.committed import CommittedTables, schema_text
from ledgerline.operators.incremental import new_keys_only
from ledgerline.operators.running_totals import micros
from ledgerline.plans import staging
from ledgerline.plans.warehouse import Warehouse
from ledgerline.settings import as_datetime, ts_literal, written

# Share of faulty rows from which a source's new rows are refused.
FAULTY_SHARE = 0.005
LOAD_TIMES = {staging.BATCH: "ingested_at", staging.STREAM: "loaded_at"}
REPORT = "run_at timestamp_ntz, source_system string, candidates long, failed_rows long, published boolean, live_rows long"


class CheckedPublishing:
    """A live table of transactions below ``out_folder``, fed from the raw tables in ``raw_folder``."""

    def __init__(self, spark: SparkSession, raw_folder: str, out_folder: str) -> None:
        self.spark, self.raw = spark, Warehouse(spark, raw_folder)
        self.store = CommittedTables(spark, out_folder, {"live": schema_text(self.raw.stg_transactions_unified.schema.fields), "report": REPORT})

    def live(self) -> DataFrame:
        return self.store.read("live")

    def staged(self, times: list, since: dict | None = None) -> DataFrame:
        """For each run in ``times``, the newest row of every tx_id loaded between the run before and this one.

        ``due`` is the first run that sees the row, ``replaced`` the first one that sees a
        newer row of the tx_id, and ``first_due`` the first one that saw the same content.
        With ``since``, only a source's loads from then on are read. What came before is
        unknown then, so ``first_due`` is 0.
        """
        times, since = sorted(times), since or {}

        def due(time: str) -> Column:
            return micros(F.coalesce(*[F.when(F.col(time) < ts_literal(t), ts_literal(t)) for t in times]))

        def loaded(table: str, source: str) -> DataFrame:
            time = F.col(LOAD_TIMES[source])
            rows = self.raw.raw(table).filter(time < ts_literal(times[-1]))
            return rows.filter(time >= ts_literal(since[source])) if source in since else rows

        rows = staging.stg_transactions_unified(
            staging.stg_transactions_batch(loaded("raw_batch_tx", staging.BATCH), per=[due(LOAD_TIMES[staging.BATCH])]),
            staging.stg_transactions_stream(loaded("raw_stream_tx", staging.STREAM), per=[due(LOAD_TIMES[staging.STREAM])]))
        of_tx, of_content = Window.partitionBy("tx_id", "source_system"), Window.partitionBy("tx_id", "source_system", "hash_key")
        rows = rows.withColumn("due", due("processed_at")).select(
            "*", F.lead("due").over(of_tx.orderBy("due")).alias("replaced"),
            F.when(F.col("source_system").isin(list(since)), F.lit(0)).otherwise(F.min("due").over(of_content)).alias("first_due"))
        # A run's rows lie together in a few files, and the others are skipped.
        return written(rows.hint("rebalance", "due").sortWithinPartitions("due"))

    def candidates(self, staged: DataFrame, since: dict, until) -> DataFrame:
        """Staged rows of both sources that aren't live.

        Whatever was staged when a source was last published (``since``) is live, so only rows due
        later are read. Only content seen before then is looked up in the live table.
        """
        until = micros(ts_literal(until))
        last = F.coalesce(*[F.when(F.col("source_system") == s, micros(ts_literal(t))) for s, t in since.items()], F.lit(0))
        # The earliest time stands alone, as it can be compared before a row is read.
        earliest = micros(ts_literal(min(since.values()))) if len(since) == len(LOAD_TIMES) else F.lit(0)
        due = staged.filter((F.col("due") > earliest) & (F.col("due") <= until) & (F.col("due") > last)
                            & (F.col("replaced").isNull() | (F.col("replaced") > until)))
        columns = self.raw.stg_transactions_unified.columns
        if not since:
            return due.select(columns)
        seen = due.filter(F.col("first_due") <= last).select(columns)
        # Stored, so that its size is known: few keys are sent to the live table instead of shuffling that.
        live = self.live().select("hash_key").join(written(seen.select("hash_key")), "hash_key", "left_semi")
        return due.filter(F.col("first_due") > last).select(columns).unionByName(new_keys_only(seen, live, "hash_key"))

    def run(self, run_at, staged: DataFrame | None = None) -> DataFrame:
        """Publish what was loaded before ``run_at``; returns the report's row per source.

        ``staged`` may hold the staged rows of several runs, among them this one and all before it.
        """
        if self.store.finished(run_at):
            return self.store.read("report", run_at)
        earlier = self.store.read("report").collect()  # Two rows a run.
        since = {s: max(r.run_at for r in earlier if r.published and r.source_system == s)
                 for s in LOAD_TIMES if any(r.published and r.source_system == s for r in earlier)}
        aside = written(self.candidates(self.staged([run_at], since) if staged is None else staged, since, run_at))
        counts = {r.source_system: r for r in aside.groupBy("source_system").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.expr("amount IS NULL OR `timestamp` IS NULL")).alias("failed")).collect()}
        accepted = [s for s, r in counts.items() if r.failed / r.n < FAULTY_SHARE]
        attempt, rows = uuid.uuid4().hex, []
        if accepted:
            self.store.write(aside.filter(F.col("source_system").isin(accepted)), "live", attempt)
        for source in LOAD_TIMES:
            n, failed = (counts[source].n, counts[source].failed) if source in counts else (0, 0)
            live = sum(r.candidates for r in earlier if r.published and r.source_system == source)
            rows.append((as_datetime(run_at), source, n, failed, source in accepted, live + n * (source in accepted)))
        self.store.write(self.spark.createDataFrame(rows, REPORT).coalesce(1), "report", attempt)
        self.store.commit(attempt, run_at)
        return self.store.read("report", run_at)


def publish_runs(spark: SparkSession, raw_folder: str, out_folder: str, times: list) -> DataFrame:
    """Runs at all ``times``, and the report of every run."""
    publishing = CheckedPublishing(spark, raw_folder, out_folder)
    finished = [r.run_at for r in publishing.store.commits().collect()]  # One row a run.
    times = [t for t in map(as_datetime, times) if t not in finished]
    if times:
        staged = publishing.staged([*finished, *times])
        for run_at in times:
            publishing.run(run_at, staged)
    return publishing.store.read("report")
