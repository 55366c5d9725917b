"""Warehouse builds that each continue what the last one stored.

A build reads the transactions loaded since the last build, adds those with new content to the
core table, and recomputes the metrics of the dates they fall on. User history gets the versions
that open or close. Nothing stored is changed: for metrics and versions the latest build counts.
All tables of a build appear together with its commit, so a stopped build is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.committed import CommittedTables, schema_text
from ledgerline.operators.history import scd2_step
from ledgerline.operators.incremental import new_keys_only
from ledgerline.plans import core, dimensions, staging
from ledgerline.plans.warehouse import Warehouse
from ledgerline.settings import as_datetime, ts_literal

LOG = "table_name string, row_count bigint, new_rows bigint, closed_rows bigint, total_amount decimal(38,6)"


class SuccessiveBuilds:
    """Stored tables below ``out_folder``, built from the raw tables in ``raw_folder``."""

    def __init__(self, spark: SparkSession, raw_folder: str, out_folder: str) -> None:
        self.spark, self.raw = spark, Warehouse(spark, raw_folder)
        shapes = {"int_transactions": self.raw.int_transactions, "int_transactions_metrics": self.raw.int_transactions_metrics,
                  "user_history": self._user_step(None, dimensions.latest_user_rows(self.raw.raw("raw_users"), self.raw.as_of), self.raw.as_of)}
        self.store = CommittedTables(spark, out_folder, {name: schema_text(df.schema.fields) for name, df in shapes.items()} | {"log": LOG})

    def new_transactions(self, since, until) -> DataFrame:
        """Staged transactions of which a load arrived from ``since`` (None: ever) and before ``until``.

        Staging keeps the newest load of a tx_id. If there is one in this time, it is
        the newest of all, so older loads needn't be read.
        """
        def loaded(name: str, time: str) -> DataFrame:
            rows = self.raw.raw(name).filter(F.col(time) < ts_literal(until))
            return rows if since is None else rows.filter(F.col(time) >= ts_literal(since))

        return staging.stg_transactions_unified(staging.stg_transactions_batch(loaded("raw_batch_tx", "ingested_at")),
                                                staging.stg_transactions_stream(loaded("raw_stream_tx", "loaded_at")))

    def metrics(self) -> DataFrame:
        """The metrics as they stand: of each date, the rows of the last build that computed it."""
        return _latest_metrics(self.store.read("int_transactions_metrics"))

    def user_history(self) -> DataFrame:
        """All user versions as they stand."""
        return _latest_versions(self.store.read("user_history"))

    @staticmethod
    def _user_step(history: DataFrame | None, source: DataFrame, run_at) -> DataFrame:
        """The versions that a run opens or closes. Users whose latest rows differ keep theirs."""
        clear = source.groupBy("user_id").count().filter("count = 1").select("user_id")
        unclear = source.select("user_id").distinct().join(clear, "user_id", "left_anti")
        if history is not None:
            history = history.join(unclear, "user_id", "left_anti")
        after = scd2_step(history, source.join(clear, "user_id", "left_semi").select(*source.columns), "user_id",
                          dimensions.USER_CHECK_COLUMNS, as_datetime(run_at))
        t = ts_literal(run_at)
        return after.filter((F.col("valid_from") == t) | (F.col("valid_to") == t))

    def build(self, run_at) -> DataFrame:
        """Build at ``run_at`` on top of the finished builds; returns the log rows of this build."""
        if self.store.finished(run_at):
            return self.store.read("log", run_at)
        attempt, t = uuid.uuid4().hex, ts_literal(run_at)
        last = self.store.commits().agg(F.max("run_at")).first()[0]
        stored = self.store.read("int_transactions")

        fresh = core.int_transactions(self.new_transactions(last, run_at), run_at)
        added = self.store.write(new_keys_only(fresh, stored, "hash_key").select(*stored.columns), "int_transactions", attempt)
        transactions = stored.unionByName(added)

        dates = added.select(F.col("transaction_date").alias("__date")).distinct()
        touched = transactions.join(dates, F.col("transaction_date").eqNullSafe(F.col("__date")), "left_semi")
        recomputed = self.store.write(core.int_transactions_metrics(touched, run_at), "int_transactions_metrics", attempt)
        metrics = _latest_metrics(self.store.read("int_transactions_metrics").unionByName(recomputed))

        users = self.user_history() if last else None
        changes = self.store.write(self._user_step(users, dimensions.latest_user_rows(self.raw.raw("raw_users"), run_at), run_at),
                                   "user_history", attempt)
        history = _latest_versions(self.store.read("user_history").unionByName(changes))

        # The fact and its dimensions come from the stored core table, not from the raw tables.
        w = Warehouse(self.spark, self.raw.folder, run_at)
        w.__dict__ |= {"int_transactions": transactions, "stg_transactions_unified": transactions, "user_snapshot_history": history}
        self.store.schemas["fct_transactions"] = schema_text(w.fct_transactions.schema.fields)
        facts = self.store.write(w.fct_transactions, "fct_transactions", attempt)

        def log(name: str, table: DataFrame, since: str, amount: str | None) -> DataFrame:
            closed = F.count_if(F.coalesce(F.col("valid_to") == t, F.lit(False))) if "valid_to" in table.columns else F.lit(0).cast("long")
            return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(since) == t).alias("new_rows"),
                             closed.alias("closed_rows"), (F.sum(amount) if amount else F.lit(None)).cast("decimal(38,6)").alias("total_amount"))

        rows = (log("int_transactions", transactions, "built_at", "amount")
                .unionByName(log("int_transactions_metrics", metrics, "built_at", "total_amount"))
                .unionByName(log("user_history", history, "valid_from", None)).unionByName(log("fct_transactions", facts, "built_at", "amount")))
        self.store.write(rows, "log", attempt)
        self.store.commit(attempt, run_at)
        return self.store.read("log", run_at)


def _latest_metrics(stored: DataFrame) -> DataFrame:
    last = stored.groupBy(F.col("transaction_date").alias("__date")).agg(F.max("built_at").alias("__last"))
    return stored.join(last, F.col("transaction_date").eqNullSafe(F.col("__date")) & (F.col("built_at") == F.col("__last")), "left_semi")


def _latest_versions(stored: DataFrame) -> DataFrame:
    """A version is stored when it opens, and again when it closes."""
    return (stored.groupBy("scd_id").agg(F.max_by(F.struct(*stored.columns), F.coalesce("valid_to", "valid_from")).alias("row"))
            .select("row.*"))


def run_builds(spark: SparkSession, raw_folder: str, out_folder: str, times: list) -> DataFrame:
    """Builds at all ``times``, and what each did to every table."""
    builds, result = SuccessiveBuilds(spark, raw_folder, out_folder), None
    for run_at in times:
        rows = builds.build(run_at).select(ts_literal(run_at).alias("build_at"), "*")
        result = rows if result is None else result.unionByName(rows)
    return result
