"""Alerts on users who pay far more often, or far more, in an hour than they used to.

The feed is read as a stream. A payment may be reported again, late, or with other values, so
alerts once raised can change: each batch adds up the hours that its payments touch and
judges these and the 30 days after them anew, as only their baselines hold these hours.

Payments, hourly totals and alerts are stored by month and batch, and the latest batch
counts. A batch that is run again replaces what it wrote, and batches may come in any
order or size, so a restarted stream ends with the same alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.settings import path_status

LIVE_SCHEMA = ("live_id bigint, user_id string, amount decimal(18,2), currency string, timestamp timestamp_ntz, "
               "received_at timestamp_ntz")
BASELINE_HOURS = 720
LEAST_HOURS = 5
FACTOR = 5
TOTAL = "decimal(38,6)"
# What is stored beside the month and the batch.
TABLES = {
    "payments": "live_id bigint, user_id string, hour bigint, amount decimal(18,2), counts boolean",
    "hours": "user_id string, hour bigint, tx_count bigint, gross_amount decimal(38,6)",
    "alerts": "user_id string, hour bigint, alert string, tx_count bigint, gross_amount decimal(38,6), baseline_hours bigint, "
              "baseline_count double, baseline_amount double",
}


def first_reports(payments: DataFrame) -> DataFrame:
    """Per payment its earliest report, and every user and hour that it was reported for."""
    hour = F.floor(F.unix_seconds(F.col("timestamp").cast("timestamp")) / 3600)
    known = payments.withColumn("place", F.when(F.col("user_id").isNotNull() & hour.isNotNull(), F.struct("user_id", hour.alias("hour"))))
    return known.groupBy("live_id").agg(F.min_by(F.struct("place", "amount"), "received_at").alias("first"),
                                        F.collect_set("place").alias("places"))


def hourly_totals(payments: DataFrame) -> DataFrame:
    """Payments and gross amount per user and hour. ``counts`` tells which rows are payments of that hour."""
    return payments.groupBy("user_id", "hour").agg(
        F.count_if("counts").alias("tx_count"),
        F.coalesce(F.sum(F.when(F.col("counts"), F.abs("amount"))), F.lit(0)).cast(TOTAL).alias("gross_amount"))


def judge(hours: DataFrame) -> DataFrame:
    """Every hour with its baseline, and the kind of ``alert`` that it raises or null.

    The baseline is the user's other hours with payments in the 720 hours
    before. An hour is compared with its sums, which are exact, not with means.
    """
    before = Window.partitionBy("user_id").orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    known = hours.filter("tx_count > 0").select(
        "*", F.count(F.lit(1)).over(before).alias("baseline_hours"), F.sum("tx_count").over(before).alias("counts"),
        F.sum("gross_amount").over(before).alias("amounts"))
    often = F.col("tx_count") * F.col("baseline_hours") > FACTOR * F.col("counts")
    much = F.col("gross_amount") * F.col("baseline_hours") > FACTOR * F.col("amounts")
    alert = F.when(often & much, "both").when(often, "count").when(much, "amount")
    return known.select(
        "user_id", "hour", F.when(F.col("baseline_hours") >= LEAST_HOURS, alert).alias("alert"), "tx_count", "gross_amount",
        "baseline_hours", (F.col("counts") / F.col("baseline_hours")).alias("baseline_count"),
        (F.col("amounts").cast("double") / F.col("baseline_hours")).alias("baseline_amount"))


def _month(hour: Column) -> Column:
    """Months since 1970, by which the stored tables are partitioned."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))
    return F.year(day) * 12 + F.month(day)


class VelocityAlerts:
    """The stream's stored tables and what each batch does with them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _path(self, table: str) -> str:
        return os.path.join(self.folder, table)

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        columns = [c.split()[0] for c in TABLES[table].split(", ")]
        (df.select(*columns, _month(F.col("hour")).alias("month"), F.lit(batch_id).cast("bigint").alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(self._path(table)))

    def _stored(self, table: str) -> DataFrame:
        schema = f"{TABLES[table]}, month int, batch bigint"
        if not path_status(self.spark, self._path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _latest(self, table: str, keys: list[str], batch_id: int, months: list[int]) -> DataFrame:
        """The rows of the latest batch per key, up to ``batch_id``, of some months only."""
        stored = self._stored(table).filter((F.col("batch") <= batch_id) & F.col("month").isin(months))
        values = [c for c in stored.columns if c not in [*keys, "month", "batch"]]
        return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row")).select(*keys, "row.*")

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        # A payment counts where its first report puts it, and no longer where another one did.
        reported = batch.select("live_id", "first", F.explode("places").alias("place")).select(
            "live_id", "place.*", "first.amount", F.coalesce(F.col("first.place") == F.col("place"), F.lit(False)).alias("counts"))
        self._write(reported, "payments", batch_id)
        touched = (self._stored("payments").filter(F.col("batch") == batch_id).select("user_id", "hour", "month").distinct()
                   .withColumn("touched", F.lit(True)).persist())
        try:
            months = [r.month for r in touched.select("month").distinct().collect()]
            own = ["user_id", "hour"]
            self._write(hourly_totals(self._latest("payments", ["live_id", *own], batch_id, months).join(touched, own, "left_semi")),
                        "hours", batch_id)
            # These hours lie in the baselines of the 30 days after them, which themselves reach back 30 days.
            near = sorted({m + i for m in months for i in (-2, -1, 0, 1, 2)})
            hours = (self._latest("hours", own, batch_id, near).join(touched.select("user_id").distinct(), "user_id", "left_semi")
                     .join(touched.drop("month"), own, "left"))
            lately = Window.partitionBy("user_id").orderBy("hour").rangeBetween(-BASELINE_HOURS, 0)
            stale = hours.withColumn("stale", F.max("touched").over(lately)).filter("stale")
            # An hour that lost its last payment has no verdict, and so no alert any more.
            verdicts = judge(hours.drop("touched")).drop("tx_count", "gross_amount")
            self._write(stale.join(verdicts, own, "left"), "alerts", batch_id)
        finally:
            touched.unpersist()

    def run(self, payments: DataFrame) -> None:
        """Take in all payments that have arrived, from where the last run stopped."""
        (first_reports(payments).writeStream.outputMode("update").foreachBatch(self._update)
         .option("checkpointLocation", self._path("checkpoint")).trigger(availableNow=True).start().awaitTermination())

    def alerts(self) -> DataFrame:
        """The alerts as they stand now."""
        stored = self._stored("alerts")
        latest = stored.groupBy("user_id", "hour").agg(F.max_by(F.struct(*stored.columns), "batch").alias("row")).select("row.*")
        start = F.timestamp_seconds(F.col("hour") * 3600).cast("timestamp_ntz").alias("hour_start")
        return latest.filter("alert IS NOT NULL").select(
            "user_id", start, "alert", "tx_count", "gross_amount", "baseline_hours", "baseline_count", "baseline_amount")
