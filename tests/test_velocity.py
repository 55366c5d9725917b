"""Velocity alerts don't depend on the order of payments, on batches or on restarts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.streaming.topic_sql import TOPIC_SQL
from ledgerline.streaming.velocity import LIVE_SCHEMA, VelocityAlerts, first_reports
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def moved(spark, sf_dir):
    """Payments of the busiest users; some are reported again, earlier, for another hour or user."""
    live = spark.read.parquet(os.path.join(sf_dir, "live_tx.parquet"))
    busy = live.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(25).select("user_id")
    rows = live.join(busy, "user_id").withColumn("n", F.pmod(F.xxhash64("live_id"), F.lit(40)))
    again = rows.filter("n < 6").withColumn("received_at", F.expr("received_at - INTERVAL 1 DAY")).withColumn(
        "timestamp", F.when(F.col("n") < 2, F.expr("timestamp - INTERVAL 50 HOURS")).when(F.col("n") > 4, None).otherwise(F.col("timestamp"))).withColumn(
        "user_id", F.when(F.col("n") == 3, "someone else").otherwise(F.col("user_id"))).withColumn("amount", F.col("amount") * 40)
    columns = [c.split()[0] for c in LIVE_SCHEMA.split(", ")]
    return rows.select(*columns).unionByName(again.select(*columns)).select(*[F.col(c).cast(t) for c, t in (x.split() for x in LIVE_SCHEMA.split(", "))])


def test_any_split_gives_the_alerts_of_the_whole_table(spark, tmp_path, moved):
    folder = str(tmp_path / "live")
    half = moved.agg(F.percentile_approx("live_id", 0.5)).first()[0]
    # What arrived last comes first, and some payments come twice.
    parts = [moved.filter(F.col("live_id") > half), moved.filter((F.col("live_id") <= half) & (F.col("live_id") % 2 == 0)),
             moved.filter((F.col("live_id") <= half + 50) & (F.col("live_id") % 2 != 0))]
    state = str(tmp_path / "state")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        # A new consumer each time, as after a restart.
        alerts = VelocityAlerts(spark, state)
        alerts.run(spark.readStream.schema(LIVE_SCHEMA).parquet(folder))
    con = duck(str(tmp_path))
    con.execute(f"CREATE OR REPLACE VIEW live_tx AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert assert_same(alerts.alerts(), con, TOPIC_SQL["user_velocity_alerts"]) > 0


def test_a_batch_run_again_changes_nothing(spark, tmp_path, moved):
    alerts = VelocityAlerts(spark, str(tmp_path / "state"))
    alerts._update(first_reports(moved), 0)
    before = sorted(map(str, alerts.alerts().collect()))
    alerts._update(first_reports(moved), 0)
    assert before and sorted(map(str, alerts.alerts().collect())) == before


def test_an_empty_feed_has_no_alerts(spark, tmp_path):
    folder = str(tmp_path / "live")
    spark.createDataFrame([], LIVE_SCHEMA).write.parquet(folder)
    alerts = VelocityAlerts(spark, str(tmp_path / "state"))
    alerts.run(spark.readStream.schema(LIVE_SCHEMA).parquet(folder))
    assert alerts.alerts().collect() == []
