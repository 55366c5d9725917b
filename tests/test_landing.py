"""Landing table extracts: arrival order, keyed insert and topic messages."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.sources import landing
from ledgerline.sources.tables import LANDING_SCHEMA, read_table


def test_arrival_order_is_gapless_and_matches_a_global_sort(spark, sf_dir):
    src = read_table(spark, sf_dir, "tx_landing")
    got = landing.arrival_order(src, partitions=7).select("tx_id", "arrival_rank")
    want = src.select("tx_id", F.row_number().over(Window.orderBy(
        F.col("ingested_at").asc_nulls_first(), "tx_id")).cast("bigint").alias("arrival_rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_extract_rounds_and_skips_amounts_that_do_not_fit(spark):
    # Made-up landing rows.
    rows = [("a", Decimal("1.005"), dt.datetime(2026, 1, 1)), ("b", Decimal("-2.345"), dt.datetime(2026, 1, 1)),
            ("c", None, dt.datetime(2026, 1, 1)), ("d", Decimal("1" + "0" * 19), dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "tx_id string, amount decimal(38,18), ingested_at timestamp_ntz").select(
        "tx_id", F.lit("u").alias("user_id"), "amount", F.lit("USD").alias("currency"), F.lit("m").alias("merchant"),
        F.lit("c").alias("category"), F.lit(None).cast("timestamp_ntz").alias("timestamp"), "ingested_at")
    got = {r.tx_id: r.amount for r in landing.extract_to_raw(df, dt.datetime(2027, 1, 1)).collect()}
    assert got == {"a": Decimal("1.01"), "b": Decimal("-2.35"), "c": None}


def test_insert_if_absent_is_idempotent(spark, sf_dir, tmp_path):
    path = str(tmp_path / "landing")
    read_table(spark, sf_dir, "tx_landing").write.parquet(path)
    cands = read_table(spark, sf_dir, "raw_stream_tx")
    first = landing.insert_into_landing(spark, cands, path)
    before = spark.read.parquet(path)
    assert before.groupBy("tx_id").count().filter("count > 1").count() == 0
    second = landing.insert_into_landing(spark, cands, path)
    assert first["inserted"] > 0 and second["inserted"] == 0
    assert first["attempted"] == second["attempted"] == cands.select("tx_id").distinct().count()


def test_messages_decode_back_to_the_rows(spark, sf_dir):
    src = read_table(spark, sf_dir, "tx_landing")
    msgs = landing.to_messages(src)
    back = msgs.select(F.from_json("value", LANDING_SCHEMA).alias("r")).select("r.*")
    assert msgs.filter(F.col("key").isNull()).count() == src.filter(F.col("tx_id").isNull()).count()
    assert sorted(back.collect(), key=repr) == sorted(src.collect(), key=repr)


def test_append_extract_creates_the_table_and_reports_counts(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "raw")
    src = read_table(spark, sf_dir, "tx_landing")
    first = landing.append_extract(spark, src, folder, dt.datetime(2027, 1, 1))
    second = landing.append_extract(spark, src, folder, dt.datetime(2027, 1, 2))
    raw = spark.read.parquet(f"{folder}/raw_stream_tx.parquet")
    assert first["extracted"] == second["extracted"] == src.count()
    assert raw.count() == first["inserted"] + second["inserted"]
    assert raw.select("loaded_at").distinct().count() == 2


def test_extract_since_keeps_only_newer_rows(spark, sf_dir):
    src = read_table(spark, sf_dir, "tx_landing")
    mid = src.agg(F.percentile_approx("ingested_at", 0.5)).collect()[0][0]
    got = landing.extract_to_raw(src, dt.datetime(2027, 1, 1), since=mid)
    assert got.count() == src.filter(F.col("ingested_at") > F.lit(mid)).count()
