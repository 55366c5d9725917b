"""Topic decoding, timestamp repair and the streaming consumers."""

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table
from ledgerline.streaming import consumer
from ledgerline.streaming import decode as dec

AS_OF = dt.datetime(2027, 1, 2, 3, 4, 5)


def _records(spark, values):
    rows = [(None if v is None else bytearray(v.encode() if isinstance(v, str) else v), i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("transactions").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"))


FULL = '{"tx_id": "t", "user_id": "u", "amount": 1.5, "currency": "USD", "merchant": "m", "category": "c"'


def test_reject_reasons(spark):
    # Made-up topic values, one per reject case.
    values = ['{bad', "", "[1, 2]", b"\xff\xfe", '{"tx_id": "t", "user_id": "u", "amount": 1, "currency": "USD", "category": "c"}',
              FULL.replace('"m"', "null") + "}", FULL.replace('"t"', "null", 1) + "}",
              FULL.replace("1.5", '"n/a"') + "}", FULL.replace("1.5", '"12.50"') + "}", FULL + ', "extra": 1}']
    d = dec.decode(_records(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in d] == ["bad_json", "bad_json", "bad_json", "bad_json", "missing_field", None,
                                     "null_tx_id", "bad_amount", None, None]
    assert [r.processed for r in d][:4] == [False] * 4
    assert d[8].amount == Decimal("12.5") and d[5].merchant is None and d[5].has_all_keys


def test_a_value_is_one_whole_json_object(spark):
    # Made-up values: text after the object, and a key that comes twice.
    whole = FULL + "}"
    values = [whole + " junk", whole + "] junk", whole + ', "x": 1} junk', whole + whole, whole + " \n", whole[:-1] + ', "merchant": "last"}']
    d = dec.decode(_records(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in d] == ["bad_json"] * 4 + [None, None]
    assert d[5].merchant == "last"


def test_repair_timestamp(spark):
    texts = ["2025-08-15+07:00", "2025-08-15T10:30:00Z", "2025-08-15T10:30:00+07:00", "2025-08-15T10:30:00.123456-05:00",
             "20250815T103000", "2025-08-15", "junk", None, "2025-13-40T10:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dec.repair_timestamp(F.col("t"), AS_OF)).collect()]
    ten30 = dt.datetime(2025, 8, 15, 10, 30)
    assert got == [AS_OF, ten30, ten30, dt.datetime(2025, 8, 15, 10, 30, 0, 123456), ten30,
                   dt.datetime(2025, 8, 15), AS_OF, None, AS_OF]


def _split_topic(spark, sf_dir, folder, parts):
    """Write the topic as ``parts`` files in offset order, one micro-batch each."""
    msgs = read_table(spark, sf_dir, "tx_messages")
    ordered = msgs.withColumn("__b", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for b in range(1, parts + 1):
        ordered.filter(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return [os.path.join(folder, f"part{b}") for b in range(1, parts + 1)]


def _stage(paths, target):
    """Put the files into ``target``; the file source reads them by age, so in the order of ``paths``."""
    os.makedirs(target, exist_ok=True)
    start = time.time() - 1000 + 10 * len(os.listdir(target))
    for n, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.utime(os.path.join(p, f), (start + 10 * n, start + 10 * n))
                os.link(os.path.join(p, f), os.path.join(target, os.path.basename(p) + "-" + f))


def test_restart_mid_topic_gives_the_same_landing_table(spark, sf_dir, tmp_path):
    parts = _split_topic(spark, sf_dir, str(tmp_path / "parts"), 4)
    feed = str(tmp_path / "feed")
    ingest = consumer.LandingIngest(spark, str(tmp_path / "run"), AS_OF)
    ingest.seed_landing(read_table(spark, sf_dir, "tx_landing"))
    _stage(parts[:2], feed)
    ingest.run(consumer.topic_stream(spark, folder=feed, max_files_per_trigger=1))
    _stage(parts[2:], feed)  # restart from the checkpoint with the rest of the topic
    ingest.run(consumer.topic_stream(spark, folder=feed, max_files_per_trigger=1))
    got = ingest.table()
    want = consumer.ingest_once(read_table(spark, sf_dir, "tx_messages"), read_table(spark, sf_dir, "tx_landing"), AS_OF)
    assert got.count() == got.select("tx_id").distinct().count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    totals = ingest.totals().collect()[0]
    assert totals.records == totals.rejected + totals.written + totals.duplicates
    batch = consumer.counters_once(read_table(spark, sf_dir, "tx_messages"), read_table(spark, sf_dir, "tx_landing"))
    assert totals.asDict() == batch.collect()[0].asDict()


def test_the_earliest_record_lands_when_batches_arrive_latest_first(spark, sf_dir, tmp_path):
    feed = str(tmp_path / "feed")
    _stage(list(reversed(_split_topic(spark, sf_dir, str(tmp_path / "parts"), 4))), feed)
    ingest = consumer.LandingIngest(spark, str(tmp_path / "run"), AS_OF)
    messages, landing = read_table(spark, sf_dir, "tx_messages"), read_table(spark, sf_dir, "tx_landing")
    ingest.seed_landing(landing)
    ingest.run(consumer.topic_stream(spark, folder=feed, max_files_per_trigger=1))
    assert sorted(ingest.table().collect(), key=repr) == sorted(consumer.ingest_once(messages, landing, AS_OF).collect(), key=repr)
    assert ingest.totals().collect() == consumer.counters_once(messages, landing).collect()


def test_first_records_state_is_exact_for_any_split(spark, sf_dir, tmp_path):
    parts = _split_topic(spark, sf_dir, str(tmp_path / "parts"), 3)
    feed = str(tmp_path / "feed")
    _stage(list(reversed(parts)), feed)  # batches arrive latest first
    state = consumer.FirstRecords(spark, str(tmp_path / "state"))
    state.run(consumer.topic_stream(spark, folder=feed, max_files_per_trigger=1))
    got = consumer.dedup_first(state.current())
    want = dec.first_per_tx(dec.accepted(dec.decode(read_table(spark, sf_dir, "tx_messages")))).select(
        "tx_id", "partition", "offset", "copies")
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_daily_totals_survive_any_batch_order(spark, sf_dir, tmp_path):
    parts = _split_topic(spark, sf_dir, str(tmp_path / "parts"), 4)
    feed = str(tmp_path / "feed")
    _stage([parts[2], parts[0], parts[3], parts[1]], feed)  # out of order: winners get replaced
    state = consumer.FirstRecords(spark, str(tmp_path / "state"), daily_totals=True, as_of=AS_OF)
    state.run(consumer.topic_stream(spark, folder=feed, max_files_per_trigger=1))
    got = state.totals()
    want = consumer.daily_currency_metrics(state.current(), AS_OF)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_repeats_within_an_hour_are_dropped_with_bounded_state(spark, tmp_path):
    # Made-up topic records, written as three files read one batch each.
    def batch(rows, name):
        vals = [(bytearray((FULL.replace('"t"', f'"{k}"') + "}").encode()), i, dt.datetime(2026, 5, 1, h, m))
                for i, (k, h, m) in enumerate(rows)]
        (spark.createDataFrame(vals, "value binary, offset bigint, timestamp timestamp")
         .select(F.lit(None).cast("binary").alias("key"), "value", F.lit("transactions").alias("topic"),
                 F.lit(0).alias("partition"), F.col("offset") + F.lit(len(name) * 100), "timestamp")
         .coalesce(1).write.parquet(str(tmp_path / "feed" / name)))

    batch([("k1", 10, 0), ("k1", 10, 10), ("k2", 10, 0)], "a")
    batch([("k3", 14, 0)], "bb")
    batch([("k1", 13, 30)], "ccc")
    batch([("k2", 9, 30), ("k4", 8, 0)], "dddd")  # late: older than the watermark
    dedup = consumer.WindowedDedup(spark, str(tmp_path / "dedup"))
    dedup.run(consumer.topic_stream(spark, folder=str(tmp_path / "feed" / "*"), max_files_per_trigger=1))
    got = sorted((r.tx_id, r.timestamp.hour, r.timestamp.minute) for r in dedup.records().collect())
    # The 10:10 repeat is within an hour of k1's first record; 13:30 is later and passes;
    # the last batch is older than the watermark (13:00) and passes as late.
    assert got == [("k1", 10, 0), ("k1", 13, 30), ("k2", 9, 30), ("k2", 10, 0), ("k3", 14, 0), ("k4", 8, 0)]
    # Only keys whose first record is within an hour of the watermark stay in state.
    state = spark.read.parquet(str(tmp_path / "dedup" / "state" / "batch=3")).filter("tx_id IS NOT NULL")
    assert sorted(r.tx_id for r in state.collect()) == ["k1", "k3"]


def test_consumers_read_a_topic_folder_and_find_their_state_on_any_path(spark, sf_dir, tmp_path):
    """The topic as a folder of part files, and state under a ``file://`` folder, give the same rows."""
    import os

    from ledgerline import jobs
    from ledgerline.streaming import consumer

    for name in ("tx_landing", "raw_stream_tx"):
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(os.path.join(sf_dir, "tx_messages.parquet")).repartition(4).write.parquet(str(tmp_path / "tx_messages.parquet"))
    want = jobs.stream_dedup_first(spark, sf_dir)
    got = jobs.stream_dedup_first(spark, str(tmp_path))
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    ingest = consumer.LandingIngest(spark, f"file://{tmp_path}/work")
    ingest.seed_landing(spark.read.parquet(os.path.join(sf_dir, "tx_landing.parquet")))
    ingest.run(consumer.topic_stream(spark, folder=str(tmp_path / "tx_messages.parquet")))
    rows = ingest.table()
    assert rows.count() == rows.select("tx_id").distinct().count()


def test_an_empty_topic_gives_empty_results(spark, tmp_path):
    folder = str(tmp_path / "topic")
    spark.createDataFrame([], consumer.TOPIC_SCHEMA).write.parquet(folder)
    first = consumer.FirstRecords(spark, str(tmp_path / "first"), daily_totals=True)
    first.run(consumer.topic_stream(spark, folder=folder))
    assert consumer.dedup_first(first.current()).collect() == [] and first.totals().collect() == []
    dedup = consumer.WindowedDedup(spark, str(tmp_path / "dedup"))
    dedup.run(consumer.topic_stream(spark, folder=folder))
    assert dedup.records().collect() == []
