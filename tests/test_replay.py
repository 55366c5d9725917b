"""Nightly replays against running the builds one by one on a small made-up history."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.incremental import new_keys_only
from ledgerline.plans import core, replay
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import RAW_BATCH_SCHEMA, RAW_STREAM_SCHEMA, RAW_USERS_SCHEMA


def D(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


# Made-up raw loads over five days: re-loads, a correction, a copy loaded by
# several extract runs, a load after the last build, and a merchant whose
# latest category changes.
BATCH = [
    ("b1", "u1", Decimal("10.00"), "USD", "Corner Store", "groceries", D(1, 9), "transactions_2026_03.csv", D(1, 19)),
    ("b1", "u1", Decimal("10.00"), "USD", "Corner Store", "groceries", D(1, 9), "transactions_2026_03.csv", D(3, 19)),
    ("b2", "u2", Decimal("20.00"), "USD", "Corner Store", "rent", D(2, 9), "transactions_2026_03.csv", D(2, 19)),
    ("b2", "u2", Decimal("21.00"), "USD", "Corner Store", "rent", D(2, 9), "transactions_2026_03_fix.csv", D(4, 19)),
]
STREAM = [
    ("s1", "u1", Decimal("5.00"), "EUR", "Fuel Hub", "transport", D(1, 8), D(1, 8, 1), D(1, 8, 15)),
    ("s1", "u1", Decimal("5.00"), "EUR", "Fuel Hub", "transport", D(1, 8), D(1, 8, 1), D(1, 20, 0)),
    ("s2", "u2", Decimal("7.00"), "USD", "Fuel Hub", "health", D(3, 8), D(3, 8, 1), D(3, 18, 0)),
    ("s2", "u2", Decimal("7.50"), "USD", "Fuel Hub", "health", D(3, 8), D(3, 8, 2), D(3, 18, 30)),
    ("s3", "u3", Decimal("9.00"), "USD", "Fuel Hub", "salary", D(5, 21), D(5, 21, 1), D(5, 21, 30)),
]


@pytest.fixture()
def history(spark, tmp_path):
    folder = str(tmp_path / "raw")
    spark.createDataFrame(BATCH, RAW_BATCH_SCHEMA).write.parquet(f"{folder}/raw_batch_tx.parquet")
    spark.createDataFrame(STREAM, RAW_STREAM_SCHEMA).write.parquet(f"{folder}/raw_stream_tx.parquet")
    spark.createDataFrame([], RAW_USERS_SCHEMA).write.parquet(f"{folder}/raw_users.parquet")
    return folder


def _builds():
    return [D(d, 19) for d in range(1, 6)]


def test_load_replay_equals_daily_builds(spark, history):
    table = None
    for t in _builds():
        w = replay.CutoffWarehouse(spark, history, t + dt.timedelta(microseconds=1), as_of=t)
        fresh = w.int_transactions if table is None else new_keys_only(w.int_transactions, table, "hash_key")
        table = fresh if table is None else table.unionByName(fresh)
        table = table.checkpoint()
    got = replay.load_replay(Warehouse(spark, history))
    assert sorted(got.collect(), key=repr) == sorted(table.collect(), key=repr)
    # b2 appears once per winning version; s3 was loaded after the last build.
    assert got.filter("tx_id = 'b2'").count() == 2 and got.filter("tx_id = 's3'").count() == 0


def test_merchant_history_equals_daily_builds(spark, history):
    from ledgerline.plans.dimensions import merchant_attributes

    states = []
    for t in _builds():
        u = Warehouse(spark, history).stg_transactions_unified.filter(F.col("processed_at") <= F.lit(t))
        for r in merchant_attributes(u).collect():
            states.append((r.merchant, t, r.merchant_category, r.business_type, r.risk_rating))
    versions, last = [], {}
    for m, t, *attrs in sorted(states, key=lambda s: (s[0], s[1])):
        if last.get(m) != attrs:
            versions.append([m, *attrs, t, None])
            last[m] = attrs
    for i, v in enumerate(versions):
        nxt = next((w for w in versions[i + 1:] if w[0] == v[0]), None)
        v[5] = nxt[4] if nxt else None
    got = replay.merchant_history(Warehouse(spark, history)).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(tuple(v) for v in versions)


def test_refresh_recomputes_touched_dates_only(spark, history, tmp_path):
    cutoff, as1, as2 = D(3), D(3), dt.datetime(2026, 4, 1)
    got = replay.refresh_metrics(spark, history, cutoff=cutoff, as_of1=as1, as_of2=as2,
                                 work_folder=str(tmp_path / "work"))
    run1 = replay.CutoffWarehouse(spark, history, cutoff, as1).int_transactions
    run2 = run1.unionByName(new_keys_only(Warehouse(spark, history, as2).int_transactions, run1, "hash_key"))
    want = core.int_transactions_metrics(run2, as2).drop("built_at")
    assert sorted(got.drop("built_at").collect(), key=repr) == sorted(want.collect(), key=repr)
    stale = {r.transaction_date: r.built_at for r in got.collect()}
    assert stale[dt.date(2026, 3, 1)] == as1 and stale[dt.date(2026, 3, 2)] == as2
