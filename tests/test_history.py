"""Type-2 history: the step operator, the one-pass replay and their agreement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import ConflictingSourceRows, scd2_replay, scd2_step

T = [dt.datetime(2025, 1, d) for d in range(1, 6)]
SCHEMA = "k string, a string, b int"


def _run(spark, history, rows, t):
    return scd2_step(history, spark.createDataFrame(rows, SCHEMA), "k", ["a", "b"], t).checkpoint()


def test_four_run_scenario(spark):
    h = _run(spark, None, [("A", "x", 1), ("B", "y", 2)], T[0])
    assert (h.count(), h.filter("valid_to IS NULL").count()) == (2, 2)
    h = _run(spark, h, [("A", "x", 9), ("C", "z", 3)], T[1])  # A changed, B gone, C new
    assert (h.count(), h.filter("valid_to IS NULL").count()) == (4, 2)
    h = _run(spark, h, [("A", "x", 9), ("C", "z", 3)], T[2])
    assert (h.count(), h.filter("valid_to IS NULL").count()) == (4, 2)
    h = _run(spark, h, [("A", "x", 9), ("C", "z", 3), ("B", "y", 2)], T[3])  # B returns
    assert (h.count(), h.filter("valid_to IS NULL").count()) == (5, 3)
    b = h.filter("k = 'B'").orderBy("valid_from").collect()
    assert b[0].valid_to == T[1] and b[1].valid_from == T[3] and b[1].valid_to is None


def test_null_to_value_is_a_change_and_null_equals_null(spark):
    h = _run(spark, None, [("A", None, 1)], T[0])
    h = _run(spark, h, [("A", None, 1)], T[1])
    assert h.count() == 1
    h = _run(spark, h, [("A", "v", 1)], T[2])
    assert h.count() == 2


def _brute_force(spark, loads):
    """Run scd2_step at every load time with each key's latest row so far."""
    times = sorted({r[3] for r in loads})
    history = None
    for t in times:
        latest = {}
        for k, a, b, lt in sorted(loads, key=lambda r: r[3]):
            if lt <= t:
                latest[k] = (k, a, b)
        history = _run(spark, history, list(latest.values()), t)
    return history


def test_replay_equals_running_every_load(spark):
    # Made-up loads: keys re-sent unchanged, changed, and unchanged again.
    loads = [("A", "x", 1, T[0]), ("B", "y", 2, T[0]), ("A", "x", 1, T[1]), ("A", "z", 1, T[2]),
             ("B", None, 2, T[2]), ("C", "c", 5, T[3]), ("A", "x", 1, T[4]), ("A", "x", 1, T[4])]
    df = spark.createDataFrame(loads, SCHEMA + ", t timestamp_ntz")
    got = scd2_replay(df, "k", ["a", "b"], "t").select("k", "a", "b", "valid_from", "valid_to", "scd_id")
    want = _brute_force(spark, loads).select("k", "a", "b", "valid_from", "valid_to", "scd_id")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.groupBy("k").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).filter("open != 1").count() == 0


def test_replay_refuses_conflicting_rows(spark):
    loads = [("A", "x", 1, T[0]), ("A", "y", 1, T[0])]
    with pytest.raises(ConflictingSourceRows):
        scd2_replay(spark.createDataFrame(loads, SCHEMA + ", t timestamp_ntz"), "k", ["a", "b"], "t")
