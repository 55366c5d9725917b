"""Totals before a moment equal a plain loop, also for a user who holds half of all rows."""

import random

from pyspark.sql import functions as F

from ledgerline.operators.running_totals import DAY, totals_before


def test_totals_before_match_a_loop(spark):
    rng = random.Random(4)
    users = ["busy"] * 10 + [f"u{i}" for i in range(9)] + [None]
    events = [(rng.choice(users), rng.choice([None, *[rng.randint(0, 40) * DAY // 8 for _ in range(30)]]), 1, rng.randint(-5, 9)) for _ in range(600)]
    moments = [(rng.choice(users), rng.randint(-4, 44) * DAY // 8, i) for i in range(300)]
    got = totals_before(spark.createDataFrame(events, "user string, at long, n int, amount int"),
                        spark.createDataFrame(moments, "user string, at long, i int"), "user", ["n", "amount"])
    want = []
    for user, at, i in moments:
        before = [e for e in events if user and e[0] == user and e[1] is not None and e[1] < at]
        if user:
            want.append((user, at, i, len(before), sum(e[3] for e in before), max((e[1] for e in before), default=None)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_recent_totals_match_a_loop_for_busy_and_quiet_users(spark):
    rng = random.Random(7)
    users = [*["busy"] * 3_000, *[f"u{i % 1_500}" for i in range(3_000)], None]
    rows = [(user, rng.choice([None, *[rng.randint(0, 90) * DAY // 2 for _ in range(30)]]), i, rng.randint(-5, 9)) for i, user in enumerate(users)]
    got = totals_before(None, spark.createDataFrame(rows, "user string, at long, i int, amount int"), "user", ["amount"],
                        recent={"day": ("amount", DAY), "month": ("amount", 30 * DAY)})
    own = {}
    for user, at, _, amount in rows:
        if user and at is not None:
            own.setdefault(user, []).append((at, amount))
    want = []
    for user, at, i, _ in rows:
        if user and at is not None:
            before = [e for e in own[user] if e[0] < at]
            want.append((user, at, i, sum(e[1] for e in before), *[sum(e[1] for e in before if e[0] >= at - n * DAY) for n in (1, 30)],
                         max((e[0] for e in before), default=None)))
    assert got.columns == ["user", "at", "i", "amount", "day", "month", "last_at"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_quiet_users_are_shuffled_once(spark):
    events = spark.range(5_000).select(F.col("id").cast("string").alias("user"), F.col("id").alias("at"), F.lit(1).alias("n"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        totals = totals_before(events, events.select("user", "at"), "user", ["n"])
        # Only rows of busy users, of which there are none, are dealt again.
        shuffled = totals._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1:]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(shuffled) <= 1


def test_a_busy_user_is_spread_over_tasks(spark):
    events = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, "busy").otherwise(F.col("id").cast("string")).alias("user"),
                                        (F.col("id") * (DAY // 100)).alias("at"), F.lit(1).alias("n"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = totals_before(events, events.select("user", "at"), "user", ["n"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) == 8 and max(r["count"] for r in parts) < 5_000
