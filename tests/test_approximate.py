"""Approximate reports stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.plans import learning, reports
from ledgerline.plans.warehouse import Warehouse

KEYS = ["transaction_date", "source_system", "transaction_tier"]


def test_daily_metrics_approx_within_bounds(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    approx = reports.daily_metrics_approx(w).alias("a")
    exact = w.int_transactions_metrics.alias("e")
    j = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in KEYS], "full_outer")
    assert j.count() == exact.count() == approx.count()
    pairs = j.select(*[F.col(f"a.{c}").alias(f"a_{c}") for c in
                       ["unique_users", "unique_merchants", "unique_categories", "currency_count",
                        "transaction_count", "total_amount"]],
                     *[F.col(f"e.{c}").alias(f"e_{c}") for c in
                       ["unique_users", "unique_merchants", "unique_categories", "currency_count",
                        "transaction_count", "total_amount"]]).collect()
    for p in pairs:
        for c in ["unique_users", "unique_merchants", "unique_categories", "currency_count"]:
            got, want = p[f"a_{c}"], p[f"e_{c}"]
            assert abs(got - want) <= (2 if want < 20 else 0.1 * want), (c, got, want)
        assert p.a_transaction_count == p.e_transaction_count and p.a_total_amount == p.e_total_amount


def test_quantiles_are_amounts_near_the_requested_rank(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    q = {r.category_group: r for r in reports.amount_quantiles_by_category(w).collect()}
    t = w.int_transactions.filter(F.col("amount").isNotNull()).withColumn(
        "g", rules.category_group("category"))
    for g, r in q.items():
        amounts = sorted(x[0] for x in t.filter(F.col("g") == g).select("amount").collect())
        n = len(amounts)
        assert r.n == n
        for prob, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(prob * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (g, prob)


def test_fraud_scores_are_probabilities_and_repeatable(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    s1 = learning.fraud_scores(w).checkpoint()
    assert s1.count() == reports.cross_source_dedup(w).count()
    assert s1.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1) | F.col("fraud_score").isNull()).count() == 0
    s2 = learning.fraud_scores(Warehouse(spark, sf_dir))
    assert s1.join(s2.withColumnRenamed("fraud_score", "s2"), "tx_id").filter("fraud_score != s2").count() == 0
    auc, n = learning.held_out_auc(w, s1)
    assert n > 0 and auc > 0.62


def test_spend_segments_cover_every_user(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    seg = learning.spend_segments(w)
    users = w.fct_user_metrics.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert seg.count() == users and seg.select("segment").distinct().count() == 5


def test_spend_segments_are_repeatable(spark, sf_dir):
    a = learning.spend_segments(Warehouse(spark, sf_dir)).select("user_id", "segment").checkpoint()
    b = learning.spend_segments(Warehouse(spark, sf_dir)).select("user_id", F.col("segment").alias("again"))
    assert a.join(b, "user_id").filter("segment != again").count() == 0
