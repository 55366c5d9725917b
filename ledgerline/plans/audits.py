"""Audits and data-quality reports over the raw tables and the warehouse.

* Load audits: per extract run and per batch-file load.
* Raw-layer duplicate rates against the 0.5 % error target.
* The 54 declared not-null and unique checks, referential integrity,
  value ranges, freshness and late arrivals.
* Chargeback facts and fraud rates by merchant type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar, rules
from ledgerline.operators.quality import run_checks
from ledgerline.plans.reports import SUM_TYPE, _ratio, _sum0, cross_source_dedup
from ledgerline.plans.staging import BATCH, STREAM, USER_COLUMNS
from ledgerline.plans.warehouse import Warehouse
from ledgerline.settings import ts_literal

ERROR_RATE_TARGET = 0.005


# ---------------------------------------------------------------- load audits

def extract_run_audit(raw_stream: DataFrame) -> DataFrame:
    """Per extract run: rows, distinct and new transactions, recopies, exact duplicates."""
    whole = raw_stream.groupBy(*raw_stream.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_tx = whole.groupBy("loaded_at", "tx_id").agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct_rows"))
    first = Window.partitionBy("tx_id")
    per_tx = per_tx.withColumn("__new", F.col("loaded_at") == F.min("loaded_at").over(first))
    g = per_tx.groupBy("loaded_at").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_tx"),
        F.count_if("__new").alias("new_tx"),
        F.sum("__distinct_rows").alias("__distinct_rows"))
    return g.select("loaded_at", "rows", "distinct_tx", "new_tx",
                    (F.col("distinct_tx") - F.col("new_tx")).alias("recopied_tx"),
                    (F.col("rows") - F.col("__distinct_rows")).cast("bigint").alias("exact_duplicates"))


def batch_load_audit(raw_batch: DataFrame) -> DataFrame:
    """Per (file, load time): rows, transactions seen before and those whose amount changed.

    A transaction changed when the amounts of this load and of all earlier
    loads (any file), NULL counted as a value, are not one single value. Each
    side is summarised by min, max and whether it holds NULL or non-NULL
    amounts, so no pairs of rows are formed.
    """
    a = F.col("amount")
    whole = raw_batch.groupBy(*raw_batch.columns).agg(F.count(F.lit(1)).alias("__c"))
    load_tx = whole.groupBy("source_file", "ingested_at", "tx_id").agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct_rows"),
        F.min(a).alias("amin"), F.max(a).alias("amax"),
        F.max(a.isNull()).alias("anull"), F.max(a.isNotNull()).alias("aval"))
    at_time = whole.groupBy("tx_id", "ingested_at").agg(
        F.min(a).alias("tmin"), F.max(a).alias("tmax"),
        F.max(a.isNull()).alias("tnull"), F.max(a.isNotNull()).alias("tval"))
    before = Window.partitionBy("tx_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = at_time.select(
        "tx_id", "ingested_at",
        F.min("tmin").over(before).alias("emin"), F.max("tmax").over(before).alias("emax"),
        F.max("tnull").over(before).alias("enull"), F.max("tval").over(before).alias("eval"))
    j = load_tx.join(earlier, ["tx_id", "ingested_at"], "left")
    seen = F.col("enull") | F.col("eval")
    all_null = ~F.col("aval") & ~F.col("eval")
    one_value = (~F.col("anull") & ~F.col("enull") & (F.col("amin") == F.col("amax"))
                 & (F.col("emin") == F.col("emax")) & (F.col("amin") == F.col("emin")))
    changed = seen & ~(all_null | one_value)
    g = j.groupBy("source_file", "ingested_at").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_tx"),
        F.count_if(F.coalesce(seen, F.lit(False))).alias("seen_before"),
        F.count_if(F.coalesce(changed, F.lit(False))).alias("changed"),
        F.sum("__distinct_rows").alias("__d"))
    return g.select("source_file", "ingested_at", "rows", "distinct_tx", "seen_before", "changed",
                    (F.col("rows") - F.col("__d")).cast("bigint").alias("exact_duplicates"))


def raw_duplicate_report(w: Warehouse) -> DataFrame:
    parts = []
    for name, key in [("raw_stream_tx", "tx_id"), ("raw_batch_tx", "tx_id"), ("raw_users", "user_id")]:
        df = w.raw(name)
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
        s = whole.agg(F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("__distinct_rows"),
                      F.countDistinct(key).alias("distinct_keys"))
        parts.append(s.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                              "distinct_keys", "__distinct_rows"))
    u = reduce(DataFrame.unionByName, parts)
    dup = (F.col("rows") - F.col("__distinct_rows")).cast("bigint")
    rate = _ratio(dup, F.col("rows"))
    return u.select("table_name", "rows", "distinct_keys",
                    (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("repeated_rows"),
                    dup.alias("exact_duplicates"), rate.alias("duplicate_rate"),
                    (rate < ERROR_RATE_TARGET).alias("within_target"))


# ---------------------------------------------------------------- declared checks

DECLARED_CHECKS: list[tuple[str, str, str]] = (
    [("raw_stream_tx", "tx_id", "not_null"), ("raw_batch_tx", "tx_id", "not_null"),
     ("raw_users", "user_id", "not_null"),
     ("stg_transactions_batch", "tx_id", "not_null"), ("stg_transactions_stream", "tx_id", "not_null"),
     ("stg_transactions_unified", "tx_id", "not_null")]
    + [("stg_users", c, "not_null") for c in USER_COLUMNS + ["ingested_at"]]
    + [("int_transactions", "tx_id", "not_null"),
       ("fct_transactions", "tx_id", "not_null"), ("fct_transactions", "amount", "not_null"),
       ("int_transactions_metrics", "transaction_date", "not_null"),
       ("fct_daily_transactions", "transaction_date", "not_null"),
       ("fct_user_metrics", "user_id", "not_null"), ("fct_user_metrics", "month_start", "not_null"),
       ("dim_users", "user_key", "not_null"), ("dim_users", "user_id", "not_null"),
       ("dim_merchants", "merchant_key", "not_null"), ("dim_merchants", "merchant_id", "not_null"),
       ("dim_categories", "category_key", "not_null"), ("dim_categories", "category_name", "not_null"),
       ("dim_currencies", "currency_key", "not_null"), ("dim_currencies", "currency_code", "not_null"),
       ("dim_dates", "date_key", "not_null"), ("dim_dates", "full_date", "not_null"),
       ("dim_users_history", "user_key", "not_null")]
    + [("stg_users", "user_id", "unique"), ("int_transactions", "tx_id", "unique"),
       ("fct_transactions", "tx_id", "unique"), ("dim_users_history", "user_key", "unique"),
       ("dim_users", "user_key", "unique"), ("dim_users", "user_id", "unique"),
       ("dim_merchants", "merchant_key", "unique"), ("dim_merchants", "merchant_id", "unique"),
       ("dim_categories", "category_key", "unique"), ("dim_categories", "category_name", "unique"),
       ("dim_currencies", "currency_key", "unique"), ("dim_currencies", "currency_code", "unique"),
       ("dim_dates", "date_key", "unique"), ("dim_dates", "full_date", "unique")]
)


def checked_tables(w: Warehouse) -> dict[str, DataFrame]:
    names = {t for t, _, _ in DECLARED_CHECKS}
    return {n: (w.raw(n) if n.startswith("raw_") else getattr(w, n)) for n in names}


def quality_report(w: Warehouse, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failures of the 54 declared checks (40 not-null, 14 unique).

    The checks read most layers; the staging and core layers they share are
    written once first.
    """
    if tables is None:
        w.share("stg_transactions_batch", "stg_transactions_stream", "stg_transactions_unified",
                "user_snapshot_history", "int_transactions", "dim_users")
    return run_checks(w.spark, tables or checked_tables(w), DECLARED_CHECKS)


def referential_integrity_checks(w: Warehouse) -> DataFrame:
    # The core table and three dimensions are made from the unified staging.
    w.share("stg_transactions_unified", "dim_users")
    k = w.keyed_transactions
    pairs = [("user_key", "user_id"), ("merchant_key", "merchant"), ("category_key", "category"),
             ("currency_key", "currency"), ("date_key", "timestamp")]
    agg = k.agg(F.count(F.lit(1)).alias("checked"),
                *[F.count_if(F.col(n).isNull()).alias(f"{key}__null") for key, n in pairs],
                *[F.count_if(F.col(n).isNotNull() & F.col(key).isNull()).alias(f"{key}__orph")
                  for key, n in pairs])
    stack = ", ".join(f"'{key}', `{key}__null`, `{key}__orph`" for key, _ in pairs)
    tx = agg.selectExpr("checked", f"stack({len(pairs)}, {stack}) as (key_column, null_values, orphans)")
    tx = tx.select(F.lit("fct_transactions").alias("fact_table"), "key_column", "checked",
                   "null_values", "orphans")
    m = w.fct_user_metrics.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("user_id").isNull()).alias("null_values"),
        F.count_if(F.col("user_id").isNotNull() & F.col("user_key").isNull()).alias("orphans"))
    um = m.select(F.lit("fct_user_metrics").alias("fact_table"), F.lit("user_key").alias("key_column"),
                  "checked", "null_values", "orphans")
    return tx.unionByName(um)


KNOWN_CATEGORIES = ["groceries", "utilities", "rent", "entertainment", "travel", "shopping",
                    "salary", "investment", "transport", "health", "gaming"]
KNOWN_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "CNY", "INR", "BRL", "MXN", "SEK"]


def value_range_checks(w: Warehouse) -> DataFrame:
    u = w.stg_transactions_unified
    a = F.col("amount")
    tx = u.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if((a < -500) | (a > 3000)).alias("amount_range"),
        F.count_if((F.col("source_system") == BATCH) & ((a < -200) | (a > 2000))).alias("batch_amount_range"),
        F.count_if(~F.col("category").isin(KNOWN_CATEGORIES)).alias("known_category"),
        F.count_if(~F.col("currency").isin(KNOWN_CURRENCIES)).alias("known_currency"),
        F.count_if((F.col("timestamp") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
                   | (F.col("timestamp") > ts_literal(w.as_of))).alias("timestamp_range"))
    names = ["amount_range", "batch_amount_range", "known_category", "known_currency", "timestamp_range"]
    tx = tx.selectExpr("checked", f"stack({len(names)}, " + ", ".join(f"'{n}', `{n}`" for n in names)
                       + ") as (check_name, failures)")
    states = [s for members in rules.STATE_REGIONS.values() for s in members] + ["TX"]
    us = w.stg_users.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if((F.col("age") < 18) | (F.col("age") > 75)).alias("age_range"),
        F.count_if(~F.col("state").isin(states)).alias("known_state"))
    us = us.selectExpr("checked", "stack(2, 'age_range', age_range, 'known_state', known_state) "
                                  "as (check_name, failures)")
    return tx.unionByName(us).select("check_name", "checked", F.col("failures").cast("bigint"))


FRESHNESS_SECONDS = {STREAM: 300, BATCH: 86400}


def freshness_check(w: Warehouse) -> DataFrame:
    u = w.stg_transactions_unified
    g = u.groupBy("source_system").agg(F.max("processed_at").alias("last_processed_at"),
                                        F.max("timestamp").alias("last_event_at"))
    micros = F.unix_micros(ts_literal(w.as_of).cast("timestamp")) - F.unix_micros(
        F.col("last_processed_at").cast("timestamp"))
    lag = (micros / F.lit(1_000_000)).cast("bigint")
    limit = F.when(F.col("source_system") == STREAM, FRESHNESS_SECONDS[STREAM]).when(
        F.col("source_system") == BATCH, FRESHNESS_SECONDS[BATCH])
    return g.select("source_system", "last_processed_at", "last_event_at", lag.alias("lag_seconds"),
                    (lag <= limit).alias("is_fresh"))


def late_arrival_report(w: Warehouse) -> DataFrame:
    """Rows processed after 19:00 on their transaction date, the first build covering it."""
    t = w.int_transactions.filter(F.col("transaction_date").isNotNull())
    late = F.coalesce(F.col("processed_at") > calendar.nightly_build_time("transaction_date"), F.lit(False))
    delay_h = (F.unix_micros(F.col("processed_at").cast("timestamp"))
               - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(3_600_000_000.0)
    g = t.groupBy("transaction_date", "source_system").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        _sum0(F.when(late, F.col("amount"))).alias("late_amount"),
        F.max(delay_h).alias("max_delay_hours"))
    return g.filter(F.col("late_rows") > 0)


# ---------------------------------------------------------------- chargebacks

def fraud_labels(disputes: DataFrame) -> DataFrame:
    """Per disputed transaction: its reports and the latest reviewed outcome."""
    labelled_order = F.when(F.col("is_fraud").isNotNull(), F.struct("reported_at", "dispute_id"))
    return disputes.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        F.max_by("is_fraud", labelled_order).alias("is_fraud"))


def dispute_facts(w: Warehouse) -> DataFrame:
    per_tx = fraud_labels(w.raw("disputes"))
    x = cross_source_dedup(w).select(
        F.col("tx_id").alias("__tx"), "user_id", "merchant", "category", "currency", "amount",
        "timestamp", "source_system")
    j = per_tx.join(x, per_tx.tx_id == x.__tx, "left")
    days = F.floor((F.unix_micros(F.col("first_reported_at").cast("timestamp"))
                    - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(86_400_000_000))
    return j.select("tx_id", "reports", "first_reported_at", "last_reported_at", "is_fraud",
                    F.col("__tx").isNotNull().alias("found"),
                    "user_id", "merchant", "category", "currency", "amount", "timestamp", "source_system",
                    days.cast("int").alias("days_to_report"))


def fraud_rate_by_merchant_type(w: Warehouse) -> DataFrame:
    x = cross_source_dedup(w).select("tx_id", rules.merchant_business_type("merchant").alias("business_type"))
    f = dispute_facts(w).filter("found").select(F.col("tx_id").alias("__tx"), "is_fraud")
    j = x.join(f, x.tx_id == f.__tx, "left")
    g = j.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("__tx").alias("disputed"),
        F.count("is_fraud").alias("labeled"),
        F.count_if(F.col("is_fraud")).alias("fraud"))
    return g.select("business_type", "transactions", "disputed", "labeled", "fraud",
                    _ratio(F.col("fraud"), F.col("transactions")).alias("fraud_rate"),
                    _ratio(F.col("fraud"), F.col("labeled")).alias("fraud_share_of_labeled"))
