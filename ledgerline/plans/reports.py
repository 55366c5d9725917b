"""Analytical reports over the star schema.

Each function takes a ``Warehouse`` and returns one report. Reports group
facts by dimension attributes; per-user orderings are split by day so that a
single very active account never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar, rules
from ledgerline.plans.staging import BATCH, STREAM
from ledgerline.plans.warehouse import Warehouse

SUM_TYPE = "decimal(38,6)"


def _sum(c: Column | str) -> Column:
    return F.sum(c).cast(SUM_TYPE)


def _sum0(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _month_before(month: Column) -> Column:
    return F.add_months(month, -1).cast("timestamp_ntz")


def _with_previous(df: DataFrame, part: list[str], month: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the same ``part`` in the calendar month before, else NULL."""
    w = Window.partitionBy(*part).orderBy(F.col(month).asc_nulls_first())
    prev_m = F.lag(month).over(w)
    prev_v = F.lag(value).over(w)
    return df.withColumn(out, F.when(F.col(month).isNotNull() & (prev_m == _month_before(F.col(month))), prev_v))


def _facts_with_users(w: Warehouse, *dimensions: str, how: str = "inner") -> DataFrame:
    """Facts with their user's attributes, and the keys of further dimensions."""
    u = w.dim_users.select(F.col("user_key").alias("__uk"), "age_group", "income_bracket",
                           "customer_tier", "risk_profile", "state", "region")
    f = w.facts_with("user", *dimensions)
    return f.join(u, f.user_key == u.__uk, how)


def _category_group_of_key(f: DataFrame, w: Warehouse) -> DataFrame:
    c = w.dim_categories.select(F.col("category_key").alias("__ck"), "category_group")
    j = f.join(c, f.category_key == c.__ck, "left")
    return j.withColumn("category_group", F.coalesce("category_group", F.lit("other")))


# ---------------------------------------------------------------- dedup across sources

def cross_source_dedup(w: Warehouse) -> DataFrame:
    """One row per tx_id: latest processed_at, stream before batch, then smallest hash."""
    u = w.stg_transactions_unified
    order = [F.col("processed_at").desc_nulls_last(),
             F.when(F.col("source_system") == STREAM, 0).otherwise(1),
             F.col("hash_key").asc()]
    win = Window.partitionBy("tx_id")
    ranked = u.select("*", F.row_number().over(win.orderBy(*order)).alias("__n"),
                      F.count(F.lit(1)).over(win).cast("int").alias("sources"))
    return ranked.filter("__n = 1").drop("__n")


# ---------------------------------------------------------------- source comparisons

def cross_source_users(w: Warehouse) -> DataFrame:
    t = w.int_transactions.filter(F.col("user_id").isNotNull())
    per_tx = t.groupBy("user_id", "tx_id").agg(
        F.count_if(F.col("source_system") == BATCH).alias("b"),
        F.count_if(F.col("source_system") == STREAM).alias("s"),
        F.sum(F.when(F.col("source_system") == BATCH, F.col("amount"))).alias("ba"),
        F.sum(F.when(F.col("source_system") == STREAM, F.col("amount"))).alias("sa"))
    per_user = per_tx.groupBy("user_id").agg(
        F.sum("b").alias("batch_count"), F.sum("s").alias("stream_count"),
        _sum0("ba").alias("batch_amount"), _sum0("sa").alias("stream_amount"),
        F.count_if((F.col("b") > 0) & (F.col("s") > 0)).alias("shared_tx_ids"))
    return per_user.filter((F.col("batch_count") > 0) & (F.col("stream_count") > 0)).select(
        "user_id", F.col("batch_count").cast("bigint"), F.col("stream_count").cast("bigint"),
        "batch_amount", "stream_amount", "shared_tx_ids")


def source_spending_comparison(w: Warehouse) -> DataFrame:
    t = w.int_transactions.withColumn("category_group", rules.category_group("category"))
    g = t.groupBy("source_system", "category_group").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("user_id").alias("users"),
        F.sum("amount").alias("__total"), F.count("amount").alias("__n"))
    src_total = F.sum("__total").over(Window.partitionBy("source_system"))
    return g.select(
        "source_system", "category_group", "transaction_count", "users",
        F.col("__total").cast(SUM_TYPE).alias("total_amount"),
        _ratio(F.col("__total"), F.col("__n")).alias("avg_amount"),
        _ratio(F.col("__total"), src_total).alias("amount_share"))


def source_value_by_user(w: Warehouse) -> DataFrame:
    f = w.facts_with("user").filter(F.col("user_key").isNotNull())
    g = f.groupBy("user_key", "user_id").agg(
        _sum0(F.when(F.col("source_system") == BATCH, F.col("amount"))).alias("batch_amount"),
        _sum0(F.when(F.col("source_system") == STREAM, F.col("amount"))).alias("stream_amount"))
    return g.select(
        "user_key", "user_id", "batch_amount", "stream_amount",
        (F.col("batch_amount") + F.col("stream_amount")).cast(SUM_TYPE).alias("total_amount"),
        F.when(F.col("batch_amount") >= F.col("stream_amount"), BATCH).otherwise(STREAM).alias("top_source"))


def user_source_journey(w: Warehouse) -> DataFrame:
    """First source and source switches per user.

    Rows are ordered per user by (timestamp, source, tx_id). Switches are
    counted inside each (user, day) first, then across consecutive days from
    each day's first and last source, so one busy user is spread over many
    tasks instead of being sorted in one.
    """
    t = w.int_transactions.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "source_system", "tx_id", F.to_date("timestamp").alias("__day"))
    order = F.struct("timestamp", "source_system", "tx_id")
    in_day = Window.partitionBy("user_id", "__day").orderBy("timestamp", "source_system", "tx_id")
    t = t.withColumn("__sw", (F.lag("source_system").over(in_day) != F.col("source_system")).cast("int"))
    days = t.groupBy("user_id", "__day").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("__sw"), F.lit(0)).alias("sw"),
        F.min_by("source_system", order).alias("first_src"),
        F.max_by("source_system", order).alias("last_src"),
        F.min(F.when(F.col("source_system") == BATCH, F.col("timestamp"))).alias("fb"),
        F.min(F.when(F.col("source_system") == STREAM, F.col("timestamp"))).alias("fs"))
    by_day = Window.partitionBy("user_id").orderBy("__day")
    days = days.withColumn(
        "__cross", F.coalesce((F.lag("last_src").over(by_day) != F.col("first_src")).cast("int"), F.lit(0)))
    return days.groupBy("user_id").agg(
        F.min_by("first_src", F.col("__day")).alias("first_source"),
        F.min("fb").alias("first_batch_at"),
        F.min("fs").alias("first_stream_at"),
        (F.sum("sw") + F.sum("__cross")).cast("bigint").alias("switches"),
        F.sum("n").cast("bigint").alias("transaction_count"))


def stream_vs_batch_by_tier(w: Warehouse) -> DataFrame:
    j = _facts_with_users(w, how="left")
    tier = F.when(F.col("__uk").isNull(), F.lit("unknown")).otherwise(F.col("customer_tier"))
    g = j.withColumn("customer_tier", tier).groupBy("customer_tier", "source_system").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("user_key").alias("users"),
        F.sum("amount").alias("__total"), F.count("amount").alias("__n"))
    tier_w = Window.partitionBy("customer_tier")
    stream_rows = F.sum(F.when(F.col("source_system") == STREAM, F.col("transaction_count")).otherwise(0)).over(tier_w)
    return g.select(
        "customer_tier", "source_system", "transaction_count", "users",
        F.col("__total").cast(SUM_TYPE).alias("total_amount"),
        _ratio(F.col("__total"), F.col("__n")).alias("avg_amount"),
        _ratio(stream_rows, F.sum("transaction_count").over(tier_w)).alias("stream_share"))


# ---------------------------------------------------------------- customer segments

def segment_category_revenue(w: Warehouse) -> DataFrame:
    j = _category_group_of_key(_facts_with_users(w, "category"), w)
    g = j.groupBy("category_group", "customer_tier", "income_bracket").agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum("amount").alias("total_amount"))
    rank = F.dense_rank().over(Window.partitionBy("category_group").orderBy(F.col("total_amount").desc_nulls_last()))
    return g.withColumn("rank_in_group", rank.cast("int"))


def spending_by_demographics(w: Warehouse) -> DataFrame:
    g = _facts_with_users(w).groupBy("age_group", "income_bracket", "region").agg(
        F.countDistinct("user_key").alias("users"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("__total"), F.count("amount").alias("__n"))
    return g.select(
        "age_group", "income_bracket", "region", "users", "transaction_count",
        F.col("__total").cast(SUM_TYPE).alias("total_amount"),
        _ratio(F.col("__total"), F.col("users")).alias("amount_per_user"),
        _ratio(F.col("__total"), F.col("__n")).alias("avg_amount"))


def lifetime_value_by_risk_profile(w: Warehouse) -> DataFrame:
    per_user = w.facts_with("user").filter(F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.sum("amount").alias("__ltv"))
    u = w.dim_users.select("user_key", "risk_profile")
    ltv = u.join(per_user, "user_key", "left").withColumn("ltv", F.coalesce("__ltv", F.lit(0)).cast(SUM_TYPE))
    return ltv.groupBy("risk_profile").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("ltv").cast("double")).alias("avg_ltv"),
        F.min("ltv").cast(SUM_TYPE).alias("min_ltv"),
        F.max("ltv").cast(SUM_TYPE).alias("max_ltv"),
        _sum("ltv").alias("total_ltv"))


def segment_growth_rates(w: Warehouse) -> DataFrame:
    m = w.fct_user_metrics
    u = w.dim_users.select(F.col("user_key").alias("__uk"), "customer_tier")
    j = m.join(u, m.user_key == u.__uk, "inner")
    g = j.groupBy("customer_tier", "month_start").agg(
        _sum0(F.coalesce("total_amount", F.lit(0))).alias("total_amount"),
        F.countDistinct("user_key").alias("active_users"))
    g = _with_previous(g, ["customer_tier"], "month_start", "total_amount", "prev_total_amount")
    growth = F.when(F.col("prev_total_amount") != 0,
                    (F.col("total_amount") - F.col("prev_total_amount")).cast("double")
                    / F.abs(F.col("prev_total_amount")).cast("double"))
    return g.select("customer_tier", "month_start", "total_amount", "active_users",
                    F.col("prev_total_amount").cast(SUM_TYPE), growth.alias("growth_rate"))


def category_trend_by_region(w: Warehouse) -> DataFrame:
    f = w.facts_with("user", "category").filter(F.col("timestamp").isNotNull())
    u = w.dim_users.select(F.col("user_key").alias("__uk"), F.col("region").alias("__region"))
    j = f.join(u, f.user_key == u.__uk, "left")
    j = _category_group_of_key(j, w).withColumn(
        "region", F.when(F.col("__uk").isNull(), F.lit("Unknown")).otherwise(F.col("__region")))
    g = j.groupBy("region", "category_group", calendar.truncate("month", "timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum("amount").alias("total_amount"))
    g = _with_previous(g, ["region", "category_group"], "month_start", "total_amount", "prev_total_amount")
    return g.select("region", "category_group", "month_start", "transaction_count", "total_amount",
                    "prev_total_amount",
                    (F.col("total_amount") - F.col("prev_total_amount")).cast(SUM_TYPE).alias("change_amount"))


def volume_by_hour_and_region(w: Warehouse) -> DataFrame:
    f = w.facts_with("user").filter(F.col("timestamp").isNotNull())
    u = w.dim_users.select(F.col("user_key").alias("__uk"), F.col("region").alias("__region"))
    j = f.join(u, f.user_key == u.__uk, "left")
    region = F.when(F.col("__uk").isNull(), F.lit("Unknown")).otherwise(F.col("__region"))
    return j.groupBy(region.alias("region"), F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum("amount").alias("total_amount"))


def risk_profile_by_merchant_type(w: Warehouse) -> DataFrame:
    j = _facts_with_users(w, "merchant")
    m = w.dim_merchants.select(F.col("merchant_key").alias("__mk"), F.col("business_type").alias("__bt"))
    j = j.join(m, j.merchant_key == m.__mk, "left").withColumn(
        "business_type", F.coalesce("__bt", F.lit("other")))
    g = j.groupBy("risk_profile", "business_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum("amount").alias("total_amount"))
    share = _ratio(F.col("transaction_count"), F.sum("transaction_count").over(Window.partitionBy("risk_profile")))
    return g.withColumn("share_of_profile", share)


def high_risk_geography(w: Warehouse) -> DataFrame:
    t = w.int_transactions.select("user_id", "merchant", "amount", "transaction_tier")
    m = w.dim_merchants.select(F.col("merchant_id").alias("__m"), "risk_rating")
    u = w.dim_users.select(F.col("user_id").alias("__u"), F.col("state").alias("__state"),
                           F.col("region").alias("__region"))
    j = t.join(m, t.merchant == m.__m, "left").join(u, t.user_id == u.__u, "left")
    hr = (F.col("transaction_tier") == "high_value") & (F.col("risk_rating") == "medium")
    j = j.select(
        F.when(F.col("__u").isNull(), F.lit(None).cast("string")).otherwise(F.col("__state")).alias("state"),
        F.when(F.col("__u").isNull(), F.lit("Unknown")).otherwise(F.col("__region")).alias("region"),
        F.coalesce(hr, F.lit(False)).alias("__hr"), "amount")
    g = j.groupBy("state", "region").agg(
        F.count_if("__hr").alias("high_risk_count"),
        _sum0(F.when(F.col("__hr"), F.col("amount"))).alias("high_risk_amount"),
        F.count(F.lit(1)).alias("all_count"))
    return g.withColumn("high_risk_share", _ratio(F.col("high_risk_count"), F.col("all_count")))


# ---------------------------------------------------------------- calendar reports

def fiscal_quarter_revenue(w: Warehouse) -> DataFrame:
    f = w.facts_with("date", "category")
    d = F.broadcast(w.dim_dates.select(F.col("date_key").alias("__dk"), "fiscal_year", "fiscal_quarter"))
    j = _category_group_of_key(f.join(d, f.date_key == d.__dk, "inner"), w)
    return j.groupBy("fiscal_year", "fiscal_quarter", "category_group").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum0(F.when(F.col("amount") > 0, F.col("amount"))).alias("income_amount"),
        _sum0(F.when(F.col("amount") < 0, F.col("amount"))).alias("outflow_amount"),
        _sum0("amount").alias("net_amount"))


def day_type_spend(w: Warehouse) -> DataFrame:
    f = w.facts_with("date")
    d = F.broadcast(w.dim_dates.select(F.col("date_key").alias("__dk"), "full_date", "is_weekend", "is_holiday"))
    j = f.join(d, f.date_key == d.__dk, "left")
    day_type = (F.when(F.col("__dk").isNull(), "outside_calendar")
                .when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("weekday"))
    g = j.groupBy(day_type.alias("day_type"), "source_system").agg(
        F.countDistinct("full_date").alias("days"),
        F.count(F.lit(1)).alias("transaction_count"),
        _sum("amount").alias("total_amount"))
    return g.withColumn("amount_per_day", _ratio(F.col("total_amount"), F.col("days")))


def registration_cohort_retention(w: Warehouse) -> DataFrame:
    users = w.dim_users.filter(F.col("registration_date").isNotNull()).select(
        "user_key", F.trunc(F.to_date("registration_date"), "month").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (w.facts_with("user").filter(F.col("user_key").isNotNull() & F.col("timestamp").isNotNull())
              .select("user_key", F.trunc(F.to_date("timestamp"), "month").alias("__m")).distinct())
    j = active.join(users, "user_key", "inner")
    months = ((F.year("__m") - F.year("cohort_month")) * 12 + F.month("__m") - F.month("cohort_month"))
    g = (j.withColumn("months_since", months.cast("int")).filter(F.col("months_since") >= 0)
         .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    r = g.join(sizes, "cohort_month")
    return r.select("cohort_month", "months_since", "cohort_size", "active_users",
                    _ratio(F.col("active_users"), F.col("cohort_size")).alias("retention"))


# ---------------------------------------------------------------- merchants and users

def top_risk_merchants(w: Warehouse, top: int = 100) -> DataFrame:
    """The ``top`` merchants of the highest rating present, by money passing through."""
    facts = w.facts_with("merchant")
    m = w.dim_merchants.filter(F.col("merchant_id").isNotNull()).select(
        "merchant_key", "merchant_id", "business_type", "risk_rating",
        rules.risk_level_rank("risk_rating").alias("__lvl"))
    best = m.agg(F.min("__lvl").alias("__best"))
    m = m.join(F.broadcast(best), F.col("__lvl") == F.col("__best"), "inner")
    f = facts.filter(F.col("merchant_key").isNotNull()).groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum(F.abs("amount")).alias("gross_amount"))
    j = m.join(f, "merchant_key", "left").select(
        "merchant_id", "business_type", "risk_rating",
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"), "gross_amount")
    order = [F.col("gross_amount").desc_nulls_last(), F.col("transaction_count").desc(),
             F.col("merchant_id").asc()]
    top_rows = j.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant_id", "business_type", "risk_rating", "transaction_count", "gross_amount")


def unusual_spending_users(w: Warehouse, min_months: int = 3, z: float = 3.0) -> DataFrame:
    m = w.fct_user_metrics.filter(
        F.col("user_id").isNotNull() & F.col("month_start").isNotNull() & F.col("total_amount").isNotNull())
    per_user = Window.partitionBy("user_id")
    x = F.col("total_amount").cast("double")
    s = m.select("user_id", "month_start", "total_amount",
                 F.count(F.lit(1)).over(per_user).alias("__n"),
                 F.avg(x).over(per_user).alias("user_mean"),
                 F.stddev_pop(x).over(per_user).alias("user_std"))
    s = s.filter((F.col("__n") >= min_months) & (F.col("user_std") > 0))
    s = s.withColumn("z_score", (x - F.col("user_mean")) / F.col("user_std"))
    return s.filter(F.abs("z_score") > z).select(
        "user_id", "month_start", "total_amount", "user_mean", "user_std", "z_score")


# ---------------------------------------------------------------- amounts

def usd_normalized_daily_totals(w: Warehouse) -> DataFrame:
    t = w.int_transactions.filter(F.col("amount").isNotNull() & F.col("transaction_date").isNotNull())
    usd = (t.amount / rules.exchange_rate("currency")).cast("double")
    return t.groupBy("transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum("amount").alias("total_amount"),
        F.sum(usd).alias("total_amount_usd"))


def daily_metrics_approx(w: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Daily metrics with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    t = w.int_transactions
    g = t.groupBy("transaction_date", "source_system", "transaction_tier").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct("user_id", rsd).alias("unique_users"),
        F.approx_count_distinct("merchant", rsd).alias("unique_merchants"),
        F.approx_count_distinct("category", rsd).alias("unique_categories"),
        F.approx_count_distinct("currency", rsd).alias("currency_count"),
        F.sum("amount").alias("__total"), F.count("amount").alias("__n"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
    return g.select(
        "transaction_date", "source_system", "transaction_tier", "transaction_count",
        "unique_users", "unique_merchants", "unique_categories", "currency_count",
        F.col("__total").cast(SUM_TYPE).alias("total_amount"),
        _ratio(F.col("__total"), F.col("__n")).alias("avg_amount"),
        "min_amount", "max_amount")


def amount_quantiles_by_category(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 per category group from a mergeable quantile sketch."""
    t = w.int_transactions.filter(F.col("amount").isNotNull()).withColumn(
        "category_group", rules.category_group("category"))
    g = t.groupBy("category_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return g.select("category_group", "n",
                    *[F.col("__q")[i].cast("decimal(28,6)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- concentration and chargebacks

def merchant_spend_concentration(w: Warehouse) -> DataFrame:
    """How concentrated each merchant's spend is on few users.

    Per merchant (NULL a member): users, gross amount (absolute amounts),
    the largest single user's share of it, and the Herfindahl index (sum of
    squared user shares). Spend is first reduced per (merchant, user), so a
    merchant with one dominant account is one row per user, not per payment.
    """
    t = w.int_transactions.filter(F.col("amount").isNotNull())
    per_user = t.groupBy("merchant", "user_id").agg(F.sum(F.abs("amount")).alias("__g"))
    g = per_user.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("__g").alias("__total"),
        F.max("__g").alias("__top"),
        F.sum(F.col("__g").cast("double") * F.col("__g").cast("double")).alias("__sq"))
    total = F.col("__total").cast("double")
    return g.select(
        F.col("merchant").alias("merchant_id"), "users",
        F.col("__total").cast(SUM_TYPE).alias("gross_amount"),
        _ratio(F.col("__top"), F.col("__total")).alias("top_user_share"),
        F.when(total > 0, F.col("__sq") / (total * total)).alias("herfindahl_index"))


def dispute_latency_by_reason(w: Warehouse) -> DataFrame:
    """Days from transaction to chargeback report per reason and source.

    Over dispute reports whose transaction is found (one transaction per tx_id
    across sources): reports, disputed transactions, average and maximum whole
    days to report, and the share of reviewed reports confirmed as fraud.
    """
    d = w.raw("disputes")
    x = cross_source_dedup(w).select(F.col("tx_id").alias("__tx"), "timestamp", "source_system")
    j = d.join(x, d.tx_id == x.__tx, "inner")
    days = F.floor((F.unix_micros(F.col("reported_at").cast("timestamp"))
                    - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(86_400_000_000))
    g = j.withColumn("__days", days).groupBy("reason", "source_system").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("tx_id").alias("transactions"),
        F.avg("__days").alias("avg_days_to_report"),
        F.max("__days").cast("int").alias("max_days_to_report"),
        F.count("is_fraud").alias("__labeled"),
        F.count_if(F.col("is_fraud")).alias("__fraud"))
    return g.select("reason", "source_system", "reports", "transactions", "avg_days_to_report",
                    "max_days_to_report", _ratio(F.col("__fraud"), F.col("__labeled")).alias("fraud_share"))
