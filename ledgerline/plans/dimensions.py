"""Dimensions of the star schema.

Users (all versions and current), merchants, categories, currencies, the
calendar, and the derived location and segment dimensions and the
user-to-preferred-category bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import calendar, keys, rules
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.history import check_unique_source, scd2_replay, scd2_step
from ledgerline.plans.staging import USER_COLUMNS, stg_users
from ledgerline.settings import ts_literal

PROFILE = [
    "first_name", "last_name", "email", "age", "age_group", "income_bracket", "customer_tier",
    "risk_profile", "city", "state", "country", "region", "registration_date",
    "preferred_categories", "is_active", "source_system",
]
# Columns compared between user versions: every profile column.
USER_CHECK_COLUMNS = [c for c in USER_COLUMNS if c != "user_id"] + ["age_group", "region"]


def _member_defaults(as_of) -> list:
    return [
        F.lit(True).alias("is_active"),
        ts_literal(as_of).alias("effective_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"),
        ts_literal(as_of).alias("built_at"),
    ]


# ---------------------------------------------------------------- users

def user_loads(raw_users: DataFrame) -> DataFrame:
    """Raw user rows shaped as staged users, stamped with their own load time."""
    return stg_users(raw_users, as_of=F.col("ingested_at"))


def user_snapshot_history(raw_users: DataFrame) -> DataFrame:
    """Type-2 user history as if a snapshot ran at every user-file load time."""
    return scd2_replay(user_loads(raw_users), "user_id", USER_CHECK_COLUMNS, "ingested_at")


def latest_user_rows(raw_users: DataFrame, before) -> DataFrame:
    """Per user, the staged row of the latest load strictly before ``before``."""
    loads = user_loads(raw_users).filter(F.col("ingested_at") < F.lit(before).cast("timestamp_ntz"))
    latest = loads.withColumn("__last", F.max("ingested_at").over(
        Window.partitionBy("user_id")))
    return latest.filter(F.col("ingested_at") == F.col("__last")).drop("__last").distinct()


def user_history_runs(spark: SparkSession, raw_users: DataFrame, runs: list,
                      exclude=None) -> DataFrame:
    """Apply ``scd2_step`` once per run time with hard deletes.

    ``runs`` are run times; ``exclude(k)`` may return a Column predicate on the
    source marking users left out of run ``k`` (0-based). The history is
    checkpointed after each run so that the plan does not grow with the runs.
    """
    history = None
    for k, t in enumerate(runs):
        src = latest_user_rows(raw_users, t).withColumn("ingested_at", F.lit(t).cast("timestamp_ntz"))
        if exclude is not None:
            pred = exclude(k)
            if pred is not None:
                src = src.filter(~pred)
        check_unique_source(src, ["user_id"], f"user source at {t}")
        history = scd2_step(history, src, "user_id", USER_CHECK_COLUMNS, t, hard_deletes=True)
        history = history.checkpoint()
    return history


def dim_users_history(history: DataFrame, as_of=None) -> DataFrame:
    """Every user version, keyed by user_id and version start."""
    return history.select(
        keys.surrogate_key(history.schema, ["user_id", "valid_from"]).alias("user_key"),
        "user_id", *PROFILE,
        F.col("valid_from").alias("effective_date"),
        F.col("valid_to").alias("end_date"),
        F.col("valid_to").isNull().alias("is_current"),
        "updated_at", "scd_id",
        ts_literal(as_of).alias("built_at"),
    )


def dim_users(users_history_dim: DataFrame, as_of=None) -> DataFrame:
    """Current versions only, keyed by a hash of user_id alone."""
    cur = users_history_dim.filter(F.col("is_current"))
    return cur.select(
        keys.surrogate_key(cur.schema, ["user_id"]).alias("user_key"),
        "user_id", *PROFILE, "effective_date", "end_date", "is_current", "updated_at",
        ts_literal(as_of).alias("built_at"),
    )


# ---------------------------------------------------------------- members seen in transactions

def merchant_attributes(unified: DataFrame) -> DataFrame:
    """Per merchant name: category of its latest row, business type and risk rating."""
    latest = latest_per_key(
        unified.select("merchant", "category", "timestamp", "hash_key"), ["merchant"],
        [F.col("timestamp").desc_nulls_last(), F.col("hash_key").asc()])
    bt = rules.merchant_business_type("merchant")
    return latest.select(
        "merchant",
        F.col("category").alias("merchant_category"),
        bt.alias("business_type"),
        rules.merchant_risk_rating(bt, F.col("category")).alias("risk_rating"),
    )


def dim_merchants(unified: DataFrame, as_of=None) -> DataFrame:
    attrs = merchant_attributes(unified)
    return attrs.select(
        keys.surrogate_key(attrs.schema, ["merchant"]).alias("merchant_key"),
        F.col("merchant").alias("merchant_id"),
        F.col("merchant").alias("merchant_name"),
        "merchant_category", "business_type", "risk_rating",
        F.lit("Unknown").alias("location_city"),
        F.lit("Unknown").alias("location_state"),
        F.lit("USA").alias("location_country"),
        *_member_defaults(as_of),
    )


def dim_categories(unified: DataFrame, as_of=None) -> DataFrame:
    names = unified.select(F.col("category").alias("category_name")).distinct()
    grp = rules.category_group("category_name")
    return names.select(
        keys.surrogate_key(names.schema, ["category_name"]).alias("category_key"),
        "category_name",
        grp.alias("category_group"),
        rules.category_type("category_name").alias("category_type"),
        rules.business_unit(grp).alias("business_unit"),
        *_member_defaults(as_of),
    )


def dim_currencies(unified: DataFrame, as_of=None) -> DataFrame:
    codes = unified.select(F.col("currency").alias("currency_code")).distinct()
    return codes.select(
        keys.surrogate_key(codes.schema, ["currency_code"]).alias("currency_key"),
        "currency_code",
        rules.currency_type("currency_code").alias("currency_type"),
        rules.currency_region("currency_code").alias("currency_region"),
        rules.exchange_rate("currency_code").alias("base_exchange_rate"),
        *_member_defaults(as_of),
    )


# ---------------------------------------------------------------- calendar

def dim_dates(spark: SparkSession, as_of=None, start=calendar.CALENDAR_START,
              days: int = calendar.CALENDAR_DAYS, cap=calendar.CALENDAR_CAP,
              holidays=None) -> DataFrame:
    """A day-per-row calendar of ``days`` days from ``start``, capped at ``cap``.

    Its size is fixed by the arguments, not by the data, so joins may
    broadcast it.
    """
    spine = (spark.range(days)
             .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
             .filter(F.col("full_date") <= F.lit(cap)))
    d = F.col("full_date")
    return spine.select(
        keys.surrogate_key(spine.schema, ["full_date"]).alias("date_key"),
        "full_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        calendar.is_weekend(d).alias("is_weekend"),
        calendar.is_holiday(d, holidays).alias("is_holiday"),
        calendar.fiscal_year(d).alias("fiscal_year"),
        calendar.fiscal_month(d).alias("fiscal_month"),
        calendar.fiscal_quarter(d).alias("fiscal_quarter"),
        ts_literal(as_of).alias("built_at"),
    )


# ---------------------------------------------------------------- derived from current users

def dim_locations(users: DataFrame) -> DataFrame:
    """Each (city, state, country) of the current users with its region and user count."""
    loc = users.groupBy("city", "state", "country").agg(F.count(F.lit(1)).alias("user_count"))
    return loc.select(
        keys.surrogate_key(loc.schema, ["city", "state", "country"]).alias("location_key"),
        "city", "state", "country",
        rules.state_region("state").alias("region"),
        "user_count",
    )


def dim_user_segments(users: DataFrame) -> DataFrame:
    """Each (age group, income, tier, risk profile) with its current and active members."""
    seg_cols = ["age_group", "income_bracket", "customer_tier", "risk_profile"]
    seg = users.groupBy(*seg_cols).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_active")).alias("active_users"))
    return seg.select(
        keys.surrogate_key(seg.schema, seg_cols).alias("segment_key"),
        *seg_cols, "users", "active_users")


def user_category_bridge(users: DataFrame) -> DataFrame:
    """One row per user and preferred category, from the comma-joined list."""
    items = users.select(
        "user_key", "user_id",
        F.posexplode(F.split(F.col("preferred_categories"), ",")).alias("__pos", "__item"))
    items = items.select("user_key", "user_id", F.trim(F.col("__item")).alias("category"),
                         "__pos").filter(F.col("category") != "")
    w_all = Window.partitionBy("user_key", "user_id")
    w_item = Window.partitionBy("user_key", "category").orderBy("__pos")
    ranked = items.select(
        "*",
        F.dense_rank().over(w_all.orderBy("__pos")).alias("__position"),
        F.row_number().over(w_item).alias("__first"),
    )
    firsts = ranked.filter(F.col("__first") == 1)
    return firsts.select(
        "user_key", "user_id", "category",
        F.col("__position").cast("int").alias("position"),
        F.count(F.lit(1)).over(w_all).cast("int").alias("category_count"),
    )
