"""Core (intermediate) tables: the transaction table and daily metrics.

* ``int_transactions``: every unified row with value tier and time buckets.
* ``int_transactions_metrics``: one row per (date, source, tier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import calendar, keys, rules
from ledgerline.settings import ts_literal

METRIC_GROUP = ["transaction_date", "source_system", "transaction_tier"]
AVG_TYPE = "decimal(32,10)"


def int_transactions(unified: DataFrame, as_of=None, weekday_number: bool = False) -> DataFrame:
    """Unified rows with tier, date, hour and day buckets and the build time.

    ``day_of_week`` is the day-truncated timestamp, as published; with
    ``weekday_number`` it is the weekday instead (1 = Sunday .. 7).
    """
    return unified.select(
        "*",
        rules.transaction_tier("amount").alias("transaction_tier"),
        calendar.to_date("timestamp").alias("transaction_date"),
        calendar.truncate("hour", "timestamp").alias("transaction_hour"),
        # The day bucket is a day-truncated timestamp, kept under its published name.
        (F.dayofweek("timestamp") if weekday_number else calendar.truncate("day", "timestamp")).alias("day_of_week"),
        ts_literal(as_of).alias("built_at"),
    )


def exact_average(total: Column | str, n: Column | str, dtype: str = AVG_TYPE) -> Column:
    """total / n rounded half up to the scale of ``dtype``; NULL when n is 0."""
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c > 0, (t.cast("decimal(38,10)") / c.cast("decimal(20,0)")).cast(dtype))


def metric_key(transaction_date: str = "transaction_date") -> Column:
    """Pipe-joined MD5 of the metric group: date (yyyy-MM-dd), source, tier."""
    return keys.hash_of([
        keys.render(transaction_date, T.DateType()),
        keys.render("source_system"),
        keys.render("transaction_tier"),
    ], "|")


def daily_metrics(int_tx: DataFrame) -> DataFrame:
    """Aggregate per (date, source, tier).

    The four exact distinct counts share one ``Expand``: each row is emitted
    once per distinct column and combined map-side by (group, column, value),
    so the shuffle carries distinct values, not rows, and every aggregate stays
    a hash aggregate.
    """
    agg = int_tx.groupBy(*METRIC_GROUP).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("merchant").alias("unique_merchants"),
        F.countDistinct("category").alias("unique_categories"),
        F.sum("amount").alias("total_amount"),
        F.count("amount").alias("_n_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.countDistinct("currency").alias("currency_count"),
    )
    return agg.select(
        *METRIC_GROUP, "transaction_count", "unique_users", "unique_merchants",
        "unique_categories",
        F.col("total_amount").cast("decimal(38,6)").alias("total_amount"),
        exact_average("total_amount", "_n_amount").alias("avg_amount"),
        "min_amount", "max_amount", "currency_count",
    )


def int_transactions_metrics(int_tx: DataFrame, as_of=None) -> DataFrame:
    m = daily_metrics(int_tx)
    return m.select("*", metric_key().alias("metric_key"), ts_literal(as_of).alias("built_at"))
