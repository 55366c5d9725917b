"""Facts of the star schema.

* ``fct_transactions``: every core transaction row with its dimension keys.
* ``fct_daily_transactions``: daily metrics with calendar attributes.
* ``fct_user_metrics``: monthly metrics per user with behaviour classes.

Dimension lookups are left joins on exact equality, so NULL finds no member
and no fact row is lost. The calendar has a fixed size and is broadcast; the
other dimensions grow with the data and are left to adaptive execution,
which broadcasts them only when their measured size is small and splits
skewed join partitions (one house account holds a large share of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar, rules
from ledgerline.plans.core import METRIC_GROUP, exact_average
from ledgerline.settings import ts_literal


# Per dimension: the transaction's value, the dimension's column it is looked up in, and the key.
LOOKUPS = {
    "user": ("user_id", "user_id", "user_key"),
    "merchant": ("merchant", "merchant_id", "merchant_key"),
    "category": ("category", "category_name", "category_key"),
    "currency": ("currency", "currency_code", "currency_key"),
}


def attach_keys(int_tx: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Core rows with their natural values and the keys of the given dimensions."""
    j = int_tx.select("tx_id", "user_id", "merchant", "category", "currency", "amount",
                      "timestamp", "source_system", "ingested_at", "processed_at")
    for name, table in dimensions.items():
        if name == "date":
            value = F.to_date("timestamp")
            members = F.broadcast(table.select(F.col("full_date").alias("__member"), "date_key"))
        else:
            column, member, key = LOOKUPS[name]
            value = F.col(column)
            members = table.filter(F.col("is_current")).select(F.col(member).alias("__member"), key)
        j = j.join(members, value == F.col("__member"), "left").drop("__member")
    return j


def fct_transactions(keyed: DataFrame, as_of=None) -> DataFrame:
    """The transaction fact from ``attach_keys`` output."""
    return keyed.select(
        "tx_id", "user_id", "user_key", "merchant_key", "category_key", "currency_key", "date_key",
        "amount", F.lit(1).alias("transaction_count"), "timestamp", "source_system",
        "ingested_at", "processed_at", ts_literal(as_of).alias("built_at"),
    )


def fct_daily_transactions(metrics: DataFrame, dates: DataFrame, as_of=None) -> DataFrame:
    m = metrics.filter(F.col("transaction_date").isNotNull())
    d = F.broadcast(dates.select(F.col("full_date").alias("__d"), "date_key"))
    j = m.join(d, m.transaction_date == d.__d, "left")
    td = F.col("transaction_date")
    return j.select(
        *METRIC_GROUP, "date_key", "transaction_count", "total_amount", "avg_amount",
        "min_amount", "max_amount", "unique_users", "unique_merchants", "unique_categories",
        "currency_count",
        rules.value_category("transaction_tier").alias("value_category"),
        F.year(td).alias("year"), F.month(td).alias("month"), F.dayofmonth(td).alias("day"),
        F.dayofweek(td).alias("day_of_week"),
        ts_literal(as_of).alias("built_at"),
    )


def user_monthly(int_tx: DataFrame) -> DataFrame:
    """Aggregate per (user_id, month_start); NULL user and NULL month are groups."""
    g = int_tx.groupBy("user_id", calendar.truncate("month", "timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("__total"),
        F.count("amount").alias("__n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.countDistinct("category").alias("unique_categories"),
        F.countDistinct("merchant").alias("unique_merchants"),
    )
    return g


def fct_user_metrics(int_tx: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    g = user_monthly(int_tx)
    # Classes use the unrounded average, compared as total > k * count.
    classes = g.select(
        "*",
        rules.spending_pattern_of("__total", "__n").alias("spending_pattern"),
        rules.frequency_pattern("transaction_count").alias("frequency_pattern"),
        rules.risk_indicator_of("transaction_count", "__total", "__n").alias("risk_indicator"),
    )
    u = users.filter(F.col("is_current")).select(F.col("user_id").alias("__u"), "user_key")
    j = classes.join(u, classes.user_id == u.__u, "left")
    return j.select(
        "user_id", "month_start", "user_key", "transaction_count",
        F.col("__total").cast("decimal(38,6)").alias("total_amount"),
        exact_average("__total", "__n").alias("avg_amount"),
        "min_amount", "max_amount", "unique_categories", "unique_merchants",
        "spending_pattern", "frequency_pattern", "risk_indicator",
        ts_literal(as_of).alias("built_at"),
    )
