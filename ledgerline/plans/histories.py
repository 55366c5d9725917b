"""What came before and after: features and reports over each account's history.

All read one row per transaction across both sources. Sums over ranges of time come from
``operators.running_totals``, so an account with a large share of all rows is spread over
tasks by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.running_totals import DAY, micros, totals_before
from ledgerline.plans.audits import fraud_labels
from ledgerline.plans.reports import SUM_TYPE, cross_source_dedup
from ledgerline.plans.warehouse import Warehouse
from ledgerline.settings import ts_literal, written

PAYMENT_VALUES = ["n", "total", "n_amounts"]


def _payments(transactions: DataFrame) -> DataFrame:
    """Transactions as events per user: their number, amount, and number of known amounts."""
    return transactions.select("user_id", micros("timestamp").alias("at"), F.lit(1).alias("n"),
                               F.coalesce("amount", F.lit(0)).alias("total"), F.col("amount").isNotNull().cast("int").alias("n_amounts"))


def _at_moments(rows: DataFrame, key: str, names: list[str], time: str, days_back: dict[str, int]) -> DataFrame:
    """A row for each named moment, so many days before the row's own time."""
    moments = F.array(*[F.struct(F.lit(name).alias("moment"), (micros(time) - days * DAY).alias("at")) for name, days in days_back.items()])
    return rows.select(key, *names, F.inline(moments))


def _value(moment: str, value: str) -> Column:
    return F.max(F.when(F.col("moment") == moment, F.col(value)))


def fraud_history_features(w: Warehouse) -> DataFrame:
    """What was known about user and merchant before each transaction, with the reviewed label."""
    disputes = w.raw("disputes")
    reported = disputes.groupBy("tx_id").agg(F.collect_list(micros("reported_at")).alias("reported"))
    # Both are joined while the transactions are still dealt by tx_id.
    x = written(cross_source_dedup(w).select("tx_id", "user_id", "merchant", "amount", micros("timestamp").alias("at"))
                .join(fraud_labels(disputes).select("tx_id", "is_fraud"), "tx_id", "left").join(reported, "tx_id", "left"))

    payments = x.select("tx_id", "user_id", "at", F.lit(1).alias("n"), F.coalesce("amount", F.lit(0)).alias("total"),
                        F.col("amount").isNotNull().cast("int").alias("n_amounts"))
    by_user = totals_before(None, payments, "user_id", [], recent={
        "user_count_24h": ("n", DAY), "spent": ("total", 30 * DAY), "amounts": ("n_amounts", 30 * DAY)}).select(
        "tx_id", "user_count_24h", F.when(F.col("amounts") > 0, F.col("spent").cast("double") / F.col("amounts")).alias("user_avg_amount_30d"),
        F.floor((F.col("at") - F.col("last_at")) / 1_000_000).alias("seconds_since_last"))

    by_pair = totals_before(None, x.select("tx_id", "user_id", "merchant", "at"), ["user_id", "merchant"], []).select(
        "tx_id", F.col("last_at").isNull().alias("new_merchant"))

    reports = x.select("merchant", F.explode("reported").alias("at"), F.lit(1).alias("n"))
    by_merchant = totals_before(reports, x.select("tx_id", "merchant", "at"), "merchant", [],
                                recent={"merchant_reports_90d": ("n", 90 * DAY)}).select("tx_id", "merchant_reports_90d")

    return (x.select("tx_id", "is_fraud").join(by_user, "tx_id", "left").join(by_pair, "tx_id", "left").join(by_merchant, "tx_id", "left")
            .select("tx_id", "user_count_24h", "user_avg_amount_30d", "seconds_since_last", "new_merchant", "merchant_reports_90d", "is_fraud"))


def tier_changes(raw_users: DataFrame) -> DataFrame:
    """Loads at which a user's tier differs from the user's load before: ``from_tier``, ``to_tier``, ``changed_at``."""
    loads = raw_users.groupBy("user_id", "ingested_at").agg(F.max("customer_tier").alias("to_tier"))
    in_order = Window.partitionBy("user_id").orderBy("ingested_at")
    return (loads.withColumn("from_tier", F.lag("to_tier").over(in_order)).withColumn("__load", F.row_number().over(in_order))
            .filter((F.col("__load") > 1) & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
            .select("user_id", F.col("ingested_at").alias("changed_at"), "from_tier", "to_tier"))


def tier_change_impact(w: Warehouse) -> DataFrame:
    """Spending in the 90 days before and after users moved to another tier, per pair of tiers."""
    changes = written(tier_changes(w.raw("raw_users")).filter(F.col("changed_at") <= ts_literal(w.as_of) - F.expr("INTERVAL 90 DAYS")))
    x = written(cross_source_dedup(w).select("user_id", "timestamp", "amount").filter("amount IS NOT NULL")
                .join(changes.select("user_id").distinct(), "user_id", "left_semi"))
    moments = _at_moments(changes, "user_id", ["changed_at", "from_tier", "to_tier"], "changed_at", {"before": 90, "change": 0, "after": -90})
    totals = totals_before(_payments(x), moments, "user_id", PAYMENT_VALUES)
    each = totals.groupBy("user_id", "changed_at", "from_tier", "to_tier").agg(
        *[(_value(until, value) - _value(since, value)).alias(name) for name, value, since, until in [
            ("count_before", "n", "before", "change"), ("count_after", "n", "change", "after"),
            ("amount_before", "total", "before", "change"), ("amount_after", "total", "change", "after")]])
    return each.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users"),
        F.sum("count_before").alias("count_before"), F.sum("count_after").alias("count_after"),
        F.sum("amount_before").cast(SUM_TYPE).alias("amount_before"), F.sum("amount_after").cast(SUM_TYPE).alias("amount_after"),
    ).withColumn("amount_ratio", F.when(F.col("amount_before") != 0, F.col("amount_after").cast("double") / F.col("amount_before").cast("double")))


def account_statements(w: Warehouse) -> DataFrame:
    """Monthly opening balance, money in, money out and closing balance per user and currency, quiet months included."""
    zero = F.lit(0).cast(SUM_TYPE)

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("amount"))), zero).cast(SUM_TYPE)

    months = (cross_source_dedup(w).filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
              .groupBy("user_id", "currency", F.trunc("timestamp", "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("transaction_count"), total("amount > 0").alias("money_in"), total("amount < 0").alias("money_out")))
    # An account has at most one row per month here, whatever its number of transactions.
    account = Window.partitionBy("user_id", "currency").orderBy("month_start")
    balances = months.withColumn("closing_balance", F.sum(F.col("money_in") + F.col("money_out")).over(account).cast(SUM_TYPE))
    until = F.coalesce(F.add_months(F.lead("month_start").over(account), -1), F.col("month_start"))
    filled = (balances.withColumn("until", until)
              .withColumn("month", F.explode(F.sequence("month_start", "until", F.expr("INTERVAL 1 MONTH")))))
    busy = F.col("month") == F.col("month_start")

    def if_busy(name: str, otherwise: Column) -> Column:
        return F.when(busy, F.col(name)).otherwise(otherwise).alias(name)

    opening = F.when(busy, F.col("closing_balance") - F.col("money_in") - F.col("money_out")).otherwise(F.col("closing_balance"))
    return filled.select("user_id", "currency", F.col("month").alias("month_start"), if_busy("transaction_count", F.lit(0)),
                         opening.cast(SUM_TYPE).alias("opening_balance"), if_busy("money_in", zero), if_busy("money_out", zero), "closing_balance")


def common_purchase_points(w: Warehouse) -> DataFrame:
    """Merchants and months after whose visits unusually many users had their first fraud within 90 days."""
    x = cross_source_dedup(w).filter("user_id IS NOT NULL AND timestamp IS NOT NULL").select("tx_id", "user_id", "merchant", "timestamp")
    frauds = fraud_labels(w.raw("disputes")).filter("is_fraud").select("tx_id")
    first_fraud = x.join(frauds, "tx_id", "left_semi").groupBy("user_id").agg(F.min("timestamp").alias("first_fraud"))
    # A busy user has one row per merchant and month from here on.
    visits = written(x.groupBy("user_id", "merchant", F.trunc("timestamp", "month").alias("month_start")).agg(F.min("timestamp").alias("visit"))
                     .join(first_fraud, "user_id", "left"))

    def counted(rows: DataFrame, keys: list[str], users: str, hits: str) -> DataFrame:
        wait = micros("first_fraud") - micros("visit")
        return rows.filter("first_fraud IS NULL OR first_fraud > visit").groupBy(*keys).agg(
            F.count(F.lit(1)).alias(users), F.count_if(wait <= 90 * DAY).alias(hits))

    anywhere = visits.groupBy("user_id", "month_start").agg(F.min("visit").alias("visit"), F.first("first_fraud").alias("first_fraud"))
    at_merchants = counted(visits.filter("merchant IS NOT NULL"), ["merchant", "month_start"], "users", "hit_users").filter("hit_users > 0")
    shares = [F.col(hits).cast("double") / F.col(users) for hits, users in (("hit_users", "users"), ("all_hit_users", "all_users"))]
    return (at_merchants.join(counted(anywhere, ["month_start"], "all_users", "all_hit_users"), "month_start")
            .select("merchant", "month_start", "users", "hit_users", "all_users", "all_hit_users",
                    F.when(F.col("all_hit_users") > 0, shares[0] / shares[1]).alias("lift")))


def tier_revenue_restated(w: Warehouse) -> DataFrame:
    """Monthly revenue by the tier that users had when they paid, and by their tier today."""
    # A user has at most one version per load of the user files, so all of them fit into one row.
    version = F.struct(F.col("effective_date").alias("since"), F.col("customer_tier").alias("tier"), "is_current")
    tiers = w.dim_users_history.groupBy("user_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    x = (w.int_transactions.filter("timestamp IS NOT NULL").select("user_id", "timestamp", "amount")
         .join(tiers, "user_id", "left"))
    # The last version that had begun; the first one before that.
    then = F.coalesce(F.try_element_at(F.filter("versions", lambda v: v.since <= F.col("timestamp")), F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    now = F.try_element_at(F.filter("versions", lambda v: v.is_current), F.lit(-1))

    def known(version: Column) -> Column:
        return F.when(version.isNull(), "Unknown").otherwise(version.tier)

    return (x.groupBy(F.trunc("timestamp", "month").alias("month_start"), known(then).alias("tier_then"), known(now).alias("tier_now"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("total_amount")))
