"""Boundaries and NULL handling of every classification rule."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import calendar, keys, rules


def _eval(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_transaction_tier(spark):
    got = _eval(spark, [Decimal("-5"), Decimal("100.00"), Decimal("100.01"), Decimal("1000.00"),
                        Decimal("1000.01"), None], "decimal(28,6)", rules.transaction_tier)
    assert got == ["low_value", "low_value", "medium_value", "medium_value", "high_value", "low_value"]


def test_age_group(spark):
    got = _eval(spark, [17, 24, 25, 64, 65, None], "int", rules.age_group)
    assert got == ["18-24", "18-24", "25-34", "55-64", "65+", "65+"]


def test_state_region(spark):
    got = _eval(spark, ["NY", "DC", "TX", "ny", None, "CA", "OH"], "string", rules.state_region)
    assert got == ["Northeast", "South", "Other", "Other", "Other", "West", "Midwest"]


def test_currency_rules(spark):
    codes = ["CAD", "JPY", "SEK", None, "usd"]
    assert _eval(spark, codes, "string", rules.currency_type) == ["major", "major", "other", "other", "other"]
    assert _eval(spark, codes, "string", rules.currency_region) == ["Other", "Asia", "Other", "Other", "Other"]
    assert _eval(spark, codes, "string", rules.exchange_rate) == [
        Decimal("1.00"), Decimal("110.00"), Decimal("1.00"), Decimal("1.00"), Decimal("1.00")]


def test_merchant_rules(spark):
    names = ["Credit Market", "Vargas Ltd", None, "Corner Store", "Holgas", "City Hotel"]
    assert _eval(spark, names, "string", rules.merchant_business_type) == [
        "financial", "automotive", "other", "retail", "automotive", "hospitality"]
    df = spark.createDataFrame([("retail", "groceries"), ("retail", "rent"), ("financial", None),
                                ("other", "groceries")], "bt string, cat string")
    got = [r[0] for r in df.select(rules.merchant_risk_rating("bt", "cat")).collect()]
    assert got == ["low", "medium", "low", "medium"]


def test_category_rules(spark):
    cats = ["groceries", "travel", "salary", "health", "gaming", None]
    groups = _eval(spark, cats, "string", rules.category_group)
    assert groups == ["essential", "discretionary", "income", "lifestyle", "other", "other"]
    assert _eval(spark, groups, "string", rules.business_unit) == [
        "operations", "marketing", "finance", "hr", "general", "general"]
    assert _eval(spark, cats, "string", rules.category_type) == [
        "expense", "expense", "income", "expense", "expense", "expense"]


def test_behaviour_classes_are_exact(spark):
    df = spark.createDataFrame([(20, Decimal("2000")), (21, Decimal("2100")), (50, Decimal("5000")),
                                (51, Decimal("5100")), (101, Decimal("50601")), (101, Decimal("50500")),
                                (50, Decimal("45000")), (3, Decimal("3000.000003"))],
                               "n bigint, total decimal(38,6)")
    rows = df.select(rules.frequency_pattern("n"), rules.risk_indicator_of("n", "total", "n"),
                     rules.spending_pattern_of("total", "n")).collect()
    assert [r[0] for r in rows][:4] == ["occasional", "regular", "regular", "frequent"]
    assert [r[1] for r in rows][4:7] == ["high_risk", "medium_risk", "low_risk"]
    # 3000.000003 / 3 is just above 1000: high, although a rounded average would say 1000.
    assert rows[7][2] == "high_spender"


def test_hash_keys_treat_null_as_marker(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    got = [r[0] for r in df.select(keys.row_hash(df.schema, ["x", "y", "z"])).collect()]
    assert got[0] != got[1] and None not in got


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 12, 30),), (dt.date(2025, 1, 1),),
                                (dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    rows = df.select(F.dayofweek("d"), calendar.is_weekend("d"), F.weekofyear("d"), calendar.is_holiday("d"),
                     calendar.fiscal_year("d"), calendar.fiscal_month("d"), calendar.fiscal_quarter("d")).collect()
    assert rows[0][0] == 1 and rows[0][1] is True
    assert rows[1][2] == 1
    assert rows[2][3] is False
    assert tuple(rows[3][4:]) == (2024, 12, 4)
    assert tuple(rows[4][4:]) == (2025, 1, 1)


def test_calendar_dimension_ends_after_1000_days(spark):
    from ledgerline.plans.dimensions import dim_dates

    d = dim_dates(spark)
    assert d.count() == 1000
    assert d.agg(F.max("full_date")).collect()[0][0] == dt.date(2026, 9, 26)


def test_staging_options(spark):
    from ledgerline.plans.core import int_transactions
    from ledgerline.plans.staging import stg_transactions_batch
    from ledgerline.sources.tables import RAW_BATCH_SCHEMA

    # Made-up batch row.
    raw = spark.createDataFrame([("t", "u", Decimal("1.00"), "USD", "m", "rent", dt.datetime(2024, 1, 7, 5),
                                  "transactions_2024_01.csv", dt.datetime(2024, 2, 1))], RAW_BATCH_SCHEMA)
    assert stg_transactions_batch(raw).collect()[0].month == "01.csv"
    stg = stg_transactions_batch(raw, strip_extension=True)
    assert stg.collect()[0].month == "01"
    u = stg.select("tx_id", "user_id", "amount", "currency", "merchant", "category", "timestamp",
                   F.lit("batch_csv").alias("source_system"), "ingested_at", F.col("ingested_at").alias("processed_at"),
                   "source_file", "hash_key")
    assert int_transactions(u).collect()[0].day_of_week == dt.datetime(2024, 1, 7)
    assert int_transactions(u, weekday_number=True).collect()[0].day_of_week == 1
