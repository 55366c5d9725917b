"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every function here returns the DataFrame of one published table or report,
built from the raw tables in ``folder`` (``raw_stream_tx``, ``raw_batch_tx``,
``raw_users``, ``tx_landing``, ``tx_messages``, ``incoming_lines``,
``disputes``). ``as_of`` is the build time stamped on the output.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import audits, dimensions, histories, identities, reports
from ledgerline.plans.warehouse import Warehouse


# ---------------------------------------------------------------- staging and core

def stg_transactions_batch(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Typed batch transactions, newest load per tx_id, with file-name parts and row hash."""
    return Warehouse(spark, folder, as_of).stg_transactions_batch


def stg_transactions_stream(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Typed stream transactions, newest extract per tx_id, with row hash."""
    return Warehouse(spark, folder, as_of).stg_transactions_stream


def stg_transactions_unified(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Batch and stream transactions in one shape, tagged by source."""
    return Warehouse(spark, folder, as_of).stg_transactions_unified


def stg_users(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Raw user rows with age group and region, stamped with the build time."""
    return Warehouse(spark, folder, as_of).stg_users


def int_transactions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The core transaction table as a first build leaves it."""
    return Warehouse(spark, folder, as_of).int_transactions


def int_transactions_metrics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily metrics per source and value tier as a first build leaves them."""
    return Warehouse(spark, folder, as_of).int_transactions_metrics


# ---------------------------------------------------------------- history and dimensions

def user_snapshot_history(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Type-2 user history replayed over every user-file load."""
    return Warehouse(spark, folder, as_of).user_snapshot_history


def dim_users_history(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """All user versions with their keys."""
    return Warehouse(spark, folder, as_of).dim_users_history


def dim_users(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current user dimension."""
    return Warehouse(spark, folder, as_of).dim_users


def dim_merchants(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Merchant dimension with business type and risk rating."""
    return Warehouse(spark, folder, as_of).dim_merchants


def dim_categories(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Category dimension with group, type and business unit."""
    return Warehouse(spark, folder, as_of).dim_categories


def dim_currencies(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Currency dimension with type, region and fixed rate."""
    return Warehouse(spark, folder, as_of).dim_currencies


def dim_dates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The calendar dimension."""
    return Warehouse(spark, folder, as_of).dim_dates


# ---------------------------------------------------------------- facts

def fct_transactions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Transaction fact with all dimension keys."""
    return Warehouse(spark, folder, as_of).fct_transactions


def fct_daily_transactions(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily fact per source and tier with calendar attributes."""
    return Warehouse(spark, folder, as_of).fct_daily_transactions


def fct_user_metrics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly metrics per user with behaviour classes."""
    return Warehouse(spark, folder, as_of).fct_user_metrics


# ---------------------------------------------------------------- reports

def cross_source_dedup(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One row per tx_id across both sources."""
    return reports.cross_source_dedup(Warehouse(spark, folder, as_of))

def cross_source_users(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Users with both batch and stream transactions, with counts and amounts per source."""
    return reports.cross_source_users(Warehouse(spark, folder, as_of))

def source_spending_comparison(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Volume, value and category-group mix per source."""
    return reports.source_spending_comparison(Warehouse(spark, folder, as_of))

def source_value_by_user(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Which source contributes most of each known user's value."""
    return reports.source_value_by_user(Warehouse(spark, folder, as_of))

def user_source_journey(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """First source, first time per source and source switches per user."""
    return reports.user_source_journey(Warehouse(spark, folder, as_of))

def stream_vs_batch_by_tier(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Stream versus batch transactions by customer tier."""
    return reports.stream_vs_batch_by_tier(Warehouse(spark, folder, as_of))

def segment_category_revenue(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spend per customer segment within each category group, ranked."""
    return reports.segment_category_revenue(Warehouse(spark, folder, as_of))

def spending_by_demographics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spend by age group, income bracket and region."""
    return reports.spending_by_demographics(Warehouse(spark, folder, as_of))

def lifetime_value_by_risk_profile(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Customer lifetime value summarised by risk profile."""
    return reports.lifetime_value_by_risk_profile(Warehouse(spark, folder, as_of))

def segment_growth_rates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Month-over-month spend growth per customer tier."""
    return reports.segment_growth_rates(Warehouse(spark, folder, as_of))

def category_trend_by_region(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly spend per region and category group with change from the month before."""
    return reports.category_trend_by_region(Warehouse(spark, folder, as_of))

def volume_by_hour_and_region(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Transaction volume by hour of day and user region."""
    return reports.volume_by_hour_and_region(Warehouse(spark, folder, as_of))

def risk_profile_by_merchant_type(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spend by user risk profile and merchant business type."""
    return reports.risk_profile_by_merchant_type(Warehouse(spark, folder, as_of))

def high_risk_geography(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """High-value payments at medium-risk merchants by user state."""
    return reports.high_risk_geography(Warehouse(spark, folder, as_of))

def fiscal_quarter_revenue(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spend per fiscal quarter and category group."""
    return reports.fiscal_quarter_revenue(Warehouse(spark, folder, as_of))

def day_type_spend(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spend on holidays, weekends and weekdays per source."""
    return reports.day_type_spend(Warehouse(spark, folder, as_of))

def registration_cohort_retention(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly retention by registration-month cohort."""
    return reports.registration_cohort_retention(Warehouse(spark, folder, as_of))

def top_risk_merchants(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The 100 highest-risk merchants by money passing through them."""
    return reports.top_risk_merchants(Warehouse(spark, folder, as_of))

def unusual_spending_users(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """User-months far from the user's usual spending."""
    return reports.unusual_spending_users(Warehouse(spark, folder, as_of))

def usd_normalized_daily_totals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily totals per currency converted to US dollars."""
    return reports.usd_normalized_daily_totals(Warehouse(spark, folder, as_of))

def daily_metrics_approx(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily metrics with approximate distinct counts."""
    return reports.daily_metrics_approx(Warehouse(spark, folder, as_of))

def amount_quantiles_by_category(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Approximate amount quantiles per category group."""
    return reports.amount_quantiles_by_category(Warehouse(spark, folder, as_of))


# ---------------------------------------------------------------- audits and checks

def raw_duplicate_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Repeated keys and exact duplicates per raw table against the 0.5 % target."""
    return audits.raw_duplicate_report(Warehouse(spark, folder, as_of))

def quality_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Failures of the declared not-null and unique checks."""
    return audits.quality_report(Warehouse(spark, folder, as_of))

def referential_integrity_checks(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Fact rows whose natural key finds no dimension member."""
    return audits.referential_integrity_checks(Warehouse(spark, folder, as_of))

def value_range_checks(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Amount, category, currency, date and age plausibility checks."""
    return audits.value_range_checks(Warehouse(spark, folder, as_of))

def freshness_check(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Freshness of each source against its target."""
    return audits.freshness_check(Warehouse(spark, folder, as_of))

def late_arrival_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rows that arrived after the nightly build closed their day."""
    return audits.late_arrival_report(Warehouse(spark, folder, as_of))

def dispute_facts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Chargeback reports joined to the transactions they dispute."""
    return audits.dispute_facts(Warehouse(spark, folder, as_of))

def fraud_rate_by_merchant_type(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Confirmed fraud rates by merchant business type."""
    return audits.fraud_rate_by_merchant_type(Warehouse(spark, folder, as_of))

def extract_run_audit(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per stream extract run: rows, new transactions and repeats."""
    return audits.extract_run_audit(Warehouse(spark, folder, as_of).raw("raw_stream_tx"))


def batch_load_audit(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per batch file load: rows, transactions seen before and changed amounts."""
    return audits.batch_load_audit(Warehouse(spark, folder, as_of).raw("raw_batch_tx"))


# ---------------------------------------------------------------- derived dimensions

def dim_locations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Location dimension from current user addresses."""
    w = Warehouse(spark, folder, as_of)
    return dimensions.dim_locations(w.dim_users)

def dim_user_segments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """User segment dimension with current and active members."""
    w = Warehouse(spark, folder, as_of)
    return dimensions.dim_user_segments(w.dim_users)

def user_category_bridge(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Bridge from users to their preferred categories."""
    w = Warehouse(spark, folder, as_of)
    return dimensions.user_category_bridge(w.dim_users)


# ---------------------------------------------------------------- incoming files

def csv_route(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Users or transactions target of each incoming '.csv' file."""
    from ledgerline.sources import csv_files

    return csv_files.route(Warehouse(spark, folder, as_of).raw("incoming_lines"))


# ---------------------------------------------------------------- landing table

def landing_row_count(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Number of rows in the landing table."""
    from ledgerline.sources import landing

    return landing.row_count(Warehouse(spark, folder, as_of).raw("tx_landing"))


def landing_extract_in_arrival_order(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Landing rows ranked by arrival (ingested_at, then tx_id)."""
    from ledgerline.sources import landing

    w = Warehouse(spark, folder, as_of)
    from ledgerline.settings import shared_folder

    shared_folder(spark)
    return landing.arrival_order(w.raw("tx_landing"))


def landing_extract_to_raw(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Copy the landing table into a new raw stream table, and return the rows that this run appended."""
    from ledgerline.settings import new_work_folder
    from ledgerline.sources import landing
    from ledgerline.sources.tables import read_table

    raw_folder = new_work_folder(spark, "raw")
    landing.append_extract(spark, Warehouse(spark, folder, as_of).raw("tx_landing"), raw_folder, as_of)
    return read_table(spark, raw_folder, "raw_stream_tx")


def insert_if_absent(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The landing table after inserting raw stream transactions it lacks."""
    from ledgerline.sources import landing

    w = Warehouse(spark, folder, as_of)
    return landing.insert_if_absent(w.raw("tx_landing"), w.raw("raw_stream_tx"), w.as_of)


def kafka_json_publish(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Landing rows as keyed JSON messages for the transaction topic."""
    from ledgerline.sources import landing

    return landing.to_messages(Warehouse(spark, folder, as_of).raw("tx_landing"))


# ---------------------------------------------------------------- the transaction topic

TOPIC_TABLE = "tx_messages.parquet"


def _topic(spark: SparkSession, folder: str):
    """The topic table as a stream."""
    from ledgerline.streaming.consumer import TOPIC_SCHEMA

    return _table_stream(spark, folder, TOPIC_TABLE, TOPIC_SCHEMA)


def _table_stream(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files."""
    from ledgerline.settings import path_status

    reader, path = spark.readStream.schema(schema), f"{folder}/{table}"
    if path_status(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", table).parquet(folder)


def _stream_folder(spark: SparkSession, purpose: str) -> str:
    from ledgerline.settings import new_work_folder

    return new_work_folder(spark, purpose)


def stream_decode_events(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every topic record whose value is a JSON object, decoded into the transaction fields."""
    from ledgerline.streaming import decode as dec

    d = dec.decode(Warehouse(spark, folder, as_of).raw("tx_messages")).filter("processed")
    return d.select("partition", "offset", "tx_id", "user_id", "amount", "currency", "merchant", "category",
                    "raw_timestamp", "has_all_keys")


def stream_reject_events(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Set aside the topic records that the consumer refuses, with the first reason that applies."""
    from ledgerline.settings import written
    from ledgerline.streaming import decode as dec

    return written(dec.rejected(dec.decode(Warehouse(spark, folder, as_of).raw("tx_messages"))))


def stream_repair_timestamp(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Accepted records' timestamp text and the stored wall-clock time made from it."""
    from pyspark.sql import functions as F

    from ledgerline.streaming import decode as dec

    w = Warehouse(spark, folder, as_of)
    a = dec.accepted(dec.decode(w.raw("tx_messages")))
    return a.select("partition", "offset", "raw_timestamp",
                    dec.repair_timestamp(F.col("raw_timestamp"), w.as_of).alias("timestamp"))


def stream_ingest(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Consume the whole topic as a stream into a copy of the landing table and return it."""
    from ledgerline.streaming.consumer import LandingIngest

    w = Warehouse(spark, folder, as_of)
    ingest = LandingIngest(spark, _stream_folder(spark, "landing-ingest"), w.as_of)
    ingest.seed_landing(w.raw("tx_landing"))
    ingest.run(_topic(spark, folder))
    return ingest.table()


def stream_counters(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Processed, written, duplicate and rejected counts of one consumer run over the topic."""
    from ledgerline.streaming.consumer import LandingIngest

    w = Warehouse(spark, folder, as_of)
    ingest = LandingIngest(spark, _stream_folder(spark, "landing-counters"), w.as_of)
    ingest.seed_landing(w.raw("tx_landing"))
    ingest.run(_topic(spark, folder))
    return ingest.totals()


def stream_dedup_first(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The first accepted record per tx_id over the whole topic, and its number of copies."""
    from ledgerline.streaming.consumer import FirstRecords, dedup_first

    Warehouse(spark, folder, as_of)
    state = FirstRecords(spark, _stream_folder(spark, "first-records"))
    state.run(_topic(spark, folder))
    return dedup_first(state.current())


def stream_daily_metrics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily transactions, amount and users per currency, each tx_id counted once."""
    from ledgerline.streaming.consumer import FirstRecords

    w = Warehouse(spark, folder, as_of)
    state = FirstRecords(spark, _stream_folder(spark, "daily-metrics"), daily_totals=True, as_of=w.as_of)
    state.run(_topic(spark, folder))
    return state.totals()


def stream_dedup_within_watermark(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Topic records without repeats that arrive within an hour of a tx_id's first record."""
    from ledgerline.streaming.consumer import WindowedDedup

    Warehouse(spark, folder, as_of)
    dedup = WindowedDedup(spark, _stream_folder(spark, "dedup-window"))
    dedup.run(_topic(spark, folder))
    return dedup.records()


def user_velocity_alerts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Hours in which a user paid far more often, or far more, than in the 30 days before."""
    from ledgerline.streaming.velocity import LIVE_SCHEMA, VelocityAlerts

    Warehouse(spark, folder, as_of)
    alerts = VelocityAlerts(spark, _stream_folder(spark, "velocity-alerts"))
    alerts.run(_table_stream(spark, folder, "live_tx.parquet", LIVE_SCHEMA))
    return alerts.alerts()


# ---------------------------------------------------------------- replays of nightly builds

def int_transactions_load_replay(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The incremental transaction table as one build per day at 19:00 would leave it."""
    from ledgerline.plans import replay

    return replay.load_replay(Warehouse(spark, folder, as_of))


def merchant_history_scd2(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Type-2 history of merchant attributes over nightly builds."""
    from ledgerline.plans import replay

    return replay.merchant_history(Warehouse(spark, folder, as_of))


def daily_metrics_refresh(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Daily metrics after a second build that recomputes dates touched by late rows."""
    from ledgerline.plans import replay
    from ledgerline.settings import prepare_session

    prepare_session(spark)
    return replay.refresh_metrics(spark, folder, as_of2=as_of)


# ---------------------------------------------------------------- the nightly build

def warehouse_build(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Run the nightly build into a fresh output folder; one summary row per published table."""
    from ledgerline.plans import build
    from ledgerline.settings import new_work_folder

    w = Warehouse(spark, folder, as_of)
    out = new_work_folder(spark, "warehouse")
    return build.summary_frame(spark, build.build(spark, folder, out, w.as_of))


# ---------------------------------------------------------------- models

def fraud_classifier(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """A fraud score in [0, 1] for every transaction, learned from reviewed chargebacks."""
    from ledgerline.plans import learning
    from ledgerline.settings import shared_folder

    shared_folder(spark)
    return learning.fraud_scores(Warehouse(spark, folder, as_of))


def user_spend_clustering(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Behavioural spending segment of every user from their monthly metrics."""
    from ledgerline.plans import learning
    from ledgerline.settings import shared_folder

    shared_folder(spark)
    return learning.spend_segments(Warehouse(spark, folder, as_of))


# ---------------------------------------------------------------- further reports

def merchant_spend_concentration(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per merchant: users, gross amount, top user's share and Herfindahl index of spend."""
    return reports.merchant_spend_concentration(Warehouse(spark, folder, as_of))


def dispute_latency_by_reason(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Days from transaction to chargeback report, and fraud share, per reason and source."""
    return reports.dispute_latency_by_reason(Warehouse(spark, folder, as_of))


# ---------------------------------------------------------------- account histories

def fraud_history_features(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """What was known about user and merchant before each transaction, with the reviewed label."""
    return histories.fraud_history_features(Warehouse(spark, folder, as_of))


def tier_change_impact(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spending in the 90 days before and after users moved to another customer tier."""
    return histories.tier_change_impact(Warehouse(spark, folder, as_of))


def account_statements(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly balances per user and currency, quiet months included."""
    return histories.account_statements(Warehouse(spark, folder, as_of))


def common_purchase_points(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Merchants where unusually many users had paid shortly before their first fraud."""
    return histories.common_purchase_points(Warehouse(spark, folder, as_of))


def tier_revenue_restated(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly revenue by customer tier at payment and today."""
    return histories.tier_revenue_restated(Warehouse(spark, folder, as_of))


def transaction_audit_trail(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every change of a transaction's values by a later load."""
    from ledgerline.plans import audit_trail

    w = Warehouse(spark, folder, as_of)
    return audit_trail.transaction_audit_trail(w.raw("raw_batch_tx"), w.raw("raw_stream_tx"))


def user_identity_map(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The person that each user id of the user files, batch and stream belongs to."""
    w = Warehouse(spark, folder, as_of)
    return identities.user_identity_map(w.raw("raw_users"), w.raw("raw_stream_tx"), w.raw("raw_batch_tx"))


# ---------------------------------------------------------------- builds that continue each other

BUILD_TIMES = ["2025-07-01T00:00:00", "2026-07-01T00:00:00", "2027-02-01T00:00:00"]


def successive_warehouse_builds(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Three builds, each on top of the stored tables, and what each did to every table."""
    from ledgerline.plans import successive
    from ledgerline.settings import new_work_folder

    return successive.run_builds(spark, folder, new_work_folder(spark, "builds"), BUILD_TIMES)


def checked_publishing(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Monthly publishing runs from February 2024 to the build time, each with its checks."""
    import datetime as dt

    from ledgerline.plans import publishing
    from ledgerline.settings import as_datetime, new_work_folder

    firsts = (dt.datetime(2024 + n // 12, n % 12 + 1, 1) for n in range(1, 12 * 100))
    times = list(itertools.takewhile(lambda t: t <= as_datetime(as_of), firsts))
    return publishing.publish_runs(spark, folder, new_work_folder(spark, "publishing"), times)


def stream_load_gaps(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Streamed transactions not yet in the raw table, or changed on the way there."""
    from ledgerline.plans import load_gaps

    return load_gaps.stream_load_gaps(Warehouse(spark, folder, as_of))
