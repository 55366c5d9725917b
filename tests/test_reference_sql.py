"""Each job with reference SQL equals it on the sf0.01 and the odd tables."""

import pytest

from ledgerline import jobs
from ledgerline.operators.history import ConflictingSourceRows
from ledgerline.plans.histories_sql import HISTORY_SQL
from ledgerline.plans.load_gaps import LOAD_GAPS_SQL
from ledgerline.plans.reference_sql import REFERENCE_SQL
from ledgerline.plans.replay_sql import REPLAY_SQL
from ledgerline.plans.reports_sql import REPORT_SQL
from ledgerline.sources.csv_sql import CSV_SQL
from ledgerline.sources.landing_sql import LANDING_SQL
from ledgerline.streaming.topic_sql import TOPIC_SQL
from tests.compare import assert_same, duck

# Jobs that read the user history. The odd tables hold two differing rows of
# one user at one load time, which the history must refuse.
READS_USER_HISTORY = {
    "user_snapshot_history", "dim_users_history", "dim_users", "fct_transactions", "fct_user_metrics",
    "source_value_by_user", "stream_vs_batch_by_tier", "segment_category_revenue", "spending_by_demographics",
    "lifetime_value_by_risk_profile", "segment_growth_rates", "category_trend_by_region",
    "volume_by_hour_and_region", "risk_profile_by_merchant_type", "high_risk_geography",
    "registration_cohort_retention",
    "unusual_spending_users", "dim_locations", "dim_user_segments", "user_category_bridge",
    "quality_report", "referential_integrity_checks", "tier_revenue_restated"}
ALL_SQL = {**REFERENCE_SQL, **REPORT_SQL, **HISTORY_SQL, **LANDING_SQL, **TOPIC_SQL, **REPLAY_SQL, **CSV_SQL, "stream_load_gaps": LOAD_GAPS_SQL}


def _has_user_conflict(con) -> bool:
    return con.execute("""
        SELECT count(*) FROM (SELECT user_id, ingested_at FROM (SELECT DISTINCT * EXCLUDE (source_file)
        FROM raw_users) GROUP BY ALL HAVING count(*) > 1)""").fetchone()[0] > 0


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_job_matches_reference(spark, request, which, name):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    if name in READS_USER_HISTORY and _has_user_conflict(con):
        with pytest.raises(ConflictingSourceRows):
            getattr(jobs, name)(spark, folder).collect()
        return
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, ALL_SQL[name])
