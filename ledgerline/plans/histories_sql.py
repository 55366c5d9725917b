"""Reference SQL (DuckDB dialect) for features and reports over account histories.

Each constant compares every transaction with every earlier one of its user or merchant.
"""

from __future__ import annotations

from ledgerline.plans.reference_sql import _tx_hash
from ledgerline.plans.reports_sql import D38, DISPUTES, XDEDUP, _withx

HISTORY_SQL: dict[str, str] = {
    "fraud_history_features": _withx(f"{XDEDUP}, {DISPUTES}", """
SELECT x.tx_id, u.user_count_24h, u.user_avg_amount_30d, u.seconds_since_last,
       CASE WHEN x.merchant IS NOT NULL THEN u.new_merchant END AS new_merchant, m.merchant_reports_90d, d.is_fraud
FROM xdedup x
LEFT JOIN (
  SELECT a.tx_id, count(*) FILTER (WHERE b."timestamp" >= a."timestamp" - INTERVAL 24 HOURS) AS user_count_24h,
         avg(CAST(b.amount AS DOUBLE)) FILTER (WHERE b."timestamp" >= a."timestamp" - INTERVAL 30 DAYS) AS user_avg_amount_30d,
         CAST(floor((epoch_us(a."timestamp") - epoch_us(max(b."timestamp"))) / 1000000) AS BIGINT) AS seconds_since_last,
         count(*) FILTER (WHERE b.merchant = a.merchant) = 0 AS new_merchant
  FROM xdedup a LEFT JOIN xdedup b ON b.user_id = a.user_id AND b."timestamp" < a."timestamp"
  WHERE a.user_id IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY a.tx_id, a."timestamp") u ON u.tx_id = x.tx_id
LEFT JOIN (
  SELECT a.tx_id, count(r.reported_at) AS merchant_reports_90d
  FROM xdedup a LEFT JOIN (SELECT merchant, reported_at FROM disputes JOIN xdedup USING (tx_id)) r
    ON r.merchant = a.merchant AND r.reported_at < a."timestamp" AND r.reported_at >= a."timestamp" - INTERVAL 90 DAYS
  WHERE a.merchant IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY a.tx_id) m ON m.tx_id = x.tx_id
LEFT JOIN dispute_facts d ON d.tx_id = x.tx_id"""),

    "tier_change_impact": _withx(f"""{XDEDUP},
loads AS (SELECT user_id, ingested_at, max(customer_tier) AS tier FROM raw_users GROUP BY ALL),
steps AS (SELECT *, lag(tier) OVER w AS from_tier, row_number() OVER w AS n FROM loads WINDOW w AS (PARTITION BY user_id ORDER BY ingested_at)),
changes AS (SELECT * FROM steps WHERE n > 1 AND tier IS DISTINCT FROM from_tier
              AND ingested_at <= TIMESTAMP '2027-02-01 00:00:00' - INTERVAL 90 DAYS),
each AS (
  SELECT c.user_id, c.ingested_at, c.from_tier, c.tier,
         count(x.tx_id) FILTER (WHERE x."timestamp" < c.ingested_at) AS cb, count(x.tx_id) FILTER (WHERE x."timestamp" >= c.ingested_at) AS ca,
         coalesce(sum(x.amount) FILTER (WHERE x."timestamp" < c.ingested_at), 0) AS ab,
         coalesce(sum(x.amount) FILTER (WHERE x."timestamp" >= c.ingested_at), 0) AS aa
  FROM changes c LEFT JOIN xdedup x ON x.user_id = c.user_id AND x.amount IS NOT NULL
    AND x."timestamp" >= c.ingested_at - INTERVAL 90 DAYS AND x."timestamp" < c.ingested_at + INTERVAL 90 DAYS
  GROUP BY ALL)""", f"""
SELECT from_tier, tier AS to_tier, count(*) AS changes, count(DISTINCT user_id) AS users, sum(cb) AS count_before, sum(ca) AS count_after,
       CAST(sum(ab) AS {D38}) AS amount_before, CAST(sum(aa) AS {D38}) AS amount_after,
       CAST(sum(aa) AS DOUBLE) / nullif(CAST(sum(ab) AS DOUBLE), 0) AS amount_ratio
FROM each GROUP BY from_tier, tier"""),

    "account_statements": _withx(f"""{XDEDUP},
x AS (SELECT user_id, currency, CAST(date_trunc('month', "timestamp") AS DATE) AS m, amount FROM xdedup
      WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
months AS (SELECT user_id, currency, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM x GROUP BY user_id, currency)""", f"""
SELECT s.user_id, s.currency, s.m AS month_start, count(x.m) FILTER (WHERE x.m = s.m) AS transaction_count,
       CAST(coalesce(sum(x.amount) FILTER (WHERE x.m < s.m), 0) AS {D38}) AS opening_balance,
       CAST(coalesce(sum(x.amount) FILTER (WHERE x.m = s.m AND x.amount > 0), 0) AS {D38}) AS money_in,
       CAST(coalesce(sum(x.amount) FILTER (WHERE x.m = s.m AND x.amount < 0), 0) AS {D38}) AS money_out,
       CAST(coalesce(sum(x.amount), 0) AS {D38}) AS closing_balance
FROM months s JOIN x ON x.user_id = s.user_id AND x.currency IS NOT DISTINCT FROM s.currency AND x.m <= s.m
GROUP BY s.user_id, s.currency, s.m"""),

    "common_purchase_points": _withx(f"""{XDEDUP}, {DISPUTES},
x AS (SELECT user_id, merchant, "timestamp" AS t, CAST(date_trunc('month', "timestamp") AS DATE) AS m FROM xdedup
      WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
fraud AS (SELECT user_id, min("timestamp") AS f FROM dispute_facts WHERE is_fraud AND user_id IS NOT NULL GROUP BY user_id),
visits AS (SELECT merchant, m, t, f FROM (SELECT user_id, merchant, m, min(t) AS t FROM x WHERE merchant IS NOT NULL GROUP BY ALL)
           LEFT JOIN fraud USING (user_id) WHERE f IS NULL OR f > t),
anywhere AS (SELECT m, t, f FROM (SELECT user_id, m, min(t) AS t FROM x GROUP BY ALL) LEFT JOIN fraud USING (user_id) WHERE f IS NULL OR f > t),
months AS (SELECT m, count(*) AS n, count(*) FILTER (WHERE f <= t + INTERVAL 90 DAYS) AS hits FROM anywhere GROUP BY m)""", """
SELECT v.merchant, v.m AS month_start, count(*) AS users, count(*) FILTER (WHERE v.f <= v.t + INTERVAL 90 DAYS) AS hit_users,
       any_value(a.n) AS all_users, any_value(a.hits) AS all_hit_users,
       (count(*) FILTER (WHERE v.f <= v.t + INTERVAL 90 DAYS) / count(*)) / nullif(any_value(a.hits) / any_value(a.n), 0) AS lift
FROM visits v JOIN months a USING (m) GROUP BY v.merchant, v.m HAVING count(*) FILTER (WHERE v.f <= v.t + INTERVAL 90 DAYS) > 0"""),

    "tier_revenue_restated": _withx("""
firsts AS (SELECT user_id, min(effective_date) AS since FROM dim_users_history GROUP BY user_id)""", f"""
SELECT CAST(date_trunc('month', t."timestamp") AS DATE) AS month_start,
       CASE WHEN h.user_id IS NULL THEN 'Unknown' ELSE h.customer_tier END AS tier_then,
       CASE WHEN u.user_id IS NULL THEN 'Unknown' ELSE u.customer_tier END AS tier_now,
       count(*) AS transaction_count, CAST(coalesce(sum(t.amount), 0) AS {D38}) AS total_amount
FROM unified t LEFT JOIN firsts f ON f.user_id = t.user_id
LEFT JOIN dim_users_history h ON h.user_id = t.user_id AND h.effective_date <= greatest(t."timestamp", f.since)
  AND (h.end_date IS NULL OR h.end_date > greatest(t."timestamp", f.since))
LEFT JOIN dim_users u ON u.user_id = t.user_id
WHERE t."timestamp" IS NOT NULL GROUP BY ALL"""),

    "transaction_audit_trail": _withx(f"""
loads AS (
  SELECT tx_id, ingested_at AS load_time, 'batch_csv' AS source_system, source_file, user_id, amount, currency, merchant, category, "timestamp",
         {_tx_hash('source_file', False)} AS hash_key FROM raw_batch_tx
  UNION ALL
  SELECT tx_id, loaded_at, 'streaming_kafka', NULL, user_id, amount, currency, merchant, category, "timestamp",
         {_tx_hash('ingested_at', True)} FROM raw_stream_tx),
one AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY tx_id, load_time, source_system ORDER BY hash_key) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY load_time, source_system) AS n FROM one)""", " UNION ALL ".join(f"""
SELECT b.tx_id, b.load_time AS changed_at, b.source_system, '{field}' AS field, {text.format(a='a')} AS old_value, {text.format(a='b')} AS new_value, b.source_file
FROM numbered a JOIN numbered b ON b.tx_id = a.tx_id AND b.n = a.n + 1 WHERE a."{field}" IS DISTINCT FROM b."{field}" """
        for field, text in {
            "user_id": "{a}.user_id", "amount": "CAST({a}.amount AS VARCHAR)", "currency": "{a}.currency", "merchant": "{a}.merchant",
            "category": "{a}.category", "timestamp": "strftime({a}.\"timestamp\", '%Y-%m-%d %H:%M:%S.%f')"}.items())),
}
