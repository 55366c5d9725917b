"""Reference SQL (DuckDB dialect) for the reports, audits and checks.

Each constant states what one report returns, written directly from its
definition (brute force where the Spark job splits work for skew), over the
raw tables registered as views under their own names.
"""

from __future__ import annotations

from ledgerline.plans.reference_sql import (
    AS_OF, BUSINESS_TYPE, CATEGORY_GROUP, M, REGION, USER_COLS, WAREHOUSE_CTE)

W = WAREHOUSE_CTE


def _with(body: str) -> str:
    return f"WITH {W}\n{body}"


def _withx(ctes: str, body: str) -> str:
    """The warehouse CTEs plus ``ctes`` (comma-separated definitions), then ``body``."""
    return f"WITH {W},\n{ctes.strip()}\n{body}"


XDEDUP = """
xdedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY processed_at DESC NULLS LAST,
             CASE WHEN source_system = 'streaming_kafka' THEN 0 ELSE 1 END, hash_key) AS rn,
           CAST(count(*) OVER (PARTITION BY tx_id) AS INTEGER) AS sources
    FROM unified) WHERE rn = 1
)"""

DISPUTES = """
dispute_facts AS (
  SELECT d.tx_id, d.reports, d.first_reported_at, d.last_reported_at, d.is_fraud,
         x.tx_id IS NOT NULL AS found, x.user_id, x.merchant, x.category, x.currency, x.amount,
         x."timestamp", x.source_system,
         CAST(floor((epoch_us(d.first_reported_at) - epoch_us(x."timestamp")) / 86400000000.0) AS INTEGER) AS days_to_report
  FROM (SELECT tx_id, count(*) AS reports, min(reported_at) AS first_reported_at,
               max(reported_at) AS last_reported_at,
               arg_max(is_fraud, (reported_at, dispute_id)) FILTER (WHERE is_fraud IS NOT NULL) AS is_fraud
        FROM disputes GROUP BY tx_id) d
  LEFT JOIN xdedup x ON d.tx_id = x.tx_id
)"""

FACT_USERS = """
fu AS (
  SELECT f.*, u.user_key AS uk, u.age_group, u.income_bracket, u.customer_tier, u.risk_profile,
         u.state, u.region
  FROM fct_transactions f LEFT JOIN dim_users u ON f.user_key = u.user_key
),
fuc AS (
  SELECT fu.*, coalesce(c.category_group, 'other') AS category_group
  FROM fu LEFT JOIN dim_categories c ON fu.category_key = c.category_key
)"""

D38 = "DECIMAL(38,6)"

REPORT_SQL: dict[str, str] = {
    "cross_source_dedup": _withx(XDEDUP, "SELECT * FROM xdedup"),

    "cross_source_users": _with(f"""
SELECT user_id, count(*) FILTER (WHERE source_system = 'batch_csv') AS batch_count,
       count(*) FILTER (WHERE source_system = 'streaming_kafka') AS stream_count,
       CAST(coalesce(sum(amount) FILTER (WHERE source_system = 'batch_csv'), 0) AS {D38}) AS batch_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE source_system = 'streaming_kafka'), 0) AS {D38}) AS stream_amount,
       (SELECT count(*) FROM (SELECT tx_id FROM int_tx i2 WHERE i2.user_id = i.user_id
          GROUP BY tx_id HAVING count(DISTINCT source_system) = 2)) AS shared_tx_ids
FROM int_tx i WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE source_system = 'batch_csv') > 0
   AND count(*) FILTER (WHERE source_system = 'streaming_kafka') > 0"""),

    "source_spending_comparison": _with(f"""
SELECT source_system, category_group, transaction_count, users, CAST(total AS {D38}) AS total_amount,
       CAST(total AS DOUBLE) / nullif(n, 0) AS avg_amount,
       CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY source_system) AS DOUBLE), 0) AS amount_share
FROM (SELECT source_system, {CATEGORY_GROUP.format(c='category')} AS category_group, count(*) AS transaction_count,
             count(DISTINCT user_id) AS users, sum(amount) AS total, count(amount) AS n
      FROM int_tx GROUP BY ALL)"""),

    "source_value_by_user": _with(f"""
SELECT user_key, user_id, b AS batch_amount, s AS stream_amount, CAST(b + s AS {D38}) AS total_amount,
       CASE WHEN b >= s THEN 'batch_csv' ELSE 'streaming_kafka' END AS top_source
FROM (SELECT user_key, user_id,
             CAST(coalesce(sum(amount) FILTER (WHERE source_system = 'batch_csv'), 0) AS {D38}) AS b,
             CAST(coalesce(sum(amount) FILTER (WHERE source_system = 'streaming_kafka'), 0) AS {D38}) AS s
      FROM fct_transactions WHERE user_key IS NOT NULL GROUP BY ALL)"""),

    "user_source_journey": _with("""
SELECT user_id, arg_min(source_system, ("timestamp", source_system)) AS first_source,
       min("timestamp") FILTER (WHERE source_system = 'batch_csv') AS first_batch_at,
       min("timestamp") FILTER (WHERE source_system = 'streaming_kafka') AS first_stream_at,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> source_system) AS switches,
       count(*) AS transaction_count
FROM (SELECT *, lag(source_system) OVER (PARTITION BY user_id ORDER BY "timestamp", source_system, tx_id) AS prev
      FROM int_tx WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY user_id"""),

    "stream_vs_batch_by_tier": _withx(FACT_USERS, f"""
SELECT tier AS customer_tier, source_system, transaction_count, users, CAST(total AS {D38}) AS total_amount,
       CAST(total AS DOUBLE) / nullif(n, 0) AS avg_amount,
       CAST(sum(transaction_count) FILTER (WHERE source_system = 'streaming_kafka') OVER (PARTITION BY tier) AS DOUBLE)
         / sum(transaction_count) OVER (PARTITION BY tier) AS stream_share
FROM (SELECT CASE WHEN uk IS NULL THEN 'unknown' ELSE customer_tier END AS tier, source_system,
             count(*) AS transaction_count, count(DISTINCT user_key) AS users, sum(amount) AS total, count(amount) AS n
      FROM fu GROUP BY ALL)"""),

    "segment_category_revenue": _withx(FACT_USERS, f"""
SELECT category_group, customer_tier, income_bracket, transaction_count, total_amount,
       CAST(dense_rank() OVER (PARTITION BY category_group ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS rank_in_group
FROM (SELECT category_group, customer_tier, income_bracket, count(*) AS transaction_count,
             CAST(sum(amount) AS {D38}) AS total_amount
      FROM fuc WHERE uk IS NOT NULL GROUP BY ALL)"""),

    "spending_by_demographics": _withx(FACT_USERS, f"""
SELECT age_group, income_bracket, region, count(DISTINCT user_key) AS users, count(*) AS transaction_count,
       CAST(sum(amount) AS {D38}) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT user_key) AS amount_per_user,
       CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM fu WHERE uk IS NOT NULL GROUP BY ALL"""),

    "lifetime_value_by_risk_profile": _with(f"""
SELECT risk_profile, count(*) AS users, avg(CAST(ltv AS DOUBLE)) AS avg_ltv, CAST(min(ltv) AS {D38}) AS min_ltv,
       CAST(max(ltv) AS {D38}) AS max_ltv, CAST(sum(ltv) AS {D38}) AS total_ltv
FROM (SELECT u.risk_profile, coalesce((SELECT sum(amount) FROM fct_transactions f WHERE f.user_key = u.user_key), 0) AS ltv
      FROM dim_users u) GROUP BY risk_profile"""),

    "segment_growth_rates": _withx("", f"""
g AS (SELECT u.customer_tier, m.month_start, CAST(sum(coalesce(m.total_amount, 0)) AS {D38}) AS total_amount,
               count(DISTINCT m.user_key) AS active_users
        FROM fct_user_metrics m JOIN dim_users u ON m.user_key = u.user_key GROUP BY ALL)
SELECT g.customer_tier, g.month_start, g.total_amount, g.active_users, p.total_amount AS prev_total_amount,
       CASE WHEN p.total_amount <> 0 THEN CAST(g.total_amount - p.total_amount AS DOUBLE) / abs(CAST(p.total_amount AS DOUBLE)) END AS growth_rate
FROM g LEFT JOIN g p ON g.customer_tier IS NOT DISTINCT FROM p.customer_tier
  AND p.month_start = g.month_start - INTERVAL 1 MONTH"""),

    "category_trend_by_region": _withx(FACT_USERS + ",", f"""
g AS (SELECT CASE WHEN uk IS NULL THEN 'Unknown' ELSE region END AS region, category_group,
             date_trunc('month', "timestamp") AS month_start, count(*) AS transaction_count,
             CAST(sum(amount) AS {D38}) AS total_amount
      FROM fuc WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT g.*, p.total_amount AS prev_total_amount, CAST(g.total_amount - p.total_amount AS {D38}) AS change_amount
FROM g LEFT JOIN g p ON g.region IS NOT DISTINCT FROM p.region AND g.category_group = p.category_group
  AND p.month_start = g.month_start - INTERVAL 1 MONTH"""),

    "volume_by_hour_and_region": _withx(FACT_USERS, f"""
SELECT CASE WHEN uk IS NULL THEN 'Unknown' ELSE region END AS region, hour("timestamp") AS hour_of_day,
       count(*) AS transaction_count, CAST(sum(amount) AS {D38}) AS total_amount
FROM fu WHERE "timestamp" IS NOT NULL GROUP BY ALL"""),

    "risk_profile_by_merchant_type": _withx(FACT_USERS, f"""
SELECT risk_profile, business_type, transaction_count, total_amount,
       CAST(transaction_count AS DOUBLE) / sum(transaction_count) OVER (PARTITION BY risk_profile) AS share_of_profile
FROM (SELECT fu.risk_profile, coalesce(m.business_type, 'other') AS business_type, count(*) AS transaction_count,
             CAST(sum(fu.amount) AS {D38}) AS total_amount
      FROM fu LEFT JOIN dim_merchants m ON fu.merchant_key = m.merchant_key
      WHERE fu.uk IS NOT NULL GROUP BY ALL)"""),

    "high_risk_geography": _with(f"""
SELECT state, region, count(*) FILTER (WHERE hr) AS high_risk_count,
       CAST(coalesce(sum(amount) FILTER (WHERE hr), 0) AS {D38}) AS high_risk_amount, count(*) AS all_count,
       CAST(count(*) FILTER (WHERE hr) AS DOUBLE) / count(*) AS high_risk_share
FROM (SELECT CASE WHEN u.user_id IS NULL THEN NULL ELSE u.state END AS state,
             CASE WHEN u.user_id IS NULL THEN 'Unknown' ELSE u.region END AS region,
             coalesce(t.transaction_tier = 'high_value' AND m.risk_rating = 'medium', FALSE) AS hr, t.amount
      FROM int_tx t LEFT JOIN dim_merchants m ON t.merchant = m.merchant_id
      LEFT JOIN dim_users u ON t.user_id = u.user_id)
GROUP BY ALL"""),

    "fiscal_quarter_revenue": _withx(FACT_USERS, f"""
SELECT d.fiscal_year, d.fiscal_quarter, fuc.category_group, count(*) AS transaction_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS {D38}) AS income_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS {D38}) AS outflow_amount,
       CAST(coalesce(sum(amount), 0) AS {D38}) AS net_amount
FROM fuc JOIN dim_dates d ON fuc.date_key = d.date_key GROUP BY ALL"""),

    "day_type_spend": _with(f"""
SELECT day_type, source_system, days, transaction_count, total_amount,
       CAST(total_amount AS DOUBLE) / nullif(days, 0) AS amount_per_day
FROM (SELECT CASE WHEN d.date_key IS NULL THEN 'outside_calendar' WHEN d.is_holiday THEN 'holiday'
                  WHEN d.is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type, f.source_system,
             count(DISTINCT d.full_date) AS days, count(*) AS transaction_count,
             CAST(sum(f.amount) AS {D38}) AS total_amount
      FROM fct_transactions f LEFT JOIN dim_dates d ON f.date_key = d.date_key GROUP BY ALL)"""),

    "registration_cohort_retention": _withx("", """
cohorts AS (SELECT user_key, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
              FROM dim_users WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
act AS (SELECT DISTINCT user_key, CAST(date_trunc('month', "timestamp") AS DATE) AS m FROM fct_transactions
        WHERE user_key IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT g.cohort_month, g.months_since, s.cohort_size, g.active_users,
       CAST(g.active_users AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT c.cohort_month,
             CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_users
      FROM act a JOIN cohorts c ON a.user_key = c.user_key WHERE a.m >= c.cohort_month GROUP BY ALL) g
JOIN sizes s ON g.cohort_month = s.cohort_month"""),

    "top_risk_merchants": _withx("", f"""
r AS (SELECT m.merchant_id, m.business_type, m.risk_rating,
               (SELECT count(*) FROM fct_transactions f WHERE f.merchant_key = m.merchant_key) AS transaction_count,
               (SELECT CAST(sum(abs(amount)) AS {D38}) FROM fct_transactions f WHERE f.merchant_key = m.merchant_key) AS gross_amount,
               CASE m.risk_rating WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END AS lvl
        FROM dim_merchants m WHERE m.merchant_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY gross_amount DESC NULLS LAST, transaction_count DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, business_type, risk_rating, transaction_count, gross_amount
FROM r WHERE lvl = (SELECT min(lvl) FROM r)
ORDER BY rank LIMIT 100"""),

    "unusual_spending_users": _with("""
SELECT user_id, month_start, total_amount, user_mean, user_std, (CAST(total_amount AS DOUBLE) - user_mean) / user_std AS z_score
FROM (SELECT user_id, month_start, total_amount, count(*) OVER w AS n, avg(CAST(total_amount AS DOUBLE)) OVER w AS user_mean,
             stddev_pop(CAST(total_amount AS DOUBLE)) OVER w AS user_std
      FROM fct_user_metrics WHERE user_id IS NOT NULL AND month_start IS NOT NULL AND total_amount IS NOT NULL
      WINDOW w AS (PARTITION BY user_id))
WHERE n >= 3 AND user_std > 0 AND abs((CAST(total_amount AS DOUBLE) - user_mean) / user_std) > 3"""),

    "usd_normalized_daily_totals": _with(f"""
SELECT t.transaction_date, t.currency, count(*) AS transaction_count, CAST(sum(t.amount) AS {D38}) AS total_amount,
       sum(CAST(t.amount / coalesce(c.base_exchange_rate, 1.00) AS DOUBLE)) AS total_amount_usd
FROM int_tx t LEFT JOIN dim_currencies c ON t.currency = c.currency_code
WHERE t.amount IS NOT NULL AND t.transaction_date IS NOT NULL GROUP BY ALL"""),

    "dim_locations": _with(f"""
SELECT md5({' || \'-\' || '.join(f"coalesce(CAST({c} AS VARCHAR), {M})" for c in ['city', 'state', 'country'])}) AS location_key,
       city, state, country, {REGION.format(c='state')} AS region, count(*) AS user_count
FROM dim_users GROUP BY city, state, country"""),

    "dim_user_segments": _with(f"""
SELECT md5({' || \'-\' || '.join(f"coalesce(CAST({c} AS VARCHAR), {M})" for c in ['age_group', 'income_bracket', 'customer_tier', 'risk_profile'])}) AS segment_key,
       age_group, income_bracket, customer_tier, risk_profile, count(*) AS users, count(*) FILTER (WHERE is_active) AS active_users
FROM dim_users GROUP BY age_group, income_bracket, customer_tier, risk_profile"""),

    "user_category_bridge": _withx("", """
items AS (SELECT user_key, user_id, trim(item) AS category, pos
            FROM (SELECT user_key, user_id, unnest(string_split(preferred_categories, ',')) AS item,
                         generate_subscripts(string_split(preferred_categories, ','), 1) AS pos
                  FROM dim_users WHERE preferred_categories IS NOT NULL)
            WHERE trim(item) <> ''),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY user_key ORDER BY pos) AS position FROM items)
SELECT user_key, user_id, category, CAST(min(position) AS INTEGER) AS position,
       CAST((SELECT count(DISTINCT category) FROM items i2 WHERE i2.user_key = r.user_key) AS INTEGER) AS category_count
FROM ranked r GROUP BY user_key, user_id, category"""),

    "raw_duplicate_report": """
SELECT table_name, rows, distinct_keys, rows - distinct_keys AS repeated_rows, rows - distinct_rows AS exact_duplicates,
       CAST(rows - distinct_rows AS DOUBLE) / rows AS duplicate_rate, CAST(rows - distinct_rows AS DOUBLE) / rows < 0.005 AS within_target
FROM (SELECT 'raw_stream_tx' AS table_name, (SELECT count(*) FROM raw_stream_tx) AS rows,
             (SELECT count(DISTINCT tx_id) FROM raw_stream_tx) AS distinct_keys,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_stream_tx)) AS distinct_rows
      UNION ALL
      SELECT 'raw_batch_tx', (SELECT count(*) FROM raw_batch_tx), (SELECT count(DISTINCT tx_id) FROM raw_batch_tx),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_batch_tx))
      UNION ALL
      SELECT 'raw_users', (SELECT count(*) FROM raw_users), (SELECT count(DISTINCT user_id) FROM raw_users),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)))""",

    "extract_run_audit": """
WITH runs AS (SELECT loaded_at, count(*) AS rows, count(DISTINCT tx_id) AS distinct_tx FROM raw_stream_tx GROUP BY ALL),
firsts AS (SELECT tx_id, min(loaded_at) AS f FROM raw_stream_tx GROUP BY ALL),
news AS (SELECT f AS loaded_at, count(*) AS new_tx FROM firsts GROUP BY ALL),
dist AS (SELECT loaded_at, count(*) AS d FROM (SELECT DISTINCT * FROM raw_stream_tx) GROUP BY ALL)
SELECT r.loaded_at, r.rows, r.distinct_tx, coalesce(n.new_tx, 0) AS new_tx, r.distinct_tx - coalesce(n.new_tx, 0) AS recopied_tx,
       r.rows - d.d AS exact_duplicates
FROM runs r LEFT JOIN news n ON r.loaded_at = n.loaded_at JOIN dist d ON r.loaded_at = d.loaded_at""",

    "batch_load_audit": """
WITH loads AS (SELECT source_file, ingested_at, count(*) AS rows, count(DISTINCT tx_id) AS distinct_tx
               FROM raw_batch_tx GROUP BY ALL),
lt AS (SELECT DISTINCT source_file, ingested_at, tx_id FROM raw_batch_tx),
seen AS (SELECT lt.source_file, lt.ingested_at, lt.tx_id,
                EXISTS (SELECT 1 FROM raw_batch_tx e WHERE e.tx_id = lt.tx_id AND e.ingested_at < lt.ingested_at) AS seen,
                EXISTS (SELECT 1 FROM raw_batch_tx e, raw_batch_tx r
                        WHERE e.tx_id = lt.tx_id AND e.ingested_at < lt.ingested_at
                          AND r.tx_id = lt.tx_id AND r.ingested_at = lt.ingested_at
                          AND r.source_file IS NOT DISTINCT FROM lt.source_file
                          AND e.amount IS DISTINCT FROM r.amount) AS changed
         FROM lt),
agg AS (SELECT source_file, ingested_at, count(*) FILTER (WHERE seen) AS seen_before,
               count(*) FILTER (WHERE changed) AS changed FROM seen GROUP BY ALL),
dist AS (SELECT source_file, ingested_at, count(*) AS d FROM (SELECT DISTINCT * FROM raw_batch_tx) GROUP BY ALL)
SELECT l.source_file, l.ingested_at, l.rows, l.distinct_tx, a.seen_before, a.changed, l.rows - d.d AS exact_duplicates
FROM loads l JOIN agg a ON l.source_file IS NOT DISTINCT FROM a.source_file AND l.ingested_at = a.ingested_at
JOIN dist d ON l.source_file IS NOT DISTINCT FROM d.source_file AND l.ingested_at = d.ingested_at""",

    "freshness_check": _with(f"""
SELECT source_system, max(processed_at) AS last_processed_at, max("timestamp") AS last_event_at,
       CAST(trunc((epoch_us({AS_OF}) - epoch_us(max(processed_at))) / 1000000.0) AS BIGINT) AS lag_seconds,
       CAST(trunc((epoch_us({AS_OF}) - epoch_us(max(processed_at))) / 1000000.0) AS BIGINT)
         <= CASE source_system WHEN 'streaming_kafka' THEN 300 WHEN 'batch_csv' THEN 86400 END AS is_fresh
FROM unified GROUP BY source_system"""),

    "late_arrival_report": _with(f"""
SELECT transaction_date, source_system, count(*) AS total_rows,
       count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS {D38}) AS late_amount,
       max((epoch_us(processed_at) - epoch_us("timestamp")) / 3600000000.0) AS max_delay_hours
FROM (SELECT *, coalesce(processed_at > CAST(transaction_date AS TIMESTAMP) + INTERVAL 19 HOUR, FALSE) AS late
      FROM int_tx WHERE transaction_date IS NOT NULL)
GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0"""),

    "dispute_facts": _withx(XDEDUP + "," + DISPUTES, "SELECT * FROM dispute_facts"),

    "fraud_rate_by_merchant_type": _withx(XDEDUP + "," + DISPUTES, f"""
SELECT business_type, count(*) AS transactions, count(df.tx_id) AS disputed, count(df.is_fraud) AS labeled,
       count(*) FILTER (WHERE df.is_fraud) AS fraud,
       CAST(count(*) FILTER (WHERE df.is_fraud) AS DOUBLE) / count(*) AS fraud_rate,
       CAST(count(*) FILTER (WHERE df.is_fraud) AS DOUBLE) / nullif(count(df.is_fraud), 0) AS fraud_share_of_labeled
FROM (SELECT x.tx_id, {BUSINESS_TYPE.format(c='x.merchant')} AS business_type FROM xdedup x) x
LEFT JOIN (SELECT * FROM dispute_facts WHERE found) df ON x.tx_id = df.tx_id GROUP BY business_type"""),
}

KNOWN_STATES = ("'ME','NH','VT','MA','RI','CT','NY','NJ','PA','OH','IN','IL','MI','WI','MN','IA','MO','ND','SD','NE',"
                "'KS','DE','MD','DC','VA','WV','NC','SC','GA','FL','KY','TN','AL','MS','AR','LA','OK','MT','ID',"
                "'WY','CO','NM','AZ','UT','NV','WA','OR','CA','AK','HI','TX'")

REPORT_SQL["value_range_checks"] = _with(f"""
SELECT 'amount_range' AS check_name, count(*) AS checked, count(*) FILTER (WHERE amount < -500 OR amount > 3000) AS failures FROM unified
UNION ALL SELECT 'batch_amount_range', count(*), count(*) FILTER (WHERE source_system = 'batch_csv' AND (amount < -200 OR amount > 2000)) FROM unified
UNION ALL SELECT 'known_category', count(*), count(*) FILTER (WHERE category NOT IN ('groceries','utilities','rent','entertainment','travel','shopping','salary','investment','transport','health','gaming')) FROM unified
UNION ALL SELECT 'known_currency', count(*), count(*) FILTER (WHERE currency NOT IN ('USD','EUR','GBP','JPY','CHF','CAD','AUD','CNY','INR','BRL','MXN','SEK')) FROM unified
UNION ALL SELECT 'timestamp_range', count(*), count(*) FILTER (WHERE "timestamp" < TIMESTAMP '2024-01-01' OR "timestamp" > {AS_OF}) FROM unified
UNION ALL SELECT 'age_range', count(*), count(*) FILTER (WHERE age < 18 OR age > 75) FROM raw_users
UNION ALL SELECT 'known_state', count(*), count(*) FILTER (WHERE state NOT IN ({KNOWN_STATES})) FROM raw_users""")


_UNIQUE = [("stg_users", "user_id"), ("int_transactions", "tx_id"), ("fct_transactions", "tx_id"),
           ("dim_users_history", "user_key"), ("dim_users", "user_key"), ("dim_users", "user_id"),
           ("dim_merchants", "merchant_key"), ("dim_merchants", "merchant_id"),
           ("dim_categories", "category_key"), ("dim_categories", "category_name"),
           ("dim_currencies", "currency_key"), ("dim_currencies", "currency_code"),
           ("dim_dates", "date_key"), ("dim_dates", "full_date")]
_NOT_NULL = ([("raw_stream_tx", "tx_id"), ("raw_batch_tx", "tx_id"), ("raw_users", "user_id"),
              ("stg_transactions_batch", "tx_id"), ("stg_transactions_stream", "tx_id"),
              ("stg_transactions_unified", "tx_id")]
             + [("stg_users", c.strip()) for c in USER_COLS.split(",")] + [("stg_users", "ingested_at")]
             + [("int_transactions", "tx_id"), ("fct_transactions", "tx_id"), ("fct_transactions", "amount"),
                ("int_transactions_metrics", "transaction_date"), ("fct_daily_transactions", "transaction_date"),
                ("fct_user_metrics", "user_id"), ("fct_user_metrics", "month_start"),
                ("dim_users", "user_key"), ("dim_users", "user_id"), ("dim_merchants", "merchant_key"),
                ("dim_merchants", "merchant_id"), ("dim_categories", "category_key"),
                ("dim_categories", "category_name"), ("dim_currencies", "currency_key"),
                ("dim_currencies", "currency_code"), ("dim_dates", "date_key"), ("dim_dates", "full_date"),
                ("dim_users_history", "user_key")])
_ALIAS = {"stg_transactions_batch": "stg_batch", "stg_transactions_stream": "stg_stream",
          "stg_transactions_unified": "unified", "int_transactions": "int_tx",
          "int_transactions_metrics": "metrics", "stg_users": f"(SELECT {USER_COLS}, {AS_OF} AS ingested_at FROM raw_users)",
          "fct_daily_transactions": "(SELECT * FROM metrics WHERE transaction_date IS NOT NULL)"}


def _tbl(t: str) -> str:
    return _ALIAS.get(t, t)


REPORT_SQL["quality_report"] = "WITH " + W + """,
metrics AS (SELECT transaction_date, source_system, transaction_tier FROM int_tx GROUP BY ALL)
""" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {_tbl(t)}"
     for t, c in _NOT_NULL]
    + [f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {_tbl(t)} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
       for t, c in _UNIQUE])

REPORT_SQL["referential_integrity_checks"] = _withx("", """
k AS (SELECT t.user_id, t.merchant, t.category, t.currency, t."timestamp", u.user_key, m.merchant_key,
               c.category_key, x.currency_key, d.date_key
        FROM int_tx t LEFT JOIN dim_users u ON t.user_id = u.user_id LEFT JOIN dim_merchants m ON t.merchant = m.merchant_id
        LEFT JOIN dim_categories c ON t.category = c.category_name LEFT JOIN dim_currencies x ON t.currency = x.currency_code
        LEFT JOIN dim_dates d ON CAST(t."timestamp" AS DATE) = d.full_date)
""" + "\nUNION ALL\n".join(
    [f"SELECT 'fct_transactions' AS fact_table, '{key}' AS key_column, count(*) AS checked, "
     f"count(*) FILTER (WHERE {nat} IS NULL) AS null_values, count(*) FILTER (WHERE {nat} IS NOT NULL AND {key} IS NULL) AS orphans FROM k"
     for key, nat in [("user_key", "user_id"), ("merchant_key", "merchant"), ("category_key", "category"),
                      ("currency_key", "currency"), ("date_key", '"timestamp"')]]
    + ["SELECT 'fct_user_metrics', 'user_key', count(*), count(*) FILTER (WHERE user_id IS NULL), "
       "count(*) FILTER (WHERE user_id IS NOT NULL AND user_key IS NULL) FROM fct_user_metrics"]))

REPORT_SQL["merchant_spend_concentration"] = _with(f"""
SELECT merchant AS merchant_id, count(*) AS users, CAST(sum(g) AS {D38}) AS gross_amount,
       CAST(max(g) AS DOUBLE) / nullif(CAST(sum(g) AS DOUBLE), 0) AS top_user_share,
       CASE WHEN sum(g) > 0 THEN sum(CAST(g AS DOUBLE) * CAST(g AS DOUBLE)) / (CAST(sum(g) AS DOUBLE) * CAST(sum(g) AS DOUBLE)) END
         AS herfindahl_index
FROM (SELECT merchant, user_id, sum(abs(amount)) AS g FROM int_tx WHERE amount IS NOT NULL GROUP BY ALL)
GROUP BY merchant""")

REPORT_SQL["dispute_latency_by_reason"] = _withx(XDEDUP, """
SELECT d.reason, x.source_system, count(*) AS reports, count(DISTINCT d.tx_id) AS transactions,
       avg(floor((epoch_us(d.reported_at) - epoch_us(x."timestamp")) / 86400000000.0)) AS avg_days_to_report,
       CAST(max(floor((epoch_us(d.reported_at) - epoch_us(x."timestamp")) / 86400000000.0)) AS INTEGER) AS max_days_to_report,
       CAST(count(*) FILTER (WHERE d.is_fraud) AS DOUBLE) / nullif(count(d.is_fraud), 0) AS fraud_share
FROM disputes d JOIN xdedup x ON d.tx_id = x.tx_id GROUP BY d.reason, x.source_system""")
