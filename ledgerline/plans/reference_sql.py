"""Reference SQL (DuckDB dialect) for the warehouse tables and reports.

Each constant states, over the raw tables registered as views under their
own names, what one job returns. The test suite runs them in DuckDB and
compares the results with the Spark jobs. The build time is the literal
``TIMESTAMP '2027-02-01 00:00:00'`` (the default ``as_of``).
"""

from __future__ import annotations

M = "'_dbt_utils_surrogate_key_null_'"
AS_OF = "TIMESTAMP '2027-02-01 00:00:00'"


def _s(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), {M})"


def _amt(expr: str) -> str:
    return f"coalesce(CAST(CAST({expr} AS DECIMAL(38,2)) AS VARCHAR), {M})"


def _ts(expr: str) -> str:
    return f"coalesce(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), {M})"


def _tx_hash(last: str, last_is_ts: bool) -> str:
    tail = _ts(last) if last_is_ts else _s(last)
    parts = [_s("tx_id"), _s("user_id"), _amt("amount"), _s("currency"), _s("merchant"),
             _s("category"), _ts('"timestamp"'), tail]
    return "md5(" + " || '|' || ".join(parts) + ")"


STG_BATCH_CTE = f"""
stg_batch AS (
  SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", source_file,
         ingested_at, split_part(source_file, '_', 1) AS data_source,
         split_part(source_file, '_', 2) AS year, split_part(source_file, '_', 3) AS month, hash_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at DESC NULLS FIRST, hash_key ASC) AS rn
    FROM (SELECT tx_id, user_id, CAST(amount AS DECIMAL(28,6)) AS amount, currency, merchant, category,
                 "timestamp", source_file, ingested_at, {_tx_hash('source_file', False)} AS hash_key
          FROM raw_batch_tx) t
  ) r WHERE rn = 1
)"""

STG_STREAM_CTE = f"""
stg_stream AS (
  SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", ingested_at, loaded_at, hash_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at DESC NULLS FIRST, hash_key ASC) AS rn
    FROM (SELECT tx_id, user_id, CAST(amount AS DECIMAL(28,6)) AS amount, currency, merchant, category,
                 "timestamp", ingested_at, loaded_at, {_tx_hash('ingested_at', True)} AS hash_key
          FROM raw_stream_tx) t
  ) r WHERE rn = 1
)"""

UNIFIED_CTE = STG_BATCH_CTE + "," + STG_STREAM_CTE + """,
unified AS (
  SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", 'batch_csv' AS source_system,
         ingested_at, ingested_at AS processed_at, source_file, hash_key FROM stg_batch
  UNION ALL
  SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", 'streaming_kafka',
         ingested_at, loaded_at, CAST(NULL AS VARCHAR), hash_key FROM stg_stream
)"""

TIER = """CASE WHEN amount > 1000 THEN 'high_value' WHEN amount > 100 THEN 'medium_value' ELSE 'low_value' END"""

INT_TX_CTE = UNIFIED_CTE + f""",
int_tx AS (
  SELECT *, {TIER} AS transaction_tier, CAST("timestamp" AS DATE) AS transaction_date,
         date_trunc('hour', "timestamp") AS transaction_hour, date_trunc('day', "timestamp") AS day_of_week,
         {AS_OF} AS built_at
  FROM unified
)"""

AVG10 = "CAST(CAST({t} AS DOUBLE) / nullif({n}, 0) AS DECIMAL(32,10))"

METRICS_CTE = INT_TX_CTE + f""",
metrics AS (
  SELECT transaction_date, source_system, transaction_tier,
         count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT merchant) AS unique_merchants, count(DISTINCT category) AS unique_categories,
         CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
         {AVG10.format(t='sum(amount)', n='count(amount)')} AS avg_amount,
         min(amount) AS min_amount, max(amount) AS max_amount,
         count(DISTINCT currency) AS currency_count,
         md5({_s("strftime(transaction_date, '%Y-%m-%d')")} || '|' || {_s('source_system')} || '|' || {_s('transaction_tier')}) AS metric_key,
         {AS_OF} AS built_at
  FROM int_tx GROUP BY ALL
)"""

REGION = """CASE
  WHEN {c} IN ('ME','NH','VT','MA','RI','CT','NY','NJ','PA') THEN 'Northeast'
  WHEN {c} IN ('OH','IN','IL','MI','WI','MN','IA','MO','ND','SD','NE','KS') THEN 'Midwest'
  WHEN {c} IN ('DE','MD','DC','VA','WV','NC','SC','GA','FL','KY','TN','AL','MS','AR','LA','OK') THEN 'South'
  WHEN {c} IN ('MT','ID','WY','CO','NM','AZ','UT','NV','WA','OR','CA','AK','HI') THEN 'West'
  ELSE 'Other' END"""

AGE_GROUP = """CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
  WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END"""

USER_COLS = ("user_id, first_name, last_name, email, age, income_bracket, customer_tier, risk_profile, "
             "city, state, country, registration_date, preferred_categories, is_active, source_system")
CHECK_COLS = [c.strip() for c in USER_COLS.split(",")][1:] + ["age_group", "region"]
PROFILE = ("first_name, last_name, email, age, age_group, income_bracket, customer_tier, risk_profile, "
           "city, state, country, region, registration_date, preferred_categories, is_active, source_system")

USER_HISTORY_CTE = f"""
user_loads AS (
  SELECT DISTINCT {USER_COLS}, ingested_at, {AGE_GROUP} AS age_group, {REGION.format(c='state')} AS region
  FROM raw_users
),
user_prev AS (
  SELECT *, row_number() OVER w AS n,
         {", ".join(f"lag({c}) OVER w AS p_{c}" for c in CHECK_COLS)}
  FROM user_loads WINDOW w AS (PARTITION BY user_id ORDER BY ingested_at)
),
user_starts AS (
  SELECT {USER_COLS}, ingested_at, age_group, region FROM user_prev
  WHERE n = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in CHECK_COLS)}
),
user_history AS (
  SELECT *, md5(user_id || '|' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         ingested_at AS updated_at, ingested_at AS valid_from,
         lead(ingested_at) OVER (PARTITION BY user_id ORDER BY ingested_at) AS valid_to
  FROM user_starts
),
dim_users_history AS (
  SELECT md5({_s('user_id')} || '-' || {_ts('valid_from')}) AS user_key, user_id, {PROFILE},
         valid_from AS effective_date, valid_to AS end_date, valid_to IS NULL AS is_current,
         updated_at, scd_id, {AS_OF} AS built_at
  FROM user_history
),
dim_users AS (
  SELECT md5({_s('user_id')}) AS user_key, user_id, {PROFILE}, effective_date, end_date, is_current,
         updated_at, built_at
  FROM dim_users_history WHERE is_current
)"""

BUSINESS_TYPE = """CASE
  WHEN lower({c}) LIKE '%bank%' OR lower({c}) LIKE '%credit%' THEN 'financial'
  WHEN lower({c}) LIKE '%store%' OR lower({c}) LIKE '%market%' THEN 'retail'
  WHEN lower({c}) LIKE '%restaurant%' OR lower({c}) LIKE '%cafe%' THEN 'food_service'
  WHEN lower({c}) LIKE '%gas%' OR lower({c}) LIKE '%fuel%' THEN 'automotive'
  WHEN lower({c}) LIKE '%hotel%' OR lower({c}) LIKE '%travel%' THEN 'hospitality'
  WHEN lower({c}) LIKE '%medical%' OR lower({c}) LIKE '%health%' THEN 'healthcare'
  ELSE 'other' END"""

CATEGORY_GROUP = """CASE
  WHEN {c} IN ('groceries','utilities','rent') THEN 'essential'
  WHEN {c} IN ('entertainment','travel','shopping') THEN 'discretionary'
  WHEN {c} IN ('salary','investment') THEN 'income'
  WHEN {c} IN ('transport','health') THEN 'lifestyle'
  ELSE 'other' END"""

DIMS_CTE = f"""
merchant_latest AS (
  SELECT merchant, category FROM (
    SELECT merchant, category, row_number() OVER (PARTITION BY merchant ORDER BY "timestamp" DESC NULLS LAST, hash_key) AS rn
    FROM unified) WHERE rn = 1
),
dim_merchants AS (
  SELECT md5({_s('merchant')}) AS merchant_key, merchant AS merchant_id, merchant AS merchant_name,
         category AS merchant_category, bt AS business_type,
         CASE WHEN bt IN ('financial','healthcare') OR (bt = 'retail' AND category IN ('groceries','utilities'))
              THEN 'low' ELSE 'medium' END AS risk_rating,
         'Unknown' AS location_city, 'Unknown' AS location_state, 'USA' AS location_country,
         TRUE AS is_active, {AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date,
         TRUE AS is_current, {AS_OF} AS built_at
  FROM (SELECT *, {BUSINESS_TYPE.format(c='merchant')} AS bt FROM merchant_latest)
),
dim_categories AS (
  SELECT md5({_s('category_name')}) AS category_key, category_name, grp AS category_group,
         CASE WHEN category_name IN ('salary','investment') THEN 'income' ELSE 'expense' END AS category_type,
         CASE grp WHEN 'essential' THEN 'operations' WHEN 'discretionary' THEN 'marketing'
                  WHEN 'income' THEN 'finance' WHEN 'lifestyle' THEN 'hr' ELSE 'general' END AS business_unit,
         TRUE AS is_active, {AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date,
         TRUE AS is_current, {AS_OF} AS built_at
  FROM (SELECT category_name, {CATEGORY_GROUP.format(c='category_name')} AS grp
        FROM (SELECT DISTINCT category AS category_name FROM unified))
),
dim_currencies AS (
  SELECT md5({_s('currency_code')}) AS currency_key, currency_code,
         CASE WHEN currency_code IN ('USD','EUR','GBP','JPY','CHF','CAD','AUD') THEN 'major'
              WHEN currency_code IN ('CNY','INR','BRL','MXN') THEN 'emerging' ELSE 'other' END AS currency_type,
         CASE WHEN currency_code IN ('USD','MXN') THEN 'North America' WHEN currency_code IN ('EUR','GBP') THEN 'Europe'
              WHEN currency_code IN ('JPY','CNY','INR') THEN 'Asia' WHEN currency_code = 'BRL' THEN 'South America'
              ELSE 'Other' END AS currency_region,
         CAST(CASE currency_code WHEN 'USD' THEN 1.00 WHEN 'EUR' THEN 0.85 WHEN 'GBP' THEN 0.73
              WHEN 'JPY' THEN 110.00 WHEN 'CNY' THEN 6.45 WHEN 'INR' THEN 74.50 WHEN 'BRL' THEN 5.20
              WHEN 'MXN' THEN 20.00 ELSE 1.00 END AS DECIMAL(5,2)) AS base_exchange_rate,
         TRUE AS is_active, {AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date,
         TRUE AS is_current, {AS_OF} AS built_at
  FROM (SELECT DISTINCT currency AS currency_code FROM unified)
),
dim_dates AS (
  SELECT md5(strftime(full_date, '%Y-%m-%d')) AS date_key, full_date,
         year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
         strftime(full_date, '%b') AS month_name, weekofyear(full_date) AS week_of_year,
         dayofyear(full_date) AS day_of_year, isodow(full_date) % 7 + 1 AS day_of_week,
         strftime(full_date, '%a') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend,
         full_date IN (DATE '2024-01-01', DATE '2024-07-04', DATE '2024-12-25') AS is_holiday,
         CASE WHEN month(full_date) >= 7 THEN year(full_date) + 1 ELSE year(full_date) END AS fiscal_year,
         CASE WHEN month(full_date) >= 7 THEN month(full_date) - 6 ELSE month(full_date) + 6 END AS fiscal_month,
         CAST(ceil((CASE WHEN month(full_date) >= 7 THEN month(full_date) - 6 ELSE month(full_date) + 6 END) / 3.0) AS INTEGER) AS fiscal_quarter,
         {AS_OF} AS built_at
  FROM (SELECT CAST(DATE '2024-01-01' + CAST(i AS INTEGER) AS DATE) AS full_date FROM range(1000) t(i))
  WHERE full_date <= DATE '2026-12-31'
)"""

WAREHOUSE_CTE = INT_TX_CTE + "," + USER_HISTORY_CTE + "," + DIMS_CTE + f""",
fct_transactions AS (
  SELECT t.tx_id, t.user_id, u.user_key, m.merchant_key, c.category_key, x.currency_key, d.date_key,
         t.amount, 1 AS transaction_count, t."timestamp", t.source_system, t.ingested_at, t.processed_at,
         {AS_OF} AS built_at
  FROM int_tx t
  LEFT JOIN dim_users u ON t.user_id = u.user_id
  LEFT JOIN dim_merchants m ON t.merchant = m.merchant_id
  LEFT JOIN dim_categories c ON t.category = c.category_name
  LEFT JOIN dim_currencies x ON t.currency = x.currency_code
  LEFT JOIN dim_dates d ON CAST(t."timestamp" AS DATE) = d.full_date
),
user_month AS (
  SELECT user_id, date_trunc('month', "timestamp") AS month_start, count(*) AS transaction_count,
         sum(amount) AS total, count(amount) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
         count(DISTINCT category) AS unique_categories, count(DISTINCT merchant) AS unique_merchants
  FROM int_tx GROUP BY ALL
),
fct_user_metrics AS (
  SELECT g.user_id, g.month_start, u.user_key, g.transaction_count,
         CAST(g.total AS DECIMAL(38,6)) AS total_amount, {AVG10.format(t='g.total', n='g.n')} AS avg_amount,
         g.min_amount, g.max_amount, g.unique_categories, g.unique_merchants,
         CASE WHEN g.total > 1000 * g.n THEN 'high_spender' WHEN g.total > 100 * g.n THEN 'medium_spender'
              ELSE 'low_spender' END AS spending_pattern,
         CASE WHEN g.transaction_count > 50 THEN 'frequent' WHEN g.transaction_count > 20 THEN 'regular'
              ELSE 'occasional' END AS frequency_pattern,
         CASE WHEN g.transaction_count > 100 AND g.total > 500 * g.n THEN 'high_risk'
              WHEN g.transaction_count > 50 AND g.total > 200 * g.n THEN 'medium_risk' ELSE 'low_risk' END AS risk_indicator,
         {AS_OF} AS built_at
  FROM user_month g LEFT JOIN dim_users u ON g.user_id = u.user_id
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


STG_TRANSACTIONS_BATCH = _with(STG_BATCH_CTE, "SELECT * FROM stg_batch")
STG_TRANSACTIONS_STREAM = _with(STG_STREAM_CTE, "SELECT * FROM stg_stream")
STG_TRANSACTIONS_UNIFIED = _with(UNIFIED_CTE, "SELECT * FROM unified")
STG_USERS = f"""SELECT {USER_COLS}, {AS_OF} AS ingested_at, {AGE_GROUP} AS age_group,
  {REGION.format(c='state')} AS region FROM raw_users"""
INT_TRANSACTIONS = _with(INT_TX_CTE, "SELECT * FROM int_tx")
INT_TRANSACTIONS_METRICS = _with(METRICS_CTE, "SELECT * FROM metrics")
USER_SNAPSHOT_HISTORY = _with(USER_HISTORY_CTE, "SELECT * FROM user_history")
DIM_USERS_HISTORY = _with(USER_HISTORY_CTE, "SELECT * FROM dim_users_history")
DIM_USERS = _with(USER_HISTORY_CTE, "SELECT * FROM dim_users")
DIM_MERCHANTS = _with(UNIFIED_CTE + "," + DIMS_CTE, "SELECT * FROM dim_merchants")
DIM_CATEGORIES = _with(UNIFIED_CTE + "," + DIMS_CTE, "SELECT * FROM dim_categories")
DIM_CURRENCIES = _with(UNIFIED_CTE + "," + DIMS_CTE, "SELECT * FROM dim_currencies")
DIM_DATES = _with(UNIFIED_CTE + "," + DIMS_CTE, "SELECT * FROM dim_dates")
FCT_TRANSACTIONS = _with(WAREHOUSE_CTE, "SELECT * FROM fct_transactions")
FCT_USER_METRICS = _with(WAREHOUSE_CTE, "SELECT * FROM fct_user_metrics")
FCT_DAILY_TRANSACTIONS = _with(METRICS_CTE + "," + DIMS_CTE, f"""
SELECT m.transaction_date, m.source_system, m.transaction_tier, d.date_key, m.transaction_count,
       m.total_amount, m.avg_amount, m.min_amount, m.max_amount, m.unique_users, m.unique_merchants,
       m.unique_categories, m.currency_count,
       CASE m.transaction_tier WHEN 'high_value' THEN 'premium' WHEN 'medium_value' THEN 'standard' ELSE 'basic' END AS value_category,
       year(m.transaction_date) AS year, month(m.transaction_date) AS month, day(m.transaction_date) AS day,
       isodow(m.transaction_date) % 7 + 1 AS day_of_week, {AS_OF} AS built_at
FROM metrics m LEFT JOIN dim_dates d ON m.transaction_date = d.full_date
WHERE m.transaction_date IS NOT NULL""")

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "stg_transactions_batch": STG_TRANSACTIONS_BATCH,
    "stg_transactions_stream": STG_TRANSACTIONS_STREAM,
    "stg_transactions_unified": STG_TRANSACTIONS_UNIFIED,
    "stg_users": STG_USERS,
    "int_transactions": INT_TRANSACTIONS,
    "int_transactions_metrics": INT_TRANSACTIONS_METRICS,
    "user_snapshot_history": USER_SNAPSHOT_HISTORY,
    "dim_users_history": DIM_USERS_HISTORY,
    "dim_users": DIM_USERS,
    "dim_merchants": DIM_MERCHANTS,
    "dim_categories": DIM_CATEGORIES,
    "dim_currencies": DIM_CURRENCIES,
    "dim_dates": DIM_DATES,
    "fct_transactions": FCT_TRANSACTIONS,
    "fct_user_metrics": FCT_USER_METRICS,
    "fct_daily_transactions": FCT_DAILY_TRANSACTIONS,
}
