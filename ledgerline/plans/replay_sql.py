"""Reference SQL (DuckDB dialect) for the nightly replays, written as brute force:
every nightly build is evaluated explicitly instead of in one pass."""

from __future__ import annotations

from ledgerline.plans.reference_sql import (
    BUSINESS_TYPE, STG_BATCH_CTE, STG_STREAM_CTE, TIER, UNIFIED_CTE, _tx_hash)

BUILDS_CTE = """
builds AS (
  SELECT CAST(d AS TIMESTAMP) + INTERVAL 19 HOUR AS t
  FROM (SELECT min(x) AS lo, max(x) AS hi FROM ({loads})) b,
       range(CAST(b.lo AS DATE), CAST(b.hi AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
)"""

LOAD_REPLAY = f"""
WITH {BUILDS_CTE.format(loads="SELECT CAST(ingested_at AS DATE) AS x FROM raw_batch_tx UNION ALL SELECT CAST(loaded_at AS DATE) FROM raw_stream_tx")},
tb AS (SELECT tx_id, user_id, CAST(amount AS DECIMAL(28,6)) AS amount, currency, merchant, category, "timestamp",
              source_file, ingested_at, {_tx_hash('source_file', False)} AS hash_key FROM raw_batch_tx),
ts AS (SELECT tx_id, user_id, CAST(amount AS DECIMAL(28,6)) AS amount, currency, merchant, category, "timestamp",
              ingested_at, loaded_at, {_tx_hash('ingested_at', True)} AS hash_key FROM raw_stream_tx),
wb AS (SELECT b.t, x.* FROM builds b JOIN tb x ON x.ingested_at <= b.t
       QUALIFY row_number() OVER (PARTITION BY b.t, x.tx_id ORDER BY x.ingested_at DESC, x.hash_key) = 1),
ws AS (SELECT b.t, x.* FROM builds b JOIN ts x ON x.loaded_at <= b.t
       QUALIFY row_number() OVER (PARTITION BY b.t, x.tx_id ORDER BY x.loaded_at DESC, x.hash_key) = 1),
seen AS (
  SELECT t, tx_id, user_id, amount, currency, merchant, category, "timestamp", 'batch_csv' AS source_system,
         ingested_at, ingested_at AS processed_at, source_file, hash_key FROM wb
  UNION ALL
  SELECT t, tx_id, user_id, amount, currency, merchant, category, "timestamp", 'streaming_kafka', ingested_at,
         loaded_at, CAST(NULL AS VARCHAR), hash_key FROM ws
),
firsts AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY hash_key ORDER BY t) = 1)
SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", source_system, ingested_at, processed_at,
       source_file, hash_key, {TIER} AS transaction_tier, CAST("timestamp" AS DATE) AS transaction_date,
       date_trunc('hour', "timestamp") AS transaction_hour, date_trunc('day', "timestamp") AS day_of_week,
       t AS built_at
FROM firsts"""

MERCHANT_HISTORY = f"""
WITH {UNIFIED_CTE},
{BUILDS_CTE.format(loads="SELECT CAST(processed_at AS DATE) AS x FROM unified")},
state AS (
  SELECT b.t, u.merchant, u.category FROM builds b JOIN unified u ON u.processed_at <= b.t
  QUALIFY row_number() OVER (PARTITION BY b.t, u.merchant ORDER BY u."timestamp" DESC NULLS LAST, u.hash_key) = 1
),
attrs AS (
  SELECT t, merchant, category, bt,
         CASE WHEN bt IN ('financial','healthcare') OR (bt = 'retail' AND category IN ('groceries','utilities'))
              THEN 'low' ELSE 'medium' END AS rr
  FROM (SELECT *, {BUSINESS_TYPE.format(c='merchant')} AS bt FROM state)
),
marked AS (
  SELECT *, lag(category) OVER w AS pc, lag(bt) OVER w AS pb, lag(rr) OVER w AS pr, row_number() OVER w AS n
  FROM attrs WINDOW w AS (PARTITION BY merchant ORDER BY t)
),
starts AS (SELECT * FROM marked WHERE n = 1 OR category IS DISTINCT FROM pc OR bt IS DISTINCT FROM pb
           OR rr IS DISTINCT FROM pr)
SELECT merchant AS merchant_id, category AS merchant_category, bt AS business_type, rr AS risk_rating,
       t AS valid_from, lead(t) OVER (PARTITION BY merchant ORDER BY t) AS valid_to,
       lead(t) OVER (PARTITION BY merchant ORDER BY t) IS NULL AS is_current
FROM starts"""

REPLAY_SQL: dict[str, str] = {
    "int_transactions_load_replay": LOAD_REPLAY,
    "merchant_history_scd2": MERCHANT_HISTORY,
}


def _metrics(src: str, as_of: str) -> str:
    from ledgerline.plans.reference_sql import AVG10, _s

    return f"""
  SELECT transaction_date, source_system, transaction_tier,
         count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users,
         count(DISTINCT merchant) AS unique_merchants, count(DISTINCT category) AS unique_categories,
         CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
         {AVG10.format(t='sum(amount)', n='count(amount)')} AS avg_amount,
         min(amount) AS min_amount, max(amount) AS max_amount, count(DISTINCT currency) AS currency_count,
         md5({_s("strftime(transaction_date, '%Y-%m-%d')")} || '|' || {_s('source_system')} || '|' || {_s('transaction_tier')}) AS metric_key,
         {as_of} AS built_at
  FROM {src} GROUP BY ALL"""


def _run_one_cte(cutoff: str, as_of: str) -> str:
    """The core table of a build that saw only rows loaded before ``cutoff``."""
    from ledgerline.plans.reference_sql import AS_OF, INT_TX_CTE

    text = (INT_TX_CTE.replace("FROM raw_batch_tx)", f"FROM raw_batch_tx WHERE ingested_at < {cutoff})")
            .replace("FROM raw_stream_tx)", f"FROM raw_stream_tx WHERE loaded_at < {cutoff})")
            .replace(AS_OF, as_of))
    for name in ["stg_batch", "stg_stream", "unified", "int_tx"]:
        text = text.replace(f"{name} AS (", f"{name}_1 AS (").replace(f"FROM {name}\n", f"FROM {name}_1\n") \
                   .replace(f"FROM {name})", f"FROM {name}_1)").replace(f"FROM {name} ", f"FROM {name}_1 ")
    return text


def _refresh_sql(cutoff: str = "TIMESTAMP '2026-07-01 00:00:00'", as_of1: str = "TIMESTAMP '2026-07-01 00:00:00'") -> str:
    from ledgerline.plans.reference_sql import INT_TX_CTE

    return f"""
WITH {_run_one_cte(cutoff, as_of1)},
{INT_TX_CTE},
added AS (SELECT * FROM int_tx WHERE hash_key NOT IN (SELECT hash_key FROM int_tx_1)),
int_tx_2 AS (SELECT * FROM int_tx_1 UNION ALL SELECT * FROM added),
touched AS (SELECT DISTINCT transaction_date FROM added),
kept AS ({_metrics('int_tx_1', as_of1)}),
redone AS ({_metrics("(SELECT * FROM int_tx_2 t WHERE EXISTS (SELECT 1 FROM touched d WHERE d.transaction_date IS NOT DISTINCT FROM t.transaction_date))", "TIMESTAMP '2027-02-01 00:00:00'")})
SELECT * FROM kept k WHERE NOT EXISTS (SELECT 1 FROM touched d WHERE d.transaction_date IS NOT DISTINCT FROM k.transaction_date)
UNION ALL SELECT * FROM redone"""


REPLAY_SQL["daily_metrics_refresh"] = _refresh_sql()
