"""Reference SQL (DuckDB dialect) for the topic decoding and consumer queries.

Stated directly from the accept rules over the ``tx_messages`` table, with
the run time ``TIMESTAMP '2027-02-01 00:00:00'`` (the default ``as_of``).
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2027-02-01 00:00:00'"
NUMBER_KINDS = "('DOUBLE', 'UBIGINT', 'BIGINT')"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
EXT = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?$"
BASIC = r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})(\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?$"
KEYS = ["tx_id", "user_id", "amount", "currency", "merchant", "category"]
TEXT = ["tx_id", "user_id", "currency", "merchant", "category"]


def _canonical(p: str) -> str:
    g = [f"regexp_extract(raw_timestamp, '{p}', {i})" for i in range(1, 8)]
    hms = [f"CASE WHEN {x} = '' THEN '00' ELSE {x} END" for x in g[3:6]]
    return (f"{g[0]} || '-' || {g[1]} || '-' || {g[2]} || ' ' || {hms[0]} || ':' || {hms[1]} || ':' "
            f"|| {hms[2]} || {g[6]}")


DECODED_CTE = f"""
rec AS (SELECT "partition", "offset", "timestamp" AS rts, try(decode(value)) AS txt FROM tx_messages),
obj AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, FALSE) AS processed FROM rec),
fld AS (
  SELECT *,
    {" AND ".join(f"CASE WHEN processed THEN json_exists(txt, '$.{k}') ELSE FALSE END" for k in KEYS)} AS has_all_keys,
    {", ".join(f"CASE WHEN processed AND json_type(txt, '$.{k}') = 'VARCHAR' THEN json_extract_string(txt, '$.{k}') END AS {k}" for k in TEXT)},
    CASE WHEN processed THEN json_type(txt, '$.amount') END AS akind,
    CASE WHEN processed THEN json_extract_string(txt, '$.amount') END AS atext,
    CASE WHEN processed AND json_type(txt, '$.timestamp') <> 'NULL' THEN json_extract_string(txt, '$.timestamp') END AS raw_timestamp
  FROM obj
),
decoded AS (
  SELECT *,
    CASE WHEN akind IN {NUMBER_KINDS} THEN TRY_CAST(atext AS DECIMAL(38,18))
         WHEN akind = 'VARCHAR' AND regexp_matches(atext, '{DECIMAL_TEXT}') THEN TRY_CAST(atext AS DECIMAL(38,18)) END AS amount,
    CASE WHEN NOT processed THEN 'bad_json' WHEN NOT has_all_keys THEN 'missing_field'
         WHEN tx_id IS NULL THEN 'null_tx_id'
         WHEN NOT (akind = 'NULL' OR akind IN {NUMBER_KINDS}
                   OR (akind = 'VARCHAR' AND regexp_matches(atext, '{DECIMAL_TEXT}') AND TRY_CAST(atext AS DECIMAL(38,18)) IS NOT NULL))
           THEN 'bad_amount' END AS reason,
    CASE WHEN raw_timestamp IS NULL THEN NULL
         ELSE coalesce(CASE WHEN regexp_matches(raw_timestamp, '{EXT}') THEN TRY_CAST({_canonical(EXT)} AS TIMESTAMP)
                            WHEN regexp_matches(raw_timestamp, '{BASIC}') THEN TRY_CAST({_canonical(BASIC)} AS TIMESTAMP) END,
                       {AS_OF}) END AS repaired
  FROM fld
),
accepted AS (SELECT * FROM decoded WHERE reason IS NULL),
firsts AS (
  SELECT tx_id, arg_min(("partition", "offset", user_id, amount, currency, merchant, category, repaired),
                        (rts, "partition", "offset")) AS r, count(*) AS copies
  FROM accepted GROUP BY tx_id
)"""

TOPIC_SQL: dict[str, str] = {
    "stream_decode_events": f"""WITH {DECODED_CTE}
SELECT "partition", "offset", tx_id, user_id, amount, currency, merchant, category, raw_timestamp, has_all_keys
FROM decoded WHERE processed""",
    "stream_reject_events": f"""WITH {DECODED_CTE}
SELECT "partition", "offset", reason FROM decoded WHERE reason IS NOT NULL""",
    "stream_repair_timestamp": f"""WITH {DECODED_CTE}
SELECT "partition", "offset", raw_timestamp, repaired AS "timestamp" FROM accepted""",
    "stream_dedup_first": f"""WITH {DECODED_CTE}
SELECT tx_id, r[1] AS "partition", r[2] AS "offset", copies FROM firsts""",
    "stream_ingest": f"""WITH {DECODED_CTE}
SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", ingested_at FROM tx_landing
UNION ALL
SELECT tx_id, r[3], r[4], r[5], r[6], r[7], r[8], {AS_OF} FROM firsts
WHERE tx_id NOT IN (SELECT tx_id FROM tx_landing WHERE tx_id IS NOT NULL)""",
    "stream_counters": f"""WITH {DECODED_CTE},
written AS (SELECT count(*) AS n FROM firsts WHERE tx_id NOT IN (SELECT tx_id FROM tx_landing WHERE tx_id IS NOT NULL))
SELECT count(*) AS records, count(*) FILTER (WHERE processed) AS processed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, (SELECT n FROM written) AS written,
       count(*) - count(*) FILTER (WHERE reason IS NOT NULL) - (SELECT n FROM written) AS duplicates
FROM decoded""",
    "stream_daily_metrics": f"""WITH {DECODED_CTE}
SELECT CAST(r[8] AS DATE) AS event_date, r[5] AS currency, count(*) AS transaction_count,
       CAST(sum(r[4]) AS DECIMAL(38,18)) AS total_amount, count(DISTINCT r[3]) AS users
FROM firsts GROUP BY ALL""",
}

# Every payment's first report, added up by user and hour, and compared with the user's 30 days before.
TOPIC_SQL["user_velocity_alerts"] = """
WITH first AS (SELECT live_id, arg_min((user_id, amount, "timestamp"), received_at) AS r FROM live_tx GROUP BY live_id),
hours AS (
  SELECT r[1] AS user_id, date_trunc('hour', r[3]) AS h, count(*) AS n, coalesce(sum(abs(r[2])), 0) AS gross
  FROM first WHERE r[1] IS NOT NULL AND r[3] IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT a.user_id, a.h, a.n, a.gross, count(*) AS k, sum(b.n) AS counts, sum(b.gross) AS amounts
  FROM hours a JOIN hours b ON b.user_id = a.user_id AND b.h < a.h AND b.h >= a.h - INTERVAL 720 HOURS GROUP BY ALL HAVING count(*) >= 5)
SELECT user_id, h AS hour_start, n AS tx_count, CAST(gross AS DECIMAL(38,6)) AS gross_amount, k AS baseline_hours,
       counts / k AS baseline_count, CAST(amounts AS DOUBLE) / k AS baseline_amount,
       CASE WHEN n * k > 5 * counts AND gross * k > 5 * amounts THEN 'both' WHEN n * k > 5 * counts THEN 'count' ELSE 'amount' END AS alert
FROM judged WHERE n * k > 5 * counts OR gross * k > 5 * amounts"""
