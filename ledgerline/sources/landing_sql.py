"""Reference SQL (DuckDB dialect) for the landing-table queries."""

from __future__ import annotations

AS_OF = "TIMESTAMP '2027-02-01 00:00:00'"

LANDING_SQL: dict[str, str] = {
    "landing_row_count": "SELECT count(*) AS row_count FROM tx_landing",
    "landing_extract_in_arrival_order": """
SELECT tx_id, ingested_at, row_number() OVER (ORDER BY ingested_at NULLS FIRST, tx_id NULLS FIRST) AS arrival_rank
FROM tx_landing""",
    "landing_extract_to_raw": f"""
SELECT tx_id, user_id, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount, currency, merchant, category,
       "timestamp", ingested_at, {AS_OF} AS loaded_at
FROM tx_landing WHERE amount IS NULL OR abs(round(amount, 2)) < 1e16""",
    "insert_if_absent": f"""
SELECT tx_id, user_id, amount, currency, merchant, category, "timestamp", ingested_at FROM tx_landing
UNION ALL
SELECT tx_id, user_id, CAST(amount AS DECIMAL(38,18)), currency, merchant, category, "timestamp",
       coalesce(ingested_at, {AS_OF})
FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at NULLS LAST, ingested_at NULLS LAST) AS n
      FROM raw_stream_tx) c
WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM tx_landing l WHERE l.tx_id = c.tx_id)""",
    "kafka_json_publish": None,
}
del LANDING_SQL["kafka_json_publish"]
