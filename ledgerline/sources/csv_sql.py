"""Reference SQL (DuckDB dialect) for routing incoming files."""

from __future__ import annotations

CSV_SQL: dict[str, str] = {
    "csv_route": """
SELECT DISTINCT file_name,
       CASE WHEN contains(lower(file_name), 'user_registrations') THEN 'users' ELSE 'transactions' END AS target
FROM incoming_lines WHERE suffix(file_name, '.csv')""",
}
