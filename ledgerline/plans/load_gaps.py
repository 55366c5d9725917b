"""Trace streamed transactions from the topic through the landing table to the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.reference_sql import WAREHOUSE_CTE
from ledgerline.plans.warehouse import Warehouse
from ledgerline.streaming import decode as dec
from ledgerline.streaming.topic_sql import DECODED_CTE

STAGES = ["topic", "landing", "raw"]
FIELDS = ["user_id", "amount", "currency", "merchant", "category", "timestamp"]


def _recorded(rows: DataFrame, stage: str) -> DataFrame:
    """A stage's transactions, with amounts to the cent and times to the second, as all stages can hold them."""
    fields = [F.round("amount", 2).cast("decimal(38,2)").alias(c) if c == "amount"
              else F.date_trunc("second", F.col(c).cast("timestamp")).alias(c) if c == "timestamp" else F.col(c) for c in FIELDS]
    return rows.select("tx_id", F.lit(stage).alias("stage"), F.struct(*fields).alias("fields"))


def stream_load_gaps(w: Warehouse) -> DataFrame:
    """Transactions that the raw table lacks, or whose fields changed on the way, and what to do next."""
    consumed = dec.landing_rows(dec.first_per_tx(dec.accepted(dec.decode(w.raw("tx_messages")))), w.as_of)
    rows = (_recorded(consumed, "topic").unionByName(_recorded(w.raw("tx_landing"), "landing"))
            .unionByName(_recorded(w.stg_transactions_stream, "raw")))
    # Each stage has one row per transaction, so one grouping brings all three side by side.
    traced = rows.groupBy("tx_id").agg(*[F.max_by("fields", F.when(F.col("stage") == s, 1)).alias(s) for s in STAGES])

    def differs(field: str) -> Column:
        pairs = [("topic", "landing"), ("topic", "raw"), ("landing", "raw")]
        found = [F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.col(a)[field].eqNullSafe(F.col(b)[field]) for a, b in pairs]
        return F.when(found[0] | found[1] | found[2], field)

    next_step = F.when(F.col("raw").isNotNull(), "check").when(F.col("landing").isNotNull(), "extract").otherwise("consume")
    return traced.select(
        "tx_id", *[F.col(s).isNotNull().alias(f"in_{s}") for s in STAGES], next_step.alias("next_step"),
        F.concat_ws(",", *[differs(f) for f in FIELDS]).alias("changed_fields")).filter("NOT in_raw OR changed_fields != ''")


def _changed(field: str) -> str:
    pairs = " OR ".join(f"({a}.tx_id IS NOT NULL AND {b}.tx_id IS NOT NULL AND {a}.{field} IS DISTINCT FROM {b}.{field})"
                        for a, b in [("t", "l"), ("t", "r"), ("l", "r")])
    return f"CASE WHEN {pairs} THEN '{field.strip(chr(34))}' END"


def _stage_sql(name: str, source: str, columns: list[str]) -> str:
    user, amount, currency, merchant, category, time = columns
    return (f"{name} AS (SELECT tx_id, {user} AS user_id, round({amount}, 2) AS amount, {currency} AS currency, {merchant} AS merchant, "
            f"{category} AS category, date_trunc('second', {time}) AS \"timestamp\" FROM {source})")


_COLUMNS = ["user_id", "amount", "currency", "merchant", "category", '"timestamp"']
# Reference SQL (DuckDB dialect): the three stages joined in full and compared field by field.
LOAD_GAPS_SQL = f"""WITH {WAREHOUSE_CTE}, {DECODED_CTE},
{_stage_sql("t", "firsts", [f"r[{i}]" for i in range(3, 9)])},
{_stage_sql("l", "tx_landing", _COLUMNS)},
{_stage_sql("r", "unified WHERE source_system = 'streaming_kafka'", _COLUMNS)}
SELECT * FROM (
  SELECT coalesce(t.tx_id, l.tx_id, r.tx_id) AS tx_id, t.tx_id IS NOT NULL AS in_topic, l.tx_id IS NOT NULL AS in_landing, r.tx_id IS NOT NULL AS in_raw,
         CASE WHEN r.tx_id IS NOT NULL THEN 'check' WHEN l.tx_id IS NOT NULL THEN 'extract' ELSE 'consume' END AS next_step,
         concat_ws(',', {", ".join(map(_changed, _COLUMNS))}) AS changed_fields
  FROM t FULL JOIN l ON l.tx_id = t.tx_id FULL JOIN r ON r.tx_id = coalesce(t.tx_id, l.tx_id))
WHERE NOT in_raw OR changed_fields <> ''"""
