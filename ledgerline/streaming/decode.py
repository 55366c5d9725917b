"""Decoding topic records: JSON parsing, rejects and timestamp repair.

All functions are stateless Column/DataFrame transformations, so they run
the same on a batch DataFrame and inside a Structured Streaming query.

The record value is parsed into a VARIANT, which keeps JSON types: a missing
key is SQL NULL, a JSON null is a variant null, and numbers and strings are told
apart. Of a repeated key, the last value counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import ts_literal

# Keys every accepted record must carry (a present key may hold null).
REQUIRED_KEYS = ["tx_id", "user_id", "amount", "currency", "merchant", "category"]
TEXT_FIELDS = ["tx_id", "user_id", "currency", "merchant", "category"]

REJECT_REASONS = ["bad_json", "missing_field", "null_tx_id", "bad_amount"]

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# ISO-8601 dates and date-times, extended and basic; a time may have a fraction and a zone. Groups:
# year, month, day, hour, minute, second, fraction.
EXTENDED_TS = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$"
BASIC_TS = r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$"

AMOUNT_TYPE = "decimal(38,18)"


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _kind(v: Column, key: str) -> Column:
    """JSON type of a key's value: STRING, VOID (null), a number type, ...; NULL if absent."""
    return F.schema_of_variant(_field(v, key))


def _is_number(kind: Column) -> Column:
    return kind.rlike(r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")


def parse_whole(text: Column) -> Column:
    """The VARIANT of a JSON text; NULL if anything but white space follows the value.

    The parser stops at the end of the first value. Text after it can't continue
    both a list and an object, so one of the two wrapped forms fails to parse.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.variant_get(in_list, "$[0]", "variant"))


def decode(messages: DataFrame) -> DataFrame:
    """Add the decoded fields to topic records (key, value, partition, offset, timestamp).

    Adds ``processed`` (value is a UTF-8 JSON object), the five text fields,
    ``amount``, ``raw_timestamp``, ``has_all_keys`` and ``reason`` (the first
    reject reason, NULL when accepted).
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    utf8 = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False))
    v = F.when(utf8, parse_whole(F.col("value").cast("string")))
    d = messages.withColumn("__v", v)
    v = F.col("__v")
    processed = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    present = {k: _field(v, k).isNotNull() for k in REQUIRED_KEYS}
    has_all = reduce(lambda a, b: a & b, present.values())
    text = {k: F.when(_kind(v, k) == "STRING", F.variant_get(v, f"$.{k}", "string")) for k in TEXT_FIELDS}
    amount_kind = _kind(v, "amount")
    amount_text = F.variant_get(v, "$.amount", "string")
    amount = (F.when(_is_number(amount_kind), F.try_variant_get(v, "$.amount", AMOUNT_TYPE))
              .when((amount_kind == "STRING") & amount_text.rlike(DECIMAL_TEXT), amount_text.try_cast(AMOUNT_TYPE)))
    amount_ok = ((amount_kind == "VOID") | _is_number(amount_kind)
                 | ((amount_kind == "STRING") & amount.isNotNull()))
    ts_kind = _kind(v, "timestamp")
    raw_ts = F.when(ts_kind.isNotNull() & (ts_kind != "VOID"), F.variant_get(v, "$.timestamp", "string"))
    reason = (F.when(~processed, "bad_json")
              .when(~has_all, "missing_field")
              .when(text["tx_id"].isNull(), "null_tx_id")
              .when(~F.coalesce(amount_ok, F.lit(False)), "bad_amount"))
    return d.select(
        "*", processed.alias("processed"),
        *[text[k].alias(k) for k in TEXT_FIELDS],
        amount.alias("amount"), raw_ts.alias("raw_timestamp"),
        F.coalesce(has_all, F.lit(False)).alias("has_all_keys"),
        reason.alias("reason"),
    ).drop("__v")


def _canonical(text: Column, pattern: str) -> Column:
    g = [F.regexp_extract(text, pattern, i) for i in range(1, 8)]
    hms = [F.when(x == "", "00").otherwise(x) for x in g[3:6]]
    return F.concat(g[0], F.lit("-"), g[1], F.lit("-"), g[2], F.lit(" "),
                    hms[0], F.lit(":"), hms[1], F.lit(":"), hms[2], g[6])


def repair_timestamp(raw: Column, as_of=None) -> Column:
    """ISO-8601 text to a wall-clock TIMESTAMP_NTZ with any zone offset dropped.

    A date alone means midnight; NULL stays NULL; any other text, or a
    date-time that does not exist, becomes ``as_of``.
    """
    canonical = (F.when(raw.rlike(EXTENDED_TS), _canonical(raw, EXTENDED_TS))
                 .when(raw.rlike(BASIC_TS), _canonical(raw, BASIC_TS)))
    parsed = canonical.try_cast("timestamp_ntz")
    return F.when(raw.isNotNull(), F.coalesce(parsed, ts_literal(as_of)))


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


RECORD_ORDER = ["timestamp", "partition", "offset"]


def first_per_tx(accepted_records: DataFrame) -> DataFrame:
    """The earliest accepted record per tx_id by (record timestamp, partition, offset)."""
    order = F.struct(*RECORD_ORDER)
    payload = F.struct(*[c for c in accepted_records.columns if c != "tx_id"])
    g = accepted_records.groupBy("tx_id").agg(F.min_by(payload, order).alias("__r"),
                                              F.count(F.lit(1)).alias("copies"))
    return g.select("tx_id", "__r.*", "copies")


def landing_rows(records: DataFrame, as_of=None) -> DataFrame:
    """Decoded records in the landing table's shape, stamped ``ingested_at = as_of``."""
    return records.select(
        "tx_id", "user_id", "amount", "currency", "merchant", "category",
        repair_timestamp(F.col("raw_timestamp"), as_of).alias("timestamp"),
        ts_literal(as_of).alias("ingested_at"))
