"""Monthly CSV files: routing, tolerant typed parsing, rejects and loading.

Files arrive in one incoming folder. Each ``.csv`` file is routed to the
users table when its lower-cased name contains ``user_registrations`` and to
the transactions table otherwise. Line 1 is a header; blank lines are
skipped; fields bind by position. A data line loads when it has exactly the
header's field count and every typed field is a NULL token or parses;
anything else is quarantined with the reason.

Lines are read with Spark's text source, large files by several tasks, and
split into fields with a JVM-side regular expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.settings import ts_literal
from ledgerline.sources.tables import RAW_BATCH_SCHEMA, RAW_USERS_SCHEMA, TX7, USER15

USERS = "users"
TRANSACTIONS = "transactions"
USER_FILE_MARKER = "user_registrations"

# Text tokens that mean NULL in a field.
NULL_TOKENS = ["NULL", "null", ""]

# One CSV field: a double-quoted field (quotes doubled inside) or plain text up to the next comma.
# Every field follows a comma, which a line gets in front. Possessive repeats need no stack for long fields.
# Text after a closing quote belongs to the field, which then stands as it is written, quotes included.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

TX_FIELDS = [f.name for f in TX7]
USER_FIELDS = [f.name for f in USER15]


# ---------------------------------------------------------------- reading a folder

def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names and sizes of the files directly in ``folder`` (not recursive).

    Spark's file sources skip zero-byte files, so the listing comes from the
    file system itself; it holds names only, never contents. A missing folder
    raises ``FileNotFoundError``.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    rows = [(s.getPath().getName(), int(s.getLen())) for s in fs.listStatus(path) if s.isFile()]
    return spark.createDataFrame(rows, "file_name string, size bigint")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per text line of every file in ``folder``: (file_name, line_no, line, is_text).

    Lines are numbered from 1 and a final line break ends the last line; a
    zero-byte file gives one row with line_no 0 and a NULL line. ``is_text``
    is false for a line whose bytes are not valid UTF-8.

    Large files are read in blocks by many tasks. A line's number is its place
    in its block plus the lines of the file's earlier blocks.
    """
    scan = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("__id"), "value")
    blocks = scan.groupBy("file_name", "block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", "__first",
                           F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__before"))
    lines = scan.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"), F.is_valid_utf8("value").alias("is_text"))
    empty = list_files(spark, folder).filter(F.col("size") == 0).select(
        "file_name", F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("line"), F.lit(True).alias("is_text"))
    return lines.unionByName(empty)


# ---------------------------------------------------------------- routing

def target_of(file_name: Column) -> Column:
    """'users' or 'transactions' for a '.csv' name (case-sensitive suffix); NULL otherwise."""
    return F.when(file_name.endswith(".csv"),
                  F.when(F.lower(file_name).contains(USER_FILE_MARKER), USERS).otherwise(TRANSACTIONS))


def route(file_names: DataFrame) -> DataFrame:
    """(file_name, target) for each distinct name ending in '.csv'; other files are ignored."""
    names = file_names.select("file_name").distinct()
    return names.select("file_name", target_of(F.col("file_name")).alias("target")).filter(
        F.col("target").isNotNull())


# ---------------------------------------------------------------- parsing

def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Unquote a raw field and map NULL tokens to NULL."""
    quoted = raw.rlike(r'(?s)^".*"\z')
    text = F.when(quoted, F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')).otherwise(raw)
    return F.when(text.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def _fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Split each line once and unquote all its fields with one array transform."""
    arr = split_fields(F.col("line"))
    values = F.transform(arr, lambda x: field_value(x))
    base = lines.select("*", values.alias("__fields"), F.size(arr).alias("field_count"))
    return base.select(*lines.columns, "field_count",
                       *[F.get(F.col("__fields"), F.lit(i)).alias(n) for i, n in enumerate(names)])


def _try_ts(c: str) -> Column:
    col = F.col(c)
    return F.when(col.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(F.regexp_replace(col, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
                  .cast("timestamp_ntz"))


def _try_amount(c: str) -> Column:
    """Decimal text rounded to two places, half away from zero; NULL if it does not fit (18,2)."""
    col = F.col(c)
    # Only the third decimal decides, so further ones are cut off rather than rounded first.
    parsed = F.when(col.rlike(DECIMAL_PATTERN), F.regexp_replace(col, r"(\.\d{3})\d+$", "$1").try_cast("decimal(38,3)"))
    rounded = F.round(parsed, 2)
    return F.when(F.abs(rounded) < F.lit(10 ** 16), rounded.cast("decimal(18,2)"))


def _try_int(c: str) -> Column:
    col = F.col(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def _try_bool(c: str) -> Column:
    low = F.lower(F.col(c))
    return F.when(low == "true", True).when(low == "false", False)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank."""
    return lines.filter((F.col("line_no") >= 2) & F.col("line").isNotNull() & (F.trim("line") != ""))


def _typed(lines: DataFrame, names: list[str], typed: dict) -> DataFrame:
    """Split, unquote and type; adds ``__reason`` (NULL when the line loads)."""
    f = _fields(data_lines(lines), names)
    for c, fn in typed.items():
        f = f.withColumn(f"__t_{c}", fn(c))
    bad_value = None
    for c in typed:
        cond = F.col(c).isNotNull() & F.col(f"__t_{c}").isNull()
        bad_value = cond if bad_value is None else (bad_value | cond)
    reason = (F.when(F.col("field_count") != len(names), "field_count")
              .when(bad_value, "bad_value"))
    return f.withColumn("__reason", reason)


TX_TYPED = {"amount": _try_amount, "timestamp": _try_ts}
USER_TYPED = {"age": _try_int, "registration_date": _try_ts, "is_active": _try_bool}


def _loaded(parsed: DataFrame, names: list[str], typed: dict, as_of) -> DataFrame:
    ok = parsed.filter(F.col("__reason").isNull())
    cols = [F.col(f"__t_{n}").alias(n) if n in typed else F.col(n) for n in names]
    return ok.select(*cols, F.col("file_name").alias("source_file"), ts_literal(as_of).alias("ingested_at"))


def routed_lines(lines: DataFrame, target: str) -> DataFrame:
    return lines.filter(target_of(F.col("file_name")) == target)


def scan_transactions(lines: DataFrame, as_of=None) -> DataFrame:
    """Typed raw batch rows from the lines of transaction files."""
    parsed = _typed(routed_lines(lines, TRANSACTIONS), TX_FIELDS, TX_TYPED)
    out = _loaded(parsed, TX_FIELDS, TX_TYPED, as_of)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RAW_BATCH_SCHEMA.fields])


def scan_users(lines: DataFrame, as_of=None) -> DataFrame:
    """Typed raw user rows from the lines of user-registration files."""
    parsed = _typed(routed_lines(lines, USERS), USER_FIELDS, USER_TYPED)
    out = _loaded(parsed, USER_FIELDS, USER_TYPED, as_of)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RAW_USERS_SCHEMA.fields])


def parse_outcomes(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, __reason) of every non-blank data line of both targets."""
    parts = [_typed(routed_lines(lines, target), names, typed).select("file_name", "line_no", "line", "__reason")
             for target, names, typed in [(TRANSACTIONS, TX_FIELDS, TX_TYPED), (USERS, USER_FIELDS, USER_TYPED)]]
    return parts[0].unionByName(parts[1])


def rejects(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) for every non-blank data line that does not load."""
    parts = []
    for target, names, typed in [(TRANSACTIONS, TX_FIELDS, TX_TYPED), (USERS, USER_FIELDS, USER_TYPED)]:
        p = _typed(routed_lines(lines, target), names, typed)
        parts.append(p.filter(F.col("__reason").isNotNull()).select(
            "file_name", "line_no", "line", F.col("__reason").alias("reason")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- loading

def loaded_file_names(*raw_tables: DataFrame) -> DataFrame:
    """Names already recorded as ``source_file`` in the raw tables."""
    names = None
    for t in raw_tables:
        n = t.select(F.col("source_file").alias("file_name")).filter(F.col("file_name").isNotNull())
        names = n if names is None else names.unionByName(n)
    return names.distinct()


def new_file_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    return lines.join(loaded, "file_name", "left_anti")


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Files whose bytes are not valid UTF-8 text."""
    return lines.filter(~F.col("is_text")).select("file_name").distinct()


def load_report(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per '.csv' file: target, status and row counts of a load of ``lines``.

    ``skipped`` when the file was loaded before or has no data line,
    ``error`` when its bytes are not valid UTF-8 text, else ``success``.
    rows_processed counts lines after the header, blank ones included;
    rows_loaded and rows_rejected are 0 unless the status is ``success``.
    """
    has_data = (F.col("line_no") >= 2) & (F.trim("line") != "")
    files = lines.groupBy("file_name").agg(
        F.greatest(F.max("line_no") - 1, F.lit(0)).alias("rows_processed"),
        F.count_if(has_data).alias("__data"), F.count_if(~F.col("is_text")).alias("__unreadable"))
    files = files.withColumn("target", target_of(F.col("file_name"))).filter(F.col("target").isNotNull())
    parsed = parse_outcomes(new_file_lines(lines, loaded)).groupBy("file_name").agg(
        F.count_if(F.col("__reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("__reason").isNotNull()).alias("rows_rejected"))
    was_loaded = loaded.select("file_name", F.lit(True).alias("__loaded"))
    j = files.join(parsed, "file_name", "left").join(was_loaded, "file_name", "left")
    skipped = F.coalesce("__loaded", F.lit(False)) | (F.col("__data") == 0)
    error = ~skipped & (F.col("__unreadable") > 0)
    idle = skipped | error
    return j.select(
        "file_name", "target",
        F.when(skipped, "skipped").when(error, "error").otherwise("success").alias("status"),
        F.col("rows_processed").cast("bigint").alias("rows_processed"),
        F.when(idle, 0).otherwise(F.coalesce("rows_loaded", F.lit(0))).cast("bigint").alias("rows_loaded"),
        F.when(idle, 0).otherwise(F.coalesce("rows_rejected", F.lit(0))).cast("bigint").alias("rows_rejected"))


def report_totals(report: DataFrame) -> DataFrame:
    """Files by status and rows loaded from successful files."""
    return report.agg(
        F.count_if(F.col("status") == "success").alias("files_success"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"),
        F.count_if(F.col("status") == "error").alias("files_error"),
        F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("rows_loaded"))), F.lit(0)).alias("rows_loaded"))
