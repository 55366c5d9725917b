"""The keyed landing table filled by the stream consumer, and its extracts.

* ``extract_to_raw``: copy the whole landing table into raw stream rows,
  stamped with the load time (each run copies every row again; staging
  keeps the newest copy).
* ``arrival_order``: a gapless 1-based rank by (ingested_at, tx_id) computed
  with a range-partitioned sort, never in a single task.
* ``insert_if_absent``: keyed insert that ignores ids already present.
* ``to_messages`` / ``publish``: landing rows as keyed JSON topic messages.
* ``read_jdbc``: the landing table read from its database in parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.incremental import new_keys_only, table_exists
from ledgerline.settings import ts_literal
from ledgerline.sources.tables import LANDING_SCHEMA, RAW_STREAM_SCHEMA, create_if_missing

RAW_AMOUNT = "decimal(18,2)"
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]


def read_jdbc(spark: SparkSession, url: str, table: str = "transactions_sink", properties: dict | None = None,
              partitions: int = 64) -> DataFrame:
    """Read the whole landing table from its database, in parallel.

    The read is split into ``partitions`` range queries on ``ingested_at``
    (bounds taken from the table first), so no single connection streams the
    whole table; only the eight landing columns are selected.
    """
    props = dict(properties or {})
    cols = ", ".join(LANDING_COLUMNS)
    bounds = (spark.read.jdbc(url, f"(SELECT min(ingested_at) lo, max(ingested_at) hi FROM {table}) b",
                              properties=props).collect()[0])
    if bounds.lo is None:
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.jdbc(url, f"(SELECT {cols} FROM {table}) t", column="ingested_at",
                           lowerBound=str(bounds.lo), upperBound=str(bounds.hi), numPartitions=partitions,
                           properties=props).select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields])


def row_count(landing: DataFrame) -> DataFrame:
    return landing.agg(F.count(F.lit(1)).alias("row_count"))


def _fits_raw_amount() -> tuple:
    rounded = F.round(F.col("amount"), 2)
    fits = F.col("amount").isNull() | (F.abs(rounded) < F.lit(10 ** 16))
    return rounded, fits


def extract_to_raw(landing: DataFrame, as_of=None, since=None) -> DataFrame:
    """Landing rows as raw stream rows: amount rounded half away from zero to two
    decimals (rows that do not fit decimal(18,2) are left out), loaded_at = as_of.

    By default every run copies the whole table again (staging keeps the
    newest copy); ``since`` keeps only rows that landed after that time.
    """
    rounded, fits = _fits_raw_amount()
    if since is not None:
        landing = landing.filter(F.col("ingested_at") > ts_literal(since))
    return landing.filter(fits).select(
        "tx_id", "user_id", rounded.cast(RAW_AMOUNT).alias("amount"), "currency", "merchant", "category",
        "timestamp", "ingested_at", ts_literal(as_of).alias("loaded_at"))


def append_extract(spark: SparkSession, landing: DataFrame, raw_folder: str, as_of=None) -> dict:
    """Append this run's extract to the raw stream table (created if missing).

    Counts are taken in one pass over the landing table with ``observe``.
    """
    path = create_if_missing(spark, raw_folder, "raw_stream_tx")
    _, fits = _fits_raw_amount()
    obs = Observation("landing_extract")
    observed = landing.observe(obs, F.count(F.lit(1)).alias("extracted"), F.count_if(~fits).alias("skipped"))
    rows = extract_to_raw(observed, as_of).select(*[f.name for f in RAW_STREAM_SCHEMA.fields])
    rows.write.mode("append").parquet(path)
    m = obs.get
    return {"extracted": m["extracted"], "skipped": m["skipped"], "inserted": m["extracted"] - m["skipped"]}


def arrival_order(landing: DataFrame, partitions: int | None = None) -> DataFrame:
    """(tx_id, ingested_at, arrival_rank) with ranks 1..n by (ingested_at, tx_id).

    Rows are range-partitioned on the sort key and sorted within partitions;
    each row's rank is its position in its partition plus the sizes of all
    earlier partitions. Only the per-partition sizes (one row per partition)
    are combined globally.
    """
    spark = landing.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("ingested_at").asc_nulls_first(), F.col("tx_id").asc_nulls_first()]
    ordered = (landing.select("tx_id", "ingested_at")
               .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
               .select("*", F.spark_partition_id().alias("__p"),
                       F.monotonically_increasing_id().alias("__id")))
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    offsets = sizes.select(
        "__p", "__first",
        (F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"))
    j = ordered.join(F.broadcast(offsets), "__p")
    rank = F.coalesce(F.col("__before"), F.lit(0)) + (F.col("__id") - F.col("__first")) + 1
    return j.select("tx_id", "ingested_at", rank.cast("bigint").alias("arrival_rank"))


def insert_candidates(target: DataFrame, candidates: DataFrame, as_of=None) -> DataFrame:
    """Rows to insert: per candidate tx_id absent from ``target``, its earliest copy."""
    order = [F.col("loaded_at").asc_nulls_last(), F.col("ingested_at").asc_nulls_last()]
    first = (candidates.withColumn("__n", F.row_number().over(Window.partitionBy("tx_id").orderBy(*order)))
             .filter("__n = 1"))
    fresh = new_keys_only(first, target, "tx_id")
    return fresh.select(
        "tx_id", "user_id", F.col("amount").cast("decimal(38,18)").alias("amount"), "currency", "merchant",
        "category", "timestamp", F.coalesce("ingested_at", ts_literal(as_of)).alias("ingested_at"))


def insert_if_absent(target: DataFrame, candidates: DataFrame, as_of=None) -> DataFrame:
    """The target after inserting absent ids; existing rows never change."""
    return target.select(*LANDING_COLUMNS).unionByName(insert_candidates(target, candidates, as_of))


def insert_into_landing(spark: SparkSession, candidates: DataFrame, landing_path: str, as_of=None) -> dict:
    """Append absent ids to the landing table at ``landing_path``; report counts."""
    if not table_exists(spark, landing_path):
        spark.createDataFrame([], LANDING_SCHEMA).write.mode("overwrite").parquet(landing_path)
    target = spark.read.parquet(landing_path)
    attempted = candidates.select("tx_id").distinct().count()
    before = target.count()
    insert_candidates(target, candidates, as_of).write.mode("append").parquet(landing_path)
    inserted = spark.read.parquet(landing_path).count() - before
    return {"attempted": attempted, "inserted": inserted}


# NULL columns stay as JSON null; timestamps keep all six fraction digits.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_messages(landing: DataFrame) -> DataFrame:
    """(key, value): tx_id and a JSON object of all eight columns, NULLs as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in LANDING_COLUMNS]), JSON_OPTIONS)
    return landing.select(F.col("tx_id").alias("key"), value.alias("value"))


KAFKA_WRITE_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def publish(landing: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Write the landing rows to a topic, waiting for all replicas, retrying up to 3 times."""
    writer = to_messages(landing).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in KAFKA_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()
