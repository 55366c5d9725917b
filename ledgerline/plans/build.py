"""The nightly build: raw tables to the published star schema.

Layers are built in lineage order: staging, core (with user history),
dimensions and facts. Each table is written once into this build's own
folder and its declared checks run on the written table. A table is
published only when its checks pass and every upstream table was published;
tables downstream of a failed check are neither built nor published, and
their earlier published versions stay in place. Publishing adds a manifest
``published/<layer>/<build>.json`` pointing at the new folders and registers
the tables as views.

The incremental tables live outside the per-build folders: the transaction
table only ever gains unseen hash keys, and the daily metrics table replaces
only the date partitions that do not count all stored transactions.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.incremental import new_keys_only, replace_partitions, table_exists, write_partitioned
from ledgerline.operators.quality import raise_on_failures, run_checks
from ledgerline.plans import audits, core
from ledgerline.plans.warehouse import Warehouse

LAYERS: list[tuple[str, list[str]]] = [
    ("staging", ["stg_transactions_batch", "stg_transactions_stream", "stg_transactions_unified", "stg_users"]),
    ("core", ["int_transactions", "int_transactions_metrics", "user_snapshot_history"]),
    ("dimensions", ["dim_users_history", "dim_users", "dim_merchants", "dim_categories", "dim_currencies",
                    "dim_dates"]),
    ("facts", ["fct_transactions", "fct_daily_transactions", "fct_user_metrics"]),
]
INCREMENTAL = {"int_transactions", "int_transactions_metrics"}
RAW = ["raw_stream_tx", "raw_batch_tx", "raw_users"]


def _layer_of(table: str) -> str:
    for layer, names in LAYERS:
        if table in names:
            return layer
    return "raw"


# Direct upstream tables of each built table.
UPSTREAM: dict[str, list[str]] = {
    "stg_transactions_batch": ["raw_batch_tx"],
    "stg_transactions_stream": ["raw_stream_tx"],
    "stg_transactions_unified": ["stg_transactions_batch", "stg_transactions_stream"],
    "stg_users": ["raw_users"],
    "int_transactions": ["stg_transactions_unified"],
    "int_transactions_metrics": ["int_transactions"],
    "user_snapshot_history": ["stg_users"],
    "dim_users_history": ["user_snapshot_history"],
    "dim_users": ["dim_users_history"],
    "dim_merchants": ["stg_transactions_unified"],
    "dim_categories": ["stg_transactions_unified"],
    "dim_currencies": ["stg_transactions_unified"],
    "dim_dates": [],
    "fct_transactions": ["int_transactions", "dim_users", "dim_merchants", "dim_categories", "dim_currencies",
                         "dim_dates"],
    "fct_daily_transactions": ["int_transactions_metrics", "dim_dates"],
    "fct_user_metrics": ["int_transactions", "dim_users"],
}

PUBLISHED, FAILED, BLOCKED = "published", "failed_checks", "blocked_upstream"


def build(spark: SparkSession, raw_folder: str, out_folder: str, as_of=None, strict: bool = False,
          metrics_mode: str = "refresh") -> list[dict]:
    """Run one nightly build; returns one summary row per table.

    A table is built only when all its upstream tables were published, and
    published only when its own declared checks pass. ``strict`` raises
    ``QualityCheckFailed`` at the first failing layer instead. The check
    results are written with the build as the ``quality_report`` table.

    ``metrics_mode``: ``refresh`` recomputes every date that gained rows since
    its metrics were written; ``append`` only adds groups whose metric key is new and
    never updates existing ones.
    """
    w = Warehouse(spark, raw_folder, as_of)
    build_id = w.as_of.strftime("%Y%m%dT%H%M%S")
    build_dir = os.path.join(out_folder, "builds", build_id)
    published_dir = os.path.join(out_folder, "published")
    paths: dict[str, str] = {}
    status: dict[str, str] = {}
    failures: dict[str, str] = {}
    state: dict = {"metrics_mode": metrics_mode}
    reports = []
    source = w
    for layer, names in [("raw", RAW)] + LAYERS:
        ok = []
        for name in names:
            if any(status.get(u) != PUBLISHED for u in UPSTREAM.get(name, [])):
                status[name] = BLOCKED
                continue
            if layer == "raw":
                table = w.raw(name)
            else:
                if name in INCREMENTAL:
                    paths[name] = _update_incremental(spark, source, name, out_folder, state)
                else:
                    path = os.path.join(build_dir, layer, name)
                    getattr(source, name).write.mode("overwrite").parquet(path)
                    paths[name] = path
                table = spark.read.parquet(paths[name])
                # Dependents read the written table instead of recomputing it.
                source.__dict__[name] = table
            checks = [c for c in audits.DECLARED_CHECKS if c[0] == name]
            results = run_checks(spark, {name: table}, checks).collect() if checks else []
            reports.append(results)
            failing = [r for r in results if r.failures > 0]
            if strict:
                raise_on_failures(failing)
            if failing:
                failures[name] = "; ".join(f"{r.column_name} {r.check_name} ({r.failures})" for r in failing)
                status[name] = FAILED
            else:
                status[name] = PUBLISHED
                ok.append(name)
        if layer != "raw" and ok:
            _publish(spark, published_dir, layer, {n: paths[n] for n in ok}, w.as_of)
    report_path = os.path.join(build_dir, "checks", "quality_report")
    rows = [r for part in reports for r in part]
    spark.createDataFrame(rows, "table_name string, column_name string, check_name string, failures bigint") \
        .coalesce(1).write.mode("overwrite").parquet(report_path)
    _publish(spark, published_dir, "checks", {"quality_report": report_path}, w.as_of)
    summary = []
    for layer, names in [("raw", RAW)] + LAYERS:
        for n in names:
            rows = (w.raw(n) if layer == "raw" else spark.read.parquet(paths[n])).count() \
                if status[n] != BLOCKED else None
            summary.append({"layer": layer, "table_name": n, "status": status[n], "rows": rows,
                            "failed_checks": failures.get(n),
                            "path": paths.get(n), "built_at": w.as_of})
    return summary


def _update_incremental(spark: SparkSession, w: Warehouse, name: str, out_folder: str, state: dict) -> str:
    tx_path = os.path.join(out_folder, "core", "int_transactions")
    metrics_path = os.path.join(out_folder, "core", "int_transactions_metrics")
    if name == "int_transactions":
        if not table_exists(spark, tx_path):
            w.int_transactions.write.mode("overwrite").parquet(tx_path)
        else:
            added = new_keys_only(w.int_transactions, spark.read.parquet(tx_path), "hash_key").checkpoint()
            added.write.mode("append").parquet(tx_path)
        return tx_path
    tx = spark.read.parquet(tx_path)
    if not table_exists(spark, metrics_path):
        write_partitioned(core.int_transactions_metrics(tx, w.as_of), metrics_path, ["transaction_date"])
    elif state.get("metrics_mode") == "append":
        stored = spark.read.parquet(metrics_path)
        fresh = new_keys_only(core.int_transactions_metrics(tx, w.as_of), stored, "metric_key").checkpoint()
        fresh.repartition("transaction_date").write.mode("append").partitionBy("transaction_date").parquet(metrics_path)
    else:
        stale = stale_dates(tx, spark.read.parquet(metrics_path)).checkpoint()
        hit = tx.join(stale, tx.transaction_date.eqNullSafe(stale.stale_date), "left_semi")
        replace_partitions(core.int_transactions_metrics(hit, w.as_of), metrics_path, ["transaction_date"])
    return metrics_path


def stale_dates(tx: DataFrame, metrics: DataFrame) -> DataFrame:
    """Dates whose metrics do not count all stored transactions.

    The transaction table only gains rows, so equal counts mean that nothing was
    added. Both counts come from the stored tables: a build that was stopped
    between the two is made good by the next one.
    """
    counted = metrics.groupBy(F.col("transaction_date").alias("__d")).agg(F.sum("transaction_count").alias("__counted"))
    stored = tx.groupBy(F.col("transaction_date").alias("stale_date")).agg(F.count(F.lit(1)).alias("__stored"))
    j = stored.join(counted, F.col("stale_date").eqNullSafe(F.col("__d")), "left")
    return j.filter(~F.col("__stored").eqNullSafe(F.col("__counted"))).select("stale_date")


def _publish(spark: SparkSession, published_dir: str, layer: str, tables: dict[str, str], as_of: dt.datetime) -> None:
    """Record this build's tables as the layer's current version and register them as views.

    Each build adds its own manifest ``published/<layer>/<build>.json`` and
    never touches earlier ones; the newest manifest is the published layer.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    manifest = jvm.org.apache.hadoop.fs.Path(os.path.join(published_dir, layer, f"{as_of:%Y%m%dT%H%M%S}.json"))
    fs = manifest.getFileSystem(conf)
    out = fs.create(manifest, True)
    out.write(bytearray(json.dumps({"built_at": as_of.isoformat(), "tables": tables}, indent=1).encode()))
    out.close()
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)


def published_tables(spark: SparkSession, out_folder: str) -> dict[str, str]:
    """Table name -> folder of the currently published version (newest manifest per layer)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    result = {}
    for layer in [name for name, _ in LAYERS] + ["checks"]:
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(out_folder, "published", layer))
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            continue
        names = sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".json"))
        if names:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(os.path.join(out_folder, "published", layer, names[-1])))
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            result.update(json.loads(text)["tables"])
    return result


def summary_frame(spark: SparkSession, summary: list[dict]) -> DataFrame:
    cols = ["layer", "table_name", "status", "rows", "failed_checks", "path", "built_at"]
    return spark.createDataFrame(
        [tuple(r[c] for c in cols) for r in summary],
        "layer string, table_name string, status string, rows bigint, failed_checks string, path string, "
        "built_at timestamp_ntz")
