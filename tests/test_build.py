"""The layered nightly build: publishing, blocking and reruns."""

import datetime as dt

from ledgerline.plans import build


def test_build_publishes_clean_tables_and_blocks_downstream(spark, sf_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    t1 = dt.datetime(2027, 2, 1)
    s1 = {r["table_name"]: r for r in build.build(spark, sf_dir, out, t1)}
    assert s1["dim_dates"]["status"] == build.PUBLISHED
    assert s1["stg_transactions_unified"]["status"] == build.PUBLISHED
    # Users are re-sent in later files, so the declared uniqueness of staged users fails
    # and everything built from the user history is held back.
    assert s1["stg_users"]["status"] == build.FAILED and "user_id unique" in s1["stg_users"]["failed_checks"]
    assert s1["dim_users"]["status"] == build.BLOCKED and s1["dim_users"]["rows"] is None
    published = build.published_tables(spark, out)
    assert "dim_dates" in published and "dim_users" not in published
    tx_rows = s1["int_transactions"]["rows"]
    # A second build over the same raw tables adds no transaction rows.
    s2 = {r["table_name"]: r for r in build.build(spark, sf_dir, out, t1 + dt.timedelta(days=1))}
    assert s2["int_transactions"]["rows"] == tx_rows
    assert build.published_tables(spark, out)["dim_dates"] != published["dim_dates"]


def test_metrics_catch_up_after_a_build_that_stopped_half_way(spark, sf_dir, tmp_path):
    from ledgerline.plans.replay import CutoffWarehouse
    from ledgerline.plans.warehouse import Warehouse

    out, cut = str(tmp_path / "warehouse"), dt.datetime(2026, 6, 1)
    early, late = CutoffWarehouse(spark, sf_dir, cut, cut), Warehouse(spark, sf_dir)
    for name in ["int_transactions", "int_transactions_metrics"]:
        build._update_incremental(spark, early, name, out, {})
    # This build stops before it comes to the metrics; the next one finds no new transactions.
    build._update_incremental(spark, late, "int_transactions", out, {})
    for name in ["int_transactions", "int_transactions_metrics"]:
        build._update_incremental(spark, Warehouse(spark, sf_dir), name, out, {})
    tx = spark.read.parquet(f"{out}/core/int_transactions")
    metrics = spark.read.parquet(f"{out}/core/int_transactions_metrics")
    assert metrics.agg({"transaction_count": "sum"}).collect()[0][0] == tx.count()
    assert build.stale_dates(tx, metrics).isEmpty()


def test_metrics_append_mode_adds_only_new_metric_keys(spark, tmp_path):
    from ledgerline.plans.replay import CutoffWarehouse
    from ledgerline.sources.tables import RAW_BATCH_SCHEMA, RAW_STREAM_SCHEMA, RAW_USERS_SCHEMA
    from decimal import Decimal

    folder, out = str(tmp_path / "raw"), str(tmp_path / "wh")
    d = dt.datetime
    # Made-up batch loads: one day loaded before the first build, a late row for the same day after it.
    rows = [("a", "u", Decimal("5.00"), "USD", "M", "rent", d(2026, 3, 1, 9), "transactions_2026_03.csv", d(2026, 3, 2)),
            ("b", "u", Decimal("7.00"), "USD", "M", "rent", d(2026, 3, 1, 10), "transactions_2026_03_b01.csv", d(2026, 3, 5))]
    spark.createDataFrame(rows, RAW_BATCH_SCHEMA).write.parquet(f"{folder}/raw_batch_tx.parquet")
    spark.createDataFrame([], RAW_STREAM_SCHEMA).write.parquet(f"{folder}/raw_stream_tx.parquet")
    spark.createDataFrame([], RAW_USERS_SCHEMA).write.parquet(f"{folder}/raw_users.parquet")
    # First build sees only the first load.
    w1 = CutoffWarehouse(spark, folder, d(2026, 3, 3), d(2026, 3, 3))
    state = {"metrics_mode": "append"}
    build._update_incremental(spark, w1, "int_transactions", out, state)
    build._update_incremental(spark, w1, "int_transactions_metrics", out, state)
    from ledgerline.plans.warehouse import Warehouse
    w2 = Warehouse(spark, folder, d(2026, 3, 6))
    build._update_incremental(spark, w2, "int_transactions", out, state)
    build._update_incremental(spark, w2, "int_transactions_metrics", out, state)
    m = spark.read.parquet(f"{out}/core/int_transactions_metrics").collect()
    # The (day, source, tier) group existed after the first build, so append mode leaves it stale.
    assert len(m) == 1 and m[0].transaction_count == 1
    assert spark.read.parquet(f"{out}/core/int_transactions").count() == 2
