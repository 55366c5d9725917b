"""Builds that continue stored tables leave what full staging at each build time would add."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerline.jobs import BUILD_TIMES
from ledgerline.plans.reference_sql import WAREHOUSE_CTE
from ledgerline.plans.successive import SuccessiveBuilds


def added_by_full_staging(folder):
    """Plain version: stage all raw rows of the time at every build, and keep rows with new content."""
    known, builds = set(), []
    for t in BUILD_TIMES:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name, time in [("raw_stream_tx", "loaded_at"), ("raw_batch_tx", "ingested_at"), ("raw_users", "ingested_at")]:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet' WHERE {time} < TIMESTAMP '{t}'")
        rows = con.execute(f'WITH {WAREHOUSE_CTE} SELECT hash_key, amount, CAST("timestamp" AS DATE) FROM unified').fetchall()
        builds.append([r for r in rows if r[0] not in known])
        known |= {r[0] for r in rows}
    return builds


def test_builds_match_full_staging_and_survive_a_stop(spark, sf_dir, tmp_path, monkeypatch):
    builds = SuccessiveBuilds(spark, sf_dir, str(tmp_path / "out"))
    want = added_by_full_staging(sf_dir)
    so_far = []
    for n, t in enumerate(BUILD_TIMES):
        if n == 1:
            write = builds.store.write
            monkeypatch.setattr(builds.store, "write", lambda df, name, attempt: write(df, name, attempt) if name != "user_history" else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                builds.build(t)
            monkeypatch.setattr(builds.store, "write", write)
            assert builds.store.read("int_transactions").count() == len(so_far)
        log = {r.table_name: r for r in builds.build(t).collect()}
        so_far += want[n]
        total = sum((a for _, a, _ in so_far if a is not None), Decimal(0))
        core, metrics, users = (log[name] for name in ["int_transactions", "int_transactions_metrics", "user_history"])
        assert (core.row_count, core.new_rows, core.total_amount) == (len(so_far), len(want[n]), total)
        assert metrics.total_amount == total and log["fct_transactions"].row_count == len(so_far)
        assert users.closed_rows <= users.new_rows
    # Every date's metrics count all of its transactions, and each user has one open version.
    counted = Counter()
    for r in builds.metrics().collect():
        counted[r.transaction_date] += r.transaction_count
    assert counted == Counter(d for _, _, d in so_far)
    history = builds.user_history()
    assert history.count() == users.row_count and history.groupBy("scd_id").count().filter("count > 1").isEmpty()
    assert history.filter("valid_to IS NULL").groupBy("user_id").count().filter("count > 1").isEmpty()
    # A finished build does nothing again.
    assert {r.table_name: r for r in builds.build(BUILD_TIMES[-1]).collect()} == log


def test_a_build_reads_only_what_was_loaded_since_the_last(spark, sf_dir, tmp_path):
    builds = SuccessiveBuilds(spark, sf_dir, str(tmp_path / "out"))
    plan = builds.new_transactions(*BUILD_TIMES[1:])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at," in plan and "GreaterThanOrEqual(ingested_at," in plan
