"""Publishing runs equal a plain replay, leave the live table alone when refused, and survive a stop."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans.publishing import FAULTY_SHARE, CheckedPublishing, publish_runs
from ledgerline.plans.reference_sql import UNIFIED_CTE
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import RAW_SCHEMAS, create_if_missing

TIMES = [dt.datetime(2024, 6, 1), dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.datetime(2026, 9, 1), dt.datetime(2027, 2, 1)]


def replayed(folder):
    """Stage everything loaded before each run, and publish a source's unknown rows if few enough are faulty."""
    live, report = {"batch_csv": set(), "streaming_kafka": set()}, []
    for t in TIMES:
        con = duckdb.connect()
        for name, time in [("raw_stream_tx", "loaded_at"), ("raw_batch_tx", "ingested_at")]:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet' WHERE {time} < TIMESTAMP '{t}'")
        rows = con.execute(f'WITH {UNIFIED_CTE} SELECT source_system, hash_key, amount IS NULL OR "timestamp" IS NULL FROM unified').fetchall()
        for source, known in live.items():
            new = [(key, faulty) for s, key, faulty in rows if s == source and key not in known]
            failed = sum(faulty for _, faulty in new)
            published = bool(new) and failed / len(new) < FAULTY_SHARE
            if published:
                known.update(key for key, _ in new)
            report.append((t, source, len(new), failed, published, len(known)))
    return report


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_runs_match_a_plain_replay_and_survive_a_stop(spark, request, which, tmp_path, monkeypatch):
    folder = request.getfixturevalue(which)
    publishing, got = CheckedPublishing(spark, folder, str(tmp_path / "out")), []
    for t in TIMES:
        if t == TIMES[3]:
            before = publishing.live().count()
            with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
                stopped.setattr(publishing.store, "commit", lambda *_: 1 / 0)
                publishing.run(t)
            assert publishing.live().count() == before
        got += sorted(map(tuple, publishing.run(t).collect()))
    assert got == replayed(folder)
    assert publishing.live().count() == sum(r[-1] for r in got[-2:])
    # A finished run does nothing again.
    assert sorted(map(tuple, publishing.run(TIMES[-1]).collect())) == got[-2:]


def test_runs_in_a_row_read_the_raw_tables_once(spark, tmp_path, monkeypatch):
    raw, out, first = str(tmp_path / "raw"), str(tmp_path / "out"), dt.datetime(2024, 1, 1)
    # Made up for the test: month of the load, tx_id and amount. Content comes back unchanged, changes, and changes back.
    loads = [(1, "same", 1), (3, "same", 1), (1, "back", 1), (2, "back", 2), (3, "back", 1), (2, "mended", None), (3, "mended", 5), (4, "faulty", None)]
    rows = [(tx, "u", None if amount is None else Decimal(amount), "USD", "m", "c", first, first, dt.datetime(2024, month, 10)) for month, tx, amount in loads]
    spark.createDataFrame(rows, RAW_SCHEMAS["raw_stream_tx"]).write.parquet(f"{raw}/raw_stream_tx.parquet")
    create_if_missing(spark, raw, "raw_batch_tx")
    read, reads = Warehouse.raw, []
    monkeypatch.setattr(Warehouse, "raw", lambda self, name: reads.append(name) or read(self, name))

    times = [dt.datetime(2024, month, 1) for month in range(2, 7)]
    publish_runs(spark, raw, out, times[:2])
    report = publish_runs(spark, raw, out, times)
    got = [tuple(r)[2:] for r in report.filter("source_system = 'streaming_kafka'").orderBy("run_at").collect()]
    assert got == [(2, 0, True, 2), (2, 1, False, 2), (1, 0, True, 3), (1, 1, False, 3), (1, 1, False, 3)]
    assert sorted(r.tx_id for r in CheckedPublishing(spark, raw, out).live().collect()) == ["back", "mended", "same"]
    # Each call reads both tables for their columns and for the staging, whatever the number of runs.
    assert len(reads) <= 2 * 4 + 2
