"""Ingestion runs append once, remember refused files and can be repeated after a stop."""

import datetime as dt

import pytest

from ledgerline.sources import csv_files
from ledgerline.sources.ingestion import RawStore
from ledgerline.sources.tables import read_table

RUNS = [dt.datetime(2027, 2, 1), dt.datetime(2027, 2, 1, 0, 15)]
HEADER = "tx_id,user_id,amount,currency,merchant,category,timestamp\n"
# Files made up for the test: one good, one whose lines are all refused, one without data.
FILES = {"transactions_2026_10.csv": HEADER + "t1,u1,5,USD,Shop,rent,2026-10-01T00:00:00\nt2,u1,x,USD,Shop,rent,2026-10-01T00:00:00\n",
         "transactions_2026_11.csv": HEADER + "t3,u1\n", "transactions_2026_12.csv": HEADER, "notes.txt": "hello\n"}


@pytest.fixture
def incoming(tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    for name, body in FILES.items():
        (folder / name).write_text(body)
    return str(folder)


def rows(report):
    return {r.target: tuple(r)[1:] for r in report.collect()}


def test_two_runs_and_a_late_file(spark, sf_dir, tmp_path, incoming):
    landing = read_table(spark, sf_dir, "tx_landing").limit(50)
    store = RawStore(spark, str(tmp_path / "raw"), sf_dir)
    start = {name: read_table(spark, sf_dir, name).count() for name in ["raw_stream_tx", "raw_batch_tx", "raw_users"]}
    first = rows(store.ingest(RUNS[0], landing, csv_files.read_lines(spark, incoming)))
    assert first == {"raw_stream_tx": (start["raw_stream_tx"], 50, 0, start["raw_stream_tx"] + 50),
                     "raw_batch_tx": (start["raw_batch_tx"], 1, 2, start["raw_batch_tx"] + 1),
                     "raw_users": (start["raw_users"], 0, 0, start["raw_users"])}
    assert store.read("raw_batch_tx").select("tx_id", "source_file", "ingested_at").collect() == [("t1", "transactions_2026_10.csv", RUNS[0])]
    assert {(r.file_name, r.line_no, r.reason) for r in store.read("quarantine").collect()} == {
        ("transactions_2026_10.csv", 3, "bad_value"), ("transactions_2026_11.csv", 2, "field_count")}
    (tmp_path / "incoming" / "transactions_2027_01.csv").write_text(HEADER + "t9,u9,1,USD,Shop,rent,2027-01-01T00:00:00\n")
    second = rows(store.ingest(RUNS[1], landing, csv_files.read_lines(spark, incoming)))
    assert second["raw_stream_tx"] == (start["raw_stream_tx"] + 50, 50, 0, start["raw_stream_tx"] + 100)
    assert second["raw_batch_tx"] == (start["raw_batch_tx"] + 1, 1, 0, start["raw_batch_tx"] + 2)
    assert [r.tx_id for r in store.read("raw_batch_tx", RUNS[1]).collect()] == ["t9"]
    assert store.table("raw_stream_tx").count() == second["raw_stream_tx"][3]
    # A finished run that is called again reports what it did.
    assert rows(store.ingest(RUNS[1], landing)) == second and store.table("raw_stream_tx").count() == second["raw_stream_tx"][3]


def test_a_stopped_run_leaves_nothing_behind(spark, tmp_path, incoming, monkeypatch):
    store = RawStore(spark, str(tmp_path / "raw"))
    lines = csv_files.read_lines(spark, incoming)
    write = store.write

    def stop(df, name, attempt):
        if name == "quarantine":
            raise RuntimeError("stopped")
        return write(df, name, attempt)

    monkeypatch.setattr(store, "write", stop)
    with pytest.raises(RuntimeError):
        store.ingest(RUNS[0], None, lines)
    assert store.table("raw_batch_tx").count() == 0 and store.known_files().count() == 0
    monkeypatch.setattr(store, "write", write)
    assert rows(store.ingest(RUNS[0], None, lines))["raw_batch_tx"] == (0, 1, 2, 1)
    assert store.table("raw_batch_tx").count() == 1 and store.read("quarantine").count() == 2
