"""CSV loading: routing, quoting, NULL tokens, rejects, reports and reruns.

All files here are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import csv_files

TX_HEADER = "tx_id,user_id,amount,currency,merchant,category,timestamp"
USER_HEADER = ("user_id,first_name,last_name,email,age,income_bracket,customer_tier,risk_profile,city,state,"
               "country,registration_date,preferred_categories,is_active,source_system")
AS_OF = dt.datetime(2027, 1, 5)


def _folder(tmp_path, files):
    d = tmp_path / "incoming"
    d.mkdir()
    for name, body in files.items():
        (d / name).write_text(body, encoding="utf-8")
    return str(d)


@pytest.fixture()
def incoming(tmp_path):
    tx = "\n".join([
        TX_HEADER,
        't1,u1,12.345,USD,"Smith, Jones and Co",groceries,2026-10-01T10:00:00',   # quoted comma, rounding
        't2,u2,5,USD,"The ""Corner"" Store",rent,2026-10-02 11:00:00.5',          # doubled quote, space form
        't3,NULL,null,,Shop,travel,',                                              # NULL tokens
        't4,u4,1.00,USD,Shop,travel',                                              # short row
        't5,u5,1.00,USD,Shop,travel,2026-10-03T00:00:00,extra',                    # long row
        't6,u6,abc,USD,Shop,travel,2026-10-03T00:00:00',                           # bad amount
        't7,u7,1.00,USD,Shop,travel,10/03/2026 09:00',                             # bad timestamp
        '',                                                                        # blank line
    ]) + "\n"
    users = "\n".join([USER_HEADER,
                       'v1,Ann,Lee,a@x.example,30,low,gold,moderate,Town,NY,USA,2025-01-02T03:04:05,"rent,travel",TRUE,web',
                       'v2,Bo,Kim,b@x.example,old,low,gold,moderate,Town,NY,USA,2025-01-02T03:04:05,rent,true,web',
                       ]) + "\n"
    return _folder(tmp_path, {
        "transactions_2026_10.csv": tx, "USER_REGISTRATIONS_2026_10.csv": users,
        "transactions_2026_11.csv": TX_HEADER + "\n", "transactions_2026_12.csv": "", "notes.txt": "hello\n"})


def test_read_lines_numbers_lines_and_keeps_empty_files(spark, incoming):
    lines = csv_files.read_lines(spark, incoming)
    empty = lines.filter("file_name = 'transactions_2026_12.csv'").collect()
    assert [(r.line_no, r.line) for r in empty] == [(0, None)]
    assert lines.filter("file_name = 'transactions_2026_10.csv'").count() == 9


def test_route(spark, incoming):
    r = dict(csv_files.route(csv_files.read_lines(spark, incoming)).collect())
    assert r == {"transactions_2026_10.csv": "transactions", "USER_REGISTRATIONS_2026_10.csv": "users",
                 "transactions_2026_11.csv": "transactions", "transactions_2026_12.csv": "transactions"}


def test_scan_transactions(spark, incoming):
    rows = {r.tx_id: r for r in csv_files.scan_transactions(csv_files.read_lines(spark, incoming), AS_OF).collect()}
    assert set(rows) == {"t1", "t2", "t3"}
    assert rows["t1"].amount == Decimal("12.35") and rows["t1"].merchant == "Smith, Jones and Co"
    assert rows["t2"].merchant == 'The "Corner" Store'
    assert rows["t2"].timestamp == dt.datetime(2026, 10, 2, 11, 0, 0, 500000)
    assert rows["t3"].user_id is None and rows["t3"].amount is None and rows["t3"].currency is None
    assert rows["t1"].source_file == "transactions_2026_10.csv" and rows["t1"].ingested_at == AS_OF


def test_scan_users_and_rejects(spark, incoming):
    lines = csv_files.read_lines(spark, incoming)
    users = csv_files.scan_users(lines, AS_OF).collect()
    assert [(u.user_id, u.is_active, u.preferred_categories) for u in users] == [("v1", True, "rent,travel")]
    rej = {(r.file_name, r.line_no): r.reason for r in csv_files.rejects(lines).collect()}
    assert rej == {("transactions_2026_10.csv", 5): "field_count", ("transactions_2026_10.csv", 6): "field_count",
                   ("transactions_2026_10.csv", 7): "bad_value", ("transactions_2026_10.csv", 8): "bad_value",
                   ("USER_REGISTRATIONS_2026_10.csv", 3): "bad_value"}


def test_load_report(spark, incoming):
    lines = csv_files.read_lines(spark, incoming)
    loaded = spark.createDataFrame([("USER_REGISTRATIONS_2026_10.csv",)], "file_name string")
    rep = {r.file_name: r for r in csv_files.load_report(lines, loaded).collect()}
    t = rep["transactions_2026_10.csv"]
    assert (t.status, t.rows_processed, t.rows_loaded, t.rows_rejected) == ("success", 8, 3, 4)
    assert rep["USER_REGISTRATIONS_2026_10.csv"].status == "skipped"
    assert rep["transactions_2026_11.csv"].status == "skipped"
    assert (rep["transactions_2026_12.csv"].status, rep["transactions_2026_12.csv"].rows_processed) == ("skipped", 0)
    assert "notes.txt" not in rep


def test_unreadable_file_is_an_error_and_not_loaded(spark, tmp_path):
    d = tmp_path / "incoming"
    d.mkdir()
    # Made-up file with bytes that are not UTF-8.
    (d / "transactions_2026_09.csv").write_bytes((TX_HEADER + "\n").encode() + b"t1,u1,1.00,USD,\xff\xfe,rent,2026-09-01T00:00:00\n")
    lines = csv_files.read_lines(spark, str(d))
    none = spark.createDataFrame([], "file_name string")
    rep = csv_files.load_report(lines, none).collect()
    assert [(r.status, r.rows_loaded, r.rows_rejected) for r in rep] == [("error", 0, 0)]
    assert csv_files.unreadable_files(lines).count() == 1


def test_a_replacement_character_is_text(spark, tmp_path):
    # Made-up file with a U+FFFD that is written as such.
    folder = _folder(tmp_path, {"transactions_2026_09.csv": TX_HEADER + "\nt1,u1,1.00,USD,Caf\ufffd,rent,2026-09-01T00:00:00\n"})
    report = csv_files.load_report(csv_files.read_lines(spark, folder), spark.createDataFrame([], "file_name string"))
    assert [(r.status, r.rows_loaded) for r in report.collect()] == [("success", 1)]


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, tmp_path):
    body = [f"line {i} " + "x" * (i % 90) for i in range(1, 3001)]
    folder = _folder(tmp_path, {"a.csv": "\n".join(body) + "\n", "b.csv": "one\n\nthree"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        lines = csv_files.read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    numbered = {(r.file_name, r.line_no): r.line for r in lines}
    assert numbered == ({("a.csv", i): t for i, t in enumerate(body, 1)}
                        | {("b.csv", 1): "one", ("b.csv", 2): "", ("b.csv", 3): "three"})


def test_fields_may_be_empty_first_long_and_quoted(spark):
    long = "x" * 1_000_000
    lines = [",u1,5.00", f'"{long}",b', 'a,"b ""c"", d",', f'"{"y" * 50 + chr(34) * 2}' + 'z",1']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n int, line string").select(
        "n", F.transform(csv_files.split_fields(F.col("line")), csv_files.field_value).alias("f")).orderBy("n").collect()
    assert [r.f for r in got] == [[None, "u1", "5.00"], [long, "b"], ["a", 'b "c", d', None], ["y" * 50 + '"z', "1"]]


def test_fields_with_line_separators_and_text_after_quotes(spark):
    # Lines made up for the test.
    lines = ['"a\rb","c\u0085d","e\u2028f"', '"Joe"s Bar,2', '""']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n int, line string").select(
        "n", F.transform(csv_files.split_fields(F.col("line")), csv_files.field_value).alias("f")).orderBy("n").collect()
    assert [r.f for r in got] == [["a\rb", "c\u0085d", "e\u2028f"], ['"Joe"s Bar', "2"], [None]]


def test_amounts_are_rounded_once(spark):
    texts = ["0.00499999999995", "0.005", "-0.0050", "1.0149999999999999999999999999999999999999", "12", ".5", "+3.", "9999999999999999.994"]
    amounts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, amount string").select("n", csv_files._try_amount("amount").alias("v"))
    assert [str(r.v) for r in amounts.orderBy("n").collect()] == ["0.00", "0.01", "-0.01", "1.01", "12.00", "0.50", "3.00", "9999999999999999.99"]
