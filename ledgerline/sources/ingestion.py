"""The quarter-hourly ingestion: landing rows and new CSV files into the raw tables.

Raw tables as they were given stay untouched. A run stores its rows, its refused lines and the
names of the files it read, which all appear with its commit. So a run that stopped half
way is simply run again, and one that has finished does nothing a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.committed import CommittedTables, schema_text
from ledgerline.settings import ts_literal, written
from ledgerline.sources import csv_files, landing
from ledgerline.sources.tables import RAW_SCHEMAS, table_path

QUARANTINE = "file_name string, line_no int, line string, reason string, quarantined_at timestamp_ntz"
FILES = "file_name string, target string, status string, rows_processed bigint, rows_loaded bigint, rows_rejected bigint"
REPORT = "target string, rows_before bigint, rows_appended bigint, rows_rejected bigint, rows_after bigint"
RAW_TABLES = ["raw_stream_tx", "raw_batch_tx", "raw_users"]


class RawStore(CommittedTables):
    """Raw tables and what ingestion runs have added to them.

    ``given_folder`` holds the tables to start from, if any; ``folder`` what runs write.
    """

    def __init__(self, spark: SparkSession, folder: str, given_folder: str | None = None) -> None:
        super().__init__(spark, folder, {name: schema_text(RAW_SCHEMAS[name].fields) for name in RAW_TABLES}
                         | {"quarantine": QUARANTINE, "files": FILES, "reports": REPORT})
        self.given_folder = given_folder

    def table(self, name: str) -> DataFrame:
        """A raw table with all rows added so far."""
        if self.given_folder is None:
            return self.read(name)
        given = self.spark.read.parquet(table_path(self.given_folder, name))
        return given.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name].fields]).unionByName(self.read(name))

    def known_files(self) -> DataFrame:
        """Names of all files that were read before, whether or not any of their lines loaded."""
        return (csv_files.loaded_file_names(self.table("raw_batch_tx"), self.table("raw_users"))
                .union(self.read("files").filter("status != 'error'").select("file_name")).distinct())

    def ingest(self, run_at, landing_table: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
        """One run: append the landing table and all files not read before, and report per raw table.

        ``lines`` are those of the incoming folder (``csv_files.read_lines``).
        Files that aren't valid text are reported and tried again by the next run.
        """
        if self.finished(run_at):
            return self.read("reports", run_at)
        attempt = uuid.uuid4().hex
        appended, refused = dict.fromkeys(RAW_TABLES, 0), dict.fromkeys(RAW_TABLES, 0)
        if landing_table is not None:
            appended["raw_stream_tx"] = self.write(landing.extract_to_raw(landing_table, run_at), "raw_stream_tx", attempt).count()
            refused["raw_stream_tx"] = landing_table.count() - appended["raw_stream_tx"]
        if lines is not None:
            lines, known = written(lines), written(self.known_files())
            report = written(csv_files.load_report(lines, known))
            fresh = lines.join(report.filter("status = 'success'").select("file_name"), "file_name", "left_semi")
            appended["raw_batch_tx"] = self.write(csv_files.scan_transactions(fresh, run_at), "raw_batch_tx", attempt).count()
            appended["raw_users"] = self.write(csv_files.scan_users(fresh, run_at), "raw_users", attempt).count()
            self.write(csv_files.rejects(fresh).withColumn("quarantined_at", ts_literal(run_at)), "quarantine", attempt)
            self.write(report, "files", attempt)
            for row in report.groupBy("target").agg(F.sum("rows_rejected").alias("n")).collect():
                refused["raw_users" if row.target == csv_files.USERS else "raw_batch_tx"] = row.n

        before = {name: self.table(name).count() for name in RAW_TABLES}
        rows = [(name, before[name], appended[name], refused[name], before[name] + appended[name]) for name in RAW_TABLES]
        self.write(self.spark.createDataFrame(rows, REPORT).coalesce(1), "reports", attempt)
        self.commit(attempt, run_at)
        return self.read("reports", run_at)
