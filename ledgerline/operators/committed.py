"""Stored tables that grow by runs, of which only finished ones can be seen.

Each attempt of a run writes into folders of its own, and last of all one commit. A run that
stopped half way leaves nothing that a reader sees and is simply run again. No file is ever
changed or removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.settings import as_datetime, path_status, ts_literal

COMMITS = "attempt string, run_at timestamp_ntz"


class CommittedTables:
    """Tables below ``folder``, by name, with the ``schemas`` given."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str]) -> None:
        self.spark, self.folder, self.schemas = spark, folder, schemas

    def commits(self) -> DataFrame:
        """The finished runs: one row each, so this is small whatever the tables hold."""
        path = os.path.join(self.folder, "commits")
        return self.spark.read.schema(COMMITS).parquet(path) if path_status(self.spark, path) else self.spark.createDataFrame([], COMMITS)

    def finished(self, run_at) -> bool:
        return not self.commits().filter(F.col("run_at") == ts_literal(run_at)).isEmpty()

    def write(self, df: DataFrame, name: str, attempt: str) -> DataFrame:
        """Store what an attempt adds to a table, and return it as stored."""
        path = os.path.join(self.folder, name, f"attempt={attempt}")
        df.write.parquet(path)
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def commit(self, attempt: str, run_at) -> None:
        row = self.spark.createDataFrame([(attempt, as_datetime(run_at))], COMMITS)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "commits"))

    def read(self, name: str, run_at=None) -> DataFrame:
        """What all finished runs, or the one of ``run_at``, added to a table. Only their folders are read."""
        path = os.path.join(self.folder, name)
        if not path_status(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        commits = self.commits()
        if run_at is not None:
            commits = commits.filter(F.col("run_at") == ts_literal(run_at))
        rows = self.spark.read.schema(f"{self.schemas[name]}, attempt string").parquet(path)
        return rows.join(F.broadcast(commits), "attempt", "left_semi").drop("attempt")


def schema_text(fields) -> str:
    """A schema in the form that ``schemas`` takes."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
