"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.settings import shared_folder

# Largest number of rows of a small table that is sent to every executor.
BROADCAST_ROWS = 100_000


def saved(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    Later reads come from there, so a lost executor costs no recomputation.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``limit`` rows.

    A larger one is returned as it is, and joins with it shuffle both sides.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, where a row becomes many Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def batches_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes in ``column``, however long single texts are."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, end in zip((0, *cuts), (*cuts, batch.num_rows)):
            yield batch.slice(start, end - start)


def limit_text_batches(spark: SparkSession, rows: int = 500) -> None:
    """Send at most so many rows at a time to Python in this session: each holds a whole text."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
