"""Assign rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: there is no ring
table to store, and appending a shard moves only the rows that go into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved, text_or_empty

# Multiplier of the generator that draws each key's sequence of jumps.
JUMP_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards (from 0) of unsigned 64-bit keys.

    Each key jumps ahead through the shard numbers; the last number below
    ``shards`` is its shard. All keys jump together until every one is past
    the end, which takes about ln(shards) steps.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = ahead[active]
        state[active] = state[active] * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[active] = ((shard[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        active = active[ahead[active] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a 64-bit integer key column."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(key)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slices: int = 1024) -> DataFrame:
    """Shard, place within the shard, and the shard after one more is appended.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 16 of overhead),
    ``text_crc32``, ``law`` ("key"), ``shard``, ``slot`` (gapless from 0 within
    the shard) and ``grown_shard`` (with ``shards + 1`` shards).

    A null text has no bytes. Null ids share one key. Rows that repeat an id
    share its shard and take slots of their own. An empty table gives an empty
    result; other columns are ignored.

    Slots are counted per slice of a shard and then shifted by the sizes of the
    slices before it, so a shard's rows are never sorted in one task.
    """
    text = text_or_empty(text_col)
    narrow = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("key"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("crc"))
    placed = saved(narrow.select(
        "id", "size", "crc", F.pmod(F.xxhash64(F.col("crc"), F.col("key")), F.lit(slices)).alias("slice"),
        shard_of(F.col("key"), shards).alias("shard"), shard_of(F.col("key"), shards + 1).alias("grown")))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "slice").orderBy("id", "crc", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "slice"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("key").alias("law"),
                    "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"),
                    F.col("grown").alias("grown_shard")))
