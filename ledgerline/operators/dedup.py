"""Top-1-per-key selection.

``latest_per_key`` keeps one row per key by an explicit total order. It is a
``row_number() = 1`` filter over a window partitioned by the key; Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so only the local
winners of each task cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
