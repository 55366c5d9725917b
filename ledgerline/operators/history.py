"""Type-2 (slowly changing) history.

Two ways to maintain the same history:

* ``scd2_step`` applies one run: the open versions are full-outer-joined to
  the source by key. New or returning keys open a version, changed keys close
  the old one and open a new one, unchanged keys stay, and keys gone from the
  source are closed (hard deletes). One shuffle by key per run.
* ``scd2_replay`` computes, in one pass, the history that running
  ``scd2_step`` at every load time would leave, for sources where a key never
  leaves once it has appeared (each run's source is the latest row per key so
  far). A window per key compares each load with the previous one, so the cost
  does not grow with the number of runs.

Version columns: ``scd_id`` (MD5 of key and run time, pipe-joined),
``updated_at``, ``valid_from`` (the run time), ``valid_to`` (NULL while open).
The compared columns match NULL to NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import keys

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


class ConflictingSourceRows(ValueError):
    """The source holds differing rows for one key at one load time."""


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _all_same(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda x, y: x & y,
                  [_same(F.col(f"{left}.{c}"), F.col(f"{right}.{c}")) for c in cols])


def scd_id(key: str, t: Column) -> Column:
    return keys.hash_of([keys.render(key), keys.render(t, T.TimestampNTZType())], "|")


def check_unique_source(source: DataFrame, key: list[str], what: str = "source") -> None:
    """Fail when ``source`` holds differing rows for one key (exact copies are fine)."""
    clash = source.distinct().groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ConflictingSourceRows(
            f"{what} has differing rows for key {dict(zip(key, clash[0][:len(key)]))}")


def scd2_step(history: DataFrame | None, source: DataFrame, key: str, check_cols: list[str],
              t, hard_deletes: bool = True) -> DataFrame:
    """History after one run at time ``t`` over ``source`` (one row per key).

    ``source`` holds the key, the compared columns and any carried columns;
    carried columns of an unchanged version keep their old values.
    """
    t = F.lit(t).cast("timestamp_ntz") if not isinstance(t, Column) else t
    data_cols = source.columns
    opened = source.select(
        *data_cols, scd_id(key, t).alias("scd_id"), t.alias("updated_at"),
        t.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if history is None:
        return opened
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    j = open_rows.alias("h").join(source.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    in_h = F.col(f"h.{key}").isNotNull()
    in_s = F.col(f"s.{key}").isNotNull()
    same = _all_same(check_cols, "h", "s")
    # Open versions that stay open, unchanged.
    kept = j.filter(in_h & in_s & same).select("h.*")
    # Open versions closed at t: changed, or gone when hard deletes are tracked.
    gone = (in_h & ~in_s) if hard_deletes else F.lit(False)
    closing = j.filter((in_h & in_s & ~same) | gone).select(
        *[F.col(f"h.{c}") for c in data_cols + ["scd_id", "updated_at", "valid_from"]],
        t.alias("valid_to"))
    if not hard_deletes:
        kept = kept.unionByName(j.filter(in_h & ~in_s).select("h.*"))
    # New versions: new or returning keys, and changed keys.
    new_src = j.filter(in_s & (~in_h | ~same)).select("s.*")
    new_rows = new_src.select(
        *data_cols, scd_id(key, t).alias("scd_id"), t.alias("updated_at"),
        t.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(kept).unionByName(closing).unionByName(new_rows)


def scd2_replay(loads: DataFrame, key: str, check_cols: list[str], load_time: str) -> DataFrame:
    """History left by running ``scd2_step`` at every ``load_time`` of ``loads``.

    ``loads`` holds one row per key and load (exact copies collapse first; a
    key with differing rows at one load time raises). The run at each load
    time sees, per key, its latest row so far. Keys never disappear, so a
    version closes only when a later load of the same key changes a compared
    column; a version starts at the load time of its first row.
    """
    # One shuffle by key serves the de-duplication, the check and the windows.
    rows = loads.repartition(key).distinct()
    check_unique_source(rows, [key, load_time], "loads")
    w = Window.partitionBy(key).orderBy(F.col(load_time).asc())
    prev = [F.lag(F.col(c)).over(w).alias(f"__prev_{c}") for c in check_cols]
    with_prev = rows.select("*", F.row_number().over(w).alias("__n"), *prev)
    changed = reduce(lambda x, y: x | y,
                     [~_same(F.col(c), F.col(f"__prev_{c}")) for c in check_cols])
    starts = with_prev.filter((F.col("__n") == 1) | changed).select(*loads.columns)
    t = F.col(load_time)
    return starts.select(
        *loads.columns,
        scd_id(key, t).alias("scd_id"),
        t.alias("updated_at"),
        t.alias("valid_from"),
        F.lead(t).over(w).alias("valid_to"),
    )
