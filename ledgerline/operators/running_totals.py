"""Totals of a key's events up to any moment, for keys of any size.

A window over a key's whole history would put a busy key into one task. Here the history of
busy keys is cut into slices of time. A moment's total is that of all earlier slices, which are few
and added up first, and of the earlier events in its own slice. All other keys stay whole.

An event counts in a range of time until it has left it: for totals of the last 30 days, it is
taken off again 30 days later. So one row per event and range is enough, whatever the range holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000

# Keys are counted in groups. All keys of a group that holds more than this share of the rows are cut into slices.
KEY_GROUPS = 4096
BUSY_SHARE = 1 / 500


def micros(at: str | Column) -> Column:
    """Microseconds since 1970 of a wall-clock time."""
    return F.unix_micros((F.col(at) if isinstance(at, str) else at).cast("timestamp"))


def _busy(keys: list[str], *tables: DataFrame) -> Column:
    """Whether a key may hold a large share of the tables' rows."""
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")
    sizes: dict[int, int] = {}
    for table in tables:
        for row in table.dropna(subset=keys).groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n")).collect():
            sizes[row.g] = sizes.get(row.g, 0) + row.n
    return group.isin([g for g, n in sizes.items() if n > BUSY_SHARE * sum(sizes.values())])


def totals_before(events: DataFrame | None, moments: DataFrame, key: str | list[str], values: list[str],
                  slice_micros: int = DAY, recent: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """``moments`` with the totals of each value over the key's events strictly before them.

    Both tables have ``key`` and ``at`` (microseconds); ``events`` also has the
    numeric ``values``, without nulls. Without ``events``, the moments are the events
    too and hold the values. ``recent`` names further totals, each of one value over the
    events from so many microseconds before the moment on. The result has the columns of
    ``moments``, the values (0 without earlier events), the recent totals, and ``last_at``, the time of
    the latest earlier event or null. Rows with a null key or time are left out.

    Both tables are read more than once, so costly ones should be stored before.
    """
    keys, recent = [key] if isinstance(key, str) else key, recent or {}
    totals = {v: (v, None) for v in values} | recent
    rest = [c for c in moments.columns if c not in (*keys, "at", *(v for v, _ in totals.values()))]
    busy = _busy(keys, *([moments] if events is None else [events, moments]))

    # Each event is added at its time, and taken off from each recent total when it leaves that range.
    later, begins = F.col("__later"), F.col("__later") == 0
    ranges = sorted({length for _, length in recent.values()})
    changes = (moments if events is None else events).withColumn("__later", F.explode(F.array(*[F.lit(n).cast("long") for n in (0, *ranges)])))
    known = changes.select(
        *keys, (F.col("at") + later).alias("at"), F.when(begins, F.col("at")).alias("__happened"),
        *[F.when(begins, F.col(v)).when(later == F.lit(length), -F.col(v)).alias(f"__{name}") for name, (v, length) in totals.items()],
        *([begins.alias("__moment"), *[F.when(begins, F.col(c)).alias(c) for c in rest]] if events is None else [F.lit(False).alias("__moment")]))
    if events is not None:
        known = known.unionByName(moments.select(*keys, "at", F.lit(True).alias("__moment"), *rest), allowMissingColumns=True)
    known = (known.dropna(subset=[*keys, "at"])
             .withColumn("__slice", F.when(busy, F.floor(F.col("at") / F.lit(slice_micros))).otherwise(F.lit(0))))

    earlier = Window.partitionBy(*keys, "__slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = known.select(*keys, "__slice", "at", "__moment", *rest, F.max("__happened").over(earlier).alias("__last"),
                          *[F.sum(f"__{name}").over(earlier).alias(f"__{name}") for name in totals]).filter("__moment")
    slices = known.filter(busy).groupBy(*keys, "__slice").agg(F.max("__happened").alias("__last"), *[F.sum(f"__{name}").alias(f"__{name}") for name in totals])
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "__slice", F.max("__last").over(before).alias("__carried_last"),
                            *[F.sum(f"__{name}").over(before).alias(f"__carried_{name}") for name in totals])

    def total(name: str) -> Column:
        return (F.coalesce(f"__{name}", F.lit(0)) + F.coalesce(f"__carried_{name}", F.lit(0))).alias(name)

    return inside.join(carried, [*keys, "__slice"], "left").select(
        *keys, "at", *rest, *[total(name) for name in totals], F.coalesce("__last", "__carried_last").alias("last_at"))
