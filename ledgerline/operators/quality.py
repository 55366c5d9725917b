"""Declarative data-quality checks: not-null and uniqueness.

Checks are grouped by table: all not-null checks of a table run in one
aggregation pass, and all its uniqueness checks in one grouped count over
stacked (column, value) pairs. The report has one row per check with the
number of failures.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint"


class QualityCheckFailed(RuntimeError):
    """One or more declared checks found failures."""


def not_null_failures(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)").select(
        F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
        F.col("failures").cast("bigint"))


def unique_failures(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column, the number of distinct non-NULL values that occur more than once.

    The checked columns of one table are stacked into (column, value) pairs
    and counted in one aggregation, so the table is shuffled once however
    many columns are checked; counts are combined map-side before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    stacked = df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
    repeats = stacked.groupBy("column_name", "value").count().filter(F.col("count") > 1)
    found = repeats.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
    zeros = df.sparkSession.createDataFrame([(c, 0) for c in columns], "column_name string, failures bigint")
    per_column = zeros.unionByName(found).groupBy("column_name").agg(F.sum("failures").alias("failures"))
    return per_column.select(F.lit(table).alias("table_name"), "column_name", F.lit("unique").alias("check_name"),
                             F.col("failures").cast("bigint"))


def run_checks(spark: SparkSession, tables: dict[str, DataFrame],
               checks: list[tuple[str, str, str]]) -> DataFrame:
    """Evaluate ``(table, column, check)`` triples over ``tables``."""
    not_null, unique = defaultdict(list), defaultdict(list)
    for table, column, check in checks:
        if check == "not_null":
            not_null[table].append(column)
        elif check == "unique":
            unique[table].append(column)
        else:
            raise ValueError(f"unknown check {check}")
    parts = ([not_null_failures(tables[t], t, cols) for t, cols in not_null.items()]
             + [unique_failures(tables[t], t, cols) for t, cols in unique.items()])
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def raise_on_failures(failing: list[Row]) -> None:
    """Raise ``QualityCheckFailed`` listing the failing checks, if there are any."""
    if failing:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} ({r.failures})" for r in failing)
        raise QualityCheckFailed(f"quality checks failed: {names}")
