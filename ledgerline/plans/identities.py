"""Which user ids belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.settings import written


def _bare(name: str) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def user_identity_map(raw_users: DataFrame, *transactions: DataFrame) -> DataFrame:
    """One row per user id in users or transactions, with the person it belongs to.

    Ids that differ only in case or surrounding white space are one person, and so
    are registered ids with the same e-mail, compared likewise, through any
    number of steps. A person is named by the smallest registered id, or else
    by the smallest id.
    """
    seen = raw_users.select("user_id", F.lit(True).alias("registered"))
    for t in transactions:
        seen = seen.unionByName(t.select("user_id", F.lit(False).alias("registered")))
    ids = written(seen.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.max("registered").alias("is_registered"))
                  .withColumn("node", _bare("user_id")))
    mails = written(raw_users.select(_bare("user_id").alias("node"), _bare("email").alias("email"))
                    .filter("node IS NOT NULL AND email != ''").distinct())
    # All ids of an e-mail link to one of them, however many there are.
    one = written(mails.groupBy("email").agg(F.min("node").alias("b")))
    roots = connected_components(mails.join(one, "email").select(F.col("node").alias("a"), "b"))
    placed = written(ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    people = written(placed.groupBy("root").agg(
        F.coalesce(F.min(F.when(F.col("is_registered"), F.col("user_id"))), F.min("user_id")).alias("person_id"),
        F.count(F.lit(1)).alias("person_ids")))
    return placed.join(people, "root").select("user_id", "person_id", "person_ids", "is_registered")
