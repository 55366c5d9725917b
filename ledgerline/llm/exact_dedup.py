"""Exact de-duplication by merging sorted runs of text digests along a tree.

Every row belongs to one of ``runs`` runs. A run holds one entry per distinct
text: its digest, the best row seen so far and the number of rows. In each
round ``fan_in`` neighbouring runs merge into one (run ``r`` goes to
``r // fan_in``), and equal digests keep the better of their best rows, until
one run is left. The winners then go back down the tree to the rows.

A text that makes up a large part of the table is spread over all runs, and
each round sends on one entry per run and text, so no task ever holds its rows.

Two texts count as equal when they are the same after removing blanks (space,
tab, line feed, vertical tab, form feed, carriage return). An entry merges only
if the SHA-256 digest, a second, independent hash and the length all agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved, text_or_empty

BLANKS = r"[\x20\x09-\x0D]+"
TEXT = ["digest", "proof", "bare_chars"]


def _digests(text_col: str) -> dict:
    bare = F.regexp_replace(text_or_empty(text_col), BLANKS, "")
    return {"digest": F.unhex(F.sha2(bare, 256)), "proof": F.xxhash64(bare), "bare_chars": F.length(bare)}


def _merge_runs(first: DataFrame, runs: int, fan_in: int) -> DataFrame:
    merged = first
    while runs > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .groupBy("run", *TEXT)
                  .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
        runs = -(-runs // fan_in)
    return merged.drop("run")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the text without blanks). Of equal texts the row with the most
    characters in the original text stays, then the one with the smallest id.

    A null text counts as empty, and all empty texts are equal. A null id
    comes after every other id. Rows that repeat both id and text are kept or
    dropped together here; ``drop_exact_copies`` returns only one of them. An
    empty table gives an empty result. Other columns are ignored.
    """
    if runs < 1 or fan_in < 2:
        raise ValueError("runs must be at least 1 and fan_in at least 2")
    rows = saved(docs.select(
        F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).alias("run"),
        F.length(text_or_empty(text_col)).alias("n_chars"),
        *[c.alias(name) for name, c in _digests(text_col).items()]))
    rank = F.struct((-F.col("n_chars")).alias("fewer_chars"), F.col("id").isNull().alias("no_id"), F.col("id"))
    first = rows.groupBy("run", *TEXT).agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("size"))
    winners = _merge_runs(first, runs, fan_in)
    # Down again: a winner meets at most one entry per run, an entry only the rows of its own run.
    placed = first.select("run", *TEXT).join(winners, TEXT)
    same_id = F.col("id").eqNullSafe(F.col("best.id"))
    return rows.join(placed, ["run", *TEXT]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (same_id & (F.col("n_chars") == -F.col("best.fewer_chars"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      runs: int = 256, fan_in: int = 16) -> DataFrame:
    """The input without copies: one row per distinct text, all columns as they were."""
    kept = (exact_groups(docs, id_col, text_col, runs, fan_in).filter("kept")
            .select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__id"),
                    F.col("text_sha256").alias("__sha")).distinct())
    bare = F.regexp_replace(text_or_empty(text_col), BLANKS, "")
    keyed = docs.select("*", F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__id"),
                        F.sha2(bare, 256).alias("__sha"))
    # The join has grouped rows of one id and text, so picking one of them needs no other shuffle.
    again = Window.partitionBy("__id", "__sha").orderBy(F.length(text_or_empty(text_col)).desc())
    return (keyed.join(kept, ["__id", "__sha"], "left_semi")
            .withColumn("__copy", F.row_number().over(again)).filter("__copy = 1")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
