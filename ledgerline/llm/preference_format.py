"""Format preference pairs: a shared prompt and two masked completions.

A pair holds two conversations, the chosen and the rejected one. Their longest
common prefix of turns is the prompt, rendered once; what follows in each is its
completion. Only assistant turns of a completion are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _spans(turns: Column, learned_role: str) -> Column:
    """Character spans [start, end) of the learned turns' texts and end marks within the rendered completion."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_head(t))
        end = begin + F.length(t["text"]) + F.lit(len(TURN_END))
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["role"] == learned_role, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s["spans"])


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per pair. ``turns``: one row per turn, with side ``chosen`` or ``rejected``.

    Columns: the pair id, ``prompt_turns``, ``prompt``, and for both sides the
    text of the completion and the spans in it that count for the loss.

    Turns are ordered by number, then role and text, so repeated numbers have
    one order; a null number comes first. An identical row counts once. A null
    role is written as ``unknown``, a null text as empty. Two equal
    conversations give empty completions, as does a missing side, whose
    partner then has an empty prompt. Rows without a pair id or with another
    side belong to no pair and are left out. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def side(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.collect_list(F.when(F.col(side_col) == name, turn))))

    pairs = (turns.filter(F.col(pair_col).isNotNull() & F.col(side_col).isin("chosen", "rejected"))
             .groupBy(F.col(pair_col).alias("__pair")).agg(side("chosen").alias("chosen"), side("rejected").alias("rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_difference = F.array_position(same, False).cast("int")
    split = (pairs.withColumn("prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(shorter))
             .withColumn("shared", F.slice("chosen", F.lit(1), F.col("prompt_turns")))
             .withColumn("chosen", F.slice("chosen", F.col("prompt_turns") + 1, F.size("chosen")))
             .withColumn("rejected", F.slice("rejected", F.col("prompt_turns") + 1, F.size("rejected"))))
    return split.select(
        F.col("__pair").alias(pair_col), "prompt_turns", _render(F.col("shared")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"), _spans(F.col("chosen"), learned_role).alias("chosen_learned"),
        _render(F.col("rejected")).alias("rejected"), _spans(F.col("rejected"), learned_role).alias("rejected_learned"))
