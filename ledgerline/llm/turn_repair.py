"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation starts with at most one system turn, and then user and assistant
take turns until the assistant has the last word. The turns are aligned with every such
role sequence that can still be the cheapest (Wagner and Fischer's edit distance). What
the best alignment so far costs limits how far another one may stray from the diagonal
(Ukkonen's band), and alignments of equal cost are told apart by their edits.

Long conversations are aligned in stretches. A stretch is solved once for each role that
may come before it, so the work grows with the number of turns, not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF = 1
STRETCH = 12
# What completes a conversation after each role: nothing was written yet, or its last turn was system, user, assistant.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
INK = r"[^\x20\x09-\x0D]"


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from ``turns`` to ``target`` within ``limit``; of equal ones the least edits.

    A turn is the initial of its role (``x`` for others), in upper case if its text is cut off, or
    ``-`` if it has to go. Nothing is inserted after the last turn.
    """
    surplus = len(target) - len(turns)
    slack = (limit - COSTS["I"] * max(surplus, 0) - COSTS["D"] * max(-surplus, 0)) // (COSTS["I"] + COSTS["D"])
    if slack < 0:
        return None
    low, high = min(surplus, 0) - slack, max(surplus, 0) + slack
    rows: list[dict[int, tuple[int, str]]] = [{len(target): (0, "")}]
    for i in range(len(turns) - 1, -1, -1):
        turn, below, row = turns[i].lower(), rows[-1], {}
        for j in range(min(len(target), i + high), max(0, i + low) - 1, -1):
            ways = []
            if j in below:
                ways.append((below[j][0] + COSTS["D"], "D"))
            if j + 1 in row and target[j] != "s":
                ways.append((row[j + 1][0] + COSTS["I"], "I"))
            if j + 1 in below and turn != "-" and (turn == target[j] or target[j] != "s"):
                edit = "K" if turn == target[j] else "R"
                ways.append((below[j + 1][0] + COSTS[edit] + CUT_OFF * turns[i].isupper(), edit))
            if ways:
                row[j] = min(ways)
        rows.append(row)
    rows.reverse()
    if 0 not in rows[0] or rows[0][0][0] > limit:
        return None
    i = j = 0
    edits = []
    while i < len(turns):
        edit = rows[i][j][1]
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return rows[0][0][0], "".join(edits)


def _alternating(first: str, length: int) -> str:
    return (("ua" if first == "u" else "au") * (length // 2 + 1))[:length]


def align_stretch(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest alignment by the role that it ends with, after a turn of role ``before``."""
    best: dict[str, tuple[int, str]] = {}
    usable = len(turns) - turns.count("-")
    for length in sorted(range(2 * len(turns) + 3), key=lambda n: abs(n - usable)):
        targets = {_alternating(NEXT[before], length)}
        if not before and length:
            targets.add("s" + _alternating("u", length - 1))
        for target in targets:
            end = target[-1:] or before
            # At worst all turns go and all of the target is new.
            limit = best[end][0] if end in best else COSTS["D"] * len(turns) + COSTS["I"] * length + CUT_OFF
            found = align(turns, target, limit)
            if found:
                best[end] = min(found, best.get(end, found))
    return best


def cheapest_edits(turns: str, solve: Callable = align_stretch) -> tuple[int, str]:
    """Cost and edits (K keep, R change role, D delete, I insert) that make a conversation sound.

    ``solve`` is ``align_stretch`` or a version of it that remembers its results.
    """
    # By last role: cost, place among the edits so far, and these as a chain. No two end a stretch with
    # one continuing the other, so their order up to here decides between them for good.
    states: dict[str, tuple[int, int, tuple]] = {"": (0, 0, ())}
    for at in range(0, len(turns), STRETCH):
        found: dict[str, tuple[int, int, str, tuple]] = {}
        for before, (cost, place, chain) in states.items():
            for end, (more, edits) in solve(turns[at:at + STRETCH], before).items():
                way = (cost + more, place, edits, chain)
                found[end] = min(way, found.get(end, way), key=lambda w: w[:3])
        order = {key: n for n, key in enumerate(sorted({w[1:3] for w in found.values()}))}
        states = {end: (w[0], order[w[1:3]], (w[3], w[2])) for end, w in found.items()}
    ways = []
    for end, (cost, _, chain) in states.items():
        parts = [CLOSING[end]]
        while chain:
            chain, edits = chain
            parts.append(edits)
        ways.append((cost + COSTS["I"] * len(CLOSING[end]), "".join(reversed(parts))))
    return min(ways)


def inspect_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every turn with its ``position`` in the conversation and its ``fault``, stored for the steps that follow.

    Turns stand in the order of ``turn`` (nulls first), then of role and text.
    A fault is ``blank``, else ``duplicate`` (role and text came before), else
    ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``).
    """
    # A struct is never null, so rows without an id form a conversation of their own.
    rows = turns.select(F.struct(F.col(id_col).alias("id")).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv", "role", "text").orderBy("position")
    initial = F.substring("role", 1, 1)
    placed = (rows.withColumn("position", F.row_number().over(in_order) - 1)
              .withColumn("follows", F.lag(initial).over(in_order))
              .withColumn("again", F.row_number().over(same) > 1))
    fault = (F.when(~F.col("text").rlike(INK), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return saved(placed.withColumn("fault", fault).withColumn("code", code)
                 .withColumn("illegal", F.col("follows").isNotNull() & ~F.concat("follows", initial).isin("su", "ua", "au"))
                 .drop("follows", "again"))


def audit_turns(inspected: DataFrame) -> DataFrame:
    """One row per conversation: its gaps, faults and illegal neighbours, and the ``cost`` and ``audit`` of its repair.

    Only a letter per turn is gathered, as many as the audit has itself.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = lru_cache(maxsize=1 << 14)(align_stretch)
        for batch in batches:
            found = [cheapest_edits(codes, solve) for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([a for _, a in found], pa.string())],
                                             names=[*batch.schema.names[:-1], "cost", "audit"])

    def count(fault: str) -> F.Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    letters = F.transform(F.array_sort(F.collect_list(F.struct("position", "code"))), lambda x: x["code"])
    found = (inspected.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
        F.array_join(letters, "").alias("codes")))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields[:-1])
    return saved(found.mapInArrow(search, f"{kept}, cost long, audit string"))


def repair_turns(inspected: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv``, ``slot`` (from 0), ``role``, ``text`` and ``edit``."""
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles = np.array(["assistant", "user", "system"])
        for batch in batches:
            for row, audit in enumerate(batch.column("audit").to_pylist()):
                edits = np.frombuffer(audit.encode(), dtype="S1")
                written = edits != b"D"
                slots = np.cumsum(written) - 1
                system = int(written.sum()) % 2
                # After a system turn, users have the odd slots.
                role = np.where((slots == 0) & (system == 1), 2, (slots + 1 + system) % 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv").take(pa.array(np.full(int(written.sum()), row))), pa.array(slots[written]),
                     pa.array((np.cumsum(edits != b"I") - 1)[written], mask=(edits == b"I")[written]),
                     pa.array(edits[written].astype(str)), pa.array(roles[role][written], mask=(edits == b"K")[written])],
                    names=["conv", "slot", "position", "edit", "new_role"])

    conv = audits.schema["conv"].dataType.simpleString()
    edits = audits.select("conv", "audit").mapInArrow(spell_out, f"conv {conv}, slot long, position long, edit string, new_role string")
    return (edits.join(inspected.select("conv", F.col("position").cast("long"), "role", "text"), ["conv", "position"], "left")
            .select("conv", "slot", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. Turns pass by one after the other, however many there are."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([last, pa.array([state.hexdigest()])], names=["conv", "repaired_sha256"])

        for batch in batches:
            for row, (slot, line) in enumerate(zip(batch.column("slot").to_pylist(), batch.column("line").to_pylist())):
                if slot == 0:
                    if state:
                        yield result()
                    last, state = batch.column("conv").slice(row, 1), hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state:
            yield result()

    lines = repaired.select("conv", "slot", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv").sortWithinPartitions("conv", "slot")
            .mapInArrow(digest, f"conv {repaired.schema['conv'].dataType.simpleString()}, repaired_sha256 string"))


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and a digest of the result.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Columns: the id, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, ``audit`` and
    ``repaired_sha256``.

    Null roles and texts count as empty, and turns without a number come
    first. Repeated rows are duplicates. Rows without an id are one
    conversation. If no turn is left after the repair, the digest is that of an
    empty text. An empty table gives an empty result.
    """
    inspected = inspect_turns(turns, id_col)
    audits = audit_turns(inspected)
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return (audits.join(digest_turns(repair_turns(inspected, audits)), "conv", "left")
            .select(F.col("conv.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", empty).alias("repaired_sha256")))
