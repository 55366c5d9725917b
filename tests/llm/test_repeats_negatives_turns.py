"""Repeated passages, hard negatives and conversation repair on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerline.llm import hard_negatives, repeated_passages, turn_repair


def strip_repeats(rows, window):
    """Plain version: (id, words, removed, kept text) of every row."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            first[key] = min(i, first.get(key, i)) if i is not None else first.get(key, float("inf"))
    out = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - window + 1):
            if i is not None and first[tuple(words[s:s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [50, 8, 7])
def test_repeats_match_all_windows_compared(spark, window):
    rng = random.Random(5)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(40, 130))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = [str(rng.random()) for _ in range(rng.randint(0, 30))]
        for p in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, 20)
            words += p[at:at + rng.randint(5, 100)] + [rng.choice(["x", "é y"])]
        rows.append((rng.choice([i, i, i, 7]), rng.choice([" ", "\n\t"]).join(words)))
    rows += [(100, None), (101, ""), (102, "\t \r"), (103, rows[0][1]), (103, rows[0][1]), (None, rows[0][1]), (104, "w " * 3000), (105, "w " * 60)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, version int, known string").repartition(5)
    got = [tuple(r) for r in repeated_passages.remove_repeats(docs, window=window).collect()]
    assert sorted(got, key=repr) == strip_repeats(rows, window)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []


def test_negatives_match_all_scores_compared(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 90, (700, 6))
    vectors[50:90] = vectors[50]
    vectors[90:95] = 0
    labels = rng.integers(0, 3, 700)
    rows = [(i, int(c), v) for i, (c, v) in enumerate(zip(labels, vectors.tolist()))]
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (903, 1, []), (904, 1, [5, 5]), (3, *rows[3][1:])]
    table = spark.createDataFrame([(*r, 1.0, 2) for r in rows + odd], "id long, label int, vector array<long>, score double, cluster int")
    got = hard_negatives.mine_negatives(table, table.filter("id % 10 = 0"), clusters=4, members=16, block=128)
    want = []
    for a in range(0, 700, 10):
        scores = vectors @ vectors[a]
        order = [i for i in sorted(range(700), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 4 * scores[p] <= 5 * scores[i] <= 5 * scores[p]][:5]
            want += [(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(near)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert hard_negatives.mine_negatives(table.limit(0), table.limit(0)).collect() == []


def test_a_walk_ends_early_where_the_rest_cannot_enter():
    vectors = np.array([[1000 - i, 0] for i in range(1000)])
    bounds = hard_negatives.most_possible(vectors.astype(float), np.array([1.0, 0.0]), 0.1)
    held = hard_negatives.SharedList(np.arange(1000), np.zeros(1000), vectors, bounds)
    assert sum(1 for _ in held.walk(np.array([3, 0]))) > 1
    (places, scores), = held.best(np.array([3, 0]), np.ones(1000, dtype=bool), 2)
    assert places.tolist() == [0, 1] and scores.tolist() == [3000, 2997]


def cheapest_by_trying_all(turns):
    """Plain version: every edit of every turn, by recursion."""
    def rest(i, before, inserted):
        ways = [(0, "")] if i == len(turns) and before in ("", "a") else []
        if i < len(turns):
            cost, edits = rest(i + 1, before, 0)
            ways.append((cost + 3, "D" + edits))
            for role in "sua" if turns[i] != "-" else "":
                same = turns[i].lower() == role
                if (role == "s") and (before or not same) or role != "s" and role != ("a" if before == "u" else "u"):
                    continue
                cost, edits = rest(i + 1, role, 0)
                ways.append((cost + (0 if same else 2) + turns[i].isupper(), ("K" if same else "R") + edits))
        if inserted < 2:
            cost, edits = rest(i, "a" if before == "u" else "u", inserted + 1)
            ways.append((cost + 2, "I" + edits))
        return min(ways, default=(10**6, ""))
    return rest(0, "", 0)


def test_edits_are_the_cheapest(monkeypatch):
    rng = random.Random(2)
    samples = ["".join(rng.choice("suaxSUAX-ua") for _ in range(rng.randint(0, 6))) for _ in range(150)]
    want = [cheapest_by_trying_all(s) for s in samples]
    assert [turn_repair.cheapest_edits(s) for s in samples] == want
    # The result doesn't depend on where a long conversation is split.
    monkeypatch.setattr(turn_repair, "STRETCH", 2)
    assert [turn_repair.cheapest_edits(s) for s in samples] == want


def test_repair_report(spark):
    # Conversations made up for the test.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", " \n"), (1, 5, "user", "Why"),
        (2, None, "system", "Be kind."), (2, 3, "user", "Well?"), (2, 4, None, "Yes.\n"), (3, 1, None, None), (None, 1, "user", "x" * 300_000)]
    table = spark.createDataFrame([(*t, 1, "y") for t in turns], "conv_id long, turn long, role string, text string, position int, conv string")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        # To keep the last question and add an answer costs as much as to drop it.
        1: (2, 1, 1, 1, 2, 9, "KKDDD", digest("user:Hi.", "assistant:Hello!")),
        2: (0, 0, 0, 0, 1, 2, "KKR", digest("system:Be kind.", "user:Well?", "assistant:Yes.\n")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 1, 0, 3, "D", digest())}
    assert turn_repair.repair_report(table.limit(0)).collect() == []
