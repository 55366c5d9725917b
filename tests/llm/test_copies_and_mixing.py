"""De-duplication, mixing, sharding and preference formatting on small rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bag_minhash, exact_dedup, mixing, preference_format, sharding

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, run string, size int, node int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, "x", 1, 2) for i, t, s in rows], SCHEMA)


ODD = [(1, "a b", "s"), (2, "a  b\n", "s"), (3, "ab", "s"), (4, None, "s"), (5, "", None), (6, " \t\r\n", "s"),
       (7, "c" * 200_000, "t"), (8, "A b", "t"), (9, "a b", "t"), (9, "a b", "t"), (None, "a b", "t")]


def test_exact_groups_match_brute_force(spark):
    got = exact_dedup.exact_groups(docs(spark, ODD), runs=8, fan_in=2).collect()
    groups = defaultdict(list)
    for i, t, _ in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    want = Counter()
    for text, members in groups.items():
        best = min(members)
        for m in members:
            want[m[2], best[2], len(members), m == best, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, got)) == want


def test_drop_exact_copies_keeps_one_row_and_all_columns(spark):
    kept = exact_dedup.drop_exact_copies(docs(spark, ODD))
    assert kept.columns == docs(spark, ODD).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 6, 7, 8, 9]


@pytest.fixture(scope="module")
def near_rows():
    base = [f"word{i}" for i in range(120)]
    edited = [*base[:60], "other", *base[61:]]
    return [(10, " ".join(base), "s"), (11, " ".join(edited), "s"), (12, "\n".join(base), "s"), (13, " ".join(base[::-1]), "s"),
            (14, " ".join(base * 3), "s"), (15, None, "s"), (16, " ", "s"), (17, "one two", "s"), (18, "one  two", "s"), (19, "two one", "s")]


def test_near_copies(spark, near_rows):
    got = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in bag_minhash.near_copies(docs(spark, near_rows)).collect()}
    # 14 repeats the text of 10 three times: as a bag it is a third alike.
    assert {i: c for i, (c, _, _) in got.items()} == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 15, 17: 17, 18: 17, 19: 19}
    assert got[12] == (10, 3, False) and got[13] == (13, 1, True)
    assert sorted(r.doc_id for r in bag_minhash.drop_near_copies(docs(spark, near_rows)).collect()) == [10, 13, 14, 15, 17, 19]


def test_edited_copies_are_compared_only_if_they_share_edits(spark, monkeypatch):
    import numpy as np

    # Made-up copies of one text with one or four of 200 possible edits each. With four, they are too far from the original to be linked to it.
    random, hasher, rows = np.random.default_rng(5), bag_minhash.WordHasher(), []
    for i in range(200):
        words = [f"word{n}" for n in range(150)]
        for at in random.choice(25, (1, 4)[i % 2] if i else 0, replace=False):
            words[6 * at] = f"edit{random.integers(8)}"
        rows.append((i, " ".join(words), "s"))
    hashes, ends = hasher.words(pa.array([text for _, text, _ in rows]))
    bags = [np.unique(bag_minhash.shingle_hashes(hashes[a:b], 5), return_counts=True) for a, b in zip(ends, ends[1:])]
    classes = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if bag_minhash.bag_similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    compared, similarities = [], bag_minhash._similarities
    monkeypatch.setattr(bag_minhash, "_similarities", lambda pairs, *rest: compared.append(pairs.count()) or similarities(pairs, *rest))
    got = {r.doc_id: r.class_id for r in bag_minhash.near_copies(docs(spark, rows)).collect()}
    assert got == dict(enumerate(classes)) and 1 < len(set(classes)) < 100
    assert compared[1] < 3 * len(rows)


def test_signatures_agree_as_often_as_bags_overlap():
    import numpy as np

    random, hasher, errors = np.random.default_rng(3), bag_minhash.BagMinHash(256), []
    for _ in range(30):
        names = np.sort(random.integers(1, 1 << 62, 200).astype(np.uint64))
        a, b = random.integers(1, 9, 200), random.integers(1, 9, 200)
        same = (hasher.signature(names, a) == hasher.signature(names, b)).mean()
        errors.append(same - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def test_mix_gives_shortages_to_siblings_first(spark):
    # 100 texts of ten words for each source; "small" has only 10 of them.
    rows = [(i, "w " * 10, s) for i, s in enumerate(["big"] * 100 + ["other"] * 100 + ["small"] * 10 + ["far"] * 100)]
    group = F.when(F.col("source") == "far", "b").otherwise("a")
    mixed = mixing.mix_sources(docs(spark, rows), {"group": group, "source": F.col("source")}, {}, total_tokens=1200)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("mix_copies").alias("n")).collect()}
    # 600 for each group; in the first, 100 are all that "small" has, and its siblings share the rest.
    assert taken == {"small": 10, "big": 25, "other": 25, "far": 60}


def test_mix_uses_epochs_zero_weights_and_odd_rows(spark):
    rows = [(1, "a b", None), (2, None, None), (3, "a b c d", "x"), (3, "a b c d", "x"), (4, "a", "never")]
    mixed = mixing.mix_sources(docs(spark, rows), {"source": F.col("source")}, {"source": {"never": 0.0}}, total_tokens=1000, max_epochs=3)
    assert sorted((r.doc_id, r.mix_copies) for r in mixed.collect()) == [(1, 3), (2, 3), (3, 3), (3, 3)]
    assert mixed.columns == [*docs(spark, rows).columns, "mix_copies"]


def test_shards_are_gapless_and_move_only_into_the_new_one(spark):
    got = sharding.assign_shards(docs(spark, [(i, "é" * (i % 7), "s") for i in range(2000)] + [(5, None, "s")]), 10, slices=4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 10)
        assert r.size == 16 or r.size == 16 + 2 * (r.doc_id % 7)
    assert sorted(slots) == list(range(10)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(r.grown_shard == 10 for r in got) < 270


def test_preferences_share_the_longest_prefix(spark):
    # Chat turns made up for the test.
    turns = [(1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Yes."), (1, "rejected", 0, "user", "Hi"),
             (1, "rejected", 1, "assistant", "No!"), (1, "rejected", 2, "user", None), (2, "chosen", None, None, "x"),
             (3, "chosen", 0, "user", "a"), (3, "rejected", 0, "user", "a"), (None, "chosen", 0, "user", "a")]
    got = {r.pair_id: r for r in preference_format.format_preferences(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and got[1].prompt_turns == 1
    assert got[1].chosen == "<|im_start|>assistant\nYes.<|im_end|>\n"
    (start, end), = got[1].chosen_learned
    assert got[1].chosen[start:end] == "Yes.<|im_end|>\n"
    assert got[1].rejected.endswith("<|im_start|>user\n<|im_end|>\n") and len(got[1].rejected_learned) == 1
    assert got[2].prompt == "" and got[2].rejected == "" and got[3].chosen == got[3].rejected == ""


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_groups, exact_dedup.drop_exact_copies, bag_minhash.near_copies, lambda d: sharding.assign_shards(d, 3),
    lambda d: mixing.mix_sources(d, {"source": F.col("source")}, {})])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, [])).count() == 0
