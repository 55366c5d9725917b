"""Connected components and the identity map against a plain search."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.components import connected_components


def components(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(near):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(300)],
    [(i * 7919 % 301, (i + 1) * 7919 % 301) for i in range(300)],
    [(5, i) for i in range(400)] + [(1000, 399)],
    [(random.Random(i).randint(0, 400), random.Random(-i).randint(0, 400)) for i in range(1, 260)]])
def test_components_match_a_plain_search(spark, links):
    odd = [(None, 3), (4, None), (links[0][0], links[0][0])]
    got = connected_components(spark.createDataFrame(links + odd, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted((n, r) for n, r in components([x for x in links if x[0] != x[1]]).items())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_identity_map_matches_a_plain_search(spark, request, which):
    folder = request.getfixturevalue(which)

    def bare(text):
        return text.strip(" \t\n\r\x0b\x0c").lower()

    users = [tuple(r) for r in spark.read.parquet(f"{folder}/raw_users.parquet").select("user_id", "email").collect()]
    registered = {u for u, _ in users if u is not None}
    ids = registered | {r.user_id for name in ("raw_stream_tx", "raw_batch_tx")
                        for r in spark.read.parquet(f"{folder}/{name}.parquet").select("user_id").distinct().collect() if r.user_id is not None}
    root = components([(("id", i), ("bare", bare(i))) for i in ids]
                      + [(("bare", bare(u)), ("mail", bare(m))) for u, m in users if u is not None and m and bare(m)])
    people = defaultdict(list)
    for i in ids:
        people[root["id", i]].append(i)
    want = []
    for members in people.values():
        name = min([m for m in members if m in registered] or members, key=str.encode)
        want += [(m, name, len(members), m in registered) for m in members]
    got = jobs.user_identity_map(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert got.filter(F.col("person_ids") > 1).count() > 0
