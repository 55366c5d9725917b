"""Exact nearest vectors by inner product with the threshold algorithm.

Candidates lie in blocks, and each block has one sorted list of its vectors per
dimension. A search goes down all lists at the same time, from the end that adds
most to the score, and scores each vector that it meets in full. What the last
entries read would add up to bounds every vector not met yet; once that is below
the k-th best score, no other can enter the result. The best of all blocks are then
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

# Integers up to here are exact as doubles, so products of that size can use fast matrix routines.
EXACT = 1 << 53


class SortedLists:
    """A block of vectors with one list per dimension, in ascending order of the component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)
        self.doubles = self.vectors.astype(np.float64)
        self.largest = int(np.abs(vectors).max(initial=0))

    def top(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the k best (ties to the smaller id), and how many vectors were scored."""
        size = len(self.ids)
        exact = self.largest * int(np.abs(query).max(initial=0)) * len(query) < EXACT
        vectors, weights = (self.doubles, query.astype(np.float64)) if exact else (self.vectors, query)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == query_id
        scores = np.full(size, np.iinfo(np.int64).min)
        depth, step, scored = 0, max(k, size // 64), 0
        while depth < size:
            until = min(size, depth + step)
            met = np.zeros(size, dtype=bool)
            met[self.order[up, size - until:size - depth]] = True
            met[self.order[down, depth:until]] = True
            if not len(up) and not len(down):
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = (vectors[new] @ weights).astype(np.int64)
            seen[new] = True
            scored += len(new)
            depth, step = until, step * 2
            # An unseen vector adds at most this much in every dimension.
            bound = int(query[up] @ self.values[up, size - depth] + query[down] @ self.values[down, depth - 1])
            if scored >= k and bound < np.partition(scores, size - k)[size - k]:
                break
        found = np.flatnonzero(scores > np.iinfo(np.int64).min)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
        best = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return self.ids[best], scores[best], scored


def _packed(rows: DataFrame, blocks: int, prefix: str) -> DataFrame:
    """Blocks of vectors of one length: ids, and their components one after the other."""
    entries = F.array_sort(F.collect_list(F.struct("id", "vector")))
    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .groupBy(F.size("vector").alias("dims"), F.col("block").alias(f"{prefix}_block")).agg(entries.alias("entries"))
            .select("dims", f"{prefix}_block", F.col("entries.id").alias(f"{prefix}_ids"),
                    F.flatten(F.col("entries.vector")).alias(f"{prefix}_values")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, candidate_block: int = 8192, query_block: int = 512) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, by rank.

    Both tables have ``id`` (long) and ``vector`` (array of long). Columns:
    ``query_id``, ``rank`` (from 1), ``id``, ``score``. Ties go to the smaller
    id. A vector is no result of a query with its own id.

    Vectors that are null, empty or hold a null take no part, nor do rows
    without an id. Of rows that repeat an id, the smallest vector counts. Vectors are compared with those of the same length. A query
    with fewer than ``k`` candidates returns them all. An empty table gives an
    empty result.

    Every block of queries meets every block of vectors once. Block sizes are
    fixed, so no task's memory grows with the tables.
    """
    def usable(df: DataFrame) -> DataFrame:
        return saved(df.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>"))
                     .filter("id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
                     .groupBy("id").agg(F.min("vector").alias("vector")))

    vectors, queries = usable(vectors), usable(queries)
    candidate_blocks = max(1, -(-vectors.count() // candidate_block))
    query_blocks = max(1, -(-queries.count() // query_block))
    asked = _packed(queries, query_blocks, "query")
    held = (_packed(vectors, candidate_blocks, "held")
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, values, query_ids, query_values = (
                    np.asarray(batch.column(i)[row].values.to_numpy(zero_copy_only=False), dtype=np.int64) for i in range(4))
                lists = SortedLists(ids, values.reshape(len(ids), -1))
                found = [(q, *lists.top(v, q, k)[:2]) for q, v in zip(query_ids, query_values.reshape(len(query_ids), -1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_id", "id", "score"])

    pairs = held.join(asked, ["dims", "query_block"]).select("held_ids", "held_values", "query_ids", "query_values")
    best = pairs.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
