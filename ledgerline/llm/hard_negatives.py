"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's best matches.

Anchors are clustered by direction, and each cluster shares sorted lists of the
candidates. A candidate's place is the most that it can score with any anchor of the
cluster: its length times the cosine of its angle to the cluster's centre, less the
cluster's widest angle. The lists are sorted and stored once. Every anchor walks them from
the top and stops when what follows can't enter its result, so results are exact.
Candidates lie in blocks of a fixed size, whose results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

# Integers up to here are exact as doubles, so products of that size can use fast matrix routines.
EXACT = 1 << 53
# Covers the rounding of angles, as a share of the greatest possible score.
ROUNDING = 1e-6
FIRST_STEP = 256


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; those of length zero stay as they are."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros(vectors.shape), where=lengths > 0)


def find_centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions of up to ``clusters`` groups of vectors, by k-means on angles."""
    points = directions(vectors.astype(np.float64))
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(clusters, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, directions(sums), centres)
    return centres


def most_possible(vectors: np.ndarray, centre: np.ndarray, widest: float) -> np.ndarray:
    """The most that each vector can score with a vector of length one within ``widest`` of the centre."""
    angles = np.arccos(np.clip(directions(vectors) @ centre, -1, 1))
    return np.linalg.norm(vectors, axis=1) * (np.cos(np.maximum(angles - widest, 0)) + ROUNDING)


class SharedList:
    """Candidates of one block in the order of the most they can score with a cluster's anchors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.bounds = ids, labels, vectors, bounds
        self.doubles = vectors.astype(np.float64)
        self.largest = int(np.abs(vectors).max(initial=0))

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Scores of ever more candidates, and what all others stay at or below."""
        exact = self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < EXACT
        vectors, weights = (self.doubles, anchor.astype(np.float64)) if exact else (self.vectors, anchor)
        length = float(np.linalg.norm(anchor.astype(np.float64)))
        scores, step = np.empty(0, dtype=np.int64), FIRST_STEP
        while len(scores) < len(self.ids):
            at = len(scores)
            scores = np.concatenate([scores, (vectors[at:at + step] @ weights).astype(np.int64)])
            step *= 2
            yield scores, length * float(self.bounds[len(scores)]) if len(scores) < len(self.ids) else -np.inf

    def best(self, anchor: np.ndarray, allowed: np.ndarray, k: int, limits: list[tuple[int, int]] | None = None,
             share: tuple[int, int] = (0, 1)) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the ``k`` best allowed candidates, for each limit on the score.

        With a limit ``p``, scores are at most ``p`` and at least ``p`` times ``share`` (a fraction).
        """
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for scores, bound in self.walk(anchor):
            found, certain = [], True
            for limit in limits if limits is not None else [None]:
                fits = allowed[:len(scores)]
                if limit is not None:
                    fits = fits & (scores <= limit) & (scores * share[1] >= limit * share[0])
                places = np.flatnonzero(fits)
                if len(places) > k:
                    places = places[scores[places] >= np.partition(scores[places], len(places) - k)[len(places) - k]]
                places = places[np.lexsort((self.ids[places], -scores[places]))][:k]
                found.append((places, scores[places]))
                full = len(places) == k and scores[places[-1]] > bound
                certain &= full or limit is not None and bound * share[1] < limit * share[0]
            if certain:
                break
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    whole = "id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    rows = vectors.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<bigint>")).filter(whole)
    return rows.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.label", "row.vector")


def _assign(anchors: DataFrame, clusters: int, sample: int) -> DataFrame:
    """Each anchor's cluster, with the cluster's centre and the anchor's angle to it.

    The centres come from at most ``sample`` anchors. Others only change how early a walk ends.
    """
    known = anchors.orderBy(F.xxhash64("id")).limit(sample).select("vector").collect()
    by_length: dict[int, list] = {}
    for row in known:
        by_length.setdefault(len(row.vector), []).append(row.vector)
    centres = {n: find_centres(np.array(rows), clusters) for n, rows in by_length.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, centre, angle = [], [], []
            for vector in batch.column("vector").to_pylist():
                own = centres.get(len(vector), np.eye(1, len(vector)))
                cosines = own @ directions(np.array([vector], dtype=np.float64))[0]
                cluster.append(int(np.argmax(cosines)))
                centre.append(own[cluster[-1]])
                angle.append(float(np.arccos(np.clip(cosines.max(), -1, 1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(centre, pa.list_(pa.float64())),
                                              pa.array(angle, pa.float64())], names=[*batch.schema.names, "cluster", "centre", "angle"])

    label = anchors.schema["label"].dataType.simpleString()
    return anchors.mapInArrow(assign, f"id long, label {label}, vector array<bigint>, cluster int, centre array<double>, angle double")


def _matrix(column: pa.Array, row: int, height: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False).reshape(height, -1)


def _packed(rows: DataFrame, keys: list[str | Column], *more: str) -> DataFrame:
    """Rows with equal keys as one: ids, labels, the components one after the other, and ``more`` columns."""
    entries = F.array_sort(F.collect_list(F.struct("id", "label", "vector", *more)))
    return (rows.groupBy(*keys).agg(entries.alias("entries"))
            .select("*", F.col("entries.id").alias("ids"), F.col("entries.label").alias("labels"),
                    F.flatten("entries.vector").alias("values"), *[F.col(f"entries.{c}").alias(c) for c in more]).drop("entries"))


def _sorted_lists(candidates: DataFrame, clusters: DataFrame, block: int) -> DataFrame:
    """For every cluster and block of candidates the shared list, sorted once."""
    blocks = max(1, -(-candidates.count() // block))
    packed = _packed(candidates, [F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")])

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for row in range(batch.num_rows):
                ids, labels = columns["ids"][row].values, columns["labels"][row].values
                vectors = _matrix(columns["values"], row, len(ids))
                bounds = most_possible(vectors.astype(np.float64), columns["centre"][row].values.to_numpy(), columns["widest"][row].as_py())
                order = np.argsort(-bounds, kind="stable")
                lists = [ids.take(pa.array(order)), labels.take(pa.array(order)), pa.array(vectors[order].ravel()), pa.array(bounds[order])]
                yield pa.RecordBatch.from_arrays(
                    [columns["dims"].slice(row, 1), columns["cluster"].slice(row, 1),
                     *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]],
                    names=["dims", "cluster", "list_ids", "list_labels", "list_values", "bounds"])

    label = candidates.schema["label"].dataType.simpleString()
    return saved(packed.join(clusters, "dims").select("dims", "cluster", "centre", "widest", "ids", "labels", "values")
                 .mapInArrow(arrange, f"dims int, cluster int, list_ids array<bigint>, list_labels array<{label}>, "
                                      "list_values array<bigint>, bounds array<double>"))


def _search(lists: DataFrame, anchors: DataFrame, k: int, same_label: bool, share: tuple[int, int]) -> DataFrame:
    """Each list's best candidates for every anchor, or for each of its ``limits``."""
    limited = "limits" in anchors.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for row in range(batch.num_rows):
                ids = columns["list_ids"][row].values.to_numpy()
                names, labels = np.unique(columns["list_labels"][row].values.to_numpy(zero_copy_only=False), return_inverse=True)
                places = {name: i for i, name in enumerate(names.tolist())}
                held = SharedList(ids, labels, _matrix(columns["list_values"], row, len(ids)), columns["bounds"][row].values.to_numpy())
                anchor_ids = columns["ids"][row].as_py()
                limits = columns["limits"][row].as_py() if limited else [None] * len(anchor_ids)
                out: list[tuple[np.ndarray, ...]] = []
                for i, label, vector, asked in zip(anchor_ids, columns["labels"][row].as_py(),
                                                   _matrix(columns["values"], row, len(anchor_ids)), limits):
                    allowed = ((labels == places.get(label, -1)) == same_label) & (ids != i)
                    wanted = sorted(set(asked)) if limited else None
                    for limit, (found, scores) in zip(wanted or [0], held.best(vector, allowed, k, wanted, share)):
                        out.append((np.full(len(found), i), np.full(len(found), limit), ids[found], scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                                                 names=["anchor_id", "limit", "id", "score"])

    return lists.join(anchors, ["dims", "cluster"]).mapInArrow(search, "anchor_id long, limit long, id long, score long")


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (4, 5),
                   clusters: int = 8, members: int = 1024, block: int = 8192, sample: int = 4096) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Both tables have ``id`` (long), ``label`` and ``vector`` (array of long);
    scores are inner products. An anchor's positives are the best ``positives``
    other vectors with its label. Negatives have another label, and score at
    most as much as the positive and at least ``share`` (a fraction) of that;
    the best ``negatives`` of them are returned. Ties go to the smaller id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. A positive without such negatives
    has no row.

    Rows without an id or label, and vectors that are null, empty or hold a null
    take no part. Of rows that repeat an id, the smallest vector counts. Vectors
    are compared with those of the same length. Other columns are ignored, and
    an empty table gives an empty result.

    Clusters with more than ``members`` anchors are split among tasks, and no
    task holds more than one such part and ``block`` candidates.
    """
    candidates = saved(_usable(vectors))
    assigned = saved(_assign(_usable(anchors), clusters, sample).withColumn("dims", F.size("vector")))
    found = assigned.groupBy("dims", "cluster").agg(F.first("centre").alias("centre"), F.max("angle").alias("widest"),
                                                    F.ceil(F.count(F.lit(1)) / members).alias("parts"))
    lists = _sorted_lists(candidates, found, block)
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    placed = assigned.join(found.select("dims", "cluster", "parts"), ["dims", "cluster"])
    matches = _search(lists, _packed(placed, ["dims", "cluster", part]), positives, True, share)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = saved(matches.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
                 .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    asked = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    near = _search(lists, _packed(placed.join(asked, "id"), ["dims", "cluster", part], "limits"), negatives, False, share)
    within = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "id")
    hardest = (near.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= negatives)
               .select("anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
                       F.col("score").alias("negative_score")))
    return (best.join(hardest, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
