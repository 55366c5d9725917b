"""Find near copies of texts by BagMinHash signatures of their word shingles.

A text is a bag: each run of five words with the number of times it occurs. The
similarity of two bags is their weighted Jaccard index, the overlap of the counts
divided by their union.

For a signature every shingle runs Poisson processes over time, one for each
interval of a doubling scale of counts ([0,1), [1,2), [2,4), ...). A point carries
a height within its interval and counts if the shingle occurs more often than
that. Each point falls into one of the signature's places, and the earliest point
of a place is its value, so two bags agree in a place with a probability equal to
their similarity. As only the earliest points matter, the processes stop at a
horizon by which every place is filled, and most shingles draw a single number.

Signatures are cut into bands, texts with an equal band meet in a bucket, and
every link is verified on the whole bags. In a bucket, members are compared with
one centre. Members that this leaves in different classes may still be linked. A
member is then described by its edits, the shingles in which it differs from the
centre. Two members of which one isn't linked to the centre are only as similar as
a link asks for if they have many edits in common, so a pair is compared only if it
shares one of its rarest edits. No link in a bucket is lost by that, and a bucket of
thousands of near copies takes about one comparison per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import broadcast_if_small, saved
from ledgerline.llm.shingles import WordHasher, mix, shingle_hashes

TWO_64 = float(1 << 64)


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes.astype(np.float64) + 1.0) / (TWO_64 + 2048.0)


class BagMinHash:
    """Signatures with ``places`` values for bags of hashed elements."""

    def __init__(self, places: int) -> None:
        self.places = places

    def signature(self, elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``elements``: distinct 64-bit hashes, ``counts``: how often each occurs. The bag isn't empty."""
        horizon = (math.log(self.places) + 3.0) / float(counts.sum())
        while True:
            found = [self._points(elements, counts, level, horizon) for level in range(int(counts.max() - 1).bit_length() + 1)]
            times, places, points = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(-times, kind="stable")
            signature, filled = np.zeros(self.places, dtype=np.uint64), np.zeros(self.places, dtype=bool)
            signature[places[order]] = points[order]
            filled[places] = True
            if filled.all():
                return signature
            horizon *= 2

    def _points(self, elements: np.ndarray, counts: np.ndarray, level: int, horizon: float) -> tuple:
        """Points up to the horizon of one interval's processes: times, places, identities."""
        low, width = (1 << level >> 1), max(1, 1 << level >> 1)
        inside = counts > low
        keys, heights = mix(elements[inside] ^ np.uint64((level * 0xD6E8FEB86659FD93) % (1 << 64))), counts[inside]
        clocks, step, rate = np.zeros(len(keys)), 0, float(self.places * width)
        out: list[tuple] = []
        ahead = max(1, math.ceil(rate * horizon * 1.25))
        if ahead == 1:
            # Most shingles have no point before the horizon, which their first number tells.
            early = mix(keys + np.uint64(1)) >= np.uint64(min(TWO_64 * math.exp(-rate * horizon), TWO_64 - 2048.0))
            keys, heights, clocks = keys[early], heights[early], clocks[early]
        while len(keys):
            points = mix(keys[:, None] + np.arange(step + 1, step + ahead + 1, dtype=np.uint64))
            times = clocks[:, None] + np.cumsum(-np.log(_uniform(points)), axis=1) / rate
            draws = mix(points)
            places = (draws >> np.uint64(32)) % np.uint64(self.places)
            height = low + width * ((draws & np.uint64(0xFFFFFFFF)).astype(np.float64) / (1 << 32))
            counted = (times <= horizon) & (height < heights[:, None])
            out.append((times[counted], places[counted].astype(np.int64), points[counted]))
            more = times[:, -1] <= horizon
            keys, heights, clocks, step = keys[more], heights[more], times[more, -1], step + ahead
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0), np.empty(0, np.int64), np.empty(0, np.uint64))


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard index of two bags (sorted distinct elements, counts)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = int(np.minimum(a[1][i], b[1][j]).sum())
    union = int(a[1].sum() + b[1].sum()) - both
    return both / union if union else 1.0


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per row: id, a key of its word sequence, and one hash per band (none for an empty text)."""
    bags = BagMinHash(bands * rows)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt, hasher = mix(np.arange(bands, dtype=np.uint64)), WordHasher()
        for batch in batches:
            hashes, ends = hasher.words(batch.column(1))
            keys, found = [], []
            for start, end in zip(ends[:-1], ends[1:]):
                text = hashes[start:end]
                spots = mix(np.arange(len(text), dtype=np.uint64))
                keys.append(np.array([len(text), (text * (spots | np.uint64(1))).sum(dtype=np.uint64),
                                      mix(text ^ spots).sum(dtype=np.uint64)], dtype=np.uint64).tobytes())
                if not len(text):
                    found.append([])
                    continue
                signature = bags.signature(*np.unique(shingle_hashes(text, words), return_counts=True)).reshape(bands, rows)
                band = salt
                for i in range(rows):
                    band = mix(band ^ signature[:, i])
                found.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["id", "text_key", "bands"])

    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows_in.mapInArrow(sketch, f"id {rows_in.schema['id'].dataType.simpleString()}, text_key binary, bands array<long>")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))


def _similarities(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Similarity of each pair (``a``, ``b``) of nodes, from their whole texts (``node``, ``text``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, bag, hasher = None, None, WordHasher()
        for batch in batches:
            found = []
            (left, left_ends), (right, right_ends) = hasher.words(batch.column(2)), hasher.words(batch.column(3))
            for i, b in enumerate(batch.column(1).to_pylist()):
                if b != last:
                    last, bag = b, np.unique(shingle_hashes(right[right_ends[i]:right_ends[i + 1]], words), return_counts=True)
                own = np.unique(shingle_hashes(left[left_ends[i]:left_ends[i + 1]], words), return_counts=True)
                found.append(bag_similarity(own, bag))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                             names=["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    return _with_texts(pairs, texts).mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def _occurrences(shingles: np.ndarray) -> np.ndarray:
    """A bag as a set: the first, second, ... occurrence of a shingle are elements of their own."""
    found, counts = np.unique(shingles, return_counts=True)
    nth = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(mix(np.repeat(found, counts) ^ mix(nth.astype(np.uint64))))


def _edits(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """What tells each text ``a`` from its centre ``b``: ``edits`` (elements that only one of them has), and both sizes.

    Equal edits of two texts are equal numbers only if they have the centre's text in common.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            (left, left_ends), (right, right_ends) = hasher.words(batch.column(2)), hasher.words(batch.column(3))
            edits, sizes = [], []
            for i in range(batch.num_rows):
                own, centre = (_occurrences(shingle_hashes(h[ends[i]:ends[i + 1]], words)) for h, ends in ((left, left_ends), (right, right_ends)))
                edits.append(mix(np.setxor1d(own, centre, assume_unique=True) ^ mix(centre).sum(dtype=np.uint64)).view(np.int64))
                sizes.append((len(own), len(centre)))
            own, centre = zip(*sizes) if sizes else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(edits, pa.list_(pa.int64())), pa.array(own, pa.int64()), pa.array(centre, pa.int64())],
                                             names=["node", "edits", "size", "centre_size"])

    kind = pairs.schema["a"].dataType.simpleString()
    return _with_texts(pairs, texts).mapInArrow(compare, f"node {kind}, edits array<long>, size long, centre_size long")


def _pairs_by_edits(edits: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) of texts with different ``label`` that can be linked, given their edits of a centre.

    With s and d for a text's numbers of elements and edits, a link of two texts needs
    at least (d1 - r * s1 + d2 - r * s2) / 2 common edits, where r = (1 - threshold) / (1 + threshold).
    Texts put their edits in one order, the rarest first. The first edit that two texts have in
    common tells how many more there can be: those that follow it in the shorter list.
    """
    ratio = (1 - threshold) / (1 + threshold)
    listed = saved(edits.withColumn("version", F.monotonically_increasing_id())
                   .select("version", "node", "label", (F.size("edits") - ratio * F.col("size")).alias("far"),
                           (ratio * F.col("centre_size")).alias("reach"), F.explode("edits").alias("edit")))
    common = listed.groupBy("edit").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    order = Window.partitionBy("version").orderBy("texts", "edit").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = listed.join(common, "edit").withColumn("following", F.count(F.lit(1)).over(order)).drop("texts")
    slack = 1e-6
    # One text of each pair isn't linked to the centre: that with more edits for its size.
    ranked = saved(ranked.filter(F.col("following") >= (F.col("far") - F.col("reach")) / 2 - slack))
    near = ranked.filter(F.col("following") >= F.greatest("far", (F.col("far") + F.col("reach")) / 2) - slack)
    apart = ranked.filter(F.col("far") > F.col("reach") - slack).select("edit", *[F.col(c).alias(f"{c}_b") for c in ("node", "label", "far", "following")])
    return (near.join(apart, "edit")
            .filter((F.col("label") != F.col("label_b")) & (F.col("far") <= F.col("far_b"))
                    & (F.least("following", "following_b") >= (F.col("far") + F.col("far_b")) / 2 - slack))
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """The class (smallest member) of every node that has a link. ``links``: ``a``, ``b``."""
    edges = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = saved(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # A label is a node too, and may know a smaller one by now.
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = saved(closer.join(jump, "next", "left").select("node", "label", F.least("next", "beyond").alias("next")))
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.filter("label != next").isEmpty():
            return labels


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, words: int = 5,
                bands: int = 26, rows: int = 5) -> DataFrame:
    """One row per input row: the id, ``class_id``, ``class_size`` and ``kept``.

    Rows are in one class if links of similarity ``threshold`` or more connect
    them; ``class_id`` is the smallest id in the class, and that row is kept.
    Words are separated by white space and compared as they are written.

    A text of fewer than five words is one shingle. Null and empty texts have
    no words and form one class. Rows that repeat an id are one document, of
    the texts that the id has. Rows without an id get class null and are kept.
    An empty table gives an empty result; other columns are ignored.

    With 26 bands of 5 values, two texts of similarity 0.8 miss each other
    with a probability of 3 in 100,000, and more similar ones less often.
    """
    sketches = saved(_sketches(docs, id_col, text_col, words, bands, rows))
    known = sketches.filter("id IS NOT NULL")
    # Texts with the same words are one node, named by the smallest id.
    nodes = known.groupBy("text_key").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    in_bucket = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = saved(in_bucket.join(shared, "bucket"))
    # The centre is the member that meets the most others: of a text and its edited copies, the text itself.
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    centres = (members.join(reach, "node").groupBy("bucket")
               .agg(F.min(F.struct((-F.col("reach")).alias("order"), F.col("node"))).alias("best"))
               .select("bucket", F.col("best.node").alias("centre")))
    placed = saved(members.drop("size").join(centres, "bucket"))
    wanted = broadcast_if_small(saved(members.select("node").distinct()))
    texts = (docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
             .join(wanted, "node", "left_semi"))
    first_pairs = placed.filter("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    checked = saved(_similarities(first_pairs, texts, words).groupBy("a", "b").agg(F.max("similarity").alias("similarity")))
    links = checked.filter(F.col("similarity") >= threshold)
    labels = connected(links)
    # What is left: members around one centre in different classes.
    apart = saved(first_pairs.join(labels.withColumnRenamed("node", "a"), "a", "left").withColumn("label", F.coalesce("label", "a")))
    mixed = apart.groupBy("b").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("b")
    edits = _edits(apart.join(mixed, "b").select("a", "b"), texts, words)
    second_pairs = saved(_pairs_by_edits(edits.join(apart.select(F.col("a").alias("node"), "label").distinct(), "node"), threshold))
    more = saved(_similarities(second_pairs, texts, words).filter(F.col("similarity") >= threshold).select("a", "b").distinct())
    if not more.isEmpty():
        labels = connected(links.select("a", "b").union(more))
    # Every node's class, then every row's, through the key of its words; an id with several texts joins their classes.
    named = known.select("id", "text_key").join(nodes.select("text_key", "node"), "text_key")
    classes = (named.join(labels, "node", "left").groupBy("id").agg(F.min(F.coalesce("label", "node")).alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    result = sketches.select("id").join(classes, "id", "left").join(sizes, "class_id", "left")
    return result.select(F.col("id").alias(id_col), "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"),
                         F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The input without near copies: the kept row of each class, with all columns."""
    dropped = saved(near_copies(docs, id_col, text_col, **settings).filter("NOT kept").select(id_col).distinct())
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
