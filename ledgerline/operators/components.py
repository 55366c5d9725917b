"""Connected components of a graph whose nodes may have any number of links.

The links are replaced by shorter ones until each node links straight to the smallest
node of its component. A round has two steps: every node passes its larger neighbours on to
its smallest one, then its smaller neighbours. Long chains halve with each round, and a node
with very many links only ever passes on links, so nothing is compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import written


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Adds the smallest neighbour (``root``) of each node ``a``. Stored first, so that a join with a busy node can be split."""
    smallest = written(neighbours.groupBy("a").agg(F.min("b").alias("root")))
    return neighbours.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` of each linked node's component, as ``root``. ``links``: ``a`` and ``b``, in any order.

    Links with a null end and links of a node with itself count for nothing.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def larger_first(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()

    edges = written(larger_first(links.filter("a IS NOT NULL AND b IS NOT NULL")))
    state = None
    while True:
        # Larger neighbours go to the smallest node around, which may be the node itself.
        wide = _to_smallest(both_ways(edges)).select(F.col("b").alias("a"), F.least("a", "root").alias("b"), F.col("a").alias("via"))
        edges = written(wide.filter("a > via").select("a", "b").distinct())
        # Smaller neighbours, and the node, go to the smallest one.
        narrow = _to_smallest(edges)
        edges = written(narrow.select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .unionByName(narrow.select("a", F.col("root").alias("b"))).filter("a != b").distinct())
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
