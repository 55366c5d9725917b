"""Mix sources to target weights by hierarchical token budgets.

A tree of categories (for instance domain, language, source) shares out a token
budget from the root down, in proportion to the weights of siblings. A subtree
that has fewer tokens than its share gives the shortage to its siblings, in
proportion to their weights; only what all siblings together can't take goes to
the level above. Each leaf then takes whole epochs of its documents, and from
one more epoch, shuffled by a seed, the longest prefix within its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import broadcast_if_small, saved, text_or_empty

# A leaf's shuffled epoch is cut into 4096 slices; only the slice in which its budget ends is sorted.
SLICE_SHIFT = 51
LAST_POSITION = (1 << 63) - 1


def count_words(text_col: str = "text") -> Column:
    """Tokens of a text for budgeting: runs of non-blank characters. A null text has none."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"\S+")).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    """Weight of a row's category at one level; unlisted categories have the weight under ``"*"``, or 1."""
    found = F.lit(float(weights.get("*", 1.0)))
    for name, weight in weights.items():
        if weight < 0:
            raise ValueError(f"negative weight for {name}")
        if name != "*":
            found = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(found)
    return found


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children, none above its ``capacity``.

    Children are filled in order of capacity per weight. One that its share
    fills up takes its capacity; the others split what is left by weight.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy("fill", "node")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (children
            .withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(0.0)))
            .withColumn("rate", F.when(F.col("weight") > 0, F.greatest(rate, F.lit(0.0))))
            .withColumn("common", F.first(F.when(F.col("fill") > F.col("rate"), F.col("rate")), ignorenulls=True).over(whole))
            .withColumn("share", F.when(F.col("common").isNull() | (F.col("fill") <= F.col("common")), F.col("capacity"))
                        .otherwise(F.col("common") * F.col("weight")))
            .drop("fill", "rate", "common", "budget"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 total_tokens: float, max_epochs: int) -> DataFrame:
    """Token budget (``budget``) of every leaf. ``leaves``: one row per leaf with its ``tokens``."""
    # Categories may be null; joins and windows use their place in the tree instead.
    path = F.lit("")
    known = leaves
    for i, level in enumerate(levels):
        path = F.concat(path, F.coalesce(F.concat(F.length(level).cast("string"), F.lit(":"), F.col(level)), F.lit("-")), F.lit("/"))
        known = known.withColumn(f"path{i}", path).withColumn(f"weight{i}", _weight(level, weights.get(level, {})))
    wanted = F.least(*[F.col(f"weight{i}") for i in range(len(levels))], F.lit(1.0)) > 0
    known = saved(known.withColumn("capacity", F.when(wanted, F.col("tokens").cast("double") * max_epochs).otherwise(F.lit(0.0))))
    shares = None
    for i in range(len(levels)):
        parent = [f"path{i - 1}"] if i else []
        nodes = (known.groupBy(*parent, F.col(f"path{i}").alias("node"))
                 .agg(F.sum("capacity").alias("capacity"), F.first(f"weight{i}").alias("weight")))
        nodes = nodes.join(shares, parent) if i else nodes.withColumn("budget", F.lit(float(total_tokens)))
        shares = share_out(nodes, parent).select(F.col("node").alias(f"path{i}"), F.col("share").alias("budget"))
    return known.join(shares, f"path{len(levels) - 1}").select(*levels, "tokens", "budget", F.col(f"path{len(levels) - 1}").alias("leaf"))


def _position(seed: int, epoch: Column, id_col: Column) -> Column:
    """A row's place in its leaf's shuffled epoch, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, id_col), 1)


def plan_mix(units: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total_tokens: float | None = None,
             share: float = 1.0, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """What every leaf takes: ``epochs`` whole passes, and of one more those rows up to position ``cutoff``.

    ``units``: rows with ``id``, ``tokens`` and the columns of ``levels``,
    stored already. The budget is ``total_tokens``, or ``share`` of all tokens.
    """
    leaves = saved(units.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    if total_tokens is None:
        total_tokens = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    # A millionth of a token keeps a full leaf full after rounding.
    epochs = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-6) / F.col("tokens"))).otherwise(F.lit(0))
    budgets = saved(leaf_budgets(leaves, levels, weights, total_tokens, max_epochs)
                    .withColumn("epochs", epochs.cast("int"))
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                    .drop("tokens"))
    placed = (_with_leaf(units, budgets, levels)
              .withColumn("position", _position(seed, F.col("epochs"), F.col("id")))
              .withColumn("slice", F.shiftright("position", SLICE_SHIFT)))
    upto = Window.partitionBy("leaf").orderBy("slice")
    slices = (placed.groupBy("leaf", "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("n").over(upto) - F.col("n")))
    # The first slice that doesn't fit as a whole holds the end of the prefix.
    ends = saved(slices.filter(F.col("before") + F.col("n") > F.col("rest") + 1e-6)
                 .groupBy("leaf").agg(F.min(F.struct("slice", "before")).alias("end")))
    edge = (placed.join(broadcast_if_small(ends), "leaf").filter("slice = end.slice")
            .withColumn("used", F.col("end.before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("position")))
            .filter(F.col("used") <= F.col("rest") + 1e-6)
            .groupBy("leaf").agg(F.max("position").alias("last")))
    start = F.shiftleft(F.col("end.slice"), SLICE_SHIFT) - 1
    cutoffs = ends.join(edge, "leaf", "left").select("leaf", F.coalesce("last", start).alias("cutoff"))
    return saved(budgets.join(cutoffs, "leaf", "left")
                 .withColumn("cutoff", F.coalesce("cutoff", F.lit(LAST_POSITION)))
                 .select(*levels, "leaf", "budget", "epochs", "cutoff"))


def _with_leaf(rows: DataFrame, leaves: DataFrame, levels: list[str]) -> DataFrame:
    """Join rows with their leaf on the categories, where null equals null."""
    renamed = leaves.select(*[F.col(level).alias(f"__{level}") for level in levels],
                            *[c for c in leaves.columns if c not in levels])
    same = F.lit(True)
    for level in levels:
        same = same & F.col(level).eqNullSafe(F.col(f"__{level}"))
    return rows.join(broadcast_if_small(renamed), same).drop(*[f"__{level}" for level in levels])


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                total_tokens: float | None = None, share: float = 1.0, max_epochs: int = 1, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The selected rows with all their columns and ``mix_copies``, how often each is to be used.

    ``levels`` names the levels of the tree, from the root, with the column
    that gives a row's category. ``weights`` holds the weights of categories
    by level; ``"*"`` stands for unlisted ones, which otherwise weigh 1.

    A null category is a category of its own, with the weight of unlisted ones.
    Weight 0 leaves a category out. Null and empty texts have no tokens: they
    cost nothing and are taken while their place in the epoch lies within the
    prefix. Rows that repeat an id are taken or left together. A prefix never
    exceeds the budget, so a leaf may stay below it by up to one text. An empty
    table gives an empty result.
    """
    names = [f"__level_{name}" for name in levels]
    labelled = docs.select("*", *[c.cast("string").alias(n) for n, c in zip(names, levels.values(), strict=True)])
    units = saved(labelled.select(F.col(id_col).alias("id"), count_words(text_col).alias("tokens"), *names))
    plan = plan_mix(units, names, {f"__level_{k}": v for k, v in weights.items()}, total_tokens, share, max_epochs, seed)
    plan = plan.select(*names, F.col("epochs").alias("__epochs"), F.col("cutoff").alias("__cutoff"))
    inside = _position(seed, F.col("__epochs"), F.col(id_col)) <= F.col("__cutoff")
    # Full leaves have used up their epochs; the last position then belongs to no further one.
    more = F.when((F.col("__epochs") < max_epochs) & inside, 1).otherwise(0)
    return (_with_leaf(labelled, plan, names).withColumn("mix_copies", F.col("__epochs") + more)
            .filter("mix_copies > 0").drop(*names, "__epochs", "__cutoff"))
