"""Score texts by the difference of two language models' losses.

A target model learns from texts of the wanted kind, a background model from the
whole corpus. Both are bigram models over all words of the corpus and are smoothed
alike; the background counts are scaled to the size of the target's, so neither gains
from having seen more. A text whose words cost the target model less than the
background model is closer to the target than the corpus is.

The models grow with the corpus, so no process holds them. Pairs of two frequent words
are counted in a small table that every task has. Every other pair has a rarer word,
and goes with its text's number to the group that this word belongs to. There both
models' counts of the word and its pairs come together, and give the pair's loss. What a
group's pairs cost goes back to the batch of texts that they came from. How many words are
called frequent, and how large groups and batches are, changes the memory of a task, not the result.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import kept_on_worker
from ledgerline.llm.common import batches_by_size, saved, small_batches, text_or_empty

# What stands before the first word of a text and after its last.
BOUNDARY = 0
# Words of the corpus for each group of rarer words.
GROUP_WORDS = 500_000
# How many times more a bigram's second word counts as seen after the first.
STRENGTH = 50.0
# Bytes of text whose words are looked at together.
TEXT_BYTES = 3 << 20
# Packed columns: pairs on their way to the groups, and what they cost on their way back.
PAIRS = {"word": np.uint64, "other": np.uint64, "text": np.int32, "n": np.int32}
COSTS = {"text": np.int32, "target": np.float32, "background": np.float32}
# A text, by its batch and its place there, with what its frequent words cost.
TEXT = ["batch", "place", "id", "n_words", "target_loss", "background_loss"]


class WordNumbers(dict):
    """A number for each word: frequent ones from 1 on, then the others as they come, with a 64-bit digest each."""

    KEPT = 200_000

    def __init__(self, frequent: list[str]) -> None:
        super().__init__()
        self.frequent, self.other = frequent, 1 + len(frequent)
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.update(zip(self.frequent, range(1, self.other)))
        # Frequent words and the boundary are known by their numbers everywhere.
        self.digests = array("Q", range(self.other))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.digests)
        self.digests.append(int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little"))
        return number

    def pairs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of each pair in all texts, boundaries included, and how many words each text has."""
        if len(self) > self.KEPT:
            self._restart()
        each = [np.fromiter(chain(map(self.__getitem__, t.lower().split()), (BOUNDARY,)), dtype=np.int64) for t in texts]
        row = np.concatenate([np.zeros(1, dtype=np.int64), *(e for e in each if len(e) > 1)])
        return row[:-1], row[1:], np.array([len(e) - 1 for e in each], dtype=np.int64)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word, in lower case, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in chain(small_batches(batches), (None,)):
            for text in batch.column(0).to_pylist() if batch else ():
                found.update(text.lower().split())
            if batch is None or len(found) > WordNumbers.KEPT:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                 names=["word", "n"])
                found.clear()

    return (docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def count_frequent(docs: DataFrame, shared: Broadcast, size: int, text_col: str = "text") -> np.ndarray:
    """How often each frequent word follows each other one: a square table, whose last row and column are all other words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = kept_on_worker(shared, WordNumbers)
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches_by_size(batches, "text", TEXT_BYTES):
            first, second, _ = numbers.pairs(batch.column(0).to_pylist())
            total += np.bincount(np.minimum(first, size - 1) * size + np.minimum(second, size - 1), minlength=size * size)
        cells = np.flatnonzero(total)
        for at in range(0, len(cells), 100_000):
            part = cells[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["cell", "n"])

    counted = (docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "cell long, n long")
               .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(size * size)
    table[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return table.reshape(size, size)


class Model:
    """Losses in nats from counts, which are scaled to ``total`` words.

    A bigram's probability is drawn towards that of its second word, and each
    of the ``words`` words counts one occurrence more than it has. A bigram's
    loss is the sum of ``before`` for its first word and ``pair``.
    """

    def __init__(self, counts: np.ndarray, total: float, words: int) -> None:
        self.scale = total / counts.sum() if counts.sum() else 0.0
        self.all = self.scale * counts.sum() + words
        self.single = counts.sum(axis=0)
        # Parts that depend on a rarer word are left at 0 here.
        self.frequent = np.zeros(counts.shape, dtype=np.float32)
        self.frequent[:-1, :-1] = self.pair(counts[:-1, :-1], self.single[:-1])
        self.frequent[:-1] += self.before(self.single[:-1, None])

    def before(self, count: np.ndarray) -> np.ndarray:
        return np.log(self.scale * count + STRENGTH)

    def pair(self, count: np.ndarray, second: np.ndarray) -> np.ndarray:
        return -np.log(self.scale * count + STRENGTH * (self.scale * second + 1.0) / self.all)


def rare_pairs(numbers: WordNumbers, first: np.ndarray, second: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs with a rarer word, once per text: this word's digest, the other word's, the text and the count.

    The rarer word is the second one if both are. If only the first is, the
    other's number is raised by the number of frequent words and one.
    """
    rare = np.maximum(first, second) >= numbers.other
    first, second, text = first[rare], second[rare], text[rare]
    by_second, size, texts = second >= numbers.other, len(numbers.digests) + numbers.other, int(text.max(initial=0)) + 1
    word, other = np.where(by_second, second, first), np.where(by_second, first, second + len(numbers.digests))
    cells, counts = np.unique((word * size + other) * texts + text, return_counts=True)
    pairs, text = np.divmod(cells, texts)
    word, other = np.divmod(pairs, size)
    digests = np.array(numbers.digests, dtype=np.uint64)
    known = np.concatenate([digests, np.arange(numbers.other, 2 * numbers.other, dtype=np.uint64)])
    return digests[word], known[other], text.astype(np.int32), counts.astype(np.int32)


def rare_losses(models: list[Model], word: np.ndarray, other: np.ndarray, counts: list[np.ndarray]) -> list[np.ndarray]:
    """Each model's loss of every pair from ``rare_pairs``, given all pairs of these words and their counts in its texts."""
    order = np.lexsort((other, word))
    word, other = word[order], other[order]
    new_word, new_pair = np.ones((2, len(order)), dtype=bool)
    new_word[1:] = word[1:] != word[:-1]
    new_pair[1:] = new_word[1:] | (other[1:] != other[:-1])
    words, pairs = np.cumsum(new_word) - 1, np.cumsum(new_pair) - 1
    frequent = len(models[0].single) - 1
    by_second = (other < frequent) | (other >= 2 * frequent)
    known = np.where(by_second, 0, other - np.uint64(frequent)).astype(np.int64)
    losses = []
    for model, count in zip(models, counts):
        count = count[order]
        single = np.bincount(words, count * by_second)[words]
        found = model.pair(np.bincount(pairs, count)[pairs], np.where(by_second, single, model.single[known]))
        # Every occurrence of a word comes second once and first once, so its part as a first word is added here.
        found += np.where(by_second, model.before(single), 0.0)
        losses.append(np.empty(len(order)))
        losses[-1][order] = found
    return losses


def pack(columns: Iterable[np.ndarray], starts: np.ndarray) -> list[pa.Array]:
    """One binary value for each stretch of every column."""
    return [pa.array([x.tobytes() for x in np.split(column, starts[1:])][:len(starts)], pa.binary()) for column in columns]


def unpack(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in kinds.items()]


def score_domain(docs: DataFrame, target: DataFrame, frequent: int = 1500, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_words``, ``target_loss``, ``background_loss`` and ``difference``.

    Losses are means in nats over the words and the end of a text;
    ``difference`` is the target's minus the background's, so lower means
    closer to the target. ``target`` holds texts of the wanted kind, in a column
    of the same name. The ``frequent`` most frequent words are counted apart,
    for speed only.

    Null and empty texts have no words, and 0 for all losses. Without any
    target text all differences are 0. Repeated rows count as often as they
    occur. An empty table gives an empty result; other columns are ignored.
    """
    words = saved(count_words(docs, text_col))
    known = [r.word for r in words.orderBy(F.desc("n"), "word").limit(frequent).collect()]
    context, size = docs.sparkSession.sparkContext, 2 + len(known)
    # One broadcast for all steps, so that each worker keeps one set of numbers.
    shared = context.broadcast({"data": known})
    wanted, corpus = (count_frequent(df, shared, size, text_col) for df in (target, docs))
    distinct, groups = words.count() + 1, 1 + int(corpus.sum()) // GROUP_WORDS
    models = context.broadcast([Model(counts, wanted.sum(), distinct) for counts in (wanted, corpus)])

    def deal(batches: Iterator[pa.RecordBatch], is_target: bool) -> Iterator[pa.RecordBatch]:
        """Pairs with a rarer word, packed by group, and a row per text to score with what frequent words cost."""
        numbers = kept_on_worker(shared, WordNumbers)
        at = TaskContext.get().partitionId() << 33
        for batch in batches_by_size(batches, "text", TEXT_BYTES):
            first, second, lengths = numbers.pairs(batch.column(1).to_pylist())
            places = np.arange(len(lengths), dtype=np.int32)
            text = np.repeat(places, lengths + (lengths > 0))
            found = rare_pairs(numbers, first, second, text * (not is_target))
            part = (found[0] % np.uint64(groups)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            none = [pa.nulls(len(parts), kind) for kind in (pa.int32(), batch.column(0).type, pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), is_target)), *pack((x[order] for x in found), starts),
                                              pa.array(np.full(len(parts), at)), *none], names=["part", "wanted", *PAIRS, *TEXT])
            if not is_target:
                cells = np.minimum(first, size - 1) * size + np.minimum(second, size - 1)
                sums = [pa.array(np.bincount(text, m.frequent.ravel()[cells], len(lengths))) for m in models.value]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(((at % groups + places) % groups).astype(np.int32)), pa.array(np.full(len(places), False)),
                     *[pa.nulls(len(places), pa.binary())] * len(PAIRS), pa.array(np.full(len(places), at)), pa.array(places),
                     batch.column(0), pa.array(lengths), *sums], names=["part", "wanted", *PAIRS, *TEXT])
            at += len(lengths)

    def add_rare(group: pa.Table) -> pa.Table:
        """The rows of texts as they are, and per batch of texts what its pairs in this group cost, packed."""
        texts, packed = group.filter(pc.is_null(group["word"])), group.filter(pc.is_valid(group["word"]))
        word, other, text, n = unpack(packed, PAIRS)
        sizes = pc.binary_length(packed["n"]).to_numpy() // n.itemsize
        is_target = np.repeat(packed["wanted"].to_numpy(), sizes)
        losses = rare_losses(models.value, word, other, [n * is_target, n * ~is_target])
        rows = np.repeat(np.arange(len(sizes)) << 32, sizes) + text
        keys, at = np.unique(rows[~is_target], return_inverse=True)
        sums = [np.bincount(at, (loss * n)[~is_target], len(keys)).astype(np.float32) for loss in losses]
        rows, starts = np.unique(keys >> 32, return_index=True)
        costs = pack([(keys & 0xFFFFFFFF).astype(np.int32), *sums], starts)
        none = [pa.nulls(len(rows), texts.schema.field(name).type) for name in TEXT[1:]]
        costly = pa.Table.from_arrays([*costs, packed["batch"].take(pa.array(rows)), *none], names=[*COSTS, *TEXT])
        plain = [pa.nulls(len(texts), pa.binary())] * len(COSTS)
        return pa.concat_tables([costly, pa.Table.from_arrays([*plain, *(texts[name] for name in TEXT)], names=costly.column_names)])

    def add_up(group: pa.Table) -> pa.Table:
        """The mean losses of a batch of texts, from what all groups say."""
        texts = group.filter(pc.is_valid(group["place"]))
        text, *costs = unpack(group.filter(pc.is_valid(group["text"])), COSTS)
        places, n_words = texts["place"].to_numpy(), texts["n_words"].to_numpy()
        # Texts without words have a sum of 0.
        means = [(texts[name].to_numpy() + np.bincount(text, cost, len(texts))[places]) / (n_words + 1) for name, cost in zip(TEXT[-2:], costs)]
        return pa.Table.from_arrays([texts["id"], texts["n_words"], *map(pa.array, (*means, means[0] - means[1]))],
                                    names=["id", "n_words", "target_loss", "background_loss", "difference"])

    kind = docs.schema[id_col].dataType.simpleString()
    losses = "n_words long, target_loss double, background_loss double"
    row = f"batch long, place int, id {kind}, {losses}"
    dealt = [df.select(F.lit(None).cast(kind).alias("id") if is_target else F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
             .mapInArrow(partial(deal, is_target=is_target), f"part int, wanted boolean, word binary, other binary, text binary, n binary, {row}")
             for df, is_target in ((target, True), (docs, False))]
    return (dealt[0].union(dealt[1]).groupBy("part").applyInArrow(add_rare, f"text binary, target binary, background binary, {row}")
            .groupBy("batch").applyInArrow(add_up, f"id {kind}, {losses}, difference double").withColumnRenamed("id", id_col))
