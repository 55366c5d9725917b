"""Remove passages that an earlier document holds already.

Every run of 50 words is a window, and a word goes if a window that covers it also stands
in a document with a smaller id. To find these windows:

1. Each window picks one of its phrases of 12 words, by the phrases' hashes alone, so equal
   windows pick the same one. About one phrase in twenty is picked at all. Those that
   several documents picked recur.
2. Documents with recurring phrases pass in runs of bounded size. Each run's phrases are
   compiled into an Aho-Corasick automaton, which finds every place where they occur in the
   run. A word is a code of three letters there.
3. Neighbouring windows that picked the same occurrence form a stretch. Where a whole stretch
   stands in an earlier document, all its windows go. Only at the edges of a passage, where
   a phrase lies in several different stretches, are single windows compared.

Nothing is compared in pairs, and no automaton grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import small_batches
from ledgerline.llm.shingles import WordHasher, mix
from ledgerline.settings import written

# A word's code: three letters of 32 kinds. The first comes from an alphabet of its own, which tells where words begin.
CODE_LETTERS, CODE_BITS = 3, 5
# Compressed text that one automaton covers.
RUN_BYTES = 1 << 22


def picked_phrases(phrases: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Where each window's picked phrase starts: the first one with the least hash."""
    lowest = phrases & np.uint64(0xFFFFFFFF << 32) | np.arange(len(phrases), dtype=np.uint64)
    held, width = window - phrase + 1, 1
    while 2 * width <= held:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < held:
        lowest = np.minimum(lowest[:width - held], lowest[held - width:])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Windows:
    """All windows of a batch of texts."""

    def __init__(self, texts: pa.Array, hasher: WordHasher, window: int, phrase: int) -> None:
        self.words, self.ends = hasher.words(texts)
        self.phrase = phrase
        self.down = hasher.down
        self.sums = np.zeros(len(self.words) + 1, dtype=np.uint64)
        np.cumsum(self.words * hasher.up[:len(self.words)], out=self.sums[1:])
        starts = np.arange(max(len(self.words) - window + 1, 0))
        last = np.repeat(self.ends[1:], np.diff(self.ends))[:len(starts)]
        # Windows don't run from one text into the next.
        self.starts = starts[starts + window <= last]
        self.picked = self.starts
        if len(starts):
            begins = np.arange(len(self.words) - phrase + 1)
            self.picked = picked_phrases(self.hashes(begins, begins + phrase), window, phrase)[self.starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words from each start up to its end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right") - 1

    def letters(self) -> str:
        """The codes of all words, one after the other."""
        codes = np.empty((len(self.words), CODE_LETTERS), dtype=np.uint8)
        for i in range(CODE_LETTERS):
            codes[:, i] = (self.words >> np.uint64(CODE_BITS * i)) & np.uint64((1 << CODE_BITS) - 1)
        codes[:, 0] += 1 << CODE_BITS
        return (codes + 64).tobytes().decode("latin-1")

    def occurrences(self, known: np.ndarray) -> np.ndarray:
        """Marks every word at which one of the phrases that start at ``known`` occurs."""
        letters, size = self.letters(), self.phrase * CODE_LETTERS
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in known.tolist():
            automaton.add_word(letters[at * CODE_LETTERS:at * CODE_LETTERS + size])
        automaton.make_automaton()
        found = np.zeros(len(self.words), dtype=bool)
        ends = [end for start, until in zip(self.ends[:-1].tolist(), self.ends[1:].tolist())
                for end, _ in automaton.iter(letters, start * CODE_LETTERS, until * CODE_LETTERS)]
        found[(np.array(ends, dtype=np.int64) + 1) // CODE_LETTERS - self.phrase] = True
        return found


def _recurring_phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """For every text with phrases that several documents picked, where these start (``known``)."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            windows = Windows(batch.column("text"), hasher, window, phrase)
            places = np.unique(windows.picked)
            text = windows.text_of(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.hashes(places, places + phrase).view(np.int64)), batch.column("id").take(pa.array(text)),
                 batch.column("version").take(pa.array(text)), pa.array((places - windows.ends[text]).astype(np.int32))],
                names=["phrase", "id", "version", "start"])

    kind = docs.schema["id"].dataType.simpleString()
    picked = docs.mapInArrow(pick, f"phrase long, id {kind}, version int, start int")
    # Stored before it is joined, as here and below only then Spark splits a phrase that very many texts hold.
    recurring = written(picked.groupBy("phrase").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("phrase"))
    return picked.join(recurring, "phrase", "left_semi").groupBy("id", "version").agg(F.collect_set("start").alias("known"))


def _stretches(texts: DataFrame, phrases: DataFrame, window: int, phrase: int) -> DataFrame:
    """Stretches of windows around recurring phrases.

    Columns: hashes of the picked ``phrase`` and of the whole stretch (``content``), which together
    identify its text, the document, the first word, the number of windows and a hash of each.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for run in _runs(small_batches(batches), RUN_BYTES):
            windows = Windows(_unpacked(run), hasher, window, phrase)
            known = run.column("known")
            starts = np.asarray(known.values)[known.offsets[0].as_py():known.offsets[-1].as_py()]
            found = windows.occurrences(starts + np.repeat(windows.ends[:-1], np.diff(np.asarray(known.offsets))))
            chosen = found[windows.picked]
            places, picked = windows.starts[chosen], windows.picked[chosen]
            new = np.flatnonzero(np.diff(picked, prepend=-1))
            counts = np.diff(new, append=len(picked))
            first, until = places[new], places[new] + counts - 1 + window
            text = windows.text_of(first)
            columns = [windows.hashes(picked[new], picked[new] + phrase), windows.hashes(first, until)]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c.view(np.int64)) for c in columns], run.column("id").take(pa.array(text)),
                 run.column("version").take(pa.array(text)), pa.array((first - windows.ends[text]).astype(np.int32)),
                 pa.array(counts.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(new, len(picked)).astype(np.int32)),
                                            pa.array(windows.hashes(places, places + window).view(np.int64)))],
                names=["phrase", "content", "id", "version", "start", "count", "windows"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.join(phrases, ["id", "version"]).select("id", "version", "size", "packed", "known")
            .mapInArrow(locate, f"phrase long, content long, id {kind}, version int, start int, count int, windows array<long>"))


def _repeats(stretches: DataFrame) -> DataFrame:
    """The windows of every text that an earlier document holds: ``starts`` and ``counts`` of neighbouring ones."""
    contents = written(stretches.groupBy("phrase", "content").agg(F.min("id").alias("first"), F.first("windows").alias("windows")))
    # A phrase that lies in equal stretches only has no single windows to compare.
    mixed = written(contents.groupBy("phrase").agg(F.min("first").alias("low"), F.max("first").alias("high")).filter("low < high").select("phrase"))
    single = (contents.join(mixed, "phrase", "left_semi")
              .select("phrase", "content", "first", F.posexplode("windows").alias("at", "window")))
    earliest = written(single.groupBy("phrase", "window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
                       .filter("earliest < latest").select("phrase", "window", "earliest"))
    edges = (single.join(earliest, ["phrase", "window"]).filter("earliest < first")
             .groupBy("phrase", "content").agg(F.collect_set("at").alias("edges")))
    verdicts = written(contents.select("phrase", "content", "first").join(edges, ["phrase", "content"], "left"))
    placed = (stretches.select("phrase", "content", "id", "version", "start", "count")
              .join(verdicts, ["phrase", "content"]))
    whole = F.array(F.struct(F.col("start"), F.col("count")))
    some = F.transform("edges", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("count")))
    return (placed.select("id", "version", F.explode(F.when(F.col("first") < F.col("id"), whole).otherwise(some)).alias("run"))
            .groupBy("id", "version").agg(F.collect_list("run").alias("runs"))
            .select("id", "version", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts")))


def _packed(docs: DataFrame) -> DataFrame:
    """Texts as compressed bytes, which halves what their shuffles write."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [text.as_buffer() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array([r.size for r in raw], pa.int64()),
                 pa.array([pa.compress(r, codec="zstd", asbytes=True) for r in raw], pa.binary())], names=["id", "version", "size", "packed"])

    return docs.mapInArrow(pack, f"id {docs.schema['id'].dataType.simpleString()}, version int, size long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([pa.decompress(packed.as_buffer(), size, codec="zstd", asbytes=True) if size else b""
                     for packed, size in zip(batch.column("packed"), batch.column("size").to_pylist())], pa.binary())


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space).

    A word is removed if it is covered by ``window`` words in a row that also
    stand in a row with a smaller id, whether or not they are removed there.
    Words are separated by ASCII white space and compared as they are written.

    Null and empty texts have no words, and texts shorter than the window keep
    all of them. Rows that repeat an id don't remove words from each other.
    Rows without an id keep all words and remove none. Other columns are
    ignored, and an empty table gives an empty result.
    """
    # Texts that share an id are told apart by a checksum.
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.coalesce(text_col, F.lit("")).alias("text"))
    phrase, packed, known = max(1, window // 4), _packed(texts), texts.filter("id IS NOT NULL")
    repeats = _repeats(written(_stretches(_packed(known), _recurring_phrases(known, window, phrase), window, phrase)))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            totals, removed, kept = [], [], []
            for text, starts, counts in zip(_unpacked(batch), batch.column("starts"), batch.column("counts")):
                # Splits bytes at ASCII white space only.
                words = text.as_py().split()
                totals.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    first = np.asarray(starts.values)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + np.asarray(counts.values) - 1 + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["id", "n_words", "n_removed", "kept_text"])

    kind = texts.schema["id"].dataType.simpleString()
    return (packed.join(repeats, ["id", "version"], "left").select("id", "size", "packed", "starts", "counts")
            .mapInArrow(strip, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col))
