"""Encode and decode texts with a byte-level BPE vocabulary and a compiled lexicon.

The most frequent words of a corpus are compiled, with the token ids each one is
encoded to, into a minimal acyclic transducer: an automaton in which words share
beginnings and endings, and in which the numbers on the arcs of a word's path add
up to its place in a table of ids. The automaton is one file that every executor
gets once and maps into memory. Words it doesn't hold are merged exactly.
"""

from __future__ import annotations

import mmap
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.byte_bpe import (INNER_SPACE, PIECES, BatchMerger, TokenRuns, Vocabulary, by_length, gather,
                                     kept_on_worker, stretches)
from ledgerline.llm.common import limit_text_batches, small_batches, text_or_empty
from ledgerline.settings import new_work_folder, written


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The file of a lexicon. ``entries``: distinct, non-empty words in ascending order, with their ids.

    Words are added one by one. Once the next word leaves a branch, its states
    are final and each is replaced by an equal one, if there is one already.
    A state is its arcs and whether a word ends there.
    """
    register: dict[tuple, int] = {}
    states: list[tuple] = []
    words_below: list[int] = []
    path: list[list] = [[False, []]]
    previous, ids, ends = b"", array("i"), array("i", [0])

    def settle(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            state = register.get(key)
            if state is None:
                state = register[key] = len(states)
                states.append(key)
                words_below.append(final + sum(words_below[target] for _, target in arcs))
            if path:
                path[-1][1].append((previous[len(path) - 1], state))

    for word, tokens in entries:
        if word <= previous:
            raise ValueError("words must be distinct and in ascending order")
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        settle(shared + 1)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        previous = word
        ids.extend(tokens)
        ends.append(len(ids))
    settle(0)

    arcs, targets, skips = array("i"), array("i"), array("i")
    for state, (final, leaving) in enumerate(states):
        passed = int(final)
        for label, target in leaving:
            arcs.append(state * 256 + label)
            targets.append(target)
            skips.append(passed)
            passed += words_below[target]
    finals = array("i", (final for final, _ in states))
    tables = [arcs, targets, skips, finals, ends, ids]
    return struct.pack("<6i", *map(len, tables)) + b"".join(t.tobytes() for t in tables)


class Lexicon:
    """A compiled lexicon, mapped into memory.

    An arc's key is its state times 256 plus its byte. Keys ascend, so the arcs
    of many words are found with one search.
    """

    def __init__(self, buffer: mmap.mmap | bytes) -> None:
        at, tables = struct.calcsize("<6i"), []
        for length in struct.unpack_from("<6i", buffer):
            tables.append(np.frombuffer(buffer, dtype=np.int32, count=length, offset=at))
            at += 4 * length
        self.arcs, self.targets, self.skips, self.finals, self.ends, self.ids = tables

    @classmethod
    def open(cls, path: str) -> Lexicon:
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def find(self, groups: Iterable[tuple[np.ndarray, np.ndarray]], runs: TokenRuns) -> None:
        """Add the ids of those words, grouped by length, that the lexicon holds."""
        for words, raw in groups if len(self.arcs) else ():
            rows, places = np.arange(len(raw)), np.zeros(len(raw), dtype=np.int32)
            states = np.full(len(raw), len(self.finals) - 1, dtype=np.int32)
            for column in range(raw.shape[1]):
                if not len(rows):
                    break
                keys = states * 256 + raw[rows, column]
                arcs = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
                known = self.arcs[arcs] == keys
                rows, arcs = rows[known], arcs[known]
                places, states = places[known] + self.skips[arcs], self.targets[arcs]
            held = self.finals[states] == 1
            starts = self.ends[places[held]]
            lengths = self.ends[places[held] + 1] - starts
            runs.add(words[rows[held]], gather(self.ids, starts, lengths)[0], lengths)


class Encoder:
    """Token ids of texts.

    Texts are cut at single spaces, which costs less than the split pattern,
    and each distinct word of a batch is looked up in the lexicon or merged.
    That gives the same pieces unless a space stands inside a longer stretch of
    white space. Such texts, and those with special tokens, go through the
    pattern as a whole, as does what stands before the first space.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self.merger, self.lexicon = BatchMerger(vocabulary), lexicon
        self.special_ids, self.special = vocabulary.special, vocabulary.special_pattern()

    def split_and_merge(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts by the split pattern, one after the other, and where each text ends."""
        pieces, ends = [], [0]
        for text in texts:
            for _, part, special in stretches(text, self.special):
                pieces.extend([part] if special else PIECES.findall(part))
            ends.append(len(pieces))
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary
        runs = TokenRuns(len(distinct))
        self.merger.merge(by_length(distinct, np.arange(len(distinct))), runs)
        for text, token in self.special_ids.items():
            # The pattern never yields the text of a special token, as that is cut out before.
            if (row := distinct.index(text).as_py()) >= 0:
                runs.add(np.array([row]), np.array([token], dtype=np.int32), 1)
        ids, piece_ends = runs.take(coded.indices.to_numpy())
        return ids, np.concatenate([[0], piece_ends])[ends[1:]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text ends. Null texts have none."""
        plain, firsts = [], []
        for text in texts.to_pylist():
            whole = not text or INNER_SPACE.search(text) or self.special and self.special.search(text)
            firsts.append(text or "" if whole else text.partition(" ")[0])
            plain.append("" if whole else text[len(firsts[-1]):])
        words = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        text_ends = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct, order = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        order[text_ends[:-1]] = len(distinct) + np.arange(len(firsts))

        runs = TokenRuns(len(distinct) + len(firsts))
        if self.lexicon:
            self.lexicon.find(by_length(distinct, np.arange(len(distinct)), b" "), runs)
        unknown = runs.lengths[:len(distinct)] == 0
        # Letters after one space are one piece, which needs no pattern.
        letters = pc.utf8_is_alpha(distinct).to_numpy(False).astype(bool)
        self.merger.merge(by_length(distinct, np.flatnonzero(unknown & letters), b" "), runs)
        others = np.flatnonzero(unknown & ~letters)
        stretched = [" " + word for word in distinct.take(pa.array(others)).to_pylist()] + firsts
        ids, ends = self.split_and_merge(stretched)
        runs.add(np.concatenate([others, np.arange(len(distinct), len(runs.lengths))]), ids, np.diff(ends, prepend=0))
        ids, ends = runs.take(order)
        return ids, np.concatenate([[0], ends])[text_ends[1:]]


def frequent_words(docs: DataFrame, limit: int, text_col: str = "text", longest: int = 64) -> list[str]:
    """Up to ``limit`` of the most frequent words between single spaces, over all texts.

    Words are first counted by how frequent they are, in steps of a ninth, which
    tells from where on they fit. So no more than the result leaves the
    executors. Words of over ``longest`` characters and those met once are left
    out; where texts have no spaces, a word may be a whole text.
    """
    words = docs.select(F.explode(F.split(text_or_empty(text_col), " ")).alias("word")).filter(F.length("word").between(1, longest))
    step = F.floor(F.log2("count") * 8).cast("int")
    counted = written(words.groupBy("word").count().filter("count > 1").withColumn("step", step))
    total, lowest = 0, None
    for row in counted.groupBy("step").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        total += row.words
        if total > limit:
            break
        lowest = row.step
    return [] if lowest is None else [row.word for row in counted.filter(F.col("step") >= lowest).select("word").collect()]


def ship_lexicon(spark: SparkSession, words: Iterable[str], vocabulary: Vocabulary) -> str:
    """Compile words as they stand after a space, and give the file to every executor. Returns its name."""
    encoder = Encoder(vocabulary)
    entries = sorted({" " + w for w in words}, key=str.encode)
    ids, ends = encoder.split_and_merge(entries)
    compiled = compile_lexicon((w.encode(), array("i", run.tolist())) for w, run in zip(entries, np.split(ids, ends)))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_folder(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(compiled)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _encoder_for(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int, text_col: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their token ids, for use in tasks, with a lexicon of the table's frequent words."""
    spark = docs.sparkSession
    limit_text_batches(spark)
    name = ship_lexicon(spark, frequent_words(docs, lexicon_words, text_col), vocabulary)
    shared = spark.sparkContext.broadcast({"data": vars(vocabulary)})

    def encode(texts: pa.Array) -> pa.ListArray:
        encoder = kept_on_worker(shared, lambda data: Encoder(Vocabulary(**data), Lexicon.open(SparkFiles.get(name))))
        ids, ends = encoder.encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))

    return encode


def _texts_of(ids: pa.ListArray, known: pa.Array) -> pa.Array:
    """The texts of token ids, given the bytes of every token."""
    tokens = ids.flatten()
    inside = pc.and_(pc.greater_equal(tokens, 0), pc.less(tokens, len(known)))
    _, starts, data = known.take(tokens.filter(inside)).buffers()
    # Where each text ends: first in tokens, then in bytes.
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(False))]).astype(np.int64)
    kept = np.concatenate([[0], np.cumsum(inside.fill_null(False).to_numpy(False))])[ends].astype(np.int64)
    cuts = np.frombuffer(starts, dtype=np.int64)[kept].tolist()
    return pa.array([str(data[start:end], "utf-8", "replace") for start, end in zip(cuts, cuts[1:])], pa.string())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 50_000, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """The input with a column of token ids, as the tokenizer's own library gives them.

    Special tokens inside texts are recognised; none are added. A null text
    counts as empty and gives an empty array. All other columns stay as they
    are; a column already named ``ids_col`` is replaced. An empty table gives
    an empty result.

    The lexicon holds up to ``lexicon_words`` of the most frequent words of the
    whole table. Its size changes the speed only, never the ids.
    """
    encoded = _encoder_for(docs, vocabulary, lexicon_words, text_col)
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != ids_col])
    text_at = rows.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, encoded(batch.column(text_at))], names=[*batch.schema.names, ids_col])

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
               text_col: str = "decoded") -> DataFrame:
    """The input with the texts of its token ids, special tokens included.

    Null or empty ids give an empty text; unknown ids and null elements stand
    for nothing. Bytes that are no valid UTF-8 become U+FFFD. A column already
    named ``text_col`` is replaced. An empty table gives an empty result.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_binary())
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _texts_of(batch.column(batch.num_columns - 1), known)],
                                             names=[*batch.schema.names[:-1], text_col])

    rest = [F.col(f"`{c}`") for c in encoded.columns if c != text_col]
    rows = encoded.select(*rest, F.col(ids_col).alias("__ids"))
    return rows.mapInArrow(decode, rows.drop("__ids").schema.add(text_col, "string"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = 50_000, text_col: str = "text") -> DataFrame:
    """Texts replaced by their ``token_ids`` and what these decode to (``decoded``).

    The same as ``encode_texts`` and then ``decode_ids``, odd cases included,
    but in one step, so that each core runs one Python process.
    """
    encoded = _encoder_for(docs, vocabulary, lexicon_words, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "token_ids", "decoded")]
    rows = docs.select(*rest, F.col(text_col).alias("__text"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_binary())
        for batch in small_batches(batches):
            ids = encoded(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids, _texts_of(ids, known)], names=[*batch.schema.names[:-1], "token_ids", "decoded"])

    return rows.mapInArrow(both, rows.drop("__text").schema.add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", "string"))
