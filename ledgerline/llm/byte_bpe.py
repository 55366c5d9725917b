"""Read a byte-level BPE tokenizer file and split texts the way its library does."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast

# Split pattern of byte-level BPE vocabularies: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A space with white space on both sides.
INNER_SPACE = re.compile(r" (?=\s)(?<=\s )")

NEVER, GONE = 1 << 60, -1
# Beyond this many bytes a queue finds the next pair faster than a scan.
LONG_PIECE = 100


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the file.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A tokenizer file by numbers.

    ``byte_ids``: the token of each single byte. ``ranks``: the rank of each
    pair of tokens that merges. ``merged``: the token it becomes, by rank.
    ``token_bytes``: the bytes of each token. ``special``: special tokens by
    their text.
    """

    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    token_bytes: list[bytes]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        alphabet = byte_alphabet()
        vocab = data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        token_bytes = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            if token not in special:
                token_bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        return cls(byte_ids=[vocab[c] for c in sorted(alphabet, key=alphabet.get)],
                   ranks={(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)},
                   merged=[vocab[a + b] for a, b in pairs], token_bytes=token_bytes, special=special)

    def special_pattern(self) -> regex.Pattern | None:
        """Finds special tokens inside texts, the longest first; None if there are none."""
        words = sorted(self.special, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, words))) if words else None

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one piece: merge the pair of lowest rank, leftmost first, until none is left."""
        tokens = [self.byte_ids[b] for b in piece]
        if len(tokens) > LONG_PIECE:
            return self._merge_long(tokens)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) != NEVER:
            i = ranks.index(rank)
            tokens[i] = merged[rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), NEVER)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of pairs, for pieces of any length."""
        size = len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(rank, i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:]))
                 if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != left or j >= size or tokens[j] != right:
                continue
            tokens[i], tokens[j] = self.merged[rank], GONE
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else size
                if b < size and (rank := self.ranks.get((tokens[a], tokens[b]))) is not None:
                    heapq.heappush(queue, (rank, a, tokens[a], tokens[b]))
        return [t for t in tokens if t != GONE]


def by_length(words: pa.Array, rows: np.ndarray, before: bytes = b"") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, each group with a matrix of their bytes, which ``before`` precedes."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    lengths = np.diff(offsets)[rows]
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(group):
            raw = np.empty((len(group), len(before) + lengths[group[0]]), dtype=np.uint8)
            raw[:, :len(before)] = np.frombuffer(before, dtype=np.uint8)
            raw[:, len(before):] = data[offsets[rows[group]][:, None] + np.arange(lengths[group[0]])]
            yield rows[group], raw


class TokenRuns:
    """A run of token ids for each of ``size`` words, by the word's number."""

    def __init__(self, size: int) -> None:
        self.starts, self.lengths = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.parts, self.total = [np.empty(0, dtype=np.int32)], 0

    def add(self, rows: np.ndarray, tokens: np.ndarray, lengths: np.ndarray | int) -> None:
        """``tokens``: the runs of these rows, one after the other."""
        self.lengths[rows] = lengths
        self.starts[rows] = self.total + np.cumsum(self.lengths[rows]) - self.lengths[rows]
        self.parts.append(tokens)
        self.total += len(tokens)

    def take(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a sequence of words, and after how many tokens each word ends."""
        return gather(np.concatenate(self.parts), self.starts[words], self.lengths[words])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of an array, one after the other, and where each of them ends."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


class BatchMerger:
    """Merges many pieces at once, with the same result as ``Vocabulary.merge``.

    Pieces of one length form a matrix with a row each. Every round merges one
    pair in every row, so the rows keep a common length, and rows without a
    pair to merge leave.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.byte_ids, self.merged = (np.array(x, dtype=np.int32) for x in (vocabulary.byte_ids, vocabulary.merged))
        self.size, self.never = len(vocabulary.token_bytes), len(vocabulary.merged)
        pairs = np.array(list(vocabulary.ranks), dtype=np.int64).reshape(-1, 2)
        keys, ranks = pairs[:, 0] * self.size + pairs[:, 1], np.fromiter(vocabulary.ranks.values(), dtype=np.int32)
        order = np.argsort(keys)
        # One more key than any pair has, so that every search ends inside the table.
        self.keys, self.ranks = np.append(keys[order], self.size ** 2), np.append(ranks[order], np.int32(self.never))
        self.byte_ranks = self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; ``never`` for those that don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(self.never))

    def merge(self, groups: Iterable[tuple[np.ndarray, np.ndarray]], runs: TokenRuns) -> None:
        """Add the tokens of non-empty pieces, grouped by length."""
        for rows, raw in groups:
            if raw.shape[1] > LONG_PIECE:
                for row, piece in zip(rows, raw):
                    tokens = np.array(self.vocabulary.merge(piece.tobytes()), dtype=np.int32)
                    runs.add(np.array([row]), tokens, len(tokens))
                continue
            for places, tokens in self._rounds(raw):
                runs.add(rows[places], tokens.ravel(), tokens.shape[1])

    def _rounds(self, raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Finished rows: their places in the input, and their tokens."""
        places, tokens = np.arange(len(raw)), self.byte_ids[raw]
        ranks = self.byte_ranks[raw[:, :-1].astype(np.int32) * 256 + raw[:, 1:]]
        while ranks.shape[1] and len(places):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            open_rows = best != self.never
            yield places[~open_rows], tokens[~open_rows]
            places, tokens, ranks, at, best = (x[open_rows] for x in (places, tokens, ranks, at, best))
            rows, width = np.arange(len(places)), tokens.shape[1]
            tokens[rows, at] = self.merged[best]
            tokens = tokens[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for first in (at - 1, at):
                inside = (first >= 0) & (first < width - 2)
                row, left = rows[inside], first[inside]
                ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        yield places, tokens


def kept_on_worker(shared: Broadcast, make: Callable):
    """``make(data)`` of a broadcast ``{"data": data}``, built once per Python worker.

    It stays with the worker's copy of the broadcast, so later tasks find what earlier ones have cached.
    """
    state = shared.value
    if "made" not in state:
        state["made"] = make(state["data"])
    return state["made"]


class PieceCache(dict):
    """A value for every word of a text, kept from one text to the next.

    Texts are cut at single spaces, which costs less than the split pattern,
    and the pattern then runs once per distinct word. That gives the same
    pieces unless a space stands inside a longer stretch of white space; such
    texts go through the pattern as a whole. Subclasses say what a stretch of
    text is worth (``value``); keys are words without the space before them.
    """

    KEPT = 500_000

    def value(self, stretch: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        if len(self) >= self.KEPT:
            self.clear()
        self[word] = value = self.value(" " + word)
        return value

    def words(self, text: str) -> tuple[str, list[str]]:
        """The stretch before the first safe space, and the words after it."""
        if INNER_SPACE.search(text):
            return text, []
        first, *rest = text.split(" ")
        return first, rest


def stretches(text: str, special: regex.Pattern | None) -> Iterator[tuple[int, str, bool]]:
    """Parts of a text with their start; True marks a special token."""
    at = 0
    for found in special.finditer(text) if special else ():
        yield at, text[at:found.start()], False
        yield found.start(), found.group(), True
        at = found.end()
    yield at, text[at:] if at else text, False
