"""Count tokens exactly, at the end of a text and at every place before it.

For one piece of text, a table over its prefixes holds each prefix's last token
and number of tokens. A prefix ends in the one token that is compatible with the
last token of what comes before it, so the table grows by one look-back per
byte, and the piece is never encoded again for another length. A text's counts
are the running sum over its pieces. They are returned for every character, so any
prefix and any budget can be looked up later without the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PIECES, PieceCache, Vocabulary, kept_on_worker, stretches
from ledgerline.llm.common import small_batches, text_or_empty

END = -1
SPACES = regex.compile(r"\s{2,}")
LAST_WORD = regex.compile(r"(?r)\s*\S*\Z")


class PrefixCounter(PieceCache):
    """Token counts of texts, pieces and all their prefixes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.special = vocabulary.special_pattern()
        self.fits: dict[tuple[int, int], bool] = {}
        # Tokens by their bytes read backwards: each level maps a byte to the next, END to the token.
        self.backwards: dict = {}
        special = set(vocabulary.special.values())
        for token, raw in enumerate(vocabulary.token_bytes):
            # Only tokens that their own bytes are encoded to can occur.
            if raw and token not in special and vocabulary.merge(raw) == [token]:
                node = self.backwards
                for byte in reversed(raw):
                    node = node.setdefault(byte, {})
                node[END] = token

    def _compatible(self, pair: tuple[int, int]) -> bool:
        raw = self.vocabulary.token_bytes
        self.fits[pair] = fits = self.vocabulary.merge(raw[pair[0]] + raw[pair[1]]) == [*pair]
        return fits

    def prefix_table(self, piece: bytes) -> list[int]:
        """Token counts of piece[:0], piece[:1], ... up to the whole piece."""
        counts, last = [0], [END]
        fits, top = self.fits, self.backwards
        for start in range(len(piece)):
            node = top
            while True:
                node = node[piece[start]]
                token = node.get(END)
                if token is not None:
                    if not start:
                        break
                    known = fits.get((last[start], token))
                    if known or known is None and self._compatible((last[start], token)):
                        break
                start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def character_table(self, piece: str) -> list[int]:
        """Token counts after each character of a piece."""
        raw = piece.encode()
        table = self.prefix_table(raw)[1:]
        if piece in ("'re", "'ve", "'ll"):
            # Without its last letter it is no contraction, but a sign and a letter.
            table[1] = 2
        if len(raw) == len(piece):
            return table
        # A character ends where the next byte starts another one.
        return [n for n, following in zip(table, [*raw[1:], 0]) if following & 0xC0 != 0x80]

    def value(self, stretch: str) -> bytes:
        """By how much each character changes the token count, as 32-bit numbers."""
        counts = [0]
        for piece in PIECES.findall(stretch):
            used = counts[-1]
            counts += [used + n for n in self.character_table(piece)]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def running(self, text: str) -> np.ndarray:
        """Tokens of text[:0], text[:1], ... up to the whole text."""
        counts = np.zeros(len(text) + 1, dtype=np.int32)
        before = ""
        for start, part, special in stretches(text, self.special):
            end = start + len(part)
            if special:
                # A special token that is cut short is text like any other, and continues the word before it.
                word = LAST_WORD.search(before).group()
                for i in range(1, len(part)):
                    tail = sum(self.prefix_table(p.encode())[-1] for p in PIECES.findall(word + part[:i]))
                    counts[start + i] = counts[start - len(word)] + tail
                counts[end], before = counts[start] + 1, ""
                continue
            first, words = self.words(part)
            changes = np.frombuffer(b"".join([self.value(first), *map(self.__getitem__, words)]), dtype=np.int32)
            counts[start + 1:end + 1] = counts[start] + np.cumsum(changes)
            for found in SPACES.finditer(part):
                # Where a prefix ends in white space, that is one piece; before a word, the last space belongs to the word.
                at = start + found.start()
                counts[at + 1:start + found.end() + 1] = counts[at] + self.character_table(found.group())
            before = part
        return counts


def fitting(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that takes at most ``budget`` tokens, given a text's running counts."""
    return int(np.flatnonzero(counts <= budget)[-1])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fitting_chars`` and ``prefix_tokens``.

    ``over_limit`` tells whether the text has more than ``limit`` tokens, and
    ``fitting_chars`` how many characters can be kept at most to stay within
    it. ``prefix_tokens`` holds the tokens of the first 0, 1, 2, ... characters,
    which answers the same for any other limit or prefix.

    A null text counts as empty and has no tokens. Repeated rows and null ids
    are counted like any other; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"data": vars(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_on_worker(shared, lambda data: PrefixCounter(Vocabulary(**data)))
        for batch in small_batches(batches):
            running = [counter.running(t) for t in batch.column(2).to_pylist()]
            totals = np.array([counts[-1] for counts in running], dtype=np.int64)
            ends = np.cumsum([0, *map(len, running)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals), pa.array(totals > limit),
                 pa.array([fitting(counts, limit) for counts in running], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(running)))],
                names=["id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "prefix_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long, prefix_tokens array<int>")
            .withColumnRenamed("id", id_col))
