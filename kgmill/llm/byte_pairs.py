"""Byte-level BPE: texts to token ids and back, exact and in linear time.

Merging byte pairs by rank takes quadratic time on a long word. Here an automaton finds the longest
token at every byte, and the word is cut from left to right into such tokens. Two neighbours are
only right if merging their joint bytes gives the same two tokens; then so is the whole row, as no
merge crosses a boundary. Where no token fits, the cut before it is given up for good and the token
that led there is shortened. Each cut is given up once at most, which bounds the work.

The automaton works on text, so bytes stand as the first 256 characters (Latin-1).
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import text_function
from kgmill.llm.token_counts import SPLIT_PATTERN

#: Words, and pairs of neighbours, whose result a worker remembers.
REMEMBERED = 1 << 19
#: Longer words are not remembered.
LONGEST_REMEMBERED = 64


class Vocabulary:
    """Tokens with their ranks, which are their ids, from the lines of a rank file (base64 token, rank)."""

    def __init__(self, lines: bytes):
        rows = (line.split() for line in lines.splitlines() if line)
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in rows}
        self.longest = ahocorasick.Automaton()
        for token in self.ids:
            # Read backwards, a token ends where it begins.
            self.longest.add_word(token[::-1], token)
        self.longest.make_automaton()
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t in self.ids}
        self.fits = lru_cache(REMEMBERED)(lambda left, right: self.merge(left + right) == [left, right])

    def merge(self, word: str) -> list[str]:
        """The tokens of a few bytes by definition: join the pair of lowest rank until none is left."""
        parts = list(word)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ids):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def cut(self, word: str) -> list[str]:
        """The tokens of a word of any length; a word that is a token stays whole."""
        if word in self.ids:
            return [word]
        end, longest = len(word), [""] * len(word)
        for back, token in self.longest.iter(word[::-1]):
            # The first of the tokens that end at a byte is the longest.
            if not longest[back]:
                longest[back] = token
        longest.reverse()
        out, at, given_up = [], 0, bytearray(end + 1)
        token = longest[0]
        while at < end:
            after = at + len(token)
            if not given_up[after] and (not out or self.fits(out[-1], token)):
                out.append(token)
                at = after
                token = longest[at] if at < end else ""
            elif self.shorter[token]:
                token = self.shorter[token]
            else:
                given_up[at] = True
                token = out.pop()
                at -= len(token)
        return out


class _Words(dict):
    """Ids by word, as packed 32-bit integers; starts afresh when full."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        tokens = self.vocabulary.cut(word.encode().decode("latin-1"))
        ids = np.array([self.vocabulary.ids[t] for t in tokens], np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> _Words:
    return _Words(Vocabulary(lines))


@lru_cache(maxsize=2)
def _tokens(lines: bytes) -> pa.Array:
    """The bytes of every id from 0 on; null where there is none."""
    by_id = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines.splitlines() if line)}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def encode(docs: DataFrame, vocabulary: bytes, text_col: str = "text", into: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of the whole text, ``array<int>``.

    ``vocabulary`` holds the lines of a rank file (see :func:`kgmill.llm.token_counts.read_vocabulary`).
    Each match of ``pattern`` is encoded by itself. Strings that name special tokens are ordinary text.
    A null or empty text has no ids. Other columns and repeated rows stay as they are; a column
    named like ``into`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(data, offsets):
        words, split = _encoder(known.value), regex.compile(pattern)
        ids = [b"".join(map(words.__getitem__, split.findall(bytes(data[a:b]).decode()))) for a, b in zip(offsets, offsets[1:])]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn(into, text_function(run, "array<int>")(F.col(text_col)))


def decode(docs: DataFrame, vocabulary: bytes, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids stand for.

    Bytes, not text: a part of a row of ids may end inside a character. A null or empty array gives
    no bytes. An id that the vocabulary lacks, or a null one, is an error.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(ids: pa.Array) -> pa.Array:
        found = _tokens(known.value).take(ids.flatten())
        if found.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        # The tokens' bytes follow one another already; only the row ends are new.
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
        rows = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[rows]), found.buffers()[2]])
        return whole.cast(pa.binary())

    # With an expression between them, encoding and decoding in one query run one after the other; else Spark nests
    # them and encodes twice.
    return docs.withColumn(into, F.arrow_udf(run, "binary")(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
