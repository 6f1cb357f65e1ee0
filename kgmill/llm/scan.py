"""Words, lines and word n-grams of whole text columns as numpy arrays.

The functions work on the bytes of an Arrow string column, so a task handles a slice of a
few megabytes with array operations instead of one Python object per word. The operators call
them in column functions made by :func:`text_function`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that end a word or pad a line: tab to carriage return, and the space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
#: Upper-case ASCII letters mapped to lower case, all else to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Small enough for the arrays of one slice to stay in the processor's cache.
SLICE_BYTES = 1 << 19
MOST_ROWS = 1 << 15
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """One entry per word: its row, its byte range in ``data`` and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per row, the index of its first word; one entry more than rows


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column so that each part holds about ``most`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most + np.arange(len(sizes)) // MOST_ROWS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a or len(texts) == 0:
            yield texts.slice(a, b - a)


def text_function(compute: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """A column function over whole texts.

    ``compute(data, offsets, *others)`` gets the bytes and offsets of a few megabytes of texts at
    a time (see :func:`text_bytes`), with any further columns cut alike, and returns one value per
    text. Texts are never cut, so one very long text is a part of its own.
    """
    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in slices(texts):
            out.append(compute(*text_bytes(part), *(x.slice(at, len(part)) for x in others)))
            at += len(part)
        return pa.concat_arrays(out)

    return F.arrow_udf(run, returns)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def lists(row: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """One list per row out of flat values ordered by row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: A fixed random number for each byte, with and without its case.
_EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FOLDED = _EXACT[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, as the splitmix64 generator does."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte range that depends on the bytes alone, not on where they stand."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = 1 << max(20, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    out = (sums[end] - sums[start]) * _powers(_INVERSE, size)[start]
    return mix(out + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold_case: bool = True) -> Words:
    """The maximal runs of bytes marked in ``inside``, per text."""
    marks = np.zeros(len(data) + 1, np.int8)
    marks[:-1] = inside[data]
    edges = np.diff(marks, prepend=np.int8(0))
    # A text that begins inside a run begins a word of its own.
    joints = offsets[1:-1]
    joints = np.unique(joints[(joints > 0) & (joints < len(data))])
    joints = joints[(marks[joints] == 1) & (marks[joints - 1] == 1)]
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(joints):
        start, end = np.sort(np.concatenate([start, joints])), np.sort(np.concatenate([end, joints]))
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(row, start, end, span_hashes(data, start, end, fold_case), first)


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of one text, and the index of the first word of each."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.row[:count] == found.row[n - 1:])
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + found.hash[at + k]
    return mix(total), at


def characters(data: np.ndarray) -> np.ndarray:
    """Running count of code points before each byte of UTF-8 text, with the total at the end."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every line; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    start = np.empty_like(end)
    start[:1] = 0
    start[1:] = end[:-1] + (row[1:] == row[:-1])
    return row, start, end


def strip(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges less the white space at both ends; a range of white space only becomes empty."""
    solid = np.flatnonzero(~SPACE[data])
    if not len(solid):
        return start, start.copy()
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end) - 1
    some = last >= first
    left = np.where(some, solid[np.minimum(first, len(solid) - 1)], start)
    return left, np.where(some, solid[last] + 1, left)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every value that occurs more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    return again[at] == keys
