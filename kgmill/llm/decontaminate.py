"""Search of a corpus for passages of benchmark items, by winnowing.

A window is ``window_words`` consecutive words of an item (all of a shorter item). Winnowing keeps,
of every window, the smallest hash among its ``GRAM``-word runs. A shared window has the same
smallest hash on both sides, so looking up only these fingerprints finds every shared window; each
hit is then extended to the windows around it, which are compared whole.

The items' fingerprints go to the executors, where each text is searched once and no text is
shuffled. A benchmark collection beyond ``block_bytes`` of text is searched block by block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import ALPHANUMERIC, Words, lists, ngrams, text_bytes, text_function, words
from kgmill.llm.stored import stored

#: Words in the runs that are hashed for fingerprints.
GRAM = 5


class Windows(NamedTuple):
    """All windows of one length: their fingerprints, their own hashes in order, and the items of each."""

    length: int
    prints: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray


def fingerprints(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest run of ``GRAM`` words in every window of ``length`` words."""
    gram = min(GRAM, length)
    value, at = ngrams(found, gram)
    span = length - gram + 1
    if len(value) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    smallest, width = value, 1
    # Doubling: the minimum over 2w runs is the lesser of two minima over w.
    while width < span:
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    whole = found.row[at[:len(smallest)]] == found.row[at[span - 1:]]
    return at[:len(smallest)][whole], smallest[whole]


def index_items(ids: list, texts: list[str | None], window_words: int) -> list[Windows]:
    """Windows of all items by length. Items without words or without an id have none."""
    found = words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    count = np.diff(found.first)
    out = []
    for length in np.unique(np.minimum(count[count > 0], window_words)).tolist():
        value, at = ngrams(found, length)
        row = found.row[at]
        own = np.minimum(count[row], window_words) == length
        own &= np.array([ids[r] is not None for r in row.tolist()], bool)
        value, row = value[own], row[own]
        order = np.lexsort((row, value))
        hashes, first = np.unique(value[order], return_index=True)
        starts, prints = fingerprints(found, length)
        fits = np.minimum(count[found.row[starts]], window_words) == length
        out.append(Windows(length, np.unique(prints[fits]), hashes, np.append(first, len(order)), row[order]))
    return out


def _among(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in the ordered array, and where."""
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[place] == values, place


def search(found: Words, index: list[Windows]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words inside any window, and the pairs of text and item number that share one."""
    hit = np.zeros(len(found.hash), bool)
    rows, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for windows in index:
        if not len(windows.hashes):
            continue
        starts, prints = fingerprints(found, windows.length)
        if not len(starts):
            continue
        starts = starts[_among(windows.prints, prints)[0]]
        if not len(starts):
            continue
        # Hash the windows that begin at the hits only.
        value = _hash_at(found, starts, windows.length)
        same, place = _among(windows.hashes, value)
        starts, place = starts[same], place[same]
        for k in range(windows.length):
            hit[starts + k] = True
        size = windows.first[place + 1] - windows.first[place]
        offset = np.repeat(windows.first[place] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) if len(size) else size
        items.append(windows.items[offset + np.arange(size.sum())])
        rows.append(np.repeat(found.row[starts], size))
    pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)]), axis=1)
    return hit, pairs[0], pairs[1]


def _hash_at(found: Words, starts: np.ndarray, length: int) -> np.ndarray:
    around = (starts[:, None] + np.arange(length)).ravel()
    part = Words(np.repeat(np.arange(len(starts)), length), around, around, found.hash[around], found.first)
    return ngrams(part, length)[0]


def find_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    window_words: int = 10, into: str = "overlap", block_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``hits`` (numbers of the words inside shared windows), ``items``.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, A-Z in lower
    case. ``items`` holds the distinct ids of the items found, as strings in order. Null and empty
    texts have no words; items without an id or without words are never found. Rows are not
    joined, so other columns and repeated rows stay as they are.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    out = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        if block:
            # One block's windows in memory at a time.
            out = stored(out, "passage-blocks")
        out = out.withColumn(f"_overlap_{block}", _searcher(part, window_words)(F.col(text_col)))
    found = [f"_overlap_{block}" for block in range(blocks)]
    merge = lambda field: F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{c}.{field}") for c in found)))))
    return out.withColumn(into, F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"), merge("hits").alias("hits"), merge("items").alias("items"))).drop(*found)


def _searcher(items: DataFrame, window_words: int):
    rows = items.collect()
    ids = [r["id"] for r in rows]
    known = items.sparkSession.sparkContext.broadcast((ids, index_items(ids, [r["text"] for r in rows], window_words)))

    def run(data, offsets):
        names, index = known.value
        found = words(data, offsets, ALPHANUMERIC)
        total = len(offsets) - 1
        hit, row, item = search(found, index)
        at = np.flatnonzero(hit)
        number = at - found.first[found.row[at]]
        named = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(total + 1)), pa.int32()), pa.array([names[i] for i in item.tolist()], pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(found.first)), lists(found.row[at], total, number.astype(np.int32)), named], ["n_words", "hits", "items"])

    return text_function(run, "n_words long, hits array<int>, items array<string>")
