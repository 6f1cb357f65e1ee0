"""The best documents for each of many texts, from an index that is searched best range first.

A score adds up what each of a text's terms contributes to a document. The index of some documents is
a grid of terms by documents that holds these impacts. It is cut into quarters again and again, down
to single cells; only quarters that hold something are stored, each with its largest impact. Along
the rows of a text's terms, the largest impacts of the cells over a range of documents add up to a
bound for every document in it. The search halves the range with the highest bound until single
documents lead, so most ranges are never opened.

Documents are indexed where they are stored. Only the best of each index are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgmill.llm.scan import ALPHANUMERIC, lists, text_bytes, text_function, words
from kgmill.llm.stored import stored

#: Impacts in one index.
MOST_CELLS = 1 << 21
#: Stands for the id of a document without one, which comes after all others.
LAST = (1 << 63) - 1
#: Quarters before the given one among those that are stored, by their bits.
BEFORE = np.array([[bin(bits & (1 << quarter) - 1).count("1") for quarter in range(4)] for bits in range(16)])


class Grid(NamedTuple):
    """Cells of all sizes, the smallest first; the one before the last is the whole grid, the last is empty."""

    most: np.ndarray  # largest impact in the cell
    quarters: np.ndarray  # which of its quarters are stored, as bits: upper left, upper right, lower left, lower right
    first: np.ndarray  # place of the first of them
    height: int


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x.astype(np.int64)


def build(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> Grid:
    """The grid of at least one impact; no cell twice."""
    height = int(max(row.max(), column.max())).bit_length()
    code = _spread(row) << 1 | _spread(column)
    order = np.argsort(code)
    code, most = code[order], impact[order]
    levels, at = [(most, np.zeros(len(most), np.int64), np.zeros(len(most), np.int64))], 0
    for _ in range(height):
        start = np.flatnonzero(np.diff(code >> 2, prepend=-1))
        most = np.maximum.reduceat(most, start)
        levels.append((most, np.bitwise_or.reduceat(1 << (code & 3), start), at + start))
        at += len(code)
        code = code[start] >> 2
    levels.append((np.zeros(1, np.int64),) * 3)
    return Grid(*(np.concatenate(part) for part in zip(*levels)), height)


def best_columns(grid: Grid, rows: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` columns with the highest sums over ``rows``, at least ``least``, and these sums; of equal sums the first columns."""
    start, level = np.zeros(1, np.int64), np.full(1, grid.height)
    cells = np.full((1, len(rows)), len(grid.most) - 2)
    bound = grid.most[cells].sum(axis=1)
    while True:
        order = np.lexsort((start, -bound))
        start, level, cells, bound = start[order], level[order], cells[order], bound[order]
        ranges = np.flatnonzero(level)
        lead = ranges[0] if len(ranges) else len(level)
        # Nothing behind a leading single column can still come before it.
        if lead >= count or not len(ranges):
            return start[:min(lead, count)], bound[:min(lead, count)]
        # Halving several of the best ranges at once keeps the work in arrays.
        best = ranges[:max(64, len(ranges) // 4)]
        below, held = level[best] - 1, cells[best]
        stored_quarters, first = grid.quarters[held], grid.first[held]
        upper = 2 * (rows >> below[:, None] & 1)
        halves = []
        for side in (0, 1):
            quarter = upper + side
            halves.append(np.where(stored_quarters >> quarter & 1, first + BEFORE[stored_quarters, quarter], -1))
        rest = np.ones(len(level), bool)
        rest[best] = False
        start = np.concatenate([start[rest], start[best], start[best] + (1 << below)])
        level = np.concatenate([level[rest], below, below])
        cells = np.concatenate([cells[rest], *halves])
        bound = np.concatenate([bound[rest], *(grid.most[half].sum(axis=1) for half in halves)])
        single = bound[level == 0]
        if len(single) >= count:
            least = max(least, np.partition(single, -count)[-count])
        able = bound >= least
        start, level, cells, bound = start[able], level[able], cells[able], bound[able]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut batches so that each table has about ``MOST_CELLS`` terms."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            size += len(part["terms"].flatten())
            if size >= MOST_CELLS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def rank_documents(
    docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", block_bytes: int = 32 << 20,
) -> DataFrame:
    """The ``count`` best documents for the text of every item: the item's id, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case. A term
    weighs more the fewer documents hold it, and counts for more the more often it stands in a
    document and the shorter that is. Scores are whole numbers above 0; equal ones rank by ascending
    id, documents without an id last. Each row of ``items`` is ranked by itself, also if its id
    repeats or is null. Null and empty texts have no terms: such items have no rows in the result.

    The items' terms go to the executors, ``block_bytes`` of item text at a time.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc_id"), F.col(text_col).alias("text"))
    parts = [items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) for block in range(blocks)] if blocks > 1 else [items]
    return reduce(DataFrame.unionAll, (_rank_block(docs, part, count) for part in parts))


def _rank_block(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.collect()
    found = words(*text_bytes(pa.array([r["text"] for r in asked], pa.string())), ALPHANUMERIC)
    known = np.unique(found.hash)
    terms = spark.sparkContext.broadcast(known)

    def count_terms(data, offsets):
        own, known = words(data, offsets, ALPHANUMERIC), terms.value
        place = np.searchsorted(known, own.hash)
        asked_for = known[np.minimum(place, len(known) - 1)] == own.hash if len(known) else np.zeros(len(place), bool)
        pairs, times = np.unique(own.row[asked_for] * len(known) + place[asked_for], return_counts=True)
        row, term = np.divmod(pairs, max(1, len(known)))
        total = len(offsets) - 1
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(own.first)), lists(row, total, term.astype(np.int32)), lists(row, total, times.astype(np.int32))], ["n", "terms", "times"])

    counted = stored(docs.select("doc_id", text_function(count_terms, "n long, terms array<int>, times array<int>")("text").alias("t")).select("doc_id", "t.*"), "term-counts")
    filled, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = np.zeros(len(known), np.int64)
    # One row for each of the items' terms.
    for term, texts in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = texts
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    # Rare terms side by side leave large parts of the grid empty.
    place = np.empty(len(known), np.int64)
    place[np.argsort(held, kind="stable")] = np.arange(len(known))
    rows = [place[np.unique(np.searchsorted(known, found.hash[a:b]))] for a, b in zip(found.first, found.first[1:])]
    sent = spark.sparkContext.broadcast((weight, place, rows))

    def search(batches):
        weight, place, rows = sent.value
        least = np.ones(len(rows), np.int64)
        for table in _blocks(batches):
            # In order of the ids, so that the first of equal columns has the smallest.
            table = table.sort_by("doc_id").combine_chunks()
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            term, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            column = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
            norm = 10 + 90 * n * filled // max(1, length)
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[column]))
            some = impact > 0
            if not some.any():
                continue
            grid = build(place[term[some]], column[some], impact[some])
            for item, own in enumerate(rows):
                best, score = best_columns(grid, own, count, least[item])
                if len(best) == count:
                    least[item] = score[-1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), item, np.int32)), pa.array(ids[best]), pa.array(score)], ["item", "doc_id", "score"])

    best = counted.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    # As many rows as a block has items.
    return ranked.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != LAST, F.col("doc_id")).alias("doc_id"), "score")
