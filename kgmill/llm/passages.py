"""Passages that occur again in later documents, with their places in the original text.

Texts are cut into units, the sentences of each line. Equal units (white space at the ends and case
aside) have equal hashes, which are grouped over the whole corpus; the document with the smallest
id keeps the unit, at its first place there. Later occurrences that follow one another form a
passage. Short passages stay, so common phrases are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgmill.llm.rules import words_at
from kgmill.llm.scan import characters, lines, mix, span_hashes, strip, text_function
from kgmill.llm.stored import stored

#: Repeated sentences of fewer words go with the passage around them, but don't make one.
LEAST_UNIT_WORDS = 4
STOPS = np.zeros(256, bool)
STOPS[list(b".!?")] = True
#: The bytes of the full-width stops, which no space follows.
WIDE_STOPS = [int.from_bytes(stop.encode()) for stop in "。！？"]


def _ideographs(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of Chinese and Japanese characters; each counts as a word, as no spaces part them."""
    marks = (data >= 0xE3) & (data <= 0xE9)
    at = np.flatnonzero(data == 0xE3)
    marks[at[data[at + 1] == 0x80]] = False  # punctuation
    return marks


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each sentence: a line's parts that end in a stop before a space, or in a full-width stop."""
    row, start, end = lines(data, offsets)
    cut = np.flatnonzero(STOPS[data[:-1]] & (data[1:] == 32)) + 1 if len(data) else np.zeros(0, np.int64)
    cut = cut[~np.isin(cut, offsets)]
    wide = np.flatnonzero((data == 0xE3) | (data == 0xEF))
    code = (data[wide].astype(np.int64) << 16) | (data[wide + 1].astype(np.int64) << 8) | data[wide + 2]
    wide = wide[np.isin(code, WIDE_STOPS)] + 3
    wide = wide[~np.isin(wide, offsets)]
    start = np.sort(np.concatenate([start, cut + 1, wide]), kind="stable")
    end = np.sort(np.concatenate([end, cut, wide]), kind="stable")
    row = np.searchsorted(offsets, start, "right") - 1
    # An empty text's line and the next text begin at the same byte.
    return row, start, np.maximum(end, start)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20
) -> DataFrame:
    """``(id, start, end, n_words, kept_id)``: code point ranges that an earlier document or place holds already.

    Every unit of a passage is repeated, and ``n_words``, the words in units of ``LEAST_UNIT_WORDS``
    or more, is at least ``min_words``. ``kept_id`` is the smallest id that keeps one of its units. Rows that repeat an id are one document. Rows
    without an id, null and empty texts have no passages.
    """
    def cut(data, offsets):
        row, start, end = units(data, offsets)
        start, end = strip(data, start, end)
        count = words_at(data, np.concatenate([start, end]), _ideographs(data))
        size = count[len(start):] - count[:len(start)]
        filled = size > 0
        row, start, end, size = row[filled], start[filled], end[filled], size[filled]
        size[size < LEAST_UNIT_WORDS] = 0
        key = span_hashes(data, start, end)
        again = np.ones(len(key), bool)
        again[np.unique(mix(key + mix(row.astype(np.uint64))), return_index=True)[1]] = False
        at = characters(data)
        base = at[offsets[row]]
        first = np.searchsorted(row, np.arange(len(offsets)))
        unit = pa.StructArray.from_arrays(
            [pa.array(key.view(np.int64)), pa.array((np.arange(len(row)) - first[row]).astype(np.int32)),
             pa.array((at[start] - base).astype(np.int32)), pa.array((at[end] - base).astype(np.int32)),
             pa.array(size.astype(np.int32)), pa.array(again)], ["key", "number", "start", "end", "words", "again"])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), unit)

    schema = "array<struct<key:bigint,number:int,start:int,end:int,words:int,again:boolean>>"
    found = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(text_function(cut, schema)(F.col(text_col))).alias("u")).select("id", "u.*")
    found = stored(found, "passage-units")
    kept = found.groupBy("key").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = found.join(kept, "key").where("again or id <> kept_id").drop("key", "again").distinct()
    # Consecutive numbers less their rank are the same all along a passage.
    own = Window.partitionBy("id").orderBy("number")
    return (
        later.withColumn("passage", F.col("number") - F.dense_rank().over(own))
        .groupBy("id", "passage").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.min("kept_id").alias("kept_id"))
        .where(F.col("n_words") >= min_words).drop("passage")
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` without their repeated passages; ``removed`` holds the ranges in the original text, in order."""
    gone = repeated_passages(docs, id_col, text_col, min_words).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")).withColumnRenamed("id", "_passage_id")
    out = docs.drop("removed").join(gone, F.col(id_col) == F.col("_passage_id"), "left").drop("_passage_id")
    # What stays lies between the end of one range and the start of the next.
    bounds = F.expr("concat(array(named_struct('start', 0, 'end', 0)), removed)")
    text = F.col(text_col)
    kept = F.transform(bounds, lambda r, i: F.substring(
        text, r["end"] + 1, F.coalesce(F.get(F.col("removed"), i)["start"], F.length(text)) - r["end"]))
    return out.withColumn(text_col, F.when(F.col("removed").isNull(), text).otherwise(F.array_join(kept, "")))
