"""Removal of lines that several documents share.

Most lines of a corpus occur once, so they should not be shuffled. Two Bloom filters find the
rest: one of line hashes seen once, one of hashes seen again. Line hashes (eight bytes each, at
most two of a kind per slice of text) are dealt out by value, so every task owns a range of both
filters, and only the second filter, of a fixed size, goes to the executors. Lines that it knows
are suspects. Their digests are grouped to count the documents exactly; a line that the filter
suspects wrongly is found to be rare there and stays. When the corpus outgrows the filter, more
lines become suspects and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import LOWER, characters, lines, lists, mix, slices, span_hashes, strip, text_bytes, text_function
from kgmill.llm.stored import stored

#: Bits of the filter of repeated lines that every executor holds: 32 MB.
FILTER_BITS = 1 << 28
#: Ranges of the filter, each built on its own.
RANGES = 256
#: Bits of the filter of lines seen once, for each range: 1 MB, in one task at a time.
SEEN_BITS = 1 << 23


def _places(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Three positions per hash in a filter of ``bits`` bits."""
    for k in range(3):
        yield (mix(hashes + np.uint64(k + 1)) & np.uint64(bits - 1)).astype(np.int64)


def _known(table: np.ndarray, hashes: np.ndarray, bits: int, start: np.ndarray | int = 0) -> np.ndarray:
    out = np.ones(len(hashes), bool)
    for at in _places(hashes, bits):
        at = at + start
        out &= (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return out


def _add(table: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    for at in _places(hashes, bits):
        np.bitwise_or.at(table, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def _keyed_lines(data, offsets, least_length):
    """Row, start, end and hash of the stripped lines that are long enough."""
    row, start, end = lines(data, offsets)
    start, end = strip(data, start, end)
    long = end - start >= least_length
    row, start, end = row[long], start[long], end[long]
    count = characters(data)
    long = count[end] - count[start] >= least_length
    row, start, end = row[long], start[long], end[long]
    return row, start, end, span_hashes(data, start, end)


def repeat_filter(docs: DataFrame, text_col: str, least_length: int) -> np.ndarray:
    """Bits of a Bloom filter that knows every line key held by at least two texts."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                row, _, _, key = _keyed_lines(*text_bytes(part), least_length)
                # Once per text, and at most twice per slice: enough to tell a repeat.
                own = np.sort(key[np.unique(mix(key + mix(row.astype(np.uint64))), return_index=True)[1]])
                twice = own[1:][own[1:] == own[:-1]]
                own = np.sort(np.concatenate([np.unique(own), np.unique(twice)]))
                cut = np.searchsorted(own >> np.uint64(64 - 8), np.arange(RANGES + 1))
                some = np.flatnonzero(np.diff(cut))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, pa.int32()), pa.array([own[cut[i]:cut[i + 1]].tobytes() for i in some], pa.binary())],
                    ["part", "hashes"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            rows = batch.to_pydict()
            packed: dict[int, list[bytes]] = {}
            for part, hashes in zip(rows["part"], rows["hashes"]):
                packed.setdefault(part, []).append(hashes)
            for part, own in packed.items():
                once, again = seen.setdefault(
                    part, (np.zeros(SEEN_BITS // 8, np.uint8), np.zeros(FILTER_BITS // RANGES // 8, np.uint8)))
                key, count = np.unique(np.frombuffer(b"".join(own), np.uint64), return_counts=True)
                _add(again, key[(count > 1) | _known(once, key, SEEN_BITS)], FILTER_BITS // RANGES)
                _add(once, key, SEEN_BITS)
        for part, (_, again) in seen.items():
            filled = np.flatnonzero(again)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([filled.astype(np.int32).tobytes()], pa.binary()),
                 pa.array([again[filled].tobytes()], pa.binary())], ["part", "place", "bits"])

    tasks = min(RANGES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = docs.select(text_col).mapInArrow(hashes, "part int, hashes binary").repartition(tasks, "part")
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    # Together no more than the filter itself, whatever the corpus.
    for part, place, bits in found.mapInArrow(build, "part int, place binary, bits binary").collect():
        table[np.frombuffer(place, np.int32) + part * (FILTER_BITS // RANGES // 8)] = np.frombuffer(bits, np.uint8)
    return table


def shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_length: int = 20
) -> DataFrame:
    """``(id, drop)``: for each document, digests of the line keys that it has to give up.

    A key is the line without ASCII white space at its ends and with A-Z in lower case. Keys of at
    least ``min_length`` code points held by ``min_docs`` or more different ids stay only in the
    largest id. Rows without an id are not counted and give up nothing.
    """
    known = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, text_col, min_length))

    def suspects(data, offsets):
        row, start, end, key = _keyed_lines(data, offsets, min_length)
        part = (key >> np.uint64(64 - 8)).astype(np.int64)
        hit = _known(known.value, key, FILTER_BITS // RANGES, part * (FILTER_BITS // RANGES))
        folded = LOWER[data]
        digests = [hashlib.blake2b(folded[a:b], digest_size=16).digest() for a, b in zip(start[hit].tolist(), end[hit].tolist())]
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row[hit], np.arange(len(offsets))), pa.int32()), pa.array(digests, pa.binary()))

    held = stored(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.array_distinct(text_function(suspects, "array<binary>")(F.col(text_col))).alias("keys"))
        .where(F.size("keys") > 0).select("id", F.explode("keys").alias("key")).distinct(), "suspect-lines")
    shared = held.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    return (
        held.join(shared, "key").where(F.col("id") != F.col("keeper"))
        .groupBy("id").agg(F.collect_list("key").alias("drop"))
    )


def _without(data, offsets, drop):
    """Each text less the lines whose digests are listed, and how many those were; null where nothing is listed."""
    texts, counts = [], []
    for i, gone in enumerate(drop.to_pylist()):
        if not gone:
            texts.append(None)
            counts.append(0)
            continue
        gone, own = set(gone), bytes(data[offsets[i]:offsets[i + 1]]).split(b"\n")
        kept = [x for x in own if hashlib.blake2b(x.strip(b" \t\n\v\f\r").lower(), digest_size=16).digest() not in gone]
        texts.append(b"\n".join(kept))
        counts.append(len(own) - len(kept))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_length: int = 20,
    counts_into: str | None = None,
) -> DataFrame:
    """``docs`` with the shared lines taken out of the text; the other lines stay as they are, joined by ``\\n``.

    With ``counts_into``, a struct column of that name gets the lines before (``n_lines``) and the
    lines taken out (``n_dropped``). A null text is one empty line and becomes an empty text. Rows
    that repeat an id count as one document and are cleaned alike; other columns stay.
    """
    gone = shared_lines(docs, id_col, text_col, min_docs, min_length).select(
        F.col("id").alias("_shared_id"), F.col("drop").alias("_shared_drop"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    cleaned = text_function(_without, "text string, n_dropped long")
    # Only texts that lose a line go through Python.
    out = docs.join(gone, F.col(id_col) == F.col("_shared_id"), "left").withColumn(
        "_shared_new", cleaned(F.when(F.col("_shared_drop").isNotNull(), text), F.col("_shared_drop")))
    if counts_into:
        n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
        out = out.withColumn(counts_into, F.struct(
            n_lines.cast("long").alias("n_lines"), F.col("_shared_new.n_dropped").alias("n_dropped")))
    return out.withColumn(text_col, F.coalesce("_shared_new.text", text)).drop("_shared_id", "_shared_drop", "_shared_new")
