"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding each section on its own would cut tokens at every boundary and count too many. Here a
text is encoded once; the tokens' byte lengths give their spans, and an interval join assigns each
to a section. A token that crosses a boundary counts once, where its first byte is, or, with
``owner="last"``, where its last byte is.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgmill.llm.scan import characters, lines, text_function

#: How the vocabulary's own texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(x) for x in table]
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """The lines of a byte-pair rank file (base64 token, rank), read by Spark."""
    return "\n".join(r[0] for r in spark.read.text(path).collect()).encode()


def count_section_tokens(
    docs: DataFrame, vocabulary: bytes, text_col: str = "text", into: str = "tokens", owner: str = "first"
) -> DataFrame:
    """``docs`` with a struct column: ``n_tokens`` and ``sections``, an array of ``start, end, n_tokens``.

    Sections are the text's lines, in order, with their code point range; the line break belongs to
    the line before it. The sections' tokens add up to ``n_tokens``. A null or empty text has one
    empty section. Other columns and repeated rows stay as they are.
    """
    if owner not in ("first", "last"):
        raise ValueError("owner is 'first' or 'last'")
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(data, offsets):
        encoding, sizes = _encoding(known.value)
        row, start, end = lines(data, offsets)
        own, ends = [], []
        for i in range(len(offsets) - 1):
            tokens = np.array(encoding.encode_ordinary(bytes(data[offsets[i]:offsets[i + 1]]).decode()), np.int64)
            own.append(len(tokens))
            ends.append(offsets[i] + np.cumsum(sizes[tokens]))
        own, ends = np.array(own, np.int64), np.concatenate(ends) if ends else np.zeros(0, np.int64)
        size = np.diff(ends, prepend=0)
        held = ends - 1 if owner == "last" else ends - size
        section = np.searchsorted(start, held, "right") - 1
        count = np.bincount(section, minlength=len(start)).astype(np.int64)
        at = characters(data)
        base = at[offsets[row]]
        sections = pa.StructArray.from_arrays(
            [pa.array((at[start] - base).astype(np.int32)), pa.array((at[end] - base).astype(np.int32)), pa.array(count.astype(np.int32))],
            ["start", "end", "n_tokens"])
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(offsets))), pa.int32()), sections)
        return pa.StructArray.from_arrays([pa.array(own), listed], ["n_tokens", "sections"])

    schema = "n_tokens long, sections array<struct<start:int,end:int,n_tokens:int>>"
    return docs.withColumn(into, text_function(run, schema)(F.col(text_col)))
