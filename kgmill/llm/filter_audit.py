"""What each of several text filters removes, in every order in which they can be applied.

Filters overlap: what one removes first, the next can no longer remove. One of them, the filter of
repeated texts, also depends on all other texts: of equal texts only the one with the smallest id
passes. The audit therefore reads the corpus as a stream of files. Keyed state holds the smallest id
of every text so far. A text counts as first until a smaller id arrives; then its count is taken
back and entered again as repeated. The changes land in a table, whose sums are the number of texts
for every part of the corpus and every set of filters that they fail. All orders follow from these sums.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kgmill.llm.rules import UPPER
from kgmill.llm.scan import SPACE, mix, row_sums, text_function, words
from kgmill.llm.stored import sent_if_small
from kgmill.session import scratch_path

#: The filters by letter. A: few words. B: few distinct words. C: many capitals. D: a symbol. E: a repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#$%&*|")] = True
#: Stands for the id of a row without one, which comes after all others.
LAST = (1 << 63) - 1
CHANGES = "part string, failed int, good boolean, toxic boolean, n long"


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Per text, the filters A to D that it fails, as bits in this order."""
    found = words(data, offsets, ~SPACE, fold_case=False)
    n = np.diff(found.first)
    keys = np.unique(mix(found.hash + mix(found.row.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(found.row[keys], minlength=len(n))
    characters = row_sums((data & 0xC0) != 0x80, offsets)
    fails = [n < 200, 100 * distinct < 50 * n, 100 * row_sums(UPPER[data], offsets) > 2 * characters, row_sums(SYMBOLS[data], offsets) > 0]
    return pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(fails)).astype(np.int32))


COPIES = "bucket long, hash long, again long, part string, failed int, good boolean, toxic boolean, first boolean, id long, n long"
COUNTED = ["part", "failed", "good", "toxic"]
TEXT = ["hash", "again"]


def _join_copies(frames):
    """Rows of equal texts in a slice of the table as one row per part and label, the smallest id apart."""
    for frame in frames:
        frame["first"] = frame["id"] == frame.groupby(TEXT)["id"].transform("min")
        yield frame.groupby(["bucket", *TEXT, *COUNTED, "first"], as_index=False).agg(id=("id", "min"), n=("id", "size"))


def _pack(frame: pd.DataFrame) -> bytes:
    out = pa.BufferOutputStream()
    feather.write_feather(frame, out, compression="lz4")
    return out.getvalue().to_pybytes()


def _count_changes(key, frames, state):
    """Enter a bucket's new rows; where a smaller id arrives, take back what the smallest so far counted as.

    State: the rows that hold the smallest id of each text.
    """
    new = pd.concat(frames)
    old = feather.read_feather(pa.BufferReader(state.get[0])) if state.exists else new[:0]
    rows = pd.concat([old, new], ignore_index=True)
    entered = np.arange(len(rows)) >= len(old)
    passes = rows["first"] & (rows["id"] == rows.groupby(TEXT)["id"].transform("min"))
    if entered[passes].any():
        state.update((_pack(rows[passes]),))
    repeated = rows["failed"] | REPEATED
    back = ~entered & ~passes
    changes = pd.concat([rows[entered].assign(failed=rows["failed"].where(passes, repeated)), rows[back].assign(n=-rows["n"]), rows[back].assign(failed=repeated)])
    yield changes.groupby(COUNTED, as_index=False)["n"].sum()


def count_failures(
    docs: DataFrame, labels: DataFrame, buckets: int, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
    checkpoint: str | None = None, table: str | None = None,
) -> DataFrame:
    """Texts per part, failed filters and label: ``part, failed, good, toxic, n``.

    ``docs`` is a stream of texts with integer ids; it is read to the end in micro-batches. State is
    kept in ``buckets`` of texts; a thousand texts in each make the calls few and the state of one
    small. With the ``checkpoint`` and ``table`` of an earlier call, only files that came since are
    read, and the sums cover both. Null texts count as empty, a null part as the empty string. Rows without an id
    come after all others; rows that share the smallest id all pass the filter of repeated texts.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; texts without a label are neither good nor toxic.
    """
    spark = docs.sparkSession
    known = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit("again"), text).alias("again"), text_function(failed_filters, "int")(text).alias("failed"))
    marked = judged.join(sent_if_small(known), "id", "left").select(
        F.pmod("hash", F.lit(buckets)).alias("bucket"), "hash", "again", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), "id")
    changes = marked.mapInPandas(_join_copies, COPIES).groupBy("bucket").applyInPandasWithState(
        _count_changes, CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout)
    base = scratch_path(spark, "filter-audit")
    table = table or f"{base}/changes"
    changes.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint or f"{base}/checkpoint").start(
        table, format="parquet", outputMode="append").awaitTermination()
    found = spark.read.schema(CHANGES).parquet(table)
    return found.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def compare_orders(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step in it: what the step's filter removes and what it costs.

    ``counts`` comes from :func:`count_failures`. A part has 80 different steps (a filter and the set
    of filters before it), which the orders share.
    """
    steps = [(before, bit) for bit in (1 << i for i in range(len(FILTERS))) for before in range(1 << len(FILTERS)) if not before & bit]
    orders = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            orders.append(("".join(FILTERS[k] for k in order), step, before, 1 << i))
            before |= 1 << i
    step = F.explode(F.array(*(F.struct(F.lit(a).alias("before"), F.lit(b).alias("filter")) for a, b in steps)))
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    free = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition, n="n"):
        return F.sum(F.when(condition, F.col(n)).otherwise(0))

    per_part = counts.groupBy("part", "failed").agg(F.sum("n").alias("n"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))
    # A filter comes right after a given set of k others in k! (4 - k)! of the orders.
    weight = F.element_at(F.array(*(F.lit(math.factorial(k) * math.factorial(len(FILTERS) - 1 - k)) for k in range(len(FILTERS)))), F.bit_count("before") + 1)
    found = per_part.select("*", step.alias("s")).select("part", "failed", "n", "good", "toxic", "s.*").groupBy("part", "before", "filter").agg(
        total(free & ~fails).alias("kept"), total(free & fails).alias("removed"), total(~free & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"), total(free & fails, "good").alias("good_lost"),
        total(free & fails, "toxic").alias("toxic_lost"))
    shares = found.groupBy("part", "filter").agg(F.sum(F.col("removed") * weight).alias("shapley"))
    places = spark.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    # 600 rows.
    return found.join(shares, ["part", "filter"]).join(F.broadcast(places), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
