"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm import pu
from kgmill.llm.samples import known_labels, positives_and_unlabelled
from kgmill.llm.scan import ALPHANUMERIC, lists, mix, row_sums, span_hashes, text_function, words
from kgmill.llm.stored import sent_if_small, stored

#: Slots that word hashes fall into.
SLOTS = 1 << 20
STEM_BYTES = (4, 6)
#: Standard deviations by which a telling word's toxic texts exceed what chance would give.
LEAST_EXCESS = 6
#: Share of a telling word's texts that are toxic: more often than not.
LEAST_TOXIC = 0.5


def _slots(data, found):
    """Slots per word: of the whole word, and of how it begins, which inflected and joined words share."""
    begins = (span_hashes(data, found.start, np.minimum(found.end, found.start + n)) + np.uint64(n) for n in STEM_BYTES)
    return [(h % np.uint64(SLOTS)).astype(np.int64) for h in (found.hash, *map(mix, begins))]


def _listed(data, offsets):
    """The distinct slots of each text."""
    found = words(data, offsets, ALPHANUMERIC)
    slots = np.concatenate(_slots(data, found)).astype(np.uint64)
    # np.unique() would hash the keys first, which takes far longer than sorting them.
    keys = np.sort((np.tile(found.row, 1 + len(STEM_BYTES)).astype(np.uint64) << np.uint64(32)) | slots)
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return lists((keys >> np.uint64(32)).astype(np.int64), len(offsets) - 1, (keys & np.uint64(0xFFFFFFFF)).astype(np.int32))


def _telling(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, least_texts: int) -> np.ndarray:
    """Marks the slots of words whose texts are mostly toxic, counted over all toxic and all other texts."""
    known = known_labels(labels, label_col, id_col)
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = sent_if_small(stored(known.where("label = 1").select("id").distinct(), "toxic-ids"))
    slots = text_function(_listed, "array<int>")(F.col("text")).alias("slots")
    positive = texts.join(ids, "id", "left_semi")
    share = positive.count() / max(1, texts.count())
    # Texts of the same words are copies, which say no more about a word than one of them. With explode(), Spark would
    # leave out texts without words before it joins, for which it reads the words of all texts, not only of toxic ones.
    toxic = (
        positive.select(slots).groupBy("slots").agg(F.count("*").alias("copies")).select(F.explode_outer("slots").alias("slot"), "copies")
        .groupBy("slot").agg(F.count("*").alias("texts"), F.sum("copies").alias("toxic")).where(F.col("texts") >= least_texts)
    )
    every = texts.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("every"))
    chance = F.col("every") * share
    # How much more often than by chance a word's texts are toxic. No word exceeds one that only toxic texts hold.
    found = stored(toxic.join(every, "slot").where(F.col("toxic") - chance >= LEAST_EXCESS * F.sqrt(chance + 1)).select(
        "slot", (F.col("toxic") / chance).alias("lift"), ((F.col("toxic") - 2 * F.sqrt("toxic")) / chance).alias("sure")), "toxic-words")
    most = found.agg(F.max("sure")).first()[0] or 1.0
    telling = np.zeros(SLOTS, bool)
    telling[found.where(F.col("lift") >= LEAST_TOXIC * max(1.0, most)).select("slot").toPandas()["slot"].to_numpy(np.int64)] = True
    return telling


def _features(data, offsets, telling):
    """Per text: telling words by share, by number and at all, and the text's length."""
    found = words(data, offsets, ALPHANUMERIC)
    n = np.diff(found.first)
    hits = row_sums(np.any([telling[slot] for slot in _slots(data, found)], axis=0), found.first)
    share = hits / np.maximum(n, 1)
    return np.stack([share, np.sqrt(share), np.log1p(hits), np.minimum(hits, 1), np.log1p(n)], axis=1)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", into: str = "toxicity",
    least_texts: int = 6, most_positives: int = 4000, most_unlabelled: int = 12000,
) -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that the text is toxic.

    The model sees how many of a text's words are telling, and nothing else. A telling word stands in
    ``least_texts`` different texts or more that ``labels`` calls toxic (1), and seldom in others; all
    texts count. The model's few weights come from at most ``most_positives`` toxic texts and at most
    ``most_unlabelled`` texts whatever their label. Null and empty texts hold no word and score alike.
    """
    texts = docs.select(id_col, text_col)
    telling = docs.sparkSession.sparkContext.broadcast(_telling(texts, labels, id_col, text_col, label_col, least_texts))

    def describe(data, offsets):
        found = _features(data, offsets, telling.value)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    samples = positives_and_unlabelled(
        texts, labels, label_col, text_function(describe, "array<double>")(F.col(text_col)), id_col, most_positives, most_unlabelled)
    positive, unlabelled = (np.reshape(x, (-1, 5)) for x in samples)
    model = pu.fit(positive, unlabelled, pu.class_prior(positive, unlabelled))

    def score(data, offsets):
        return pa.array(model.score(_features(data, offsets, telling.value)))

    return docs.withColumn(into, text_function(score, "double")(F.col(text_col)))
