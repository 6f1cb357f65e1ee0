"""Quality scores learnt from trusted good texts and unlabelled web text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm import pu
from kgmill.llm.rules import LETTERS, SPELLED, UPPER, text_counts
from kgmill.llm.samples import positives_and_unlabelled
from kgmill.llm.scan import SPACE, row_sums, text_function

STOPS = np.zeros(256, bool)
STOPS[list(b".,;:?")] = True
SHOUTS = np.zeros(256, bool)
SHOUTS[list(b"!")] = True


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares that describe how it is written, and its length."""
    counts = text_counts(data, offsets)
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(row_sums(~SPACE[data], offsets), 1)
    lines = row_sums(data == 10, offsets) + 1
    columns = [
        np.minimum(counts["n_symbols"] / n, 1), counts["n_repeat_words"] / n, counts["n_dup_lines"] / lines,
        row_sums(UPPER[data], offsets) / np.maximum(row_sums(LETTERS[data], offsets), 1),
        row_sums(SPELLED[data], offsets) / chars, np.minimum(row_sums(STOPS[data], offsets) / n, 1),
        np.minimum(row_sums(SHOUTS[data], offsets) / n, 1), np.minimum(counts["word_chars"] / n, 20) / 20,
        np.log1p(counts["n_words"]) / 10, (counts["n_words"] == 0).astype(float),
    ]
    shares = np.stack(columns, axis=1)
    # Roots and squares let the model tell a little of something from a lot of it.
    return np.concatenate([shares, np.sqrt(shares), shares ** 2], axis=1)


def _listed(data, offsets):
    found = features(data, offsets)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", into: str = "quality",
    most_positives: int = 4000, most_unlabelled: int = 12000,
) -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that the text is of good quality.

    The model sees how a text is written (symbols, repeats, capitals, stops, lengths), not its
    words. It learns from at most ``most_positives`` texts that ``labels`` calls good (1) and at most
    ``most_unlabelled`` texts whatever their label. Null and empty texts score alike.
    """
    samples = positives_and_unlabelled(
        docs.select(id_col, text_col), labels, label_col, text_function(_listed, "array<double>")(F.col(text_col)), id_col,
        most_positives, most_unlabelled)
    size = features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    positive, unlabelled = (np.reshape(x, (-1, size)) for x in samples)
    model = pu.fit(positive, unlabelled, pu.class_prior(positive, unlabelled))

    def score(data, offsets):
        return pa.array(model.score(features(data, offsets)))

    return docs.withColumn(into, text_function(score, "double")(F.col(text_col)))
