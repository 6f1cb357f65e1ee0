"""Bounded samples for classifiers that learn from a table of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_labels(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """``(id, label)`` of the rows that have both."""
    return labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))


def positives_and_unlabelled(
    docs: DataFrame, labels: DataFrame, label_col: str, features: Column, id_col: str = "doc_id",
    most_positives: int = 4000, most_unlabelled: int = 12000,
) -> tuple[list, list]:
    """Features of positive texts, and features of texts drawn without regard to labels.

    Labels other than 1 are not used. At most ``most_positives`` and
    ``most_unlabelled`` rows are drawn, by hash of the id, so every part of the corpus is as likely.
    """
    known = known_labels(labels, label_col, id_col).where("label = 1").select("id").distinct()
    positive, rows = known.count(), docs.count()

    def thin(df: DataFrame, of: int, most: int) -> DataFrame:
        # A little under the bound in expectation, so that the limit seldom cuts.
        share = min(1.0, 0.95 * most / max(1, of))
        return df if share == 1 else df.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    chosen = thin(known, positive, most_positives).limit(most_positives)
    docs = docs.withColumnRenamed(id_col, "id")
    drawn = thin(docs, rows, most_unlabelled).select(features.alias("f")).limit(most_unlabelled).toPandas()["f"]
    # At most ``most_positives`` ids.
    found = docs.join(F.broadcast(chosen), "id").select(features.alias("f")).limit(most_positives).toPandas()["f"]
    return found.tolist(), drawn.tolist()
