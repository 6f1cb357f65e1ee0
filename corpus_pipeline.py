"""Turns a raw document table into a weighted training corpus, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what it leaves of ``docs``, with the same
columns; the last one adds the sampling rate. :func:`run` stores every stage's result, so a stage
reads its predecessor's files and a failed one can start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgmill.llm.decontaminate import find_passages
from kgmill.llm.line_dedup import drop_shared_lines
from kgmill.llm.mixing import mix_to_shares
from kgmill.llm.queries import LANGUAGE_SHARES, read
from kgmill.llm.rules import judge_texts
from kgmill.llm.shingle_join import near_copies
from kgmill.llm.stored import sent_if_small, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that a quality rule rejects."""
    return judge_texts(docs, into="_verdict").where("_verdict.kept").drop("_verdict")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that three or more documents share, except in the one with the largest id; documents left without a word go."""
    out = drop_shared_lines(docs).where(F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that near copies connect, keep the one with the largest id, which has the lines they shared."""
    # A group's smallest id names it and has no row here.
    others = stored(near_copies(docs, counted=False).where("component_id <> id").select("id", "component_id").distinct(), "near-copies")
    groups = others.groupBy("component_id").agg(F.max("id").alias("kept"))
    spare = others.join(groups.select(F.col("kept").alias("id")), "id", "left_anti").select("id").union(groups.select("component_id"))
    return docs.join(sent_if_small(stored(spare.withColumnRenamed("id", "doc_id"), "spare-copies")), "doc_id", "left_anti")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item.

    Items of fewer words are no evidence: any text may hold them.
    """
    items = read(spark, folder, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= 10)
    found = find_passages(docs, items, into="_overlap")
    return found.where(F.size("_overlap.hits") == 0).drop("_overlap")


def weigh_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ``rate`` at which to draw each document, at least 1, so that languages meet their shares."""
    mixed = mix_to_shares(docs, docs, LANGUAGE_SHARES, least_rate=1.0)
    return mixed.withColumn("rate", F.col("mix.rate")).drop("mix")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("language mixing", weigh_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
