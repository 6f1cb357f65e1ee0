"""The corpus jobs by name: each reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgmill.llm import byte_pairs, passages, rules, token_counts
from kgmill.llm.decontaminate import find_passages
from kgmill.llm.filter_audit import compare_orders, count_failures
from kgmill.llm.line_dedup import drop_shared_lines
from kgmill.llm.mixing import mix_to_shares
from kgmill.llm.page_text import extract_text
from kgmill.llm.quality import score_quality
from kgmill.llm.ranked_search import rank_documents
from kgmill.llm.shingle_join import near_copies
from kgmill.llm.toxicity import score_toxicity


#: Target shares of the languages in the training mixture.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the counts behind it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return rules.judge_texts(docs).select("doc_id", "verdict.*")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped per document, and the digest of the text that stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, counts_into="lines").select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose 3-word shingles overlap by nine tenths, directly or through others."""
    docs = read(spark, folder, "documents")
    return near_copies(docs, shingle_words=3, similarity=0.9).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word windows of benchmark items, and the items found."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", F.size("overlap.hits").cast("long").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (F.size("overlap.hits") > 0).alias("contaminated"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def language_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document that brings the languages to their target shares."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return mix_to_shares(docs, docs, LANGUAGE_SHARES).select("doc_id", "mix.*")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    vocabulary = token_counts.read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_section_tokens(docs, vocabulary).select("doc_id", "tokens.*")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, for each order in which they can be applied.

    The documents arrive in about four micro-batches of whole files: each one rewrites the state it touches.
    """
    docs = read(spark, folder, "documents")
    # As a pattern that only this name matches, the path may be a file as well as a folder.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", len(docs.inputFiles()) // 4 + 1).parquet(f"{folder}/documents.[p]arquet")
    return compare_orders(spark, count_failures(stream, read(spark, folder, "labels"), buckets=docs.count() // 1000 + 1))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    vocabulary = token_counts.read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of every document that an earlier one holds already, and the digest of the text that stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select("doc_id", "removed", F.sha2("text", 256).alias("kept_sha256"))


def _fold(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    labels = read(spark, folder, "labels").where(_fold(4) != 2)
    scored = score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), labels, into="score")
    return scored.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    labels = read(spark, folder, "labels").where(_fold(3) != 1)
    scored = score_quality(read(spark, folder, "documents").select("doc_id", "text"), labels, into="score")
    return scored.select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = extract_text(read(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
