"""Sampling rates that bring a corpus to target shares of its domains.

A document need not belong to one domain. A classifier learnt from a table of labelled texts gives
each document a probability for every domain, and the rates are fitted to what the mixture holds in
expectation: the nonnegative rates that bring the expected tokens of every domain closest to its
target, by least squares. A projected-gradient step needs only the total of each domain, so the
documents stay where they are; a document's own rate follows from the totals of the steps so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import SPACE, slices, text_bytes, text_function, words
from kgmill.llm.stored import stored

#: Slots that word hashes are counted in.
SLOTS = 1 << 14
#: A text's words count as evidence of at most so many independent words, which keeps memberships soft.
EVIDENCE_WORDS = 12


def word_table(labelled: DataFrame, domain_col: str, text_col: str) -> tuple[list, np.ndarray, np.ndarray]:
    """Domains, the share of labelled texts in each, and log-probabilities of word slots by domain."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for part in slices(batch.column(1)):
                found = words(*text_bytes(part), SPACE == 0)
                own = np.array(names[at:at + len(part)], object)
                at += len(part)
                for name in set(own.tolist()):
                    mine = own == name
                    texts, slots = totals.get(name, (0, np.zeros(SLOTS, np.int64)))
                    totals[name] = texts + int(mine.sum()), slots + np.bincount(
                        (found.hash[mine[found.row]] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        for name, (texts, slots) in totals.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(used) + 1), pa.string()), pa.array([-1, *used.tolist()], pa.int32()),
                 pa.array([texts, *slots[used].tolist()], pa.int64())], ["domain", "slot", "n"])

    known = labelled.where(F.col(domain_col).isNotNull()).select(F.col(domain_col).cast("string"), text_col)
    rows = known.mapInArrow(count, "domain string, slot int, n long").groupBy("domain", "slot").agg(F.sum("n").alias("n"))
    # At most SLOTS rows for each domain.
    counts = rows.toPandas().sort_values("domain")
    domains = sorted(counts["domain"].unique())
    texts, table = np.zeros(len(domains)), np.ones((len(domains), SLOTS))
    for i, name in enumerate(domains):
        own = counts[counts["domain"] == name]
        texts[i] = own["n"][own["slot"] == -1].sum()
        words_of = own[own["slot"] >= 0]
        table[i, words_of["slot"].to_numpy()] += words_of["n"].to_numpy()
    return domains, texts / max(1, texts.sum()), np.log(table / table.sum(axis=1, keepdims=True))


def memberships(docs: DataFrame, text_col: str, prior: np.ndarray, table: np.ndarray, into: str) -> DataFrame:
    """``docs`` with a struct of the text's ``n_tokens`` and its probability for each domain, ``p``."""
    known = docs.sparkSession.sparkContext.broadcast((np.log(np.maximum(prior, 1e-9)), table))

    def run(data, offsets):
        log_prior, log_table = known.value
        found = words(data, offsets, ~SPACE)
        count = np.diff(found.first)
        slot = (found.hash % np.uint64(SLOTS)).astype(np.int64)
        score = np.stack([np.bincount(found.row, weights=t[slot], minlength=len(count)) for t in log_table], axis=1)
        score = log_prior + score * (np.minimum(count, EVIDENCE_WORDS) / np.maximum(count, 1))[:, None]
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return pa.StructArray.from_arrays(
            [pa.array(count), pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * len(log_prior), pa.int32()), pa.array(p.ravel()))],
            ["n_tokens", "p"])

    return docs.withColumn(into, text_function(run, "n_tokens long, p array<double>")(F.col(text_col)))


def rates_after(p: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Rates of documents with memberships ``p`` after gradient steps, each given by its domains' residuals."""
    rate = np.full(len(p), max(1.0, least))
    for residual in steps:
        rate = np.maximum(least, rate - p @ residual)
    return rate


def fit_rates(members: DataFrame, goals: np.ndarray, least: float, tolerance: float, most_steps: int) -> np.ndarray:
    """Residuals of the projected-gradient steps towards the domains' ``goals``, in tokens.

    With the loss of each domain divided by its own tokens, and steps measured per token, the step
    length 1 always converges. ``members`` has ``n_tokens`` and ``p``.
    """
    size = len(goals)
    steps = np.zeros((0, size))

    def totals(done: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                tokens = batch.column(0).to_numpy(zero_copy_only=False)
                p = batch.column(1).flatten().to_numpy().reshape(-1, size)
                total += (tokens * rates_after(p, done, least)) @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["domain", "tokens"])

        rows = members.select("n_tokens", "p").mapInArrow(run, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens")).collect()
        out = np.zeros(size)
        for domain, tokens in rows:
            out[domain] = tokens
        return out

    natural = None
    for _ in range(most_steps):
        now = totals(steps)
        natural = np.maximum(now, 1.0) if natural is None else natural
        residual = (now - goals) / natural
        if len(steps) and np.abs(residual - steps[-1]).max() < tolerance or np.abs(residual).max() < tolerance:
            break
        steps = np.vstack([steps, residual])
    return steps


def mix_to_shares(
    docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text",
    domain_col: str = "lang", total_tokens: float | None = None, least_rate: float = 0.0, tolerance: float = 1e-3,
    most_steps: int = 40,
) -> DataFrame:
    """``docs`` with ``mix``: its ``n_tokens``, ``domains`` (a map of probabilities) and sampling ``rate``.

    ``labelled`` holds texts with their domain in ``domain_col``. ``shares`` are the domains' target
    weights; labelled domains without one get no tokens, and the shares of domains without labelled
    texts go to the others. ``total_tokens`` defaults to the corpus's own, or, with a ``least_rate`` above 0, to the
    least total that thins no domain below that rate. If no labelled domain has a share, the mixture stays as it
    is. ``docs`` is read twice. Null and empty texts
    have no tokens and the labelled texts' average domains. An empty corpus stays empty.
    """
    domains, prior, table = word_table(labelled, domain_col, text_col)
    weight = np.array([shares.get(d, 0.0) for d in domains])
    weight = weight / max(weight.sum(), 1e-12)
    if not domains:
        return docs.withColumn("mix", F.lit(None).cast("struct<n_tokens:bigint,domains:map<string,double>,rate:double>"))
    members = stored(memberships(docs.select(text_col), text_col, prior, table, "m").select("m.*"), "memberships")
    sums = members.select(*[F.sum(F.col("n_tokens") * F.col("p")[i]) for i in range(len(domains))]).first()
    natural = np.array([x or 0.0 for x in sums])
    if not weight.any():
        weight = natural / max(natural.sum(), 1e-12)
    total = total_tokens or natural.sum()
    if least_rate > 0 and total_tokens is None:
        total = least_rate * (natural[weight > 0] / weight[weight > 0]).max(initial=0.0)
    steps = fit_rates(members, weight * total, least_rate, tolerance, most_steps)

    def rate(p: pa.Array) -> pa.Array:
        return pa.array(rates_after(p.flatten().to_numpy().reshape(-1, len(domains)), steps, least_rate))

    out = memberships(docs, text_col, prior, table, "_mix")
    names = F.array(*(F.lit(d) for d in domains))
    return out.withColumn("mix", F.struct(
        F.col("_mix.n_tokens").alias("n_tokens"), F.map_from_arrays(names, "_mix.p").alias("domains"),
        F.arrow_udf(rate, "double")("_mix.p").alias("rate"))).drop("_mix")
