"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kgmill.llm import queries, ranked_search
from kgmill.llm.ranked_search import best_columns, build, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, count):
    """Rows ``item position, rank, doc_id, score``."""
    bags = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(bag.values()) for _, bag in bags]
    filled, length = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, bag in bags for t in bag)
    out = []
    for at, (_, text) in enumerate(items):
        scored = []
        for (i, bag), n in zip(bags, sizes):
            m = 10 + 90 * n * filled // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in set(terms(text)) if t in bag)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(at, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:count], 1)]
    return out


@pytest.mark.parametrize("seed", range(6))
def test_grid_search_equals_sums(seed):
    draw = np.random.default_rng(seed)
    full = np.where(draw.random((37, 500)) < draw.choice([0.02, 0.3]), draw.integers(1, draw.choice([3, 1000]), (37, 500)), 0)
    row, column = np.nonzero(full)
    grid = build(row, column, full[row, column])
    for _ in range(20):
        rows = draw.choice(37, draw.integers(1, 20), replace=False)
        sums = full[rows].sum(axis=0)
        best = [c for c in np.lexsort((np.arange(500), -sums)) if sums[c] > 0][:10]
        got, score = best_columns(grid, rows, 10)
        assert got.tolist() == best and score.tolist() == sums[best].tolist()


def test_ranks_equal_scoring_all(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "MOST_CELLS", 50)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    items = [(i, t) for i, t in texts[::3]] + [(7, "one TWO"), (None, "amber élan a"), (8, "nowhere-to-be-found"), (9, None), (10, ""), (7, "one two")]
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), count=4)
    expected = sorted(((items[at][0], rank, i, score) for at, rank, i, score in brute_force(rows, items, 4)), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    split = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), count=4, block_bytes=4000)
    assert sorted(map(tuple, split.collect()), key=str) == expected


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert rank_documents(docs, none).collect() == []
    assert rank_documents(none, docs.limit(3), id_col="item_id", item_id_col="doc_id").collect() == []


def test_all_documents_and_items(spark, folder):
    docs, items = ([tuple(r) for r in queries.read(spark, folder, t).select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = [(items[at][0], *rest) for at, *rest in brute_force(docs, items, 10)]
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect())) == sorted(expected)
