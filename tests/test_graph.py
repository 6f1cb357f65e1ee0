"""Redirect-chain closure against a brute-force walk, on edge sets built here."""

import random

import pytest
from pyspark.sql import functions as F

from kgmill.operators.graph import resolve_chains, transitive_pairs


def walk(edges):
    nxt = {}
    for s, t in edges:
        nxt[s] = min(t, nxt.get(s, t))
    out = {}
    for s in nxt:
        seen, node = {s}, nxt[s]
        while node in nxt and node not in seen:
            seen.add(node)
            node = nxt[node]
        out[s] = (None, True) if node in nxt else (node, False)
    return out


def run(spark, edges):
    df = spark.createDataFrame(edges, "source string, target string")
    return {r.source: (r.target, r.cyclic) for r in resolve_chains(df).collect()}


def test_chains_cycles_tails_and_duplicates(spark):
    edges = [
        ("a", "b"), ("b", "c"), ("c", "d"),          # a chain
        ("x", "y"), ("y", "x"),                       # a cycle
        ("t", "x"),                                   # a tail into the cycle
        ("s", "s"),                                   # a self-loop
        ("m", "n"), ("m", "z"), ("m", "n"),           # several targets, smallest wins; a repeat
    ]
    assert run(spark, edges) == walk(edges)


@pytest.mark.parametrize("length", [1, 5, 9, 40])
def test_long_chain_switches_to_doubling(spark, length):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(length)]
    assert run(spark, edges) == walk(edges)


def test_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        nodes = [f"v{i}" for i in range(40)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
        assert run(spark, edges) == walk(edges)


def test_transitive_pairs_with_cycle(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("D", "A")], "src string, dst string")
    got = {(r.src, r.dst) for r in transitive_pairs(df).collect()}
    nodes = "ABC"
    want = {(a, b) for a in nodes for b in nodes} | {("D", x) for x in nodes}
    assert got == want


def test_propagate_classes_against_brute_force(spark):
    from kgmill.operators.ontology import propagate_classes

    rng = random.Random(4)
    parent = {f"c{i}": f"c{rng.randrange(i)}" for i in range(1, 40)}
    mapped = {c: f"T{c}" for c in rng.sample(sorted(parent) + ["c0"], 6)}
    edges = spark.createDataFrame([(c, p, "parent") for c, p in parent.items()], "class string, related string, kind string")
    closure = transitive_pairs(edges.select(F.col("class").alias("src"), F.col("related").alias("dst"))).select(
        F.col("src").alias("class"), F.col("dst").alias("ancestor"))
    got = {r["class"]: r.target for r in propagate_classes(
        edges, spark.createDataFrame(list(mapped.items()), "class string, target string"), closure).collect()}
    want = {}
    for node in ["c0", *parent]:
        walk = node
        while walk is not None and walk not in mapped:
            walk = parent.get(walk)
        if walk is not None:
            want[node] = mapped[walk]
    assert got == want
