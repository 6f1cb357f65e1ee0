"""Recursive jobs over edge tables: redirect chains and class closures.

Each round is a distributed join; the driver only loops and reads a count.
Rounds are cut from the lineage with reliable checkpoints in the session's
shared checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.session import reliable_checkpoint


def _checkpoint(df: DataFrame) -> DataFrame:
    return reliable_checkpoint(df)


CHECKPOINT_EVERY = 1
WALK_STEPS = 4


def _walk_step(state: DataFrame, successors: DataFrame, step: int) -> DataFrame:
    """Move every unfinished pointer one edge forward."""
    j = state.join(successors, F.col("ptr") == F.col("_src"), "left")
    moved = ~F.col("done") & F.col("_dst").isNotNull()
    return j.select(
        "source",
        F.when(moved, F.col("_dst")).otherwise(F.col("ptr")).alias("ptr"),
        F.when(moved, F.col("_sink")).otherwise(F.col("done")).alias("done"),
        F.when(moved & F.col("_sink"), F.lit(step)).otherwise(F.col("round")).alias("round"),
    )


def _double(state: DataFrame, rnd: int) -> DataFrame:
    """Jump every unfinished pointer to where its target's pointer is."""
    active = state.filter(~F.col("done")).alias("a")
    table = state.select(F.col("source").alias("_s"), F.col("ptr").alias("_p"), F.col("done").alias("_d"))
    step = active.join(table, F.col("a.ptr") == F.col("_s"), "inner").select(
        F.col("a.source").alias("source"), F.col("_p").alias("ptr"), F.col("_d").alias("done"),
        F.when(F.col("_d"), F.lit(rnd)).otherwise(F.lit(-1)).alias("round"),
    )
    return state.filter(F.col("done")).unionByName(step)


def resolve_chains(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """End of each source's chain in a graph of ``(source, target)`` edges.

    With several targets the smallest wins, so every node has at most one
    successor. Pointers first walk a few single steps in one plan, which
    ends most redirect chains in one job; if chains are still ending then,
    pointer doubling takes over and needs only logarithmically many rounds.
    A step or round that ends no chain proves the rest never end: they lie
    in a cycle or lead into one, and are returned with ``cyclic`` true and a
    null target. The walk and every doubling round end in a reliable
    checkpoint, bounding both the lineage a lost executor would replay and
    the plan, which would otherwise double with each round.
    """
    nxt = edges.filter(F.col("source").isNotNull() & F.col("target").isNotNull()).groupBy("source").agg(
        F.min("target").alias("target")
    )
    sources = nxt.select(F.col("source").alias("_n"), F.lit(True).alias("_has"))
    successors = nxt.join(sources, F.col("target") == F.col("_n"), "left").select(
        F.col("source").alias("_src"), F.col("target").alias("_dst"), F.col("_has").isNull().alias("_sink")
    ).persist()
    state = successors.select(
        F.col("_src").alias("source"), F.col("_dst").alias("ptr"), F.col("_sink").alias("done"), F.lit(0).alias("round")
    )
    for step in range(1, WALK_STEPS + 1):
        state = _walk_step(state, successors, step)
    state = _checkpoint(state)
    stats = state.agg(
        F.count_if(~F.col("done")).alias("open"), F.count_if(F.col("round") == WALK_STEPS).alias("new")
    ).first()
    previous = None
    rnd = 0
    while stats["open"] > 0 and stats["new"] > 0 and rnd < max_rounds:
        rnd += 1
        following = _double(state, rnd)
        following = _checkpoint(following) if rnd % CHECKPOINT_EVERY == 0 else following.persist()
        previous, state = state, following
        stats = state.agg(
            F.count_if(~F.col("done")).alias("open"), F.count_if(F.col("round") == rnd).alias("new")
        ).first()
        previous.unpersist()
    successors.unpersist()
    return state.select(
        "source", F.when(F.col("done"), F.col("ptr")).alias("target"), (~F.col("done")).alias("cyclic")
    )


def closed_map(chains: DataFrame) -> DataFrame:
    """The usable part of :func:`resolve_chains`: non-cyclic sources and their ends."""
    return chains.filter(~F.col("cyclic")).select("source", "target")


def transitive_pairs(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """All ``(src, dst)`` pairs joined by a path of one or more ``edges``.

    Frontier expansion: each round joins only the pairs found in the round
    before, and an anti-join keeps pairs already known out, so cycles end the
    loop instead of growing it.
    """
    base = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    base = _checkpoint(base)
    reach, frontier = base, base
    step_edges = base.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    for _ in range(max_rounds):
        step = frontier.join(step_edges, F.col("dst") == F.col("_via")).select("src", F.col("_to").alias("dst")).distinct()
        new = _checkpoint(step.join(reach, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            break
        reach = _checkpoint(reach.unionByName(new))
        frontier = new
    return reach
