"""Exact join of documents whose word shingles overlap, by T-occurrence search.

Two sets with a Jaccard similarity of at least ``t`` differ in few shingles. So if all shingles
are dealt into more parts than can differ, some parts agree in full (pigeonhole). Each document
sends out digests of just enough of its parts, leaving out the smallest, which say little; equal
sets count as one document throughout. Documents that share a part's digest with the same leading
document form a group, and every link lies within some group.

A group is joined by T-occurrence search over the inverted lists of its shingles: to link, a set
must occur on at least T of the query's lists. DivideSkip merges the short lists by counting, and
probes the long ones by binary search for the few sets that the short lists leave. By default every
link is verified and counted, once, in the first of the tasks that hold both sets. Where only the
connected components matter, a set that a search has already joined to its group's leading
component needs no search of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import SPACE, Words, lists, mix, ngrams, text_function, words
from kgmill.llm.stored import sent_if_small, stored

#: Shingles that a task joins at once; a group with more is joined block against block.
BLOCK = 1 << 21
#: The same where every link is counted, so that a large group's many searches spread over more tasks.
COUNTED_BLOCK = 1 << 19
#: Shingles of small groups that share a task.
BUNDLE = 1 << 19
#: Cost of a binary search for one set against merging one entry of a list; a higher one leaves fewer lists to probe.
PROBE_COST = 0.1
#: Bits kept of a shingle's hash.
HASH_BITS = 48


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of the distinct ``n``-word shingles of each text, in order; texts of fewer words have one."""
    found = words(data, offsets, ~SPACE)
    value, at = ngrams(found, n)
    row = found.row[at]
    count = np.diff(found.first)
    for r in np.flatnonzero((count > 0) & (count < n)):
        whole, _ = ngrams(Words(*(x[found.first[r]:found.first[r + 1]] for x in found[:4]), found.first), int(count[r]))
        row, value = np.append(row, r), np.append(value, whole + count[r].astype(np.uint64))
    keys = np.sort((row.astype(np.uint64) << np.uint64(HASH_BITS)) | (value >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def part_digests(sizes: np.ndarray, row: np.ndarray, value: np.ndarray, t: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and digest of the parts that each set sends out.

    Sets of sizes x and y with similarity ``t`` or more differ in at most (1-t)/(1+t) * (x+y)
    shingles. The number of parts depends on the size class alone, so a set near the lower end of
    its class also sends out parts for the class below, where smaller partners are.
    """
    ratio = max(1.5, 1 / t)
    own = np.floor(np.log(np.maximum(sizes, 1)) / math.log(ratio) + 1e-9).astype(np.int64)
    below = np.floor(np.log(np.maximum(sizes * t, 1)) / math.log(ratio) - 1e-9).astype(np.int64)
    share = (1 - t) / (1 + t)
    out_row, out_digest = [], []
    for classes, use in ((own, sizes > 0), (own - 1, (sizes > 0) & (below < own))):
        largest = ratio ** (classes + 1.0)
        most = np.floor(share * (largest + largest / t) + 1e-9).astype(np.int64)
        differ = np.minimum(most, np.floor(share * (sizes + sizes / t) + 1e-9).astype(np.int64))
        parts = most + most // 8 + 1
        first = np.concatenate([[0], np.cumsum(np.where(use, parts, 0))])
        keep = use[row]
        r, v = row[keep], value[keep]
        part = (mix(v ^ np.uint64(0x5BF03635)) % parts[r].astype(np.uint64)).astype(np.int64) + first[r]
        digest, size = np.zeros(first[-1], np.uint64), np.bincount(part, minlength=first[-1])
        np.add.at(digest, part, mix(v))
        owner = np.repeat(np.arange(len(sizes)), np.diff(first))
        number = np.arange(first[-1]) - first[owner]
        # Equal parts rank alike in both sets, so each may leave out its smallest ones.
        order = np.lexsort((number, -size, owner))
        sent = order[number <= differ[owner]]
        kind = (classes[owner[sent]].astype(np.uint64) << np.uint64(32)) + number[sent].astype(np.uint64)
        out_row.append(owner[sent])
        out_digest.append(mix(digest[sent] + mix(kind)))
    return np.concatenate(out_row), np.concatenate(out_digest)


def _overlap_search(
    keys: np.ndarray, members: np.ndarray, sizes: np.ndarray, query: np.ndarray, t: float, start: np.ndarray, end: np.ndarray,
    wanted: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sets with a similarity of at least ``t`` to ``query`` (ranks), among those that ``wanted`` leaves of the candidates.

    ``keys`` are the sorted pairs shingle * sets + set, so each shingle's list is a stretch of it,
    from ``start`` to ``end``; ``members`` are their sets alone.
    """
    sets, need = len(sizes), max(1, math.ceil(t * len(query) - 1e-9))
    start, end = start[query], end[query]
    size = end - start
    order = np.argsort(size, kind="stable")
    long = min(need - 1, int(need / (PROBE_COST * math.log2(size[order[-1]] + 1) + 1)))
    short, probed = order[:len(order) - long], order[len(order) - long:]
    merged = np.concatenate([members[a:b] for a, b in zip(start[short].tolist(), end[short].tolist())])
    held = np.bincount(merged, minlength=sets)
    found = wanted(np.flatnonzero(held >= need - long))
    held = held[found]
    # In whole numbers, so that a similarity of exactly t links.
    both, percent = len(query) + sizes[found], round(100 * t)
    may = 100 * (held + long) >= percent * (both - held - long)
    found, held, both = found[may], held[may], both[may]
    if PROBE_COST * math.log2(len(keys) + 1) * len(found) * long > size[probed].sum():
        # So many sets are left that the long lists are cheaper to merge as well.
        held = held + np.bincount(np.concatenate([members[a:b] for a, b in zip(start[probed].tolist(), end[probed].tolist())]), minlength=sets)[found]
        return found[100 * held >= percent * (both - held)]
    step = max(1, (1 << 20) // max(1, long))
    for a in range(0, len(found) if long else 0, step):
        pairs = query[probed][None, :] * sets + found[a:a + step, None]
        place = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        held[a:a + step] += (keys[place] == pairs).sum(axis=1)
    return found[100 * held >= percent * (both - held)]


def join_sets(leaders: np.ndarray, ids: np.ndarray, sets: list[np.ndarray], t: float) -> list[tuple]:
    """Links between ``ids`` that connect the same sets of a group as all its links would.

    There is one entry for each set of each group. A set that is already connected to the first
    of its group needs no search: a link between two such sets would connect nothing new. For the
    same reason a search leaves out sets that are connected to its own, and those searched before.
    """
    _, entry, node = np.unique(ids, return_index=True, return_inverse=True)
    ids, sets = ids[entry], [sets[i] for i in entry]
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    distinct, rank = np.unique(np.concatenate(sets), return_inverse=True)
    keys = np.sort(rank * n + np.repeat(np.arange(n), sizes))
    members, count = keys % n, np.searchsorted(keys, np.arange(len(distinct) + 1) * n)
    first = np.concatenate([[0], np.cumsum(sizes)])
    parent = np.arange(n)

    def roots(x: np.ndarray) -> np.ndarray:
        top = parent[x]
        while (parent[top] != top).any():
            top = parent[top]
        parent[x] = top
        return top

    def root(x: int) -> int:
        return int(roots(np.array([x]))[0])

    links, done, heads = [], np.zeros(n, bool), {}
    for leader, q in zip(leaders.tolist(), node.tolist()):
        head = heads.setdefault(leader, q)
        if done[q] or (q != head and root(q) == root(head)):
            continue
        done[q] = True
        own = root(q)

        def wanted(found: np.ndarray) -> np.ndarray:
            found = found[~done[found]]
            return found[roots(found) != own]

        for other in _overlap_search(keys, members, sizes, rank[first[q]:first[q + 1]], t, count[:-1], count[1:], wanted).tolist():
            a, b = root(q), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((ids[q], ids[other]))
    return links


def count_links(task: int, ids: np.ndarray, copies: np.ndarray, tasks: list[np.ndarray], sets: list[np.ndarray], t: float) -> list[tuple]:
    """``(a, b, links)``: for each set ``a`` = ``b`` the documents it links to, and pairs that connect what all links would.

    ``copies`` are the documents of each set, and ``tasks`` all the tasks it is sent to: a pair that
    meets in an earlier task too is left to that one.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    distinct, rank = np.unique(np.concatenate(sets), return_inverse=True)
    keys = np.sort(rank * n + np.repeat(np.arange(n), sizes))
    members, bounds = keys % n, np.searchsorted(keys, np.arange(len(distinct) + 1) * n)
    start, end, first = bounds[:-1].copy(), bounds[1:], np.concatenate([[0], np.cumsum(sizes)])
    earlier = [x[x < task] for x in tasks]
    met, guest = np.concatenate(earlier), np.repeat(np.arange(n), [len(x) for x in earlier])
    order = np.argsort(met, kind="stable")
    met, guest = met[order], guest[order]
    parent, links, pairs, elsewhere = np.arange(n), np.zeros(n, np.int64), [], np.zeros(n, bool)
    for q in range(n):
        query = rank[first[q]:first[q + 1]]
        # Every list is in the order of the sets, so it now begins with this one, which needs no further look.
        start[query] += 1
        stretches = zip(np.searchsorted(met, earlier[q]).tolist(), np.searchsorted(met, earlier[q], "right").tolist())
        for a, b in stretches:
            elsewhere[guest[a:b]] = True
        found = _overlap_search(keys, members, sizes, query, t, start, end, lambda x: x[~elsewhere[x]])
        if len(earlier[q]):
            elsewhere[:] = False
        if not len(found):
            continue
        links[q] += copies[found].sum()
        links[found] += copies[q]
        around = np.append(found, q)
        top = parent[around]
        while (parent[top] != top).any():
            top = parent[top]
        parent[around] = top
        tops, at = np.unique(top, return_index=True)
        pairs += [(ids[q], ids[other], 0) for other in around[at[tops != top[-1]]].tolist()]
        parent[tops] = tops[0]
    return pairs + [(ids[i], ids[i], links[i]) for i in np.flatnonzero(links).tolist()]


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for the nodes of ``(a, b)`` edges: the smallest node reachable.

    Each round hands every node the smallest label around it and then that label's own label, so
    chains shorten by more than half; rounds end when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        known = sent_if_small(labels)
        around = both.join(known, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "component", F.lit(None).alias("before"))
        near = around.union(labels.select("id", "component", F.col("component").alias("before"))).groupBy("id").agg(
            F.min("component").alias("next"), F.min("before").alias("before"))
        far = known.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = stored(near.join(far, "next").select("id", F.least("next", "far").alias("component"), "before"), "labels")
        labels = moved.select("id", "component")
        if moved.where(F.col("component") != F.col("before")).isEmpty():
            return labels


def _links(docs: DataFrame, groups: DataFrame, shingle_words: int, t: float, counted: bool) -> DataFrame:
    """``(a, b, links)`` within the groups of ``(leader, id, n, copies)``, enough to connect what links connect.

    If ``counted``, rows with ``a`` = ``b`` give the documents that a set links to, which add up over its rows.
    """
    bundles = int((groups.agg(F.sum("n")).first()[0] or 0) // BUNDLE) + 1
    blocks = groups.groupBy("leader").agg(F.ceil(F.sum("n") / (COUNTED_BLOCK if counted else BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A large group meets block by block: each of its sets goes to every pair of blocks with its own.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (
        groups.join(blocks, "leader").select("leader", "id", "copies", "blocks", own.alias("own"), other.alias("other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("leader"), F.lit(bundles))).otherwise(
            F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other"))))
        .select("task", "leader", "id", "copies")
    )

    def sets_of(data, offsets):
        row, value = shingle_sets(data, offsets, shingle_words)
        return lists(row, len(offsets) - 1, value.view(np.int64))

    def join_group(group: pd.DataFrame) -> pd.DataFrame:
        sets = [x.view(np.uint64) for x in group["shingles"]]
        return pd.DataFrame(join_sets(group["leader"].to_numpy(), group["id"].to_numpy(), sets, t), columns=["a", "b"]).assign(links=0)

    def count_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        sets = [x.view(np.uint64) for x in group["shingles"]]
        found = count_links(group["task"].iloc[0], group["id"].to_numpy(), group["copies"].to_numpy(), list(group["tasks"]), sets, t)
        return pd.DataFrame(found, columns=["a", "b", "links"])

    kind = dict(groups.dtypes)["id"]
    wanted = docs.join(sent_if_small(stored(groups.select("id").distinct(), "group-members")), "id")
    found = wanted.select("id", text_function(sets_of, "array<long>")(F.col("text")).alias("shingles"))
    schema = f"a {kind}, b {kind}, links long"
    if not counted:
        return tasks.drop("copies").join(found, "id").groupBy("task").applyInPandas(join_group, schema)
    placed = tasks.groupBy("id").agg(F.max("copies").alias("copies"), F.collect_set("task").alias("tasks"))
    return placed.join(found, "id").select("*", F.explode("tasks").alias("task")).groupBy("task").applyInPandas(count_group, schema)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8,
    counted: bool = True,
) -> DataFrame:
    """``(id, n_shingles, component_id, n_links)`` per row; documents that links connect share the smallest id.

    Documents link if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    (words between ASCII white space, A-Z in lower case) is at least ``similarity``, taken to two
    decimals. A text of fewer words is one shingle. Null and empty texts link with nothing. Rows
    that repeat an id are one document; rows without an id link with nothing and get no component.
    ``n_links`` is the number of documents that a text links to, copies included. Without ``counted``
    there is no such column, and links that connect nothing new are not looked for.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def describe(data, offsets):
        row, value = shingle_sets(data, offsets, shingle_words)
        total = len(offsets) - 1
        sizes = np.bincount(row, minlength=total).astype(np.int64)
        sums = np.zeros((2, total), np.uint64)
        np.add.at(sums[0], row, mix(value))
        np.add.at(sums[1], row, mix(~value))
        owner, digest = part_digests(sizes, row, value, similarity)
        order = np.argsort(owner, kind="stable")
        return pa.StructArray.from_arrays(
            [pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists(owner[order], total, digest[order].view(np.int64))],
            ["n", "low", "high", "parts"])

    described = stored(
        docs.select("id", text_function(describe, "n long, low long, high long, parts array<long>")(F.col("text")).alias("s"))
        .select("id", "s.*"), "shingle-parts")
    filled = described.where("n > 0 and id is not null")
    # Equal sets are one from here on, named by their smallest id.
    equal = filled.select("low", "high", "id").distinct().groupBy("low", "high").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    sent = filled.select("low", "high", "n", F.explode("parts").alias("part"))
    # A part of one kind of set only leads nowhere; most are such.
    met = stored(
        sent.groupBy("part").agg(F.min("low").alias("a"), F.max("low").alias("b")).where("a <> b").select("part"), "met-parts")
    members = stored(
        sent.join(sent_if_small(met), "part").distinct().join(equal, ["low", "high"]).select("part", F.col("rep").alias("id"), "n", "copies"), "part-members")
    leaders = members.groupBy("part").agg(F.min("id").alias("leader"))
    groups = stored(members.join(leaders, "part").groupBy("leader", "id").agg(F.max("n").alias("n"), F.max("copies").alias("copies")), "groups")
    copies = filled.join(equal, ["low", "high"]).where(F.col("id") != F.col("rep")).select(F.col("id").alias("a"), F.col("rep").alias("b"))
    links = stored(_links(docs, groups, shingle_words, similarity, counted), "links")
    joined = described.join(components(links.where("a <> b").select("a", "b").union(copies)), "id", "left")
    columns = ["id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")]
    if not counted:
        return joined.select(columns)
    others = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    linked = equal.join(others, "rep", "left").select(
        "low", "high", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).where("n_links > 0")
    n_links = F.when(F.col("id").isNotNull(), F.col("n_links"))
    return joined.join(sent_if_small(stored(linked, "linked-sets")), ["low", "high"], "left").select(*columns, F.coalesce(n_links, F.lit(0)).alias("n_links"))
