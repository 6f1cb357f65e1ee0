"""The audit of filter orders against applying every order to all texts, on made-up rows."""

import re
from collections import Counter
from itertools import permutations

import pytest

from kgmill.llm.filter_audit import compare_orders, count_failures

PLAIN = " ".join(f"w{i}" for i in range(210))
#: Smaller ids of a text come in later files; ids and sources are missing; a row is repeated.
FILES = [
    [(9, PLAIN, "a"), (8, PLAIN, "b"), (20, None, "a"), (21, "", None), (30, "one two", "a"), (31, PLAIN + " $", "b"), (None, PLAIN, "a")],
    [(5, PLAIN, "a"), (40, "x " * 300, "b"), (41, "UPPER " + PLAIN, "a"), (42, "ÜBER " * 250, ""), (30, "one two", "a"), (19, "", "b")],
    [(7, PLAIN, "b"), (43, "AB CD EF", "a"), (44, "x " * 300, "a"), (None, "nobody's", "b"), (None, "nobody's", "b"), (3, "one two", "c")],
]
LABELS = [(9, 1, 0), (5, 1, 1), (7, 0, 1), (30, None, 1), (44, 1, None), (99, 1, 1), (9, None, 1)]


def brute_force(rows):
    last = 1 << 70
    least, labels = {}, {"quality": {i for i, q, _ in LABELS if q == 1}, "toxic": {i for i, _, t in LABELS if t == 1}}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", last), last if i is None else i)
    failing = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": least[text] < (last if i is None else i)}
        failing.append((source or "", {k for k, v in fails.items() if v}, i in labels["quality"], i in labels["toxic"]))
    out, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in permutations("ABCDE"):
            alive = [f for f in failing if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in alive if letter in f[1]]
                every = [f for f in failing if f[0] == part and letter in f[1]]
                alive = [f for f in alive if letter not in f[1]]
                shapley[part, letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(alive), len(gone), len(every) - len(gone), sum(f[1] == {letter} for f in every), sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def land(spark, folder, number, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{folder}/in/{number}")


def stream(spark, folder):
    return spark.readStream.schema("doc_id long, text string, source string").option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")


def orders(spark, counts):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in compare_orders(spark, counts).collect()}


@pytest.mark.parametrize("buckets", [1, 7])
def test_orders_equal_applying_each(spark, tmp_path, buckets):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    kept = {"checkpoint": f"{tmp_path}/checkpoint", "table": f"{tmp_path}/table"}
    land(spark, tmp_path, 0, FILES[0])
    land(spark, tmp_path, 1, FILES[1])
    first = orders(spark, count_failures(stream(spark, tmp_path), labels, buckets, **kept))
    assert first == brute_force(FILES[0] + FILES[1])
    # A second call reads only what came since.
    land(spark, tmp_path, 2, FILES[2])
    assert orders(spark, count_failures(stream(spark, tmp_path), labels, buckets, **kept)) == brute_force(sum(FILES, []))


def test_no_documents(spark, tmp_path):
    land(spark, tmp_path, 0, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert orders(spark, count_failures(stream(spark, tmp_path), labels, 3)) == {}
