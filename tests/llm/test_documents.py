"""Each job against a plain Python version of what it promises, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kgmill.llm import mixing, passages, queries, rules, scan, shingle_join
from kgmill.llm.decontaminate import find_passages
from kgmill.llm.line_dedup import drop_shared_lines
from kgmill.llm.shingle_join import near_copies

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_quality_counts_match_plain_python(docs, texts):
    got = {r["doc_id"]: r["verdict"] for r in rules.judge_texts(docs).collect()}
    for i, text in texts:
        words = SPACED.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        v = got[i]
        assert (v["n_words"], v["word_chars"], v["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert v["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (v["kept"] and v["base_failed"])


def test_cascade_verdict_does_not_depend_on_the_order():
    import pyarrow as pa

    data, offsets = scan.text_bytes(pa.array(["plain words all along here", "LOUD WORDS ALL", "#### $$$$ %%%% ab", None, "x " * 50]))
    forward = rules.passes(rules.RULES, data, offsets)
    assert forward.tolist() == rules.passes(rules.RULES[::-1], data, offsets).tolist()
    assert forward[:3].tolist() == [True, False, False]


def test_shared_lines_stay_in_the_largest_id_only(docs, texts):
    def key(line):
        return low(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in drop_shared_lines(docs, counts_into="lines").where("doc_id is not null").collect()}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert got[i]["text"] == "\n".join(kept)
        assert tuple(got[i]["lines"]) == (len(lines), len(lines) - len(kept))
    assert sum(r["lines"]["n_dropped"] for r in got.values()) == 4


@pytest.mark.parametrize("n, share", [(3, 90), (5, 80), (2, 50)])
def test_components_match_all_pairs(docs, texts, n, share):
    sets = {}
    for i, text in texts:
        words = SPACED.findall(low(text))
        sets[i] = set(zip(*(words[k:] for k in range(n)))) if len(words) >= n else {tuple(words)} if words else set()
    group, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_copies(docs, shingle_words=n, similarity=share / 100).collect()
    assert len(found) == docs.count()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found if r["id"] is not None} == {
        i: (len(sets[i]), group[i], links[i]) for i in sets}


def test_every_link_of_a_large_group_counts_once(spark, monkeypatch):
    # Made-up texts: two families of copies with a few words changed, joined in small blocks.
    monkeypatch.setattr(shingle_join, "COUNTED_BLOCK", 2000)
    monkeypatch.setattr(shingle_join, "BUNDLE", 1000)
    draw = random.Random(11)
    texts = []
    for i in range(160):
        words = [f"{i % 2}w{k}" for k in range(60)]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(60)] = f"x{draw.randrange(9)}"
        texts.append((i, " ".join(words)))
    sets = {i: set(zip(text.split(), text.split()[1:])) for i, text in texts}
    links = {a: sum(a != b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) for b in sets) for a in sets}
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    full = {r["id"]: r for r in near_copies(docs, shingle_words=2, similarity=0.9).collect()}
    assert {i: r["n_links"] for i, r in full.items()} == links
    quick = near_copies(docs, shingle_words=2, similarity=0.9, counted=False).collect()
    assert {r["id"]: r["component_id"] for r in quick} == {i: r["component_id"] for i, r in full.items()}


def test_benchmark_words_match_plain_python(spark, docs, texts):
    items = [(7, texts[3][1]), (8, "one TWO"), (9, None), (10, ""), (None, texts[4][1]), (11, texts[5][1] + " more")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: r["overlap"] for r in found.collect()}
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        words = word.findall(low(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size and i is not None else 0):
            windows[tuple(words[k:k + size])].add(str(i))
    for i, text in texts:
        words, hits, names = word.findall(low(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hits |= set(range(k, k + size))
                    names |= windows[tuple(words[k:k + size])]
        assert (got[i]["n_words"], got[i]["hits"], got[i]["items"]) == (len(words), sorted(hits), sorted(names))


def test_a_benchmark_beyond_one_block_gives_the_same(spark, docs, texts):
    items = spark.createDataFrame([(i, t) for i, t in texts[:6]], "item_id long, text string")
    one = {tuple(r) for r in find_passages(docs, items).select("doc_id", F.col("overlap").cast("string")).collect()}
    many = {tuple(r) for r in find_passages(docs, items, block_bytes=700).select("doc_id", F.col("overlap").cast("string")).collect()}
    assert one == many


def test_repeated_passages_are_cut_out_once(spark):
    # Made-up passage that stands in the middle of lines.
    passage = "The quick amber fox runs over the hill. Nobody in the valley saw where it went. All the lanterns were out by then."
    rows = [(3, f"Own words first. {passage} And an end."), (1, f"Another start {passage}"), (2, "Nothing of it here at all."), (4, None), (None, passage)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(df, min_words=10).collect()
    assert [(r["id"], r["kept_id"]) for r in found] == [(3, 1)]
    text = {i: t for i, t in rows}[3]
    assert text[found[0]["start"]:found[0]["end"]] in passage
    kept = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(df, min_words=10).collect()}
    assert kept[1] == rows[1][1] and kept[4] is None
    assert kept[3] == text[:found[0]["start"]] + text[found[0]["end"]:]


def test_unique_short_lines_stay_between_repeated_ones(spark):
    # Made-up poems between a shared head and foot; the last line but one is shared too.
    head, foot = "Songs of the valley, gathered by the people who still sing them.", "Sung each spring when the snow has left the high meadows."
    rows = [(i, f"{head}\n{own}\nla la\n{foot}") for i, own in ((1, "amber moon\nriver"), (2, "grey owl\nwillow"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(df, min_words=8).collect()}
    assert kept == {1: rows[0][1], 2: "\ngrey owl\nwillow\n"}


def test_repeated_passages_without_spaces_are_found(spark):
    # Made-up Chinese sentences.
    passage = "山上的灯在夜里慢慢地熄灭了。村里的人都没有看见那只狐狸！"
    rows = [(1, f"河水很清。{passage}"), (2, f"今天下雨了。{passage}我们回家吧。\n好。")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["id"], rows[1][1][r["start"]:r["end"]], r["kept_id"]) for r in found] == [(2, passage, 1)]


def test_the_passage_job_returns_every_document(spark, tmp_path):
    # Made-up text that two documents share.
    shared = "The quick amber fox runs over the hill and nobody in the valley saw where it went before the lanterns were out."
    rows = [(1, shared), (2, f"Own words.\n{shared}"), (3, "Nothing of it here."), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r["removed"] for i, r in got.items()} == {1: None, 2: [(11, 11 + len(shared))], 3: None, 4: None}
    assert got[2]["kept_sha256"] == hashlib.sha256(b"Own words.\n").hexdigest() and got[4]["kept_sha256"] is None


def test_rates_bring_domains_to_their_shares(spark):
    # Made-up texts of two domains with words of their own, and one text that mixes them.
    rows = [(i, "sun moon star " * 10, "sky") for i in range(30)] + [(50 + i, "salt wave tide " * 10, "sea") for i in range(10)]
    df = spark.createDataFrame(rows + [(99, "sun salt moon wave", None), (98, None, None)], "doc_id long, text string, lang string")
    got = mixing.mix_to_shares(df, df, {"sky": 0.5, "sea": 0.5}).select("doc_id", "mix.*").collect()
    total = {d: sum(r["n_tokens"] * r["rate"] * r["domains"][d] for r in got) for d in ("sky", "sea")}
    assert abs(total["sky"] / sum(total.values()) - 0.5) < 0.01
    assert all(r["rate"] >= 0 for r in got) and len(got) == len(rows) + 2
    least = mixing.mix_to_shares(df, df, {"sky": 0.5, "sea": 0.5}, least_rate=1.0).select("mix.rate").collect()
    assert min(r["rate"] for r in least) >= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert rules.judge_texts(none).count() == 0
    assert drop_shared_lines(none).count() == 0
    assert near_copies(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert find_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert mixing.mix_to_shares(none, none, {"en": 1.0}).count() == 0
