"""Page text, token counts and the two classifiers on made-up rows."""

import os
import random
from collections import Counter
from math import sqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kgmill.llm import toxicity
from kgmill.llm.page_text import extract_text
from kgmill.llm.quality import score_quality
from kgmill.llm.scan import text_bytes
from kgmill.llm.token_counts import count_section_tokens, read_vocabulary
from kgmill.llm.toxicity import score_toxicity


def page(i, extra=""):
    # Made-up page with unclosed tags, furniture and a line that the site repeats.
    return (
        f"<html><head><title>t{i}</title><script>var a='</p>';</script></head><body><nav><ul><li>menu {i}</ul></nav><header>Site {i}</header>"
        f"<div class='main-body'><h1>Title&nbsp;{i} &amp; more</h1><p>First <b>part {i}<br>goes\n on<p>Second part {i * i}</p>{extra}"
        f"<p>All rights belong to the makers of this site.</p><form>name {i}</form><div class='comments'><p>reader {i}</div></div><footer>f{i}</footer>")


def test_page_text_leaves_furniture_and_repeated_lines_out(spark):
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(8)] + [
        (50, "http://b.example/x", page(50)), (51, None, "<p>alone</p>"), (52, "http://a.example/n", None), (53, "http://a.example/e", "")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 & more\nFirst part 3 goes on\nSecond part 9"
    assert got[50].endswith("All rights belong to the makers of this site.")
    assert (got[51], got[52], got[53]) == ("alone", "", "")


@pytest.mark.parametrize("around", ["class='elementor-widget-text-editor'", "class='content no-sidebar'", "id='related'"])
def test_wrappers_of_the_article_are_not_furniture(spark, around):
    # Made-up page whose main text stands in an element named like furniture.
    html = f"<body><div class='sidebar'>aside</div><div {around}><h1>Title</h1><article><p>Main text.</article></div><div class='comments'><article>reader</article></div>"
    rows = spark.createDataFrame([(1, "http://a.example/1", html)], "page_id long, url string, html string")
    assert extract_text(rows).first()["text"] == "Main text."


def test_recurring_headings_stay_and_bad_markup_is_read(spark):
    # Made-up recipes with the same headings and notice, a malformed declaration, and very deep nesting.
    recipe = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs<h2>Method</h2><p>Boil {0} minutes.<p>Printed from the site.</article>"
    rows = [(i, f"http://a.example/{i}", recipe.format(i)) for i in range(12)] + [
        (20, "http://b.example/1", "<p>a<![foo]>b</p><math>x = 1</math>"), (21, "http://a.example/deep", "<div>" * 5000 + "deep" + "</div>" * 5000)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Dish 7\nIngredients\n7 eggs\nMethod\nBoil 7 minutes."
    assert (got[20], got[21]) == ("ab\nx = 1", "deep")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_section_tokens_add_up(spark, docs, texts):
    vocabulary = read_vocabulary(spark, str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    for owner in ("first", "last"):
        for row in count_section_tokens(docs, vocabulary, into="tokens", owner=owner).collect():
            sections = row["tokens"]["sections"]
            assert sum(s["n_tokens"] for s in sections) == row["tokens"]["n_tokens"]
            assert "\n".join((row["text"] or "")[s["start"]:s["end"]] for s in sections) == (row["text"] or "")


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up texts: "grumble" stands for abuse, and poor texts are mostly signs.
    draw = random.Random(3)
    rows = []
    for i in range(900):
        words = [f"w{draw.randrange(400)}" for _ in range(60)]
        toxic, good = i % 6 == 0, i % 5 != 0
        if toxic:
            words[5] = words[20] = words[40] = "grumble"
        if not good:
            words = [f"{w}***" for w in words]
        rows.append((i, " ".join(words), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


@pytest.mark.parametrize("known", ["true", "label = 1"])
@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_held_out_accuracy(spark, labelled, score, label, known):
    texts = labelled.select("doc_id", "text").union(spark.createDataFrame([(None, None), (5000, "")], "doc_id long, text string"))
    scored = score(texts, labelled.where("doc_id % 7 < 4").where(known.replace("label", label)).select("doc_id", label), into="score")
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    held = scored.join(labelled.select("doc_id", label), "doc_id").where("doc_id % 7 >= 4")
    right = held.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.95


def test_rare_kinds_of_abuse_are_found(spark):
    # Made-up texts: "grumble" stands for common abuse and "scowl" for a kind that few toxic texts hold.
    draw = random.Random(5)
    rows = []
    for i in range(6000):
        words = [f"w{draw.randrange(400)}" for _ in range(60)]
        if i % 10 == 0:
            words[5] = words[20] = words[40] = "scowl" if i % 370 == 0 else "grumble"
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(texts.drop("toxic"), texts.where("doc_id % 7 < 6").select("doc_id", "toxic"), into="score")
    assert scored.where("doc_id % 370 = 0").agg(F.min("score")).first()[0] > 0.5
    assert scored.where("doc_id % 10 <> 0 and score > 0.5").count() == 0


def test_telling_words_with_odd_rows_and_words_of_harmless_texts_read_once(spark, labelled, monkeypatch):
    rows = [(r.doc_id, r.text, r.toxic) for r in labelled.collect()]
    # Made-up odd rows: no id, no words, repeated ids, copies.
    rows += [(None, rows[0][1], 1), (901, None, 1), (902, "", 1), (903, " \n", 0), rows[0], rows[1], (904, rows[6][1], 1), (906, None, 0)]
    slots = {t: frozenset(toxicity._listed(*text_bytes(pa.array([t], pa.string())))[0].as_py()) for _, t, _ in rows}
    positive = [slots[t] for i, t, toxic in rows if toxic and i is not None]
    texts, toxic, every = (Counter(s for found in x for s in found) for x in (set(positive), positive, (slots[t] for _, t, _ in rows)))
    chance = {s: n * len(positive) / len(rows) for s, n in every.items()}
    found = [s for s in texts if texts[s] >= 6 and toxic[s] - chance[s] >= toxicity.LEAST_EXCESS * sqrt(chance[s] + 1)]
    most = max((toxic[s] - 2 * sqrt(toxic[s])) / chance[s] for s in found)
    want = {s for s in found if toxic[s] / chance[s] >= toxicity.LEAST_TOXIC * max(1, most)}

    plans, keep = [], toxicity.stored
    monkeypatch.setattr(toxicity, "stored", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df, name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity._telling(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), "doc_id", "text", "toxic", 6)
    assert want and set(np.flatnonzero(got).tolist()) == want
    # Once for toxic texts, once for all.
    assert plans[-1].count("ArrowEvalPython") == 2


def test_each_text_lists_a_word_once():
    one, same, missing, empty, turned = toxicity._listed(*text_bytes(pa.array(["one two ONE", "one two one", None, "", "two one"]))).to_pylist()
    assert one == same == turned == sorted(set(one)) and len(one) == 6
    assert missing == empty == []
