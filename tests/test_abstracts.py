"""Abstracts: the sentence cut against a brute-force version, and the lead on built pages."""

import random

import pytest

from kgmill.operators.abstracts import lead_text, short_text


def brute_short(text, limit):
    sentences, current = [], ""
    for i, ch in enumerate(text):
        current += ch
        if ch == "." and i + 1 < len(text) and text[i + 1] == " ":
            sentences.append(current)
            current = ""
    if current:
        sentences.append(current)
    sentences = [s.strip() for s in sentences if s.strip()]
    out = sentences[0] if sentences else ""
    for s in sentences[1:]:
        if len(out) + 1 + len(s) > limit:
            break
        out += " " + s
    return out


def test_short_text_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "v1.2", "e.g.", "x"]
    texts = []
    for _ in range(150):
        sentences = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) + "." for _ in range(rng.randint(1, 12))]
        texts.append(" ".join(sentences))
    texts += ["One very long first sentence " * 30 + ". Next.", "No full stop at all", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(short_text("t", 100)).collect()]
    assert got == [brute_short(t, 100) for t in texts]


@pytest.mark.parametrize("text,want", [
    ("{{Infobox|a=b}}\n'''Name''' is a [[Town|town]] in [[Land]].<ref>cut</ref>\n[[File:X.jpg|thumb|cap [[L]]]]\n== History ==\nlater",
     "Name is a town in Land."),
    ("{| class=t\n| cell\n|}\nLead [[Category:Things]][[de:Ding]] text.", "Lead text."),
    ("== Only heading ==\nbody", ""),
])
def test_lead_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lead_text("t")).first()[0] == want
