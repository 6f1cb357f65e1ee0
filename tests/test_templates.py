"""Template parsing: a round trip over random call trees, and odd hand-written markup."""

import random

import pyarrow as pa

from kgmill.functions.templates import call_batches, parse_calls
from kgmill.operators.templates import template_calls_of


def render(node):
    name, args = node
    out = "{{" + name
    for key, value in args:
        text = "".join(render(v) if isinstance(v, tuple) else v for v in value)
        out += "|" + (f"{key}={text}" if key else text)
    return out + "}}"


def random_call(rng, depth):
    name = rng.choice(["Infobox person", "cite web", "Date", "convert", "flag"])
    args = []
    for _ in range(rng.randint(0, 4)):
        key = rng.choice([None, "name", "birth_date", "url"])
        parts = [rng.choice(["x", "[[A|b]]", "1,234", " text "])]
        if depth < 3 and rng.random() < 0.4:
            parts.append(random_call(rng, depth + 1))
        args.append((key, parts))
    return name, args


def flatten(node, parent, depth, out):
    out.append((node, parent, depth))
    me = len(out)
    for _, value in node[1]:
        for v in value:
            if isinstance(v, tuple):
                flatten(v, me, depth + 1, out)


def test_round_trip_of_random_call_trees():
    rng = random.Random(11)
    for _ in range(200):
        roots = [random_call(rng, 0) for _ in range(rng.randint(1, 3))]
        text = "Lead\n" + "\n text ".join(render(r) for r in roots)
        want = []
        for r in roots:
            flatten(r, None, 0, want)
        got = parse_calls(text)
        assert [c["no"] for c in got] == list(range(1, len(want) + 1))
        for call, (node, parent, depth) in zip(got, want):
            assert call["name"] == node[0]
            assert call["parent"] == parent
            assert call["depth"] == depth
            assert len(call["args"]) == len(node[1])
            positional = 0
            for arg, (key, value) in zip(call["args"], node[1]):
                if key is None:
                    positional += 1
                    assert arg["key"] == str(positional)
                else:
                    assert arg["key"] == key
                text_value = "".join(render(v) if isinstance(v, tuple) else v for v in value)
                assert arg["value"] == text_value.strip()


def test_links_parameters_parser_functions_and_unclosed_calls():
    text = (
        "{{Infobox\n| spouse = [[A|B]]\n| note = {{{1|default}}}\n| x = a=b\n}}\n"
        "{{#if: yes | then | else}}\n"
        "{{DEFAULTSORT:Name, Given}}\n"
        "{{unclosed|a|{{inner|1}}\n"
    )
    calls = parse_calls(text)
    assert [c["name"] for c in calls] == ["Infobox", "#if", "DEFAULTSORT", "inner"]
    infobox = calls[0]
    assert infobox["args"] == [
        {"no": 1, "key": "spouse", "value": "[[A|B]]"},
        {"no": 2, "key": "note", "value": "{{{1|default}}}"},
        {"no": 3, "key": "x", "value": "a=b"},
    ]
    assert calls[1]["parser_function"] and calls[1]["args"][0]["value"] == "yes"
    assert calls[2]["parser_function"] and calls[2]["args"] == [{"no": 1, "key": "1", "value": "Name, Given"}]
    inner = calls[3]
    assert inner["parent"] is None and inner["depth"] == 0 and inner["line"] == 8


def test_empty_and_missing_text():
    assert parse_calls(None) == []
    assert parse_calls("") == []
    assert parse_calls("}} stray {{") == []


def test_calls_are_handed_on_in_small_parts_however_many_pages_arrive():
    texts = [f"{{{{Infobox person|name=P{i}|born=[[B]]}}}}" for i in range(95)] + [None, "", "{{Long|" + "x" * 5000 + "}}"]
    parts = list(call_batches(iter([pa.array(texts), pa.array([], pa.string())]), most=400))
    assert max(len(p) for p in parts) < 20
    assert [calls for p in parts for calls in p.to_pylist()] == [parse_calls(t) for t in texts]


def test_every_page_is_parsed_once(spark, capsys):
    texts = ["{{Infobox person|name=A}} {{Template:Date|1|2}}", "no call", None]
    pages = spark.createDataFrame([("en", i, 0, f"P{i}", text) for i, text in enumerate(texts)], "wiki string, page_id long, ns int, title string, text string")
    names = spark.createDataFrame([("en", 10, "Template", True)], "wiki string, ns int, name string, is_canonical boolean")
    calls = template_calls_of(pages, names)
    calls.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r.page_id, r.no, r.template) for r in calls.collect()) == [(0, 1, "Infobox person"), (0, 2, "Date")]
