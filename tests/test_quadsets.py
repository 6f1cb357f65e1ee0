"""Statement set operations, checks and serialisations against brute force and round trips."""

import datetime as dt
import json
import random
import uuid
import xml.etree.ElementTree as ET

from kgmill.operators.quadsets import check_type_consistency, rdf_json, save_trix, subtract
from kgmill.operators.revisions import diff_statements

QUAD_SCHEMA = "subject string, predicate string, value string, datatype string, language string, context string"
XSD = "http://www.w3.org/2001/XMLSchema#"
LANG = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"


def test_subtract_matches_set_difference_with_nulls(spark):
    rng = random.Random(3)
    pool = [("s1", "p", "o", None, None), ("s1", "p", "o", XSD + "string", None), ("s2", "p", "x", LANG, "en"),
            ("s2", "p", "x", LANG, None), ("s3", "q", "o", None, None)]
    quads = [(*rng.choice(pool), f"ctx{i}") for i in range(60)]
    block = [pool[0], pool[3], ("zz", "p", "o", None, None)]
    got = subtract(spark.createDataFrame(quads, QUAD_SCHEMA), spark.createDataFrame(block, QUAD_SCHEMA.rsplit(",", 1)[0]))
    want = sorted(q for q in quads if q[:5] not in block)
    assert sorted(tuple(r) for r in got.select(*QUAD_SCHEMA.replace(" string", "").split(", ")).collect()) == want


def test_trix_round_trip(spark, tmp_path):
    quads = [
        ("http://a/s", "http://a/p", "http://a/o", None, None, None),
        ("http://a/s", "http://a/p", "text with <tags> & \"quotes\"", XSD + "string", None, None),
        ("http://a/s", "http://a/label", "Wort", LANG, "de", None),
        ("http://a/s", "http://a/n", "42", XSD + "integer", None, None),
    ]
    path = tmp_path / f"trix-{uuid.uuid4().hex}"
    save_trix(spark.createDataFrame(quads, QUAD_SCHEMA).repartition(3), str(path))
    ns = "{http://www.w3.org/2004/03/trix/trix-1/}"
    got = set()
    for part in path.glob("part-*"):
        root = ET.parse(part).getroot()
        assert root.tag == ns + "TriX"
        for graph in root:
            terms = list(graph)
            s, p, o = terms[0].text, terms[1].text, terms[2]
            kind = o.tag[len(ns):]
            got.add((s, p, o.text, kind, o.get("{http://www.w3.org/XML/1998/namespace}lang"), o.get("datatype")))
    assert got == {
        ("http://a/s", "http://a/p", "http://a/o", "uri", None, None),
        ("http://a/s", "http://a/p", "text with <tags> & \"quotes\"", "plainLiteral", None, None),
        ("http://a/s", "http://a/label", "Wort", "plainLiteral", "de", None),
        ("http://a/s", "http://a/n", "42", "typedLiteral", None, XSD + "integer"),
    }


def test_rdf_json_round_trip(spark):
    quads = [
        ("http://a/s", "http://a/p", "http://a/o", None, None, None),
        ("http://a/s", "http://a/p", "_:b1", None, None, None),
        ("http://a/s", "http://a/l", "Wort \"x\"", LANG, "de", None),
        ("http://a/s", "http://a/n", "42", XSD + "integer", None, None),
    ]
    df = spark.createDataFrame(quads, QUAD_SCHEMA)
    docs = [json.loads(r[0]) for r in df.select(rdf_json(df)).collect()]
    assert docs == [
        {"http://a/s": {"http://a/p": [{"value": "http://a/o", "type": "uri"}]}},
        {"http://a/s": {"http://a/p": [{"value": "_:b1", "type": "bnode"}]}},
        {"http://a/s": {"http://a/l": [{"value": "Wort \"x\"", "type": "literal", "lang": "de"}]}},
        {"http://a/s": {"http://a/n": [{"value": "42", "type": "literal", "datatype": XSD + "integer"}]}},
    ]


def test_diff_statements_against_sets(spark):
    cols = "wiki string, page_id bigint, extractor string, subject string, predicate string, value string"
    old = [("en", 1, "links", "s", "p", v) for v in ("a", "b", "b", "c")]
    new = [("en", 1, "links", "s", "p", v) for v in ("b", "c", "d")] + [("en", 2, "labels", "t", "p", None)]
    got = {(r.value, r.page_id): r.status for r in diff_statements(spark.createDataFrame(old, cols), spark.createDataFrame(new, cols)).collect()}
    assert got == {("a", 1): "removed", ("b", 1): "unchanged", ("c", 1): "unchanged", ("d", 1): "added", (None, 2): "added"}


DEF_SCHEMA = (
    "revision_id bigint, wiki string, page_id bigint, ns int, title string, redirect_title string, ts timestamp, "
    "contributor_id bigint, contributor_name string, text string, model string, format string, dump_file string, file_pos bigint"
)


def test_type_consistency_flags_disjoint_ends_only(spark):
    # A made-up miniature ontology: artists are persons, persons and places are disjoint.
    pages = [
        (200, "Person", "{{Class\n| rdfs:subClassOf = owl:Thing\n| owl:disjointWith = Place\n}}"),
        (200, "Artist", "{{Class\n| rdfs:subClassOf = Person\n}}"),
        (200, "Place", "{{Class\n| rdfs:subClassOf = owl:Thing\n}}"),
        (200, "Village", "{{Class\n| rdfs:subClassOf = Place\n}}"),
        (200, "Work", "{{Class\n| rdfs:subClassOf = owl:Thing\n}}"),
        (202, "birthPlace", "{{ObjectProperty\n| rdfs:domain = Person\n| rdfs:range = Place\n}}"),
    ]
    defs = spark.createDataFrame(
        [(i, "mappings", i, ns, t, None, None, 1, "u", text, "wikitext", "text/x-wiki", "d", i) for i, (ns, t, text) in enumerate(pages)],
        DEF_SCHEMA,
    )
    O, R, T = "http://kg.example/ontology/", "http://kg.example/resource/", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    lines = [
        f"<{R}a> <{T}> <{O}Person> .", f"<{R}a> <{T}> <{O}Artist> .", f"<{R}v> <{T}> <{O}Village> .",
        f"<{R}w> <{T}> <{O}Work> .",
        f"<{R}a> <{O}birthPlace> <{R}v> .",  # consistent
        f"<{R}v> <{O}birthPlace> <{R}a> .",  # subject a place, object a person: both fail
        f"<{R}w> <{O}birthPlace> <{R}v> .",  # unrelated subject type passes
        f"<{R}u> <{O}birthPlace> <{R}a> .",  # untyped subject passes, object fails
    ]
    files = ["instance_types_en.ttl"] * 4 + ["mappingbased_objects_en.tql"] * 4
    df = spark.createDataFrame([(i, f, line) for i, (f, line) in enumerate(zip(files, lines))], "line_id bigint, file string, line string")
    got = {(r.subject[len(R):], r.value[len(R):]): (r.subject_disjoint, r.object_disjoint) for r in check_type_consistency(df, defs).collect()}
    assert got == {("v", "a"): (True, True), ("u", "a"): (False, True)}


def test_diff_quads_between_last_two_revisions(spark):
    from kgmill.operators.revisions import diff_quads
    from tests.test_facts import REV_SCHEMA, WIKI_SCHEMA, WIKI_SITES, NS_NAMES

    ts = dt.datetime(2024, 1, 1)

    def rev(pos, pid, title, text):
        return (pos, "en", pid, 0, title, None, ts, 1, "u", text, "text/x-wiki", "f", pos)

    rows = [
        rev(1, 1, "A", "[[Old]] [[Kept]]"), rev(2, 1, "A", "[[Kept]] [[New]] [[Category:C]]"),
        rev(3, 2, "B", "[[Same]]"), rev(4, 2, "B", "[[Same]]"),
        rev(5, 3, "Only", "[[One]]"),
        rev(6, 1, "A", "[[Kept]] [[New]] [[Category:C]]"),
        rev(7, 4, "D", "[[Old]] [[Kept]]"), rev(8, 4, "D", "[[Kept]] [[New]]"),
    ]
    got = {(r.page_id, r.extractor, r.value.rsplit("/", 1)[-1] if r.value else None, r.status) for r in diff_quads(
        spark.createDataFrame(rows, REV_SCHEMA), spark.createDataFrame(WIKI_SITES, WIKI_SCHEMA),
        spark.createDataFrame(NS_NAMES, "wiki string, ns int, name string, is_canonical boolean"),
    ).collect()}
    assert (1, "page_links", "Kept", "unchanged") in got
    assert (2, "page_links", "Same", "unchanged") in got and (2, "labels", "B", "unchanged") in got
    assert not any(p == 3 for p, _, _, _ in got)
    assert {(v, s) for p, e, v, s in got if p == 1 and e == "page_links"} == {
        ("Kept", "unchanged"), ("New", "unchanged"), ("Category:C", "unchanged")}
    assert {(v, s) for p, e, v, s in got if p == 4 and e == "page_links"} == {
        ("Old", "removed"), ("Kept", "unchanged"), ("New", "added")}
