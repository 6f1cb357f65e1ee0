"""Whole-run pieces: the dataset writer round trip and the IRI policy."""

import uuid

from pyspark.sql import functions as F

from kgmill.functions.statements import parse_lines
from kgmill.plans.runs import apply_iri_policy, write_datasets, written_summary

SCHEMA = "wiki string, page_id bigint, dataset string, subject string, predicate string, value string, datatype string, language string"
XSD = "http://www.w3.org/2001/XMLSchema#"
LANG = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"


def test_written_datasets_parse_back_to_the_same_statements(spark, tmp_path):
    rows = [
        ("en", 1, "labels", "http://kg.example/resource/A", "http://www.w3.org/2000/01/rdf-schema#label", "Ä \"quoted\"\nline", LANG, "en"),
        ("en", 1, "page_links", "http://kg.example/resource/A", "http://kg.example/ontology/wikiPageWikiLink", "http://kg.example/resource/B", None, None),
        ("de", 2, "page_links", "http://de.kg.example/resource/C", "http://kg.example/ontology/wikiPageWikiLink", "http://de.kg.example/resource/Ü", None, None),
        ("de", 2, "numbers", "http://de.kg.example/resource/C", "http://kg.example/ontology/n", "42", XSD + "integer", None),
        ("de", 2, "dropped", "http://de.kg.example/resource/C", "http://kg.example/ontology/n", "1", XSD + "integer", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / f"out-{uuid.uuid4().hex}")
    write_datasets(df, path, datasets=("labels", "page_links", "numbers"))
    summary = {(r.wiki, r.dataset): r.lines for r in written_summary(spark, path).collect()}
    assert summary == {("en", "labels"): 1, ("en", "page_links"): 1, ("de", "page_links"): 1, ("de", "numbers"): 1}
    lines = spark.read.text(f"{path}/nt").select(F.col("value").alias("line"), "wiki", "dataset")
    back = parse_lines(lines, keep=("wiki", "dataset")).collect()
    got = {(r.wiki, r.dataset, r.subject, r.predicate, r.value, r.datatype, r.language) for r in back if r.ok}
    want = {(w, d, s, p, v, dt, lg) for w, _, d, s, p, v, dt, lg in rows if d != "dropped"}
    assert got == want


def test_iri_policy_rejects_long_relative_and_spaced_iris(spark):
    rows = [
        ("en", 1, "x", "http://a/ok", "http://a/p", "http://a/ü", None, None),
        ("en", 1, "x", "http://a/" + "x" * 600, "http://a/p", "v", XSD + "string", None),
        ("en", 1, "x", "relative/path", "http://a/p", "v", XSD + "string", None),
        ("en", 1, "x", "http://a/s", "http://a/p", "http://a/with space", None, None),
        ("en", 1, "x", "http://a/s", "http://a/p", "a literal with space", XSD + "string", None),
    ]
    got = [(r.subject, r.value) for r in apply_iri_policy(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == [("http://a/ok", "http://a/%C3%BC"), ("http://a/s", "a literal with space")]


def test_transform_quads_drops_and_fans_out(spark):
    from kgmill.plans.runs import transform_quads, uri_statements

    cols = "line_id bigint, subject string, predicate string, value string, datatype string, language string, context string"
    rows = [(1, "http://a/ü", "http://a/p", "http://a/ö", None, None, None), (2, "_:b", "http://a/p", "x", XSD + "string", None, None)]
    df = spark.createDataFrame(rows, cols)
    got = [(r.line_id, r.subject, r.value) for r in transform_quads(df, uri_statements).collect()]
    assert got == [(1, "http://a/%C3%BC", "http://a/%C3%B6")]

    def twice(st):
        return F.array(st, st.withField("predicate", F.lit("http://a/q")))

    fanned = sorted((r.line_id, r.predicate) for r in transform_quads(df, twice).collect())
    assert fanned == [(1, "http://a/p"), (1, "http://a/q"), (2, "http://a/p"), (2, "http://a/q")]


def test_iri_policy_flags_instead_of_dropping(spark):
    from kgmill.plans.runs import iri_policy

    rows = [("en", 1, "x", "http://a/ok", "http://a/p", "v", XSD + "string", None),
            ("en", 1, "x", "no-scheme", "http://a/p", "v", XSD + "string", None)]
    got = sorted((r.subject, r.rejected) for r in iri_policy(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("http://a/ok", False), ("no-scheme", True)]


def test_post_processing_parses_lines_once(spark, folder, tmp_path, monkeypatch):
    from kgmill.plans import runs
    from kgmill.sources import statements
    from kgmill.tables import read_table

    parses = []
    monkeypatch.setattr(statements, "parse_lines", lambda *a, **k: parses.append(1) or parse_lines(*a, **k))
    resource = "<http://kg.example/resource/{}>".format
    rows = [
        (1, "redirects_en.ttl", f"{resource('Old')} <http://kg.example/ontology/wikiPageRedirects> {resource('New')} ."),
        (2, "mappingbased_objects_en.ttl", f"{resource('A')} <http://kg.example/ontology/near> {resource('Old')} ."),
        (3, "mappingbased_objects_en.ttl", "no statement"), (4, "mappingbased_objects_en.ttl", "# comment"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file string, line string")
    path = str(tmp_path / "out")
    runs.statement_post_processing(spark, lines, *(read_table(spark, folder, t) for t in ("definition_pages", "wiki_sites")), path)
    written = [r.value for r in spark.read.text(f"{path}/nt").collect()]
    assert written == [f"{resource('A')} <http://kg.example/ontology/near> {resource('New')} ."]
    assert len(parses) == 1


def test_a_run_finds_links_leads_and_mapped_resources_once(spark, folder, monkeypatch):
    from kgmill.operators import abstracts, links, mappings
    from kgmill.plans import runs
    from kgmill.tables import read_table

    calls = []
    for module, name in ((links, "link_table"), (abstracts, "lead_text"), (mappings, "choose_class")):
        def counted(*args, _name=name, _real=getattr(module, name)):
            calls.append(_name)
            return _real(*args)
        monkeypatch.setattr(module, name, counted)
    text = "'''Ada''' wrote [[Notes|notes]] at [http://a.example/x/../y home]. She lived.\n{{Cite web|url=http://b.example|title=T}}"
    revisions = read_table(spark, folder, "page_revisions")
    rows = revisions.filter("ns = 0 and redirect_title is null and wiki = 'en'").limit(1).withColumn("text", F.lit(text))
    old = rows.withColumn("file_pos", F.col("file_pos") - 1).withColumn("text", F.lit("An [[old]] text."))
    tables = [read_table(spark, folder, t) for t in ("wiki_sites", "ns_names", "definition_pages", "unit_defs")]
    out = runs.run_extractors(rows.unionByName(old), *tables)
    got = {}
    for r in out.collect():
        got.setdefault(r.dataset, []).append(r.value)
    assert sorted(calls) == ["choose_class", "lead_text", "link_table"]
    assert [v.rsplit("/", 1)[1] for v in got["page_links"]] == ["Notes"]
    assert got["external_links"] == ["http://a.example/y"]
    assert got["long_abstracts"] == got["short_abstracts"] == ["Ada wrote notes at home. She lived."]
