"""Mapping rules and mapping-based extraction on a small made-up mapping wiki and pages."""

import datetime as dt

from kgmill.operators import mappings
from kgmill.sources.mappings import read_mapping_rules
from tests.test_facts import tables

DEF_SCHEMA = (
    "revision_id bigint, wiki string, page_id bigint, ns int, title string, redirect_title string, ts timestamp, "
    "contributor_id bigint, contributor_name string, text string, model string, format string, dump_file string, file_pos bigint"
)
O, R = "http://kg.example/ontology/", "http://kg.example/resource/"

# A made-up ontology and mapping wiki for the test.
DEFINITIONS = [
    (200, "Person", "{{Class\n| rdfs:subClassOf = owl:Thing\n| owl:disjointWith = Place\n}}"),
    (200, "Artist", "{{Class\n| rdfs:subClassOf = Person\n}}"),
    (200, "Place", "{{Class\n| rdfs:subClassOf = owl:Thing\n}}"),
    (202, "birthPlace", "{{ObjectProperty\n| rdfs:domain = Person\n| rdfs:range = Place\n}}"),
    (202, "birthDate", "{{DatatypeProperty\n| rdfs:domain = Person\n| rdfs:range = xsd:date\n| rdf:type = owl:FunctionalProperty\n}}"),
    (202, "population", "{{DatatypeProperty\n| rdfs:domain = Place\n| rdfs:range = xsd:integer\n}}"),
    (204, "Mapping en:Infobox person",
     "{{ConditionalMapping\n| cases =\n  {{Condition | templateProperty = occupation | operator = contains | value = paint"
     "\n  | mapping = {{TemplateMapping | mapToClass = Artist }} }}\n  {{Condition | operator = otherwise"
     " | mapping = {{TemplateMapping | mapToClass = Person }} }}\n| defaultMappings =\n"
     "  {{PropertyMapping | templateProperty = born | ontologyProperty = birthDate }}\n"
     "  {{PropertyMapping | templateProperty = place | ontologyProperty = birthPlace }}\n}}"),
    (204, "Mapping en:Infobox place",
     "{{TemplateMapping | mapToClass = Place | mappings =\n  {{PropertyMapping | templateProperty = pop | ontologyProperty = population }}\n}}"),
    (204, "Mapping en:Infobox place", "{{TemplateMapping | mapToClass = Person}}"),
    (204, "Mapping en:Broken", "{{TemplateMapping | mappings = {{PropertyMapping | templateProperty = x }} }}"),
]


def definitions(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i, "mappings", 100 + i, ns, t, None, ts, 1, "u", text, "wikitext", "text/x-wiki", "d", i)
            for i, (ns, t, text) in enumerate(DEFINITIONS)]
    return spark.createDataFrame(rows, DEF_SCHEMA)


def test_rules_first_definition_wins_and_broken_skipped(spark):
    rules = read_mapping_rules(definitions(spark)).collect()
    classes = {(r.template, r["class"], r.case_no is not None) for r in rules if r.kind == "template"}
    assert ("Infobox place", "Place", False) in classes
    assert ("Infobox place", "Person", False) not in classes
    assert ("Infobox person", "Artist", True) in classes and ("Infobox person", "Person", True) in classes
    assert not any(r.template == "Broken" for r in rules)


def test_conditional_types_nested_calls_and_property_ranges(spark):
    pages = [
        ("en", 1, 0, "Ann", "{{Infobox person\n| occupation = Painter\n| born = 1901-02-03\n| place = [[Town]], [[City]]\n}}"),
        ("en", 2, 0, "Bob", "{{Infobox person\n| occupation = baker\n| born = 1901-02-30\n}}\n{{Infobox place\n| pop = 1,234\n}}"),
        ("en", 3, 0, "Town", "{{Infobox place\n| pop = lots\n| note = {{Infobox person|occupation=x}}\n}}"),
    ]
    rev, ws, ns = tables(spark, pages)
    defs = definitions(spark)
    types = {(r.subject, r.value[len(O):], r.dataset) for r in mappings.map_templates(rev, defs, ws, ns).collect()}
    assert (R + "Ann", "Artist", "instance_types") in types and (R + "Ann", "Person", "instance_types_transitive") in types
    assert (R + "Bob", "Person", "instance_types") in types
    assert (R + "Bob__Infobox_place__1", "Place", "instance_types") in types
    assert (R + "Town", "Place", "instance_types") in types
    assert not any(s == R + "Town" and c == "Person" for s, c, _ in types)
    facts = {(r.subject, r.predicate[len(O):], r.value, r.datatype) for r in mappings.map_properties(
        rev, defs, ws, ns, spark.createDataFrame([], "dimension string, unit string, unit_labels array<string>, factor double, offset double, convertible boolean")
    ).collect()}
    assert (R + "Ann", "birthDate", "1901-02-03", "http://www.w3.org/2001/XMLSchema#date") in facts
    assert (R + "Ann", "birthPlace", R + "Town", None) in facts and (R + "Ann", "birthPlace", R + "City", None) in facts
    assert not any(s == R + "Bob" and p == "birthDate" for s, p, _, _ in facts)
    assert (R + "Bob__Infobox_place__1", "population", "1234", "http://www.w3.org/2001/XMLSchema#integer") in facts
    assert not any(s == R + "Town" and p == "population" for s, p, _, _ in facts)
