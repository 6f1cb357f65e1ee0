"""Combined dates, child resources, preferred units and edited rules, on made-up mapping pages and articles."""

import datetime as dt

import pytest

from kgmill.operators import node_mappings as nodes
from kgmill.sources.mappings import edited_templates, latest_definitions
from tests.test_facts import tables
from tests.test_mappings import DEF_SCHEMA, O, R

OFFICE = (
    "{{TemplateMapping\n| mapToClass = Person\n| mappings =\n"
    "  {{CombineDateMapping | ontologyProperty = birthDate | templateProperty1 = year | unit1 = xsd:gYear | templateProperty2 = day | unit2 = xsd:gMonthDay }}\n"
    "  {{PropertyMapping | templateProperty = height | ontologyProperty = height | unit = Length }}\n"
    "  {{IntermediateNodeMapping | nodeClass = Tenure | correspondingProperty = tenure | mappings =\n"
    "    {{PropertyMapping | templateProperty = office | ontologyProperty = office }}\n"
    "    {{PropertyMapping | templateProperty = since | ontologyProperty = since }} }}\n}}")
#: Page id, revision, the revision before, namespace, title and text.
DEFINITIONS = [
    (1, 11, None, 200, "Person", "{{Class\n| rdfs:subClassOf = owl:Thing\n}}"),
    (2, 12, None, 200, "Tenure", "{{Class\n| rdfs:subClassOf = Event\n}}"),
    (3, 13, None, 200, "Event", "{{Class\n| rdfs:subClassOf = owl:Thing\n}}"),
    (4, 14, None, 202, "office", "{{DatatypeProperty\n| rdfs:range = xsd:string\n}}"),
    (5, 15, None, 202, "since", "{{DatatypeProperty\n| rdfs:range = xsd:gYear\n}}"),
    (6, 16, None, 202, "height", "{{DatatypeProperty\n| rdfs:range = xsd:double\n}}"),
    (7, 17, None, 204, "Mapping en:Infobox office", "{{TemplateMapping\n| mapToClass = Person\n}}"),
    (8, 18, None, 204, "Mapping en:Infobox town", "{{TemplateMapping | mapToClass = Event}}"),
]
EDITS = [
    (7, 27, 17, 204, "Mapping en:Infobox office", OFFICE),
    (8, 28, 18, 204, "Mapping en:Infobox town", "{{TemplateMapping\n|  mapToClass = Event\n}}"),
    (1, 21, 11, 200, "Person", "{{Class\n| rdfs:subClassOf = owl:Thing\n| specificProperties = {{SpecificProperty | ontologyProperty = height | unit = centimetre }}\n}}"),
]
PAGES = [
    ("en", 1, 0, "Ann", "{{Infobox office\n| day = [[2 February]]\n| year = 1906\n| office = Mayor<br/>Judge<br>\n| since = 1930<br>soon\n| height = 180 cm\n}}"),
    ("en", 2, 0, "Bob", "{{Infobox office\n| day = 30 February\n| year = 1906\n| since = later\n}}"),
    ("en", 3, 0, "Cid", "{{Infobox office\n| day = 3 May\n| year = ?\n}}"),
    ("en", 4, 0, "Dorp", "{{Infobox town}}"),
]


def definitions(spark, rows):
    schema = DEF_SCHEMA + ", parent_revision_id bigint"
    return spark.createDataFrame([
        (rev, "mappings", page, ns, title, None, dt.datetime(2025, 1, rev), 1, "u", text, "wikitext", "text/x-wiki", "d", rev, before)
        for page, rev, before, ns, title, text in rows], schema)


@pytest.fixture(scope="module")
def inputs(spark):
    rev, ws, ns = tables(spark, PAGES)
    return rev, latest_definitions(definitions(spark, DEFINITIONS), definitions(spark, EDITS)).cache(), ws, ns


@pytest.fixture(scope="module")
def units(spark, folder):
    return spark.read.parquet(f"{folder}/unit_defs.parquet")


def test_parts_of_a_date_are_joined(inputs):
    assert [(r["subject"], r["value"]) for r in nodes.map_combined_dates(*inputs).collect()] == [(R + "Ann", "1906-02-02")]


def test_one_child_for_each_part(inputs, units):
    found = {(r["subject"][len(R):], r["predicate"].rsplit("/", 1)[-1].split("#")[-1], r["value"].rsplit("/", 1)[-1])
             for r in nodes.map_intermediate_nodes(*inputs, units).collect()}
    first, second = "Ann__tenure__1", "Ann__tenure__2"
    assert found == {
        ("Ann", "tenure", first), ("Ann", "tenure", second), (first, "office", "Mayor"), (second, "office", "Judge"), (first, "since", "1930"),
        *((child, "type", name) for child in (first, second) for name in ("Tenure", "Event"))}


def test_values_in_the_unit_of_the_class(inputs, units):
    found = {(r["predicate"][len(O):], float(r["value"]), r["datatype"].rsplit("/", 1)[-1]) for r in nodes.map_specific_units(*inputs, units).collect()}
    assert found == {("height", 1.8, "XMLSchema#double"), ("Person/height", 180.0, "centimetre")}


def test_only_changed_rules_hit_pages(spark, inputs):
    old, edits = definitions(spark, DEFINITIONS), definitions(spark, EDITS)
    assert [(r["template"], r["revision_id"]) for r in edited_templates(old, edits).collect()] == [("Infobox office", 27)]
    hit = nodes.pages_hit_by_rule_change(inputs[0], old, edits, inputs[3]).collect()
    assert {(r["page_id"], *r["templates"]) for r in hit} == {(1, "Infobox office"), (2, "Infobox office"), (3, "Infobox office")}


def test_refresh_tells_new_facts_from_old(spark, inputs, units):
    found = nodes.mapping_refresh(inputs[0], definitions(spark, DEFINITIONS), definitions(spark, EDITS), *inputs[2:], units).collect()
    assert {(r["page_id"], r["status"], r["value"].rsplit("/", 1)[-1]) for r in found} == {
        (1, "added", "1.8"), *((page, "unchanged", "Person") for page in (1, 2, 3))}


def test_population_of_the_town_in_the_title(spark):
    name = "Modèle:Données/{}/évolution population".format
    pages = [("fr", 1, 10, name("Le Bourg"), "{{D|an1=1810|pop1=5\n|an=2006| pop = 31<ref>x</ref>|pop=9}}"), ("fr", 2, 10, name("123"), "|pop=4"),
             ("fr", 3, 10, name("Vide"), "|pop=|pop1=3"), ("fr", 4, 10, "Modèle:Données/Autre", "|pop=4"), ("en", 5, 10, name("Town"), "|pop=4")]
    rev, ws, _ = tables(spark, pages)
    assert [(r["page_id"], r["value"]) for r in nodes.population_facts(rev, ws).collect()] == [(1, "31")]
