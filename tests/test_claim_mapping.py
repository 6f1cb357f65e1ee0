"""Claims mapped to ontology facts: one rule with several targets, computed values, classes."""

import json

from kgmill.operators.claim_mapping import map_claims
from kgmill.operators.entities import entity_claims
from kgmill.plans.runs import entity_extraction
from kgmill.sources.entities import parsed_entities

ENTITY = "http://kg.example/entity/Q1"
ONTOLOGY = "http://kg.example/ontology/"
XSD = "http://www.w3.org/2001/XMLSchema#"


def _claim(number, prop, kind, value, rank="normal"):
    snak = {"snaktype": "value", "property": prop, "datavalue": {"value": value, "type": kind}}
    return {"mainsnak": snak, "type": "statement", "id": f"Q1${number}", "rank": rank}


def test_rules_give_every_target_its_value(spark):
    # A made-up entity document.
    doc = {"type": "item", "id": "Q1", "labels": {}, "descriptions": {}, "aliases": {}, "sitelinks": {}, "claims": {
        "P625": [_claim(1, "P625", "globecoordinate", {"latitude": 1.5, "longitude": -2.25})],
        "P214": [_claim(2, "P214", "string", "77")],
        "P856": [_claim(3, "P856", "string", "http://home.example/"), _claim(4, "P856", "string", "http://old.example/", "deprecated")],
        "P31": [_claim(5, "P31", "wikibase-entityid", {"id": "Q5"}), _claim(6, "P31", "wikibase-entityid", {"id": "Q9"})],
        "P1082": [_claim(7, "P1082", "quantity", {"amount": "+1200", "unit": "1"})],
        "P99": [_claim(8, "P99", "string", "no rule")],
    }}
    docs = spark.createDataFrame(
        [(1, 1, 0, "Q1", json.dumps(doc))], "revision_id bigint, page_id bigint, ns int, title string, text string")
    rules = spark.createDataFrame([
        ("P625", '{"geo:lat": "$getLatitude", "geo:long": "$getLongitude", "georss:point": "$getGeoRss"}'),
        ("P214", '{"owl:sameAs": "http://authority.example/id/$1", "authorityId": "$1"}'),
        ("P856", '{"foaf:homepage": "$1"}'), ("P31", '{"rdf:type": "$getOntologyClass"}'), ("P1082", '{"populationTotal": "$1"}'),
    ], "property_id string, rule_json string")
    page = "{{Class\n| rdfs:subClassOf = Agent\n| owl:equivalentClass = foaf:Person, wikidata:Q5\n}}"
    definitions = spark.createDataFrame([(200, "Person", page)], "ns int, title string, text string")

    got = {(r.predicate, r.value, r.datatype) for r in map_claims(docs, rules, definitions).collect() if r.subject == ENTITY}
    geo = "http://www.w3.org/2003/01/geo/wgs84_pos#"
    assert got == {
        (geo + "lat", "1.5", XSD + "float"), (geo + "long", "-2.25", XSD + "float"),
        ("http://www.georss.org/georss/point", "1.5 -2.25", XSD + "string"),
        ("http://www.w3.org/2002/07/owl#sameAs", "http://authority.example/id/77", None), (ONTOLOGY + "authorityId", "77", XSD + "string"),
        ("http://xmlns.com/foaf/0.1/homepage", "http://home.example/", None),
        ("http://www.w3.org/1999/02/22-rdf-syntax-ns#type", ONTOLOGY + "Person", None),
        (ONTOLOGY + "populationTotal", "1200", XSD + "float"),
    }


def _entities(spark, number):
    """Made-up documents with one claim each, the first in two revisions."""
    docs = [{"type": "item", "id": f"Q{i}", "labels": [], "claims": {"P214": [_claim(i, "P214", "string", str(i))]}} for i in range(number)]
    rows = [(1, i, 0, d["id"], json.dumps(d)) for i, d in enumerate(docs)] + [(2, 0, 0, "Q0", json.dumps(docs[0]))]
    return spark.createDataFrame(rows, "revision_id bigint, page_id bigint, ns int, title string, text string")


def test_decoded_documents_are_used_as_they_are(spark):
    docs = _entities(spark, 5)
    decoded = parsed_entities(docs)
    assert parsed_entities(decoded) is decoded
    assert sorted(r.value for r in entity_claims(decoded).collect()) == ["0", "1", "2", "3", "4"]


def test_an_entity_run_decodes_documents_once_and_spreads_statements(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kgmill.plans.runs.ENTITIES_PER_TASK", 10)
    decoded = []
    monkeypatch.setattr("kgmill.plans.runs.parsed_entities", lambda docs: decoded.append(docs) or parsed_entities(docs))
    wikis = spark.createDataFrame([], "wiki string, iso_code string, resource_prefix string, property_prefix string, page_prefix string, "
                                      "has_mappings boolean, redirect_words array<string>, disambiguation_templates array<string>")
    rules = spark.createDataFrame([("P214", '{"authorityId": "$1"}')], "property_id string, rule_json string")
    definitions = spark.createDataFrame([], "ns int, title string, text string")
    written = entity_extraction(spark, _entities(spark, 200), wikis, rules, definitions, str(tmp_path / "out"))
    assert len(decoded) == 1
    assert len(list((tmp_path / "out/nt/wiki=wikidata/dataset=entity_claims").glob("part-*"))) > 15
    assert {r.dataset: r.lines for r in written.collect()} == {"entity_claims": 200, "reified_claims": 800, "mapped_claims": 200}
