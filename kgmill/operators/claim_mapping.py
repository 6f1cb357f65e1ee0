"""Entity claims mapped to ontology facts by rules per claim property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.statements import RDF_TYPE, XSD
from kgmill.operators.entities import claim_facts
from kgmill.sources.ontology import read_ontology_classes

ONTOLOGY = "http://kg.example/ontology/"
#: Namespaces that a rule's target predicate may abbreviate.
NAMESPACES = {
    "foaf": "http://xmlns.com/foaf/0.1/",
    "geo": "http://www.w3.org/2003/01/geo/wgs84_pos#",
    "georss": "http://www.georss.org/georss/",
    "owl": "http://www.w3.org/2002/07/owl#",
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
}
#: Prefix that marks an entity among a class's equivalent classes.
ENTITY_PREFIX = "wikidata:"


def _full_predicate(name):
    """``foaf:name`` with its namespace written out; a name without a known prefix is an ontology property."""
    out = F.concat(F.lit(ONTOLOGY), name)
    for prefix, namespace in NAMESPACES.items():
        out = F.when(name.startswith(prefix + ":"), F.concat(F.lit(namespace), F.substring_index(name, ":", -1))).otherwise(out)
    return out


def map_claims(docs: DataFrame, claim_rules: DataFrame, definitions: DataFrame) -> DataFrame:
    """Ontology facts ``id, claim_id, subject, predicate, value, datatype`` (a null datatype: an IRI).

    A rule gives a claim property one or more target predicates, each with a pattern. In a pattern
    ``$1`` is the claim's value; ``$1`` alone keeps the value's type. ``$getLatitude``,
    ``$getLongitude`` and ``$getGeoRss`` read a coordinate, and ``$getOntologyClass`` gives the
    classes declared equivalent to the claimed item. Claims whose value does not suit a pattern
    yield no fact for it. Deprecated claims are left out.
    """
    rules = claim_rules.select(
        F.col("property_id").alias("property"), F.explode(F.from_json("rule_json", "map<string,string>")).alias("target", "pattern"))
    classes = read_ontology_classes(definitions).filter(
        (F.col("kind") == "equivalent") & F.col("related").startswith(ENTITY_PREFIX)
    ).select(F.substring_index("related", ":", -1).alias("_item"), F.concat(F.lit(ONTOLOGY), "class").alias("_class"))
    claimed = claim_facts(docs).filter(F.coalesce("rank", F.lit("normal")) != "deprecated").select(
        "id", "claim_id", "subject", "property", "value_type", "lexical", "datatype",
        F.try_variant_get("value", "$.id", "string").alias("item"),
        F.try_variant_get("value", "$.latitude", "double").cast("string").alias("latitude"),
        F.try_variant_get("value", "$.longitude", "double").cast("string").alias("longitude"),
    ).join(rules, "property")
    pattern = F.col("pattern")
    is_class = pattern == "$getOntologyClass"
    typed = claimed.filter(is_class).join(classes, F.col("item") == F.col("_item")).select(
        "id", "claim_id", "subject", F.lit(RDF_TYPE).alias("predicate"), F.col("_class").alias("value"), F.lit(None).cast("string").alias("datatype"))
    filled = F.replace(pattern, F.lit("$1"), F.col("lexical"))
    value = (
        F.when(pattern == "$getLatitude", F.col("latitude"))
        .when(pattern == "$getLongitude", F.col("longitude"))
        .when(pattern == "$getGeoRss", F.concat("latitude", F.lit(" "), "longitude"))
        .when(~pattern.startswith("$get"), filled)
    )
    datatype = (
        F.when(pattern.isin("$getLatitude", "$getLongitude"), F.lit(XSD + "float"))
        .when(pattern == "$getGeoRss", F.lit(XSD + "string"))
        .when(pattern == "$1", F.col("datatype"))
        .when(~filled.rlike("^(https?|ftp)://"), F.lit(XSD + "string"))
    )
    facts = claimed.filter(~is_class).select(
        "id", "claim_id", "subject", _full_predicate(F.col("target")).alias("predicate"), value.alias("value"), datatype.alias("datatype"))
    return facts.filter(F.length("value") > 0).unionByName(typed).distinct()
