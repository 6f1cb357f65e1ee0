"""The ontology and mapping rules, read from their definition pages.

Definition pages are ordinary wiki pages (namespaces 200 to 210 of the
``mappings`` wiki); the ontology and the rules are small tables derived from
them with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.wikitext import arg_value, calls_template, inline_args, line_args

OWL_THING = "owl:Thing"
CLASS_NS, PROPERTY_NS = 200, 202
EDGE_KINDS = {"rdfs:subClassOf": "parent", "owl:equivalentClass": "equivalent", "owl:disjointWith": "disjoint"}


def _names(value: F.Column) -> F.Column:
    return F.filter(F.transform(F.split(F.coalesce(value, F.lit("")), ","), lambda s: F.trim(s)), lambda s: F.length(s) > 0)


def read_ontology_classes(definitions: DataFrame) -> DataFrame:
    """Class hierarchy edges ``(class, related, kind)``: parent, equivalent or disjoint.

    A class without a parent gets ``owl:Thing``.
    """
    pages = definitions.filter(
        (F.col("ns") == CLASS_NS) & ~F.col("title").contains("/") & calls_template(F.col("text"), "[Cc]lass")
    ).select(F.col("title").alias("class"), line_args(F.col("text")).alias("args"))
    edges = None
    for key, kind in EDGE_KINDS.items():
        names = _names(arg_value(F.col("args"), key))
        if kind == "parent":
            names = F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(OWL_THING)))
        part = pages.select("class", F.explode(names).alias("related"), F.lit(kind).alias("kind"))
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def read_ontology_properties(definitions: DataFrame) -> DataFrame:
    """Properties with kind, domain, range and functional flag.

    Domain defaults to ``owl:Thing``; so does the range of an object
    property. A datatype property without a range is unusable and dropped.
    """
    is_object = calls_template(F.col("text"), "[Oo]bjectProperty")
    is_data = calls_template(F.col("text"), "[Dd]atatypeProperty")
    pages = definitions.filter((F.col("ns") == PROPERTY_NS) & (is_object | is_data)).select(
        F.col("title").alias("property"), is_object.alias("is_object"), line_args(F.col("text")).alias("args")
    )
    domain = F.nullif(arg_value(F.col("args"), "rdfs:domain"), F.lit(""))
    range_ = F.nullif(arg_value(F.col("args"), "rdfs:range"), F.lit(""))
    out = pages.select(
        "property", "is_object",
        F.coalesce(domain, F.lit(OWL_THING)).alias("domain"),
        F.when(F.col("is_object"), F.coalesce(range_, F.lit(OWL_THING))).otherwise(range_).alias("range"),
        F.coalesce(arg_value(F.col("args"), "rdf:type") == "owl:FunctionalProperty", F.lit(False)).alias("is_functional"),
    )
    return out.filter(F.col("range").isNotNull())


def read_unit_overrides(definitions: DataFrame) -> DataFrame:
    """Preferred units: ``(class, property, unit)``, from class pages and their ``Class/property`` subpages."""
    pages = definitions.filter((F.col("ns") == CLASS_NS) & F.col("text").contains("SpecificProperty"))
    calls = pages.select(
        F.substring_index("title", "/", 1).alias("class"),
        F.explode(F.regexp_extract_all("text", F.lit("\\{\\{\\s*SpecificProperty[^}]*\\}\\}"), 0)).alias("call"))
    args = inline_args(F.col("call"))
    return calls.select("class", arg_value(args, "ontologyProperty").alias("property"), arg_value(args, "unit").alias("unit")).filter(
        F.col("property").isNotNull() & F.col("unit").isNotNull()).distinct()
