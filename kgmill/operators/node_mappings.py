"""Mapping rules that need more than one argument or make more than one resource.

Combined dates, child resources made from groups of arguments, values in the unit that a class
prefers, and what has to be extracted again after the rules themselves were edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_TYPE, XSD
from kgmill.functions.values import date_lexical, parse_date, plain_text
from kgmill.operators.mappings import (
    ONTOLOGY, _arg, _property_rows, map_properties, map_templates, mint_node_iris, property_rules, property_statements,
    standard_quantities)
from kgmill.operators.ontology import ontology_closure
from kgmill.operators.revisions import diff_statements
from kgmill.operators.templates import template_calls_of
from kgmill.session import reliable_checkpoint
from kgmill.sources.dump import current_revisions
from kgmill.sources.mappings import edited_templates, latest_definitions
from kgmill.sources.ontology import read_unit_overrides

DATATYPE = "http://kg.example/datatype/"
BREAK = "\\s*<br\\s*/?>\\s*"
#: Parts of a date by the unit a rule gives them, in the order in which a date is written.
DATE_PARTS = ("xsd:gDay", "xsd:gMonthDay", "xsd:gMonth", "xsd:gYearMonth", "xsd:gYear")


def _row(**terms) -> Column:
    return F.struct(*((F.lit(term) if isinstance(term, str) else term).alias(name) for name, term in terms.items()))


def _ontology(*parts: Column) -> Column:
    return F.concat(F.lit(ONTOLOGY), *parts)


def _applies():
    return F.col("_case").isNull() | (F.col("_case") == F.col("case_no"))


def map_combined_dates(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One date from two or three arguments that each hold a part of it, such as a birth day and a birth year.

    No date comes of a missing part or of an impossible day.
    """
    inst, rules, _ = _property_rows(revisions, definitions, wiki_sites, ns_names)
    params = lambda name: F.try_element_at("params", F.lit(name))
    parts = F.filter(F.array(*(F.struct(
        F.array_position(F.array(*map(F.lit, DATE_PARTS)), params(f"unit{i}")).alias("order"), params(f"templateProperty{i}").alias("key"))
        for i in (1, 2, 3))), lambda p: p["key"].isNotNull())
    combined = F.broadcast(rules.filter("kind = 'combine_date'").select(
        "wiki", "template", F.col("case_no").alias("_case"), params("ontologyProperty").alias("property"), F.array_sort(parts).alias("parts")))
    found = inst.join(combined, ["wiki", "template"]).filter(_applies())
    # "2 February" and "1906", or "2", "2" and "1906", are written out as one date.
    texts = F.transform("parts", lambda p: F.nullif(F.trim(plain_text(_arg(F.col("args"), p["key"]))), F.lit("")))
    numeric = F.forall(texts, lambda t: t.rlike(r"^\d+\.?$")) & (F.size(texts) == 3)
    written = F.when(numeric, F.array_join(F.transform(texts, lambda t: F.rtrim(t, F.lit("."))), ".")).otherwise(F.array_join(texts, " "))
    whole = found.filter(~F.exists(texts, lambda t: t.isNull())).withColumn("_date", parse_date(written)).filter("_date.kind = 'date'")
    return whole.select(
        "wiki", "page_id", "subject", _ontology(F.col("property")).alias("predicate"), date_lexical(F.col("_date")).alias("value"),
        F.lit(XSD + "date").alias("datatype")).distinct()


def map_intermediate_nodes(
    revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, unit_defs: DataFrame
) -> DataFrame:
    """Child resources made from groups of arguments: their link from the parent, their types and their own facts.

    Each part between line breaks gives one child. Where a rule groups several arguments, the first
    parts of all of them describe the first child, and so on. A child without any fact is not made.
    """
    inst, rules, props = _property_rows(revisions, definitions, wiki_sites, ns_names)
    rules = rules.withColumn("_node", F.try_element_at("params", F.lit("node")).cast("int"))
    nodes = F.broadcast(rules.filter("kind = 'intermediate_node'").select(
        "wiki", "template", F.col("rule_no").alias("_node"), F.try_element_at("params", F.lit("nodeClass")).alias("class"),
        F.try_element_at("params", F.lit("correspondingProperty")).alias("link")))
    inner = rules.filter("kind = 'node_property'")
    fields = F.broadcast(property_rules(inner).join(  # a few rules
        inner.select("wiki", "template", F.try_element_at("params", F.lit("templateProperty")).alias("key"), "_node"), ["wiki", "template", "key"]).distinct())
    args = inst.select("wiki", "page_id", "no", "template", "case_no", "subject", F.inline(
        F.transform("args", lambda a: F.struct(a["key"].alias("key"), a["value"].alias("value")))))
    parts = args.join(fields, ["wiki", "template", "key"]).filter(_applies()).select(
        "*", F.posexplode(F.filter(F.split("value", BREAK), lambda p: F.length(F.trim(p)) > 0)).alias("_part", "_text"))
    # The child's place on the page stands for its IRI until it is known which children have facts.
    place = F.struct("subject", "no", "template", "_node", "_part")
    values = parts.select("wiki", "page_id", F.to_json(place).alias("subject"), "property", F.col("_text").alias("value"), "unit_dimension")
    facts = reliable_checkpoint(property_statements(values, props, wiki_sites, ns_names, unit_defs))
    children = facts.select("wiki", "page_id", F.col("subject").alias("_place")).distinct().withColumn(
        "p", F.from_json("_place", "subject string, no int, template string, _node int, _part int")).select(
        "wiki", "page_id", "_place", F.col("p.subject").alias("base"), "p.template", "p._node", F.struct("p.no", "p._node", "p._part").alias("order"))
    minted = mint_node_iris(children.join(nodes, ["wiki", "template", "_node"]), "base", "link", "order")
    none = F.lit(None).cast("string")
    ancestors = ontology_closure(definitions).filter(~F.col("ancestor").startswith("owl:")).groupBy("class").agg(F.collect_set("ancestor").alias("_up"))
    types = lambda dataset, name: _row(dataset=dataset, subject=F.col("iri"), predicate=RDF_TYPE, value=_ontology(name))
    typed = minted.join(F.broadcast(ancestors), "class", "left").select("wiki", "page_id", F.inline(F.concat(
        F.array(_row(dataset="mappingbased_objects", subject=F.col("base"), predicate=_ontology(F.col("link")), value=F.col("iri")),
                types("instance_types", F.col("class"))),
        F.transform(F.coalesce("_up", F.array().cast("array<string>")), lambda c: types("instance_types_transitive", c)))))
    own = facts.withColumnRenamed("subject", "_place").join(minted.select("_place", F.col("iri").alias("subject")), "_place").drop("_place")
    return own.unionByName(typed.withColumns({"datatype": none, "language": none}))


def map_specific_units(
    revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, unit_defs: DataFrame
) -> DataFrame:
    """Quantities in the unit that the resource's class prefers, beside the value in the standard unit.

    A river's length may be wanted in kilometres where the standard unit is the metre. The preference
    holds for the class and all below it.
    """
    inst, rules, props = _property_rows(revisions, definitions, wiki_sites, ns_names)
    below = ontology_closure(definitions).select("class", "ancestor").unionByName(
        inst.select("class", F.col("class").alias("ancestor")).distinct()).distinct()
    wanted = read_unit_overrides(definitions).withColumnRenamed("class", "ancestor").join(below, "ancestor")
    units = unit_defs.filter("convertible").select(F.col("dimension"), "unit", "factor", "offset").distinct()
    args = inst.select("wiki", "page_id", "template", "case_no", "subject", "class", F.inline("args"))
    matched = args.join(F.broadcast(property_rules(rules.filter("kind = 'property'"))), ["wiki", "template", "key"]).filter(_applies()).join(
        props, F.col("property") == F.col("_prop")).join(wanted, ["class", "property"])
    found = standard_quantities(matched, unit_defs).join(F.broadcast(units), ["dimension", "unit"])
    specific = F.round(F.col("standard") / F.col("factor") - F.col("offset"), 9)
    return found.select("wiki", "page_id", "subject", F.inline(F.array(
        _row(dataset="mappingbased_literals", predicate=_ontology(F.col("property")), value=F.col("standard").cast("string"), datatype=XSD + "double"),
        _row(dataset="specific_units", predicate=_ontology(F.col("ancestor"), F.lit("/"), F.col("property")), value=specific.cast("string"),
             datatype=F.concat(F.lit(DATATYPE), F.col("unit")))))).distinct()


POPULATION_PAGE = "Données/([^/]+)/évolution population"


def population_facts(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Population of the town in the title of a French population-data template: its first ``|pop=`` number."""
    pages = current_revisions(revisions.filter("wiki = 'fr'")).filter((F.col("ns") == 10) & F.col("redirect_title").isNull())
    town = F.regexp_extract("title", POPULATION_PAGE, 1)
    number = F.regexp_extract("text", r"\|\s*pop\s*=\s*(\d+)", 1)
    return pages.join(wiki_dim(wiki_sites), "wiki").filter((F.length(town) > 0) & ~town.rlike(r"^\d*$") & (F.length(number) > 0)).select(
        "wiki", "page_id", title_iri(F.col("resource_prefix"), town).alias("subject"), F.lit(ONTOLOGY + "populationTotal").alias("predicate"),
        number.alias("value"), F.lit(XSD + "nonNegativeInteger").alias("datatype"))


def pages_hit_by_rule_change(revisions: DataFrame, definitions: DataFrame, edits: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Current pages that call a template whose rules an edit changed, with the templates and the time of the last such edit."""
    changed = edited_templates(definitions, edits).groupBy("wiki", "template").agg(F.max("ts").alias("edited"))
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull() & F.col("text").contains("{{"))
    # At most one row for each mapping page.
    return template_calls_of(pages, ns_names).join(F.broadcast(changed), ["wiki", "template"]).groupBy("wiki", "page_id", "title").agg(
        F.array_sort(F.collect_set("template")).alias("templates"), F.max("edited").alias("edited"))


def mapping_refresh(
    revisions: DataFrame, definitions: DataFrame, edits: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, unit_defs: DataFrame
) -> DataFrame:
    """The facts that rule edits add to and remove from the pages they affect, and those that stay.

    Only these pages are mapped, once under the old and once under the new rules.
    """
    hit = reliable_checkpoint(pages_hit_by_rule_change(revisions, definitions, edits, ns_names).select("wiki", "page_id"))
    pages = reliable_checkpoint(current_revisions(revisions).join(hit, ["wiki", "page_id"], "left_semi"))

    def facts(rules):
        types = map_templates(pages, rules, wiki_sites, ns_names).withColumn("extractor", F.col("dataset"))
        values = map_properties(pages, rules, wiki_sites, ns_names, unit_defs).withColumn("extractor", F.col("dataset"))
        cols = ["wiki", "page_id", "extractor", "subject", "predicate", "value"]
        return types.select(*cols).unionByName(values.select(*cols))

    return diff_statements(facts(definitions), facts(reliable_checkpoint(latest_definitions(definitions, edits))))
