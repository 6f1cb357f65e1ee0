"""Mapping rules, read from the mapping pages of the definition wiki.

A mapping page ``Mapping xx:Template name`` holds one nested call:
``{{TemplateMapping | mapToClass = … | mappings = {{PropertyMapping …}} …}}``
or a ``{{ConditionalMapping}}`` whose ``{{Condition}}`` cases each hold a
template mapping, plus default property rules. The calls are parsed with the
template parser; every rule becomes one row with its class, its condition
(if any) and its parameters as a map. The definition wiki is a small fixed
table, so every join here is between bounded inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.templates import template_calls, template_name

MAPPING_NAMESPACES = (204, 206, 208, 210)
#: Calls around a rule at most: node mapping, template mapping, condition and conditional mapping.
ENCLOSING_CALLS = range(1, 5)
RULE_KINDS = {
    "PropertyMapping": "property", "DateIntervalMapping": "date_interval", "GeocoordinatesMapping": "coordinates",
    "ConstantMapping": "constant", "CalculateMapping": "calculate", "IntermediateNodeMapping": "intermediate_node",
    "CombineDateMapping": "combine_date",
}


def _params(args: Column) -> Column:
    """Arguments as ``map<key, value>``; a repeated key keeps its first value."""
    indexed = F.transform(args, lambda a, i: F.struct(a["key"].alias("k"), a["value"].alias("v"), i.alias("i")))
    keys = F.transform(args, lambda a: a["key"])
    first = F.filter(indexed, lambda e: F.array_position(keys, e["k"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["k"], F.trim(e["v"]))))


def mapping_calls(definitions: DataFrame) -> DataFrame:
    """Calls of the first mapping page of each (wiki, template); later duplicates are ignored."""
    pages = definitions.filter(F.col("ns").isin(list(MAPPING_NAMESPACES)) & F.col("title").startswith("Mapping "))
    named = pages.select(
        "page_id", "file_pos", "text",
        F.regexp_extract("title", "^Mapping ([^:]+):", 1).alias("wiki"),
        template_name(F.regexp_replace("title", "^Mapping [^:]+:", "")).alias("template"),
    )
    first = named.groupBy("wiki", "template").agg(F.min_by("page_id", F.struct("file_pos", "page_id")).alias("page_id"))
    chosen = named.join(first, ["wiki", "template", "page_id"], "left_semi")
    # Not a plain inline, from which Spark infers a filter that parses every page a second time.
    calls = chosen.select("wiki", "template", "page_id", F.inline_outer(template_calls(F.col("text")))).filter(F.col("no").isNotNull())
    return calls.select("wiki", "template", "page_id", "no", "parent", "depth", F.trim("name").alias("name"),
                        _params(F.col("args")).alias("params"))


def read_mapping_rules(definitions: DataFrame) -> DataFrame:
    """One row per class rule and per property-level rule of every mapping page.

    Columns: ``wiki, template, rule_no, kind, class, case_no, condition,
    params``. ``kind`` is ``template`` for a class rule, else the rule kind
    (``property``, ``date_interval``, ``coordinates``, ``constant``,
    ``calculate`` …). ``class`` is the class of the enclosing template
    mapping; ``case_no`` and ``condition`` (property, operator, value)
    place a rule under a conditional case; default rules of a conditional
    mapping have no case and no class. Property rules inside a node mapping
    are of kind ``node_property`` and name its ``rule_no`` as parameter
    ``node``. A class rule without a class and a
    rule outside any mapping are skipped alone.
    """
    calls = mapping_calls(definitions)

    def level(i):
        return calls.select(
            F.col("wiki").alias(f"w{i}"), F.col("page_id").alias(f"pg{i}"), F.col("no").alias(f"n{i}"),
            F.col("parent").alias(f"up{i}"), F.col("name").alias(f"name{i}"), F.col("params").alias(f"p{i}"),
        )

    chain = calls
    for i in ENCLOSING_CALLS:
        prev_up = "parent" if i == 1 else f"up{i - 1}"
        chain = chain.join(
            F.broadcast(level(i)),
            (F.col(f"pg{i}") == F.col("page_id")) & (F.col(f"n{i}") == F.col(prev_up)),
            "left",
        )
    ancestors = F.array(*[F.struct(F.col(f"n{i}").alias("no"), F.col(f"name{i}").alias("name"), F.col(f"p{i}").alias("params"))
                          for i in ENCLOSING_CALLS])
    ancestors = F.filter(ancestors, lambda a: a["no"].isNotNull())
    template_map = F.try_element_at(F.filter(ancestors, lambda a: a["name"] == "TemplateMapping"), F.lit(1))
    condition = F.try_element_at(F.filter(ancestors, lambda a: a["name"] == "Condition"), F.lit(1))
    node = F.try_element_at(F.filter(ancestors, lambda a: a["name"] == "IntermediateNodeMapping"), F.lit(1))
    kinds = F.create_map(*[F.lit(x) for kv in RULE_KINDS.items() for x in kv])
    is_template = F.col("name") == "TemplateMapping"
    own_condition = F.when(is_template, condition)
    rows = chain.select(
        "wiki", "template", F.col("no").alias("rule_no"),
        F.when(is_template, F.lit("template")).when((F.col("name") == "PropertyMapping") & node.isNotNull(), F.lit("node_property"))
        .otherwise(F.try_element_at(kinds, F.col("name"))).alias("kind"),
        F.when(is_template, F.try_element_at("params", F.lit("mapToClass"))).otherwise(
            F.try_element_at(template_map["params"], F.lit("mapToClass"))
        ).alias("class"),
        F.coalesce(own_condition, condition)["no"].alias("case_no"),
        F.when(F.coalesce(own_condition, condition).isNotNull(), F.struct(
            F.try_element_at(F.coalesce(own_condition, condition)["params"], F.lit("templateProperty")).alias("property"),
            F.lower(F.try_element_at(F.coalesce(own_condition, condition)["params"], F.lit("operator"))).alias("operator"),
            F.lower(F.try_element_at(F.coalesce(own_condition, condition)["params"], F.lit("value"))).alias("value"),
        )).alias("condition"),
        F.when(node.isNotNull(), F.map_concat("params", F.create_map(F.lit("node"), node["no"].cast("string")))).otherwise(F.col("params")).alias("params"),
        F.exists(ancestors, lambda a: a["name"] == "ConditionalMapping").alias("_in_conditional"),
    )
    usable = rows.filter(F.col("kind").isNotNull()).filter(
        ((F.col("kind") == "template") & (F.length(F.trim("class")) > 0))
        | ((F.col("kind") != "template") & (F.col("class").isNotNull() | F.col("_in_conditional")))
    )
    return usable.drop("_in_conditional")


def latest_definitions(*tables: DataFrame) -> DataFrame:
    """The newest revision of every page of the definition wiki in all ``tables``, which have the same columns."""
    every = reduce(DataFrame.unionByName, tables)
    newest = every.groupBy("page_id").agg(F.max_by("revision_id", F.struct("ts", "revision_id")).alias("revision_id"))
    return every.join(newest, ["page_id", "revision_id"], "left_semi").dropDuplicates(["page_id", "revision_id"])


def edited_templates(definitions: DataFrame, edits: DataFrame) -> DataFrame:
    """``wiki, template, revision_id, ts`` of the edits of mapping pages that changed a rule.

    The calls on the page are compared with those of the revision before, white space apart: a page
    saved again with the same rules has not changed. A new page changes something if it has a rule.
    """
    pages = definitions.unionByName(edits).filter(F.col("ns").isin(*MAPPING_NAMESPACES) & F.col("title").startswith("Mapping "))
    squeeze = lambda text: F.regexp_replace(text, "\\s+", "")
    rules = F.transform(template_calls(F.col("text")), lambda c: F.struct(
        squeeze(c["name"]), c["parent"], F.transform(c["args"], lambda a: F.struct(squeeze(a["key"]), squeeze(a["value"])))))
    parsed = pages.select("revision_id", F.to_json(rules).alias("rules")).distinct()
    before = parsed.select(F.col("revision_id").alias("parent_revision_id"), F.col("rules").alias("_before"))
    named = edits.select(
        "revision_id", F.col("parent_revision_id").cast("bigint").alias("parent_revision_id"), "ts", F.regexp_extract("title", "^Mapping ([^:]+):", 1).alias("wiki"),
        template_name(F.regexp_replace("title", "^Mapping [^:]+:", "")).alias("template"))
    return named.join(parsed, "revision_id").join(before, "parent_revision_id", "left").filter(
        F.col("rules") != F.coalesce("_before", F.lit("[]"))).select("wiki", "template", "revision_id", "ts")
