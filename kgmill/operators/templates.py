"""Template calls and the statements made from them.

The calls of each page are parsed once (see :mod:`kgmill.functions.templates`)
into rows ``(wiki, page_id, no, parent, depth, line, template, args)``; every
job here is a projection, filter or aggregation over those rows. Counting
jobs aggregate before joining, so a template used on a third of all pages
is combined map-side and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, canonical_ns_names, ns_aliases, wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_TYPE, RDFS_LABEL, XSD
from kgmill.functions.templates import template_calls, template_name
from kgmill.functions.text import clean_markup, collapse_spaces, upper_first
from kgmill.functions.values import camel_key, inline_templates, plain_text, split_values, value_kind
from kgmill.operators.graph import closed_map, resolve_chains
from kgmill.operators.titles import resolve_title_columns
from kgmill.sources.dump import current_revisions

ONTOLOGY = "http://kg.example/ontology/"
USES_TEMPLATE = ONTOLOGY + "wikiPageUsesTemplate"
RDF_PROPERTY = "http://www.w3.org/1999/02/22-rdf-syntax-ns#Property"
SKOS = "http://www.w3.org/2004/02/skos/core#"
GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"
GEORSS_POINT = "http://www.georss.org/georss/point"
FOAF_HOMEPAGE = "http://xmlns.com/foaf/0.1/homepage"
CITATION = "http://kg.example/citation/"
CONTENT_NAMESPACES = (0, 6, 10, 14)

# Bodies whose braces are not markup; <ref> stays, citations live inside it.
VERBATIM_TAGS = ("math", "code", "source", "nowiki", "pre", "syntaxhighlight")


def parse_page_calls(text) -> Column:
    """The parsed template calls of a page text (verbatim tag bodies and comments hidden)."""
    return template_calls(clean_markup(text, VERBATIM_TAGS))


def with_parsed_calls(pages: DataFrame) -> DataFrame:
    """``pages`` with a ``_calls`` column, so jobs given these pages skip the parse."""
    return pages.withColumn("_calls", parse_page_calls(F.col("text")))


def template_calls_of(pages: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Closed template calls of ``pages``, one row each.

    Pages that already carry a ``_calls`` column (see :func:`with_parsed_calls`)
    are not parsed again.

    Columns ``wiki, page_id, ns, title, no, parent, depth, line, template,
    parser_function, args``. A namespace prefix of the wiki's template
    namespace (``Template:``, ``Vorlage:`` …) is removed from the name.
    """
    calls_col = F.col("_calls") if "_calls" in pages.columns else parse_page_calls(F.col("text"))
    parsed = pages.select("wiki", "page_id", "ns", "title", calls_col.alias("_calls"))
    # A plain inline lets Spark infer a filter on its input, for which every page would be parsed a second time.
    calls = parsed.select("wiki", "page_id", "ns", "title", F.inline_outer("_calls")).filter(F.col("no").isNotNull())
    prefix = F.when(F.instr("name", ":") > 0, F.lower(F.trim(F.substring_index("name", ":", 1))))
    aliases = ns_aliases(ns_names).filter(F.col("ns") == 10).select(
        F.col("wiki").alias("_aw"), F.col("ns_key").alias("_ak")
    )
    joined = calls.withColumn("_prefix", prefix).join(
        aliases, (F.col("_aw") == F.col("wiki")) & (F.col("_ak") == F.col("_prefix")), "left"
    )
    bare = F.when(F.col("_ak").isNotNull(), F.col("name").substr(F.instr("name", ":") + 1, F.lit(1 << 30))).otherwise(
        F.col("name")
    )
    return joined.select(
        "wiki", "page_id", "ns", "title", "no", "parent", "depth", "line",
        F.when(F.col("parser_function"), F.col("name")).otherwise(template_name(bare)).alias("template"),
        "parser_function", "args",
    )


def template_table(revisions: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One row per call (``kind = 'call'``) and per argument of every current page.

    Calls are numbered in document order per page; ``parent_no`` is the
    enclosing call, ``depth`` 0 an outermost call. Arguments are numbered
    from 1; a positional argument's key is its position among positional
    ones. Unclosed markup produces no call.
    """
    calls = template_calls_of(current_revisions(revisions), ns_names)
    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    rows = F.concat(
        F.array(F.struct(F.lit("call").alias("kind"), none_i.alias("arg_no"), none_s.alias("key"), none_s.alias("value"))),
        F.transform("args", lambda a: F.struct(
            F.lit("argument").alias("kind"), a["no"].alias("arg_no"), a["key"].alias("key"), a["value"].alias("value")
        )),
    )
    return calls.select(
        "wiki", "page_id", F.col("no").alias("call_no"), F.col("parent").alias("parent_no"), "depth", "line",
        "template", "parser_function", F.inline(rows),
    )



def template_usage(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Templates used by each current content page, once per page and template.

    Outermost calls go to dataset ``template_usage``, calls nested inside
    another call to ``template_usage_nested``. Parser functions are not
    templates and are left out.
    """
    pages = current_revisions(revisions).filter(F.col("ns").isin(list(CONTENT_NAMESPACES)))
    calls = template_calls_of(pages, ns_names).filter(~F.col("parser_function") & (F.length("template") > 0))
    used = calls.select(
        "wiki", "page_id", "title",
        F.when(F.col("depth") == 0, F.lit("template_usage")).otherwise(F.lit("template_usage_nested")).alias("dataset"),
        "template",
    ).distinct()
    tns = canonical_ns_names(ns_names).filter(F.col("ns") == 10).select("wiki", F.col("ns_name").alias("_tns"))
    out = used.join(wiki_dim(wiki_sites), "wiki").join(tns, "wiki", "left")
    return out.select(
        "wiki", "page_id", "dataset",
        title_iri("resource_prefix", "title").alias("subject"),
        F.lit(USES_TEMPLATE).alias("predicate"),
        title_iri(F.col("resource_prefix"), F.concat(F.coalesce("_tns", F.lit("Template")), F.lit(":"), "template")).alias("value"),
    )


def template_stats(revisions: DataFrame, ns_names: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Uses per template and per declared parameter, after one redirect hop.

    A call of a redirecting template page counts for its target. Declared
    parameters are the ``{{{name}}}`` references of the template's own
    source. Only templates whose most used declared parameter appears in more
    than ``min_share`` of the template's calls are kept; each declared
    parameter gets a row, unused ones with zero.
    """
    cur = current_revisions(revisions)
    calls = template_calls_of(cur.filter(F.col("ns") != 10), ns_names).filter(~F.col("parser_function"))
    templates = cur.filter(F.col("ns") == 10)
    name = template_name(F.col("title").substr(F.instr("title", ":") + 1, F.lit(1 << 30)))
    hop = templates.filter(F.col("redirect_title").isNotNull()).select(
        "wiki", name.alias("_from"),
        template_name(F.col("redirect_title").substr(F.instr("redirect_title", ":") + 1, F.lit(1 << 30))).alias("_to"),
    ).dropDuplicates(["wiki", "_from"])
    resolved = calls.join(hop, (calls["wiki"] == hop["wiki"]) & (F.col("template") == F.col("_from")), "left").select(
        calls["wiki"], F.coalesce("_to", "template").alias("template"),
        F.array_distinct(F.transform("args", lambda a: a["key"])).alias("keys"),
    )
    uses = resolved.groupBy("wiki", "template").agg(F.count("*").alias("uses"))
    key_uses = resolved.select("wiki", "template", F.explode("keys").alias("parameter")).groupBy(
        "wiki", "template", "parameter"
    ).agg(F.count("*").alias("parameter_uses"))
    declared = templates.filter(F.col("redirect_title").isNull()).select(
        "wiki", name.alias("template"),
        F.explode(F.regexp_extract_all("text", F.lit("\\{\\{\\{([^{}|]*)(?=[|}])"), 1)).alias("parameter"),
    ).select("wiki", "template", F.trim("parameter").alias("parameter")).filter(F.length("parameter") > 0).distinct()
    per_param = declared.join(uses, ["wiki", "template"]).join(key_uses, ["wiki", "template", "parameter"], "left").select(
        "wiki", "template", "uses", "parameter", F.coalesce("parameter_uses", F.lit(0)).alias("parameter_uses")
    )
    top = per_param.groupBy("wiki", "template").agg(F.max("parameter_uses").alias("_top"))
    return per_param.join(top, ["wiki", "template"]).filter(F.col("_top") > F.col("uses") * min_share).drop("_top")


# Keys that lay out an infobox rather than state a fact about its subject.
LAYOUT_KEYS = ("image", "image_size", "imagesize", "caption", "alt", "logo", "signature", "map", "width", "bgcolor")


def infobox_arguments(revisions: DataFrame, ns_names: DataFrame, min_named: int = 2, named_ratio: float = 0.75) -> DataFrame:
    """Named, non-empty arguments of the infobox-like calls of current Main pages.

    An infobox-like call is outermost, not a parser function, and has at
    least ``min_named`` arguments of which at least ``named_ratio`` have
    explicit (non-numeric) keys. Columns ``wiki, page_id, title, template,
    call_no, line, arg_no, key, raw``.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    calls = template_calls_of(pages, ns_names).filter((F.col("depth") == 0) & ~F.col("parser_function"))
    named = F.filter("args", lambda a: ~a["key"].rlike("^[0-9]+$"))
    infoboxes = calls.filter((F.size(named) >= min_named) & (F.size(named) >= F.size("args") * named_ratio))
    args = infoboxes.select(
        "wiki", "page_id", "title", "template", F.col("no").alias("call_no"), "line", F.inline(named)
    )
    return args.select(
        "wiki", "page_id", "title", "template", "call_no", "line", F.col("no").alias("arg_no"), "key",
        F.trim(clean_markup(F.col("value"), ("ref",))).alias("raw"),
    ).filter((F.length("raw") > 0) & ~F.lower("key").isin(list(LAYOUT_KEYS)))


def infer_value_types(revisions: DataFrame, ns_names: DataFrame, unit_defs: DataFrame) -> DataFrame:
    """The first strict type of every raw infobox value.

    Types are tried in the order quantity, date, coordinate, integer, double,
    ordinal, link list, text; the first that parses the whole value wins.
    """
    args = infobox_arguments(revisions, ns_names)
    labels = _unit_labels(unit_defs)
    typed = value_kind(args, "raw", "wiki", labels)
    return typed.select("wiki", "page_id", "template", "line", "key", "raw", "kind")


def _unit_labels(unit_defs: DataFrame) -> DataFrame:
    return bounded_broadcast(
        unit_defs.select("dimension", "unit", F.explode("unit_labels").alias("label"), "factor", "offset", "convertible")
    )


INFOBOX_SEPARATORS = "\\s*(?:,|;|<br\\s*/?>|\\band\\b|\\bund\\b|\\bet\\b|\\ben\\b)\\s*"


def infobox_properties(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, unit_defs: DataFrame) -> DataFrame:
    """Raw infobox facts, one statement per value.

    The predicate is the property namespace plus the camel-cased key. Link
    lists give one IRI object per link; integers, doubles, dates and
    quantities give typed literals (a quantity keeps its number with its
    unit as datatype); everything else is language-tagged plain text.
    """
    args = infobox_arguments(revisions, ns_names)
    typed = value_kind(args, "raw", "wiki", _unit_labels(unit_defs)).join(wiki_dim(wiki_sites), "wiki")
    subject = title_iri("resource_prefix", "title")
    predicate = F.concat(F.col("property_prefix"), camel_key(F.col("key")))
    targets = F.regexp_extract_all("raw", F.lit("\\[\\[([^\\[\\]|]*)(?:\\|[^\\[\\]]*)?\\]\\]"), 1)
    base = typed.select(
        "wiki", "page_id", "template", "line", "kind", "raw", "parsed", "unit", "iso_code", "property_prefix",
        subject.alias("subject"), predicate.alias("predicate"),
        F.explode(F.when(F.col("kind") == "link_list", targets).otherwise(F.array(F.lit(None).cast("string")))).alias("_target"),
    ).filter(F.col("predicate") != F.col("property_prefix"))
    # One pass: link lists are resolved by left joins; other rows pass the joins untouched.
    resolved = resolve_title_columns(base, "_target", wiki_sites, ns_names)
    datatype = (
        F.when(F.col("kind") == "integer", F.lit(XSD + "integer"))
        .when(F.col("kind") == "double", F.lit(XSD + "double"))
        .when(F.col("kind") == "date", F.lit(XSD + "date"))
        .when(F.col("kind") == "quantity", F.concat(F.lit(ONTOLOGY), F.col("unit")))
    )
    is_link = F.col("kind") == "link_list"
    value = F.when(is_link, F.when(F.length("target") > 0, F.col("iri"))).when(datatype.isNotNull(), F.col("parsed")).otherwise(
        plain_text(F.col("raw"))
    )
    out = resolved.select(
        "wiki", "page_id", "template", "line", "subject", "predicate", value.alias("value"),
        F.when(~is_link, datatype).alias("datatype"),
        F.when(~is_link & datatype.isNull(), F.col("iso_code")).alias("language"),
    )
    return out.filter(F.length("value") > 0)


def property_definitions(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One type and one label per distinct raw infobox predicate.

    The label is the key as written on the page with the lowest id that
    uses the predicate; ``min_by`` combines map-side, so a predicate used
    on millions of pages is reduced per task before the shuffle.
    """
    args = infobox_arguments(revisions, ns_names).join(wiki_dim(wiki_sites), "wiki")
    preds = args.select(
        "wiki", "page_id", F.concat(F.col("property_prefix"), camel_key(F.col("key"))).alias("predicate"),
        collapse_spaces(F.regexp_replace("key", "_", " ")).alias("label"), "iso_code",
        camel_key(F.col("key")).alias("_local"),
    ).filter(F.length("_local") > 0)
    first = preds.groupBy("wiki", "predicate").agg(
        F.min_by(F.struct("label", "iso_code"), F.struct("page_id", "label")).alias("_first")
    )
    rows = F.array(
        F.struct(F.lit(RDF_TYPE).alias("p"), F.lit(RDF_PROPERTY).alias("v"), F.lit(None).cast("string").alias("lang")),
        F.struct(F.lit(RDFS_LABEL).alias("p"), F.col("_first.label").alias("v"), F.col("_first.iso_code").alias("lang")),
    )
    return first.select("wiki", F.col("predicate").alias("subject"), F.inline(rows)).select(
        "wiki", "subject", F.col("p").alias("predicate"), F.col("v").alias("value"), F.col("lang").alias("language")
    )


# Citation templates by name (first letter in either case is handled by template_name).
CITATION_TEMPLATE = "^(?i)(cite\\b.*|citation|literatur|internetquelle|lien web|article|ouvrage|citeer\\b.*)$"
CITED_BY = CITATION + "isCitedBy"


def citation_iri(args: Column) -> Column:
    """The citation's key: DOI, then URL, then ISBN, then ISSN."""
    def arg(k):
        v = F.try_element_at(F.filter(args, lambda a: F.lower(a["key"]) == k), F.lit(1))["value"]
        return F.when(F.length(F.trim(v)) > 0, F.trim(v))
    return F.coalesce(
        F.concat(F.lit("http://dx.doi.org/"), arg("doi")),
        arg("url"),
        F.concat(F.lit("urn:isbn:"), F.regexp_replace(arg("isbn"), "[^0-9Xx]", "")),
        F.concat(F.lit("urn:issn:"), arg("issn")),
    )


def citations(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Fields of citation templates and a cited-by edge to the citing page.

    A citation is identified by DOI, URL, ISBN or ISSN (first present);
    citations with none of them are skipped. Each non-empty field becomes a
    statement under the citation IRI; nested templates in a value are
    reduced to plain text.
    """
    pages = current_revisions(revisions).filter(F.col("ns") == 0)
    calls = template_calls_of(pages, ns_names).filter(F.col("template").rlike(CITATION_TEMPLATE))
    keyed = calls.withColumn("citation", citation_iri(F.col("args"))).filter(F.col("citation").isNotNull())
    keyed = keyed.join(wiki_dim(wiki_sites), "wiki")
    fields = keyed.select(
        "wiki", "page_id", "citation", F.inline(F.filter("args", lambda a: ~a["key"].rlike("^[0-9]+$")))
    ).select(
        "wiki", "page_id", F.col("citation").alias("subject"),
        F.concat(F.lit(CITATION), camel_key(F.col("key"))).alias("predicate"),
        plain_text(F.col("value")).alias("value"),
    ).filter(F.length("value") > 0)
    edges = keyed.select(
        "wiki", "page_id", F.col("citation").alias("subject"), F.lit(CITED_BY).alias("predicate"),
        title_iri("resource_prefix", "title").alias("value"),
    )
    return fields.unionByName(edges).distinct()


def template_redirects(revisions: DataFrame) -> DataFrame:
    """``(wiki, source, target)`` template names of redirecting template pages."""
    cur = current_revisions(revisions).filter((F.col("ns") == 10) & F.col("redirect_title").isNotNull())

    def after_colon(c):
        return template_name(F.col(c).substr(F.instr(c, ":") + 1, F.lit(1 << 30)))

    return cur.select("wiki", after_colon("title").alias("source"), after_colon("redirect_title").alias("target"))


def resolve_template_aliases(revisions: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Template calls of current pages with each name replaced by the end of its redirect chain.

    Chains are closed with pointer doubling over the redirect edges of each
    wiki; a name inside or leading into a cycle is kept as written.
    """
    edges = template_redirects(revisions).select(
        F.concat_ws("\u0000", "wiki", "source").alias("source"), F.concat_ws("\u0000", "wiki", "target").alias("target")
    )
    closed = closed_map(resolve_chains(edges)).select(F.col("source").alias("_k"), F.col("target").alias("_end"))
    calls = template_calls_of(current_revisions(revisions).filter(F.col("ns") != 10), ns_names).filter(~F.col("parser_function"))
    keyed = calls.select("wiki", "page_id", "no", "template", F.concat_ws("\u0000", "wiki", "template").alias("_k"))
    return keyed.join(closed, "_k", "left").select(
        "wiki", "page_id", "no", "template",
        F.coalesce(F.substring_index("_end", "\u0000", -1), F.col("template")).alias("resolved_template"),
    )


def argument_values(revisions: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Infobox argument values three ways: formatting templates inlined, split into parts, and as plain text."""
    args = infobox_arguments(revisions, ns_names)
    inlined = args.withColumn("inlined", inline_templates(F.col("raw")))
    return inlined.select(
        "wiki", "page_id", "template", "line", "key", "raw", "inlined",
        split_values(F.col("inlined")).alias("parts"), plain_text(F.col("inlined")).alias("text"),
    )
