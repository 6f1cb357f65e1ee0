"""Mapping-based extraction: infobox calls typed and mapped through the rule tables.

The rule tables and the ontology come from the fixed definition wiki and are
broadcast behind a row-count bound. Page-side work is a join of each page's
template calls (parsed once) with those small tables, so the only shuffles
are the per-page choices (first mapped call, repeat counts for minted IRIs)
and link resolution, all keyed by page or by link target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, derived_dimension, wiki_dim
from kgmill.functions.geo import parse_coordinates
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_LANGSTRING, RDF_TYPE, XSD
from kgmill.functions.values import date_lexical, let, parse_date, parse_locale_number, plain_text, quantity_parts
from kgmill.operators.ontology import ontology_closure
from kgmill.operators.templates import template_calls_of
from kgmill.operators.titles import resolve_title_columns
from kgmill.session import reliable_checkpoint
from kgmill.sources.dump import current_revisions
from kgmill.sources.mappings import read_mapping_rules
from kgmill.sources.ontology import read_ontology_properties

ONTOLOGY = "http://kg.example/ontology/"
GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"
GEORSS_POINT = "http://www.georss.org/georss/point"
NODE_NAME_LIMIT = 50


def _arg(args: Column, key: Column) -> Column:
    """The first value given for ``key`` among a call's arguments, trimmed."""
    return F.trim(F.try_element_at(F.filter(args, lambda a: a["key"] == key), F.lit(1))["value"])


def mint_node_iris(nodes: DataFrame, base_col: str = "base", name_col: str = "name", order_col: str = "no") -> DataFrame:
    """Add ``iri`` = ``base__name__n`` for child resources of a page.

    The name is cleaned (spaces to ``_``, characters outside letters,
    digits, ``_`` and ``-`` removed), cut to 50 characters and stripped of
    any overlap with the end of the base; ``n`` counts repeats of the same
    base and name in ``order_col`` order, from 1.
    """
    cleaned = F.substring(F.regexp_replace(F.regexp_replace(F.trim(F.col(name_col)), "\\s+", "_"), "[^\\p{L}\\p{N}_-]", ""), 1, NODE_NAME_LIMIT)
    tail = F.regexp_extract(F.col(base_col), "([^/]*)$", 1)
    stem = F.when((F.length(cleaned) > 0) & tail.endswith(cleaned) & (tail != cleaned), F.lit("")).otherwise(cleaned)
    with_stem = nodes.withColumn("_stem", stem)
    n = F.row_number().over(Window.partitionBy(base_col, "_stem").orderBy(order_col))
    return with_stem.withColumn("iri", F.concat(F.col(base_col), F.lit("__"), F.col("_stem"), F.lit("__"), n.cast("string"))).drop("_stem")


def _condition_holds(args: Column, condition: Column) -> Column:
    value = F.lower(F.coalesce(_arg(args, condition["property"]), F.lit("")))
    op = condition["operator"]
    return (
        F.when(op == "isset", F.length(value) > 0)
        .when(op == "equals", value == condition["value"])
        .when(op == "contains", value.contains(condition["value"]))
        .when(op == "otherwise", F.lit(True))
        .otherwise(F.lit(False))
    )


def choose_class(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """The class rule that applies to each call of a mapped template, with the call's columns.

    A plain template mapping always applies. For a conditional mapping the
    first case whose test holds applies; tests (``isSet``, ``equals``,
    ``contains``, ``otherwise``) look at the trimmed lower-case argument
    text, and a call with no true case is unmapped. Both kinds come from
    one broadcast join and one aggregation, so the calls are read once.
    """
    class_rules = F.broadcast(rules.filter(F.col("kind") == "template").select("wiki", "template", "case_no", "condition", "class"))
    joined = calls.join(class_rules, ["wiki", "template"])
    holds = F.col("condition").isNull() | _condition_holds(F.col("args"), F.col("condition"))
    order = F.coalesce(F.col("case_no"), F.lit(0))
    carried = [c for c in calls.columns if c not in ("wiki", "page_id", "no")]
    chosen = joined.filter(holds).groupBy("wiki", "page_id", "no").agg(
        F.min_by(F.struct("class", "case_no", *carried), order).alias("_c")
    )
    return chosen.select("wiki", "page_id", "no", *[F.col(f"_c.{c}").alias(c) for c in ("class", "case_no", *carried)])


def mapped_instances(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """The resources that mapped template calls describe.

    Columns ``wiki, page_id, no, template, class, case_no, subject, args``.
    The first mapped call of a page describes the page itself. A later one
    shares that subject when one class is an ancestor of the other,
    otherwise it gets a minted child IRI. A mapped call nested in another
    mapped call is not visited. The mapped calls and the result are
    checkpointed: both are far smaller than the pages, and every mapping
    job reads them more than once.
    """
    rules = derived_dimension("mapping_rules", definitions, read_mapping_rules)
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    calls = template_calls_of(pages, ns_names).filter(~F.col("parser_function")).select(
        "wiki", "page_id", "title", "no", "parent", "template", "args"
    )
    templates = F.broadcast(rules.filter(F.col("kind") == "template").select("wiki", "template").distinct())
    mapped = reliable_checkpoint(choose_class(calls.join(templates, ["wiki", "template"], "left_semi"), rules))
    outer = mapped.alias("m").join(
        mapped.select(F.col("wiki").alias("_w"), F.col("page_id").alias("_p"), F.col("no").alias("_n")),
        (F.col("_w") == F.col("m.wiki")) & (F.col("_p") == F.col("m.page_id")) & (F.col("_n") == F.col("m.parent")),
        "left_anti",
    )
    first = outer.groupBy("wiki", "page_id").agg(F.min_by("class", "no").alias("_first"), F.min("no").alias("_first_no"))
    closure = ontology_closure(definitions)
    up = closure.select(F.col("class").alias("_uc"), F.col("ancestor").alias("_ua"), F.lit(True).alias("_up"))
    down = closure.select(F.col("class").alias("_dc"), F.col("ancestor").alias("_da"), F.lit(True).alias("_down"))
    ranked = outer.join(first, ["wiki", "page_id"]).join(
        up, (F.col("_uc") == F.col("class")) & (F.col("_ua") == F.col("_first")), "left"
    ).join(down, (F.col("_dc") == F.col("_first")) & (F.col("_da") == F.col("class")), "left")
    shares = (F.col("no") == F.col("_first_no")) | (F.col("class") == F.col("_first")) | F.col("_up").isNotNull() | F.col("_down").isNotNull()
    with_base = ranked.join(wiki_dim(wiki_sites).select("wiki", "resource_prefix"), "wiki").withColumn(
        "base", title_iri("resource_prefix", "title")
    ).withColumn("_shares", shares)
    own = with_base.filter(F.col("_shares")).withColumn("subject", F.col("base"))
    minted = mint_node_iris(with_base.filter(~F.col("_shares")), "base", "template", "no").withColumn("subject", F.col("iri"))
    cols = ["wiki", "page_id", "no", "template", "class", "case_no", "subject", "args"]
    return reliable_checkpoint(own.select(*cols).unionByName(minted.select(*cols)))


def map_templates(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame,
                  instances: DataFrame | None = None) -> DataFrame:
    """Type statements of mapped resources: the class (``instance_types``) and its ancestors (``…_transitive``).

    ``instances`` are the :func:`mapped_instances` of the same pages, if they are at hand.
    """
    inst = mapped_instances(revisions, definitions, wiki_sites, ns_names) if instances is None else instances
    inst = inst.select("wiki", "page_id", "subject", "class").distinct()
    closure = ontology_closure(definitions)
    direct = inst.select("wiki", "page_id", F.lit("instance_types").alias("dataset"), "subject", "class")
    transitive = inst.join(closure, "class").select(
        "wiki", "page_id", F.lit("instance_types_transitive").alias("dataset"), "subject", F.col("ancestor").alias("class")
    ).filter(~F.col("class").startswith("owl:"))
    both = direct.unionByName(transitive).distinct()
    return both.select(
        "wiki", "page_id", "dataset", "subject", F.lit(RDF_TYPE).alias("predicate"),
        F.concat(F.lit(ONTOLOGY), F.col("class")).alias("value"),
    )


INTEGER_TYPES = ("xsd:integer", "xsd:nonNegativeInteger", "xsd:positiveInteger", "xsd:int", "xsd:long")
DOUBLE_TYPES = ("xsd:double", "xsd:float", "xsd:decimal")
YEAR_TYPES = ("xsd:gYear", "xsd:gYearMonth")
#: Between the values of one argument; a semicolon that ends a character reference is none.
SPLIT_PATTERN = "\\s*(?:<br\\s*/?>|(?<!&#?\\w{1,8});|\\n)\\s*"


def _property_rows(revisions, definitions, wiki_sites, ns_names, instances=None):
    inst = mapped_instances(revisions, definitions, wiki_sites, ns_names) if instances is None else instances
    rules = derived_dimension("mapping_rules", definitions, read_mapping_rules)
    props = bounded_broadcast(read_ontology_properties(definitions).select(
        F.col("property").alias("_prop"), "is_object", F.col("range").alias("_range"), "is_functional"
    ))
    return inst, rules, props


def map_properties(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame,
                   unit_defs: DataFrame, instances: DataFrame | None = None) -> DataFrame:
    """Infobox arguments mapped to ontology properties and typed by the property's range.

    Object properties take the linked pages of the value (all of them when
    the property is not functional, else the first). A literal value of a
    property that is not functional is split first. Dates, years, integers and
    doubles are parsed; a property with a unit dimension takes a quantity
    converted to the standard unit; anything else is plain text. Objects go
    to ``mappingbased_objects``, literals to ``mappingbased_literals``.
    ``instances`` are the :func:`mapped_instances` of the same pages, if they are at hand.
    """
    inst, rules, props = _property_rows(revisions, definitions, wiki_sites, ns_names, instances)
    prules = property_rules(rules.filter(F.col("kind") == "property"))
    args = inst.select("wiki", "page_id", "no", "template", "case_no", "subject", F.inline("args")).filter(
        F.length(F.trim("value")) > 0
    )
    matched = args.join(F.broadcast(prules), ["wiki", "template", "key"]).filter(
        F.col("_case").isNull() | (F.col("_case") == F.col("case_no"))
    )
    return property_statements(matched, props, wiki_sites, ns_names, unit_defs)


def property_rules(rules: DataFrame) -> DataFrame:
    """Rules that map one argument (``key``) to one property, with the case they hold in and their unit dimension."""
    return rules.select(
        "wiki", "template", F.col("case_no").alias("_case"),
        F.try_element_at("params", F.lit("templateProperty")).alias("key"),
        F.try_element_at("params", F.lit("ontologyProperty")).alias("property"),
        F.try_element_at("params", F.lit("unit")).alias("unit_dimension"),
    )


def property_statements(matched: DataFrame, props: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, unit_defs: DataFrame) -> DataFrame:
    """Statements of mapped values: ``matched`` has ``wiki, page_id, subject, property, value, unit_dimension``."""
    matched = matched.join(props, F.col("property") == F.col("_prop"), "left").withColumn(
        "predicate", F.concat(F.lit(ONTOLOGY), F.col("property")))
    none = F.lit(None).cast("string")
    links = matched.filter(F.col("is_object")).select(
        "wiki", "page_id", "subject", "predicate", "is_functional",
        F.posexplode(F.regexp_extract_all("value", F.lit("\\[\\[([^\\[\\]|]*)(?:\\|[^\\[\\]]*)?\\]\\]"), 1)).alias("pos", "_target"),
    ).filter(~F.coalesce(F.col("is_functional"), F.lit(False)) | (F.col("pos") == 0))
    objects = resolve_title_columns(links, "_target", wiki_sites, ns_names).filter(F.length("target") > 0).select(
        "wiki", "page_id", F.lit("mappingbased_objects").alias("dataset"), "subject", "predicate",
        F.col("iri").alias("value"), none.alias("datatype"), none.alias("language"),
    )
    literals = matched.filter(~F.coalesce(F.col("is_object"), F.lit(False))).withColumn("value", F.explode(
        F.when(F.coalesce(F.col("is_functional"), F.lit(False)), F.array("value")).otherwise(F.split("value", SPLIT_PATTERN))
    )).filter(F.length(F.trim("value")) > 0)
    measured = standard_quantities(literals, unit_defs).select(
        "wiki", "page_id", "subject", "predicate", F.col("standard").cast("string").alias("value"), F.lit(XSD + "double").alias("datatype"), none.alias("language"))
    dimensions = F.broadcast(unit_defs.select(F.col("dimension").alias("_dim")).distinct())
    plain = literals.join(dimensions, F.coalesce(F.col("unit_dimension"), F.col("_range")) == F.col("_dim"), "left_anti").join(
        wiki_dim(wiki_sites).select("wiki", "iso_code"), "wiki")
    # As a generator, the value is parsed once, however often it is looked at.
    typed = plain.select("wiki", "page_id", "subject", "predicate", F.inline(F.filter(F.array(
        typed_literal(F.col("value"), F.col("wiki"), F.col("_range"), F.col("iso_code"))), lambda t: F.length(t["value"]) > 0)))
    cols = objects.columns
    both = measured.unionByName(typed).withColumn("dataset", F.lit("mappingbased_literals"))
    return objects.unionByName(both.select(*cols)).distinct()


def standard_quantities(literals: DataFrame, unit_defs: DataFrame) -> DataFrame:
    """Values whose rule or property names a unit dimension, with ``standard``: the number in the dimension's standard unit.

    Values without a known unit are left out; amounts of money keep their number.
    """
    labels = F.broadcast(unit_defs.select(
        F.col("dimension").alias("_dim"), F.explode("unit_labels").alias("_label"), F.col("factor").alias("_f"),
        F.col("offset").alias("_o"), F.col("convertible").alias("_conv"),
    ).dropDuplicates(["_dim", "_label"]))
    dimensions = F.broadcast(unit_defs.select(F.col("dimension").alias("dimension")).distinct())
    found = literals.join(dimensions, F.coalesce(F.col("unit_dimension"), F.col("_range")) == F.col("dimension")).withColumn(
        "_q", quantity_parts(F.col("value"), F.col("wiki")))
    number = F.when(F.col("_conv"), (F.col("_q.number") + F.col("_o")) * F.col("_f")).otherwise(F.col("_q.number"))
    return found.join(labels, (F.col("_dim") == F.col("dimension")) & (F.col("_label") == F.col("_q.label"))).withColumn(
        "standard", number).filter(F.col("standard").isNotNull()).drop("_q", "_dim", "_label", "_f", "_o", "_conv")


def typed_literal(value: Column, wiki: Column, range_: Column, language: Column) -> Column:
    """``struct<value, datatype, language>`` of a value read as its property's range asks; a null value if it can't be.

    Dates, years, integers and doubles are parsed; anything else is plain text.
    """
    is_date, is_number = range_.isin("xsd:date", *YEAR_TYPES), range_.isin(*INTEGER_TYPES, *DOUBLE_TYPES)
    # The leading part of a date that the range asks for, if the value has it.
    date = let(let(parse_date(value), date_lexical), lambda d: F.when(range_ == "xsd:gYear", F.regexp_extract(d, r"^-?\d{4}", 0)).when(
        range_ == "xsd:date", F.regexp_extract(d, r"^-?\d{4}-\d{2}-\d{2}", 0)).otherwise(F.regexp_extract(d, r"^-?\d{4}-\d{2}", 0)))
    number = let(parse_locale_number(value, wiki), lambda n: F.when(range_.isin(*INTEGER_TYPES), n.cast("bigint").cast("string")).otherwise(n.cast("string")))
    return F.struct(
        F.when(is_date, date).when(is_number, number).otherwise(plain_text(value)).alias("value"),
        F.when(is_date | is_number, F.concat(F.lit(XSD), F.substring_index(range_, ":", -1))).otherwise(F.lit(RDF_LANGSTRING)).alias("datatype"),
        F.when(~F.coalesce(is_date | is_number, F.lit(False)), language).alias("language"))


def map_constants(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Fixed statements that constant rules add to every mapped resource of their template.

    ``rdf:type`` constants name ontology classes; other values that are not
    IRIs are literals.
    """
    inst, rules, _ = _property_rows(revisions, definitions, wiki_sites, ns_names)
    crules = F.broadcast(rules.filter(F.col("kind") == "constant").select(
        "wiki", "template", F.col("case_no").alias("_case"),
        F.try_element_at("params", F.lit("ontologyProperty")).alias("_p"), F.try_element_at("params", F.lit("value")).alias("_v"),
    ))
    j = inst.join(crules, ["wiki", "template"]).filter(F.col("_case").isNull() | (F.col("_case") == F.col("case_no")))
    is_type = F.col("_p") == "rdf:type"
    is_iri = F.col("_v").rlike("^[a-z]+://")
    return j.select(
        "wiki", "page_id", "subject",
        F.when(is_type, F.lit(RDF_TYPE)).otherwise(F.concat(F.lit(ONTOLOGY), F.col("_p"))).alias("predicate"),
        F.when(is_type, F.concat(F.lit(ONTOLOGY), F.col("_v"))).otherwise(F.col("_v")).alias("value"),
        F.when(is_type | is_iri, F.lit(None).cast("string")).otherwise(F.lit(XSD + "string")).alias("datatype"),
    ).distinct()


OPEN_END = "(?i)^(present|now|today|heute|aujourd'hui|heden|nu|onward|onwards)$"
SINCE = "(?i)^(since|seit|depuis|sinds)\\s+"
#: Ends one range and begins the next: a semicolon, a break, or a comma after a year.
NEXT_RANGE = "\\s*(?:;|<br\\s*/?>|\\n|(?<=\\d{4})\\s?,)\\s*"
RANGE_SEPARATOR = "\\s*(?:–|—|\\s-\\s|(?<=\\d{4})-(?=\\d{4}\\b)|\\bto\\b|\\bbis\\b|\\bau\\b|\\btot\\b)\\s*"


def read_range(raw) -> Column:
    """Start, end and end text of one written date range; a null start means that it is none."""
    text = F.trim(plain_text(raw))
    parts = F.split(F.regexp_replace(text, SINCE, ""), RANGE_SEPARATOR, 2)
    end_text = F.trim(F.get(parts, F.lit(1)))
    return F.struct(
        text.rlike(SINCE).alias("since"), parse_date(F.get(parts, F.lit(0))).alias("start"),
        end_text.alias("end_text"), parse_date(end_text).alias("end"))


def map_date_intervals(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Start and end dates from interval rules.

    ``1990–2000`` gives both ends; ``1918–present`` and ``since 1999`` only
    a start; a lone date is both start and end. An end before the start is
    dropped. Only the first valid range of a value is used.
    """
    inst, rules, _ = _property_rows(revisions, definitions, wiki_sites, ns_names)
    drules = F.broadcast(rules.filter(F.col("kind") == "date_interval").select(
        "wiki", "template", F.col("case_no").alias("_case"),
        F.try_element_at("params", F.lit("templateProperty")).alias("key"),
        F.try_element_at("params", F.lit("startDateOntologyProperty")).alias("_start_p"),
        F.try_element_at("params", F.lit("endDateOntologyProperty")).alias("_end_p"),
    ))
    args = inst.select("wiki", "page_id", "template", "case_no", "subject", F.inline("args"))
    j = args.join(drules, ["wiki", "template", "key"]).filter(F.col("_case").isNull() | (F.col("_case") == F.col("case_no")))
    ranges = F.transform(F.split(F.col("value"), NEXT_RANGE), read_range)
    j = j.withColumn("_range", F.get(F.filter(ranges, lambda r: r["start"].isNotNull()), F.lit(0))).select(
        "*", F.col("_range.since").alias("_since"), F.col("_range.start").alias("_start"),
        F.col("_range.end_text").alias("_end_text"), F.col("_range.end").alias("_end"))
    start_lex = date_lexical(F.col("_start"))
    end_lex = F.when(F.col("_since") | F.coalesce(F.col("_end_text").rlike(OPEN_END), F.lit(False)), F.lit(None)).when(
        F.col("_end_text").isNull(), start_lex
    ).otherwise(date_lexical(F.col("_end")))

    def dtype(lex):
        return F.when(F.length(lex) == 10, F.lit(XSD + "date")).when(F.length(lex) == 7, F.lit(XSD + "gYearMonth")).otherwise(F.lit(XSD + "gYear"))

    rows = j.filter(F.col("_start").isNotNull()).withColumn("_s", start_lex).withColumn("_e", end_lex)
    rows = rows.withColumn("_e", F.when(F.col("_e") >= F.col("_s"), F.col("_e")))
    out = rows.select(
        "wiki", "page_id", "subject",
        F.inline(F.array(
            F.struct(F.concat(F.lit(ONTOLOGY), F.col("_start_p")).alias("predicate"), F.col("_s").alias("value"), dtype(F.col("_s")).alias("datatype")),
            F.struct(F.concat(F.lit(ONTOLOGY), F.col("_end_p")).alias("predicate"), F.col("_e").alias("value"), dtype(F.col("_e")).alias("datatype")),
        )),
    )
    return out.filter(F.col("value").isNotNull())


def map_coordinates(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Latitude, longitude and point of mapped resources from coordinate rules.

    A rule names one combined field (``coordinates``) or a ``latitude`` and
    ``longitude`` pair; out-of-range values are rejected.
    """
    inst, rules, _ = _property_rows(revisions, definitions, wiki_sites, ns_names)
    grules = F.broadcast(rules.filter(F.col("kind") == "coordinates").select(
        "wiki", "template", F.col("case_no").alias("_case"),
        F.try_element_at("params", F.lit("coordinates")).alias("_combined"),
        F.try_element_at("params", F.lit("latitude")).alias("_lat"),
        F.try_element_at("params", F.lit("longitude")).alias("_lon"),
    ))
    j = inst.join(grules, ["wiki", "template"]).filter(F.col("_case").isNull() | (F.col("_case") == F.col("case_no")))
    raw = F.coalesce(_arg(F.col("args"), F.col("_combined")),
                     F.concat_ws(" ", _arg(F.col("args"), F.col("_lat")), _arg(F.col("args"), F.col("_lon"))))
    parsed = j.withColumn("_c", parse_coordinates(raw, F.col("wiki"))).filter(F.col("_c").isNotNull())
    lat, lon = F.col("_c.latitude").cast("string"), F.col("_c.longitude").cast("string")
    return parsed.select(
        "wiki", "page_id", "subject",
        F.inline(F.array(
            F.struct(F.lit(GEO + "lat").alias("predicate"), lat.alias("value"), F.lit(XSD + "float").alias("datatype")),
            F.struct(F.lit(GEO + "long").alias("predicate"), lon.alias("value"), F.lit(XSD + "float").alias("datatype")),
            F.struct(F.lit(GEORSS_POINT).alias("predicate"), F.concat_ws(" ", lat, lon).alias("value"), F.lit(None).cast("string").alias("datatype")),
        )),
    )


def map_sums(revisions: DataFrame, definitions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """The sum of two mapped fields for calculate rules; both must be valid numbers."""
    inst, rules, _ = _property_rows(revisions, definitions, wiki_sites, ns_names)
    srules = F.broadcast(rules.filter(F.col("kind") == "calculate").select(
        "wiki", "template", F.col("case_no").alias("_case"),
        F.try_element_at("params", F.lit("templateProperty1")).alias("_k1"),
        F.try_element_at("params", F.lit("templateProperty2")).alias("_k2"),
        F.lower(F.try_element_at("params", F.lit("operation"))).alias("_op"),
        F.try_element_at("params", F.lit("ontologyProperty")).alias("_p"),
    ))
    j = inst.join(srules, ["wiki", "template"]).filter(
        (F.col("_case").isNull() | (F.col("_case") == F.col("case_no"))) & (F.col("_op") == "add")
    )
    a = parse_locale_number(_arg(F.col("args"), F.col("_k1")), F.col("wiki"))
    b = parse_locale_number(_arg(F.col("args"), F.col("_k2")), F.col("wiki"))
    total = j.withColumn("_a", a).withColumn("_b", b).filter(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return total.select(
        "wiki", "page_id", "subject", F.concat(F.lit(ONTOLOGY), F.col("_p")).alias("predicate"),
        (F.col("_a") + F.col("_b")).cast("string").alias("value"), F.lit(XSD + "double").alias("datatype"),
    )


def mapping_coverage(revisions: DataFrame, definitions: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Mapped share of templates and of their properties, plain and weighted by use.

    Rows per template (``level = 'template'``), per wiki (``'wiki'``) and
    overall (``'all'``), from one aggregation with rollup. A template is
    mapped when a class rule names it; a property (argument key) when a
    rule of its template reads it. Plain shares count distinct templates
    or (template, key) pairs; weighted shares count calls or uses.
    """
    rules = derived_dimension("mapping_rules", definitions, read_mapping_rules)
    mapped_templates = rules.filter(F.col("kind") == "template").select("wiki", "template").distinct().withColumn("_tm", F.lit(True))
    read_keys = rules.filter(F.col("kind") != "template").select(
        "wiki", "template", F.explode(F.map_values(F.map_filter("params", lambda k, v: k.startswith("templateProperty")))).alias("key")
    ).union(rules.filter(F.col("kind") == "coordinates").select(
        "wiki", "template", F.explode(F.map_values("params")).alias("key"))).distinct().withColumn("_km", F.lit(True))
    pages = current_revisions(revisions).filter(F.col("ns") == 0)
    calls = template_calls_of(pages, ns_names).filter(~F.col("parser_function"))
    per_key = calls.select("wiki", "template", F.explode(F.array_distinct(F.transform("args", lambda a: a["key"]))).alias("key")).groupBy(
        "wiki", "template", "key").agg(F.count("*").alias("key_uses"))
    per_template = calls.groupBy("wiki", "template").agg(F.count("*").alias("uses"))
    keys = per_key.join(F.broadcast(read_keys), ["wiki", "template", "key"], "left").groupBy("wiki", "template").agg(
        F.count("*").alias("properties"), F.count_if(F.col("_km").isNotNull()).alias("mapped_properties"),
        F.sum("key_uses").alias("property_uses"), F.sum(F.when(F.col("_km").isNotNull(), F.col("key_uses")).otherwise(0)).alias("mapped_property_uses"),
    )
    t = per_template.join(keys, ["wiki", "template"], "left").join(F.broadcast(mapped_templates), ["wiki", "template"], "left")
    t = t.withColumn("_mapped", F.col("_tm").isNotNull())
    agg = t.rollup("wiki", "template").agg(
        F.count("*").alias("templates"), F.count_if("_mapped").alias("mapped_templates"),
        F.sum("uses").alias("uses"), F.sum(F.when(F.col("_mapped"), F.col("uses")).otherwise(0)).alias("mapped_uses"),
        F.sum(F.coalesce("properties", F.lit(0))).alias("properties"), F.sum(F.coalesce("mapped_properties", F.lit(0))).alias("mapped_properties"),
        F.sum(F.coalesce("property_uses", F.lit(0))).alias("property_uses"),
        F.sum(F.coalesce("mapped_property_uses", F.lit(0))).alias("mapped_property_uses"),
    )
    level = F.when(F.col("template").isNotNull(), "template").when(F.col("wiki").isNotNull(), "wiki").otherwise("all")
    return agg.select(
        level.alias("level"), "wiki", "template", "templates", "uses",
        F.try_divide(F.col("mapped_templates"), F.col("templates")).alias("template_share"),
        F.try_divide(F.col("mapped_uses"), F.col("uses")).alias("template_share_weighted"),
        F.try_divide(F.col("mapped_properties"), F.col("properties")).alias("property_share"),
        F.try_divide(F.col("mapped_property_uses"), F.col("property_uses")).alias("property_share_weighted"),
    )
