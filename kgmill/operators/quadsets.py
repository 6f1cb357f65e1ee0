"""Checks, set operations and serialisations over statement files.

Statements come from :func:`kgmill.sources.statements.accepted_quads`. The
ontology side of every join (classes, their closure, disjointness,
properties) is derived from the fixed definition pages and broadcast only
behind a row-count bound; the statement side is only ever shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, wiki_dim
from kgmill.functions.iri import iri_to_uri
from kgmill.functions.statements import RDF_LANGSTRING, RDF_TYPE, XSD_STRING
from kgmill.functions.text import percent_decode
from kgmill.operators.ontology import class_name, ontology_closure
from kgmill.operators.statements import IDENTITY, file_wiki
from kgmill.sources.ontology import read_ontology_classes, read_ontology_properties
from kgmill.sources.statements import accepted_quads


def _class_tables(definitions: DataFrame):
    """``(class, ancestor)`` reflexive closure and the full disjointness relation of classes."""
    edges = read_ontology_classes(definitions)
    closure = ontology_closure(definitions)
    classes = edges.select(F.col("class")).union(edges.select(F.col("related").alias("class"))).distinct()
    reflexive = closure.unionByName(classes.select("class", F.col("class").alias("ancestor"))).distinct()
    declared = edges.filter(F.col("kind") == "disjoint").select(F.col("class").alias("a"), F.col("related").alias("b"))
    symmetric = declared.unionByName(declared.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    up_a = reflexive.select(F.col("class").alias("x"), F.col("ancestor").alias("a"))
    up_b = reflexive.select(F.col("class").alias("y"), F.col("ancestor").alias("b"))
    disjoint = up_a.join(symmetric, "a").join(up_b, "b").select("x", "y").distinct()
    depth = reflexive.groupBy("class").agg(F.count("*").alias("depth"))
    return bounded_broadcast(reflexive), bounded_broadcast(disjoint), bounded_broadcast(depth)


def most_specific_types(quads: DataFrame, depth: DataFrame) -> DataFrame:
    """``(resource, type)``: of each resource's declared types, the one with most ancestors.

    Ties go to the smaller class name, so the choice is deterministic.
    ``min_by`` aggregates map-side, so a resource typed a million times
    costs one row per task before the shuffle.
    """
    types = quads.filter((F.col("predicate") == RDF_TYPE) & F.col("datatype").isNull()).select(
        F.col("subject").alias("resource"), class_name(F.col("value")).alias("class")
    )
    scored = types.join(depth, "class", "left").select("resource", "class", F.coalesce("depth", F.lit(0)).alias("depth"))
    return scored.groupBy("resource").agg(F.min_by("class", F.struct((-F.col("depth")).alias("d"), "class")).alias("type"))


def check_type_consistency(lines: DataFrame, definitions: DataFrame) -> DataFrame:
    """Object facts whose subject or object type is disjoint with the property's domain or range.

    A resource's type is its most specific declared type; disjointness
    holds when any ancestor (or the class itself) of one side is declared
    disjoint with any ancestor of the other. Untyped resources and merely
    unrelated classes pass. A fact can fail both checks; only failing facts
    are returned, with a flag per check.
    """
    quads = accepted_quads(lines)
    _, disjoint, depth = _class_tables(definitions)
    types = most_specific_types(quads.filter(F.col("file").startswith("instance_types_")), depth)
    props = bounded_broadcast(read_ontology_properties(definitions).select(
        F.col("property").alias("_prop"), F.col("domain").alias("_domain"), F.col("range").alias("_range")
    ))
    facts = quads.filter(F.col("file").startswith("mappingbased_objects_") & F.col("datatype").isNull()).select(
        "line_id", "file", "subject", "predicate", "value", class_name(F.col("predicate")).alias("_p")
    ).join(props, F.col("_p") == F.col("_prop"))
    st = types.select(F.col("resource").alias("_sr"), F.col("type").alias("subject_type"))
    ot = types.select(F.col("resource").alias("_or"), F.col("type").alias("object_type"))
    typed = facts.join(st, F.col("subject") == F.col("_sr"), "left").join(ot, F.col("value") == F.col("_or"), "left")
    sd = disjoint.select(F.col("x").alias("_sx"), F.col("y").alias("_sy"), F.lit(True).alias("subject_disjoint"))
    od = disjoint.select(F.col("x").alias("_ox"), F.col("y").alias("_oy"), F.lit(True).alias("object_disjoint"))
    checked = typed.join(sd, (F.col("_sx") == F.col("subject_type")) & (F.col("_sy") == F.col("_domain")), "left").join(
        od, (F.col("_ox") == F.col("object_type")) & (F.col("_oy") == F.col("_range")), "left"
    )
    return checked.select(
        "line_id", "file", "subject", "predicate", "value", "subject_type", F.col("_domain").alias("domain"),
        "object_type", F.col("_range").alias("range"),
        F.coalesce("subject_disjoint", F.lit(False)).alias("subject_disjoint"),
        F.coalesce("object_disjoint", F.lit(False)).alias("object_disjoint"),
    ).filter(F.col("subject_disjoint") | F.col("object_disjoint"))


def subtract(quads: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Every statement of ``quads`` whose triple is not in ``blocklist`` (contexts ignored).

    Both sides are compared on subject, predicate, value, datatype and
    language with nulls equal: the identity is reduced to an xxhash64 key
    plus the columns themselves, so the anti-join shuffles by one column.
    """
    def keyed(df):
        return df.withColumn("_k", F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in IDENTITY]))

    block = keyed(blocklist.select(*IDENTITY).distinct()).select(
        "_k", *[F.col(c).alias(f"_b_{c}") for c in IDENTITY]
    )
    cond = F.col("_k") == F.col("_bk")
    for c in IDENTITY:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    return keyed(quads).join(block.withColumnRenamed("_k", "_bk"), cond, "left_anti").drop("_k")


def subtract_quads(lines: DataFrame, definitions: DataFrame) -> DataFrame:
    """Mapping-based object statements less the triples failing the type-consistency check."""
    quads = accepted_quads(lines).filter(F.col("file").startswith("mappingbased_objects_"))
    flagged = check_type_consistency(lines, definitions).select(
        "subject", "predicate", "value", F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("language")
    )
    return subtract(quads, flagged)


def _xml_escape(c: Column) -> Column:
    c = F.regexp_replace(c, "&", "&amp;")
    c = F.regexp_replace(c, "<", "&lt;")
    c = F.regexp_replace(c, ">", "&gt;")
    return F.regexp_replace(c, "\"", "&quot;")


TRIX_HEADER = '<?xml version="1.0" encoding="utf-8"?>\n<TriX xmlns="http://www.w3.org/2004/03/trix/trix-1/">'
TRIX_FOOTER = "</TriX>"


def _framed(batches):
    """Wrap one partition's ``graph`` lines in a TriX root element."""
    import pandas as pd

    yield pd.DataFrame({"value": [TRIX_HEADER]})
    for batch in batches:
        yield batch[["value"]]
    yield pd.DataFrame({"value": [TRIX_FOOTER]})


def save_trix(quads: DataFrame, path: str) -> None:
    """Write statements as TriX: every output part is one complete document.

    The ``graph`` elements are rendered by column expressions; only the
    root element around each partition is added in Python, batch-wise.
    """
    graphs = trix_graphs(quads).select(F.col("graph").alias("value"))
    graphs.mapInPandas(_framed, "value string").write.mode("errorifexists").text(path)


def trix_graphs(quads: DataFrame) -> DataFrame:
    """Each statement's TriX ``graph`` element as text."""
    def uri(c):
        return F.concat(F.lit("<uri>"), _xml_escape(c), F.lit("</uri>"))

    lang = F.when(F.col("language").isNotNull(), F.concat(F.lit(" xml:lang=\""), _xml_escape(F.col("language")), F.lit("\""))).otherwise(F.lit(""))
    obj = (
        F.when(F.col("datatype").isNull(), uri(F.col("value")))
        .when((F.col("datatype") == XSD_STRING) | (F.col("datatype") == RDF_LANGSTRING),
              F.concat(F.lit("<plainLiteral"), lang, F.lit(">"), _xml_escape(F.col("value")), F.lit("</plainLiteral>")))
        .otherwise(F.concat(F.lit("<typedLiteral datatype=\""), _xml_escape(F.col("datatype")), F.lit("\">"),
                            _xml_escape(F.col("value")), F.lit("</typedLiteral>")))
    )
    return quads.withColumn("graph", F.concat(F.lit("<graph>"), uri(F.col("subject")), uri(F.col("predicate")), obj, F.lit("</graph>")))


def write_trix(lines: DataFrame) -> DataFrame:
    """Each accepted statement as its TriX ``graph`` element text, keyed by line id."""
    return trix_graphs(accepted_quads(lines)).select("line_id", "graph")


def rdf_json(quads: DataFrame) -> Column:
    """RDF/JSON text of one statement: ``{"s": {"p": [{"value", "type", "lang" | "datatype"}]}}``."""
    is_iri = F.col("datatype").isNull()
    is_bnode = is_iri & F.col("value").startswith("_:")
    obj = F.struct(
        F.col("value").alias("value"),
        F.when(is_bnode, F.lit("bnode")).when(is_iri, F.lit("uri")).otherwise(F.lit("literal")).alias("type"),
        F.col("language").alias("lang"),
        F.when(~is_iri & F.col("language").isNull() & (F.col("datatype") != XSD_STRING), F.col("datatype")).alias("datatype"),
    )
    return F.to_json(F.create_map(F.col("subject"), F.create_map(F.col("predicate"), F.array(obj))))


def write_rdf_json(lines: DataFrame) -> DataFrame:
    """Each accepted statement as an RDF/JSON object, keyed by line id."""
    q = accepted_quads(lines)
    return q.select("line_id", rdf_json(q).alias("json"))


def recode_iri(iri: Column) -> Column:
    """One ASCII spelling of an IRI: fragment cut, escapes decoded, spaces as ``_``, non-ASCII re-encoded."""
    cut = F.substring_index(iri, "#", 1)
    decoded = percent_decode(cut)
    spaced = F.regexp_replace(F.trim(decoded), "[ \\t]+", "_")
    return iri_to_uri(spaced)


def recode_dataset(lines: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Own-namespace subject and object IRIs of each file brought to one ASCII spelling.

    An IRI is the file's own when it starts with the resource prefix of the
    file's wiki. A backslash or a query in such an IRI makes the statement
    an error (``error`` true, IRIs left as they were).
    """
    q = accepted_quads(lines).withColumn("wiki", file_wiki())
    q = q.join(wiki_dim(wiki_sites).select("wiki", "resource_prefix"), "wiki", "left")
    own_s = F.col("subject").startswith(F.col("resource_prefix"))
    own_o = F.col("datatype").isNull() & F.col("value").startswith(F.col("resource_prefix"))
    def bad(c):
        return c.contains("\\") | c.contains("?")

    error = (own_s & bad(F.col("subject"))) | (own_o & bad(F.col("value")))
    return q.select(
        "line_id", "file",
        F.when(own_s & ~error, recode_iri(F.col("subject"))).otherwise(F.col("subject")).alias("subject"),
        "predicate",
        F.when(own_o & ~error, recode_iri(F.col("value"))).otherwise(F.col("value")).alias("value"),
        "datatype", "language", "context", F.coalesce(error, F.lit(False)).alias("error"),
    )
