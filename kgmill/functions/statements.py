"""Parsing and rendering of line-based RDF statements (N-Triples, N-Quads).

A statement is seven columns: subject, predicate, value, datatype, language,
context (and the dataset it belongs to). A null datatype marks an IRI value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgmill.functions.text import col_

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
RDF_LANGSTRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
RDFS_SEEALSO = "http://www.w3.org/2000/01/rdf-schema#seeAlso"
OWL_SAMEAS = "http://www.w3.org/2002/07/owl#sameAs"
OWL_THING = "owl:Thing"
XSD = "http://www.w3.org/2001/XMLSchema#"

_SEP = "\u0000"
# One statement line: <s> <p> (<o> | "lit" [@tag | ^^<dt>]) [<ctx>] .
# IRIs run to the next '>', terms may touch, spaces and tabs separate them.
_LINE = (
    "^[ \\t]*<([^>]*)>[ \\t]*<([^>]*)>[ \\t]*"
    "(?:(<[^>]*>)|(\"[^\"\\\\]*+(?:\\\\.[^\"\\\\]*+)*+\")(@[a-zA-Z][a-zA-Z0-9-]*+|\\^\\^<[^>]*>)?)"
    "[ \\t]*(<[^>]*>)?[ \\t]*\\.[ \\t]*$"
)
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, 7))


def unescape(c) -> Column:
    """Resolve N-Triples escapes: ``\\" \\\\ \\n \\t \\r \\b \\f \\' \\uXXXX \\UXXXXXXXX``."""
    c = col_(c)
    tokens = F.regexp_extract_all(
        c, F.lit("(?s)\\\\U[0-9A-Fa-f]{8}|\\\\u[0-9A-Fa-f]{4}|\\\\.|[^\\\\]+|\\\\"), 0
    )
    simple = {"\\n": "\n", "\\t": "\t", "\\r": "\r", "\\b": "\b", "\\f": "\f",
              '\\"': '"', "\\'": "'", "\\\\": "\\"}

    def tok(t):
        out = F.when(t.startswith("\\U") & (F.length(t) == 10), F.decode(F.unhex(F.substring(t, 3, 8)), "UTF-32"))
        out = out.when(t.startswith("\\u") & (F.length(t) == 6), F.decode(F.unhex(F.substring(t, 3, 4)), "UTF-16BE"))
        for esc, ch in simple.items():
            out = out.when(t == esc, F.lit(ch))
        return out.otherwise(t)

    # Taking a text apart costs far more than finding that it has nothing to resolve.
    return F.when(c.contains("\\"), F.array_join(F.transform(tokens, tok), "")).otherwise(c)


def parse_lines(df, line_col: str = "line", keep=()):
    """Parse statement lines into columns; ``ok`` is false for a bad line.

    The line pattern runs twice per row (a test and one replacement that
    joins all groups with a NUL separator); the groups are then split apart
    in their own projection, so no group is recomputed per field.
    """
    line = F.col(line_col)
    split = df.select(
        *keep, line.rlike(_LINE).alias("_ok"),
        F.split(F.regexp_replace(line, _LINE, _REPLACEMENT), _SEP).alias("_g"),
    )
    # A bad line isn't split, so it lacks most groups.
    g = [F.get("_g", F.lit(i)) for i in range(6)]
    obj_iri, literal, suffix, ctx = g[2], g[3], g[4], g[5]
    raw = split.select(
        *keep, "_ok", g[0].alias("_s"), g[1].alias("_p"), suffix.alias("_suffix"),
        (F.length(obj_iri) > 0).alias("_is_iri"),
        F.when(F.length(obj_iri) > 0, obj_iri.substr(F.lit(2), F.length(obj_iri) - 2))
        .otherwise(literal.substr(F.lit(2), F.length(literal) - 2)).alias("_v"),
        F.when(F.length(ctx) > 0, ctx.substr(F.lit(2), F.length(ctx) - 2)).alias("_c"),
    )
    suffix = F.col("_suffix")
    datatype = (
        F.when(F.col("_is_iri"), F.lit(None).cast("string"))
        .when(suffix.startswith("^^"), suffix.substr(F.lit(4), F.length(suffix) - 4))
        .when(suffix.startswith("@"), F.lit(RDF_LANGSTRING))
        .otherwise(F.lit(XSD_STRING))
    )
    ok = F.col("_ok")
    none = F.lit(None).cast("string")
    return raw.select(
        *keep, ok.alias("ok"),
        F.when(ok, unescape(F.col("_s"))).otherwise(none).alias("subject"),
        F.when(ok, unescape(F.col("_p"))).otherwise(none).alias("predicate"),
        F.when(ok, unescape(F.col("_v"))).otherwise(none).alias("value"),
        F.when(ok, datatype).otherwise(none).alias("datatype"),
        F.when(ok & suffix.startswith("@"), suffix.substr(F.lit(2), F.lit(1 << 30))).alias("language"),
        F.when(ok, unescape(F.col("_c"))).otherwise(none).alias("context"),
    )


def is_literal(datatype: Column) -> Column:
    return datatype.isNotNull()
