"""Wikitext snippets as column expressions: argument lines and template arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgmill.functions.text import col_

# "| key = value" on a line of its own.
ARG_LINE = "(?m)^[ \\t]*\\|[ \\t]*([^=|\\n]*?)[ \\t]*=[ \\t]*(.*?)[ \\t]*$"


def line_args(text) -> Column:
    """``array<struct<key, value>>`` of the ``| key = value`` lines of ``text``, in order."""
    text = col_(text)
    keys = F.regexp_extract_all(text, F.lit(ARG_LINE), 1)
    values = F.regexp_extract_all(text, F.lit(ARG_LINE), 2)
    return F.transform(F.arrays_zip(keys, values), lambda z: F.struct(
        F.trim(z.getField("0")).alias("key"), F.trim(z.getField("1")).alias("value")
    ))


def arg_value(args: Column, key: str) -> Column:
    """The value of ``key`` (the last one when repeated), else null."""
    return F.try_element_at(F.filter(args, lambda a: a["key"] == key), F.lit(-1))["value"]


def inline_args(call) -> Column:
    """Named arguments of a one-line template call ``{{Name | k = v | …}}``."""
    call = col_(call)
    body = F.regexp_replace(F.regexp_replace(call, "^\\{\\{[^|}]*", ""), "\\}\\}$", "")
    parts = F.filter(F.split(body, "\\|"), lambda p: F.instr(p, "=") > 0)
    return F.transform(parts, lambda p: F.struct(
        F.trim(F.substring_index(p, "=", 1)).alias("key"),
        F.trim(p.substr(F.instr(p, "=") + 1, F.lit(1 << 30))).alias("value"),
    ))


def calls_template(text, name_regex: str) -> Column:
    """``text`` calls a template whose name matches ``name_regex`` (first letter in either case)."""
    return F.coalesce(F.regexp_like(col_(text), F.lit(f"\\{{\\{{\\s*(?:{name_regex})\\s*(?:\\||\\}}\\}}|\\n)")), F.lit(False))
