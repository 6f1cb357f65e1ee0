"""Template calls of wikitext, parsed per page in Arrow batches.

Balanced ``{{ … }}`` nesting is not a regular language, so the one step no
column expression can do — matching braces — runs as an Arrow UDF over each
page's text. Everything before it (choosing pages, hiding comments) and after
it (exploding calls, typing values, joins) stays in Spark SQL. The parser is a
single left-to-right scan per page.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

ARG_TYPE = ArrayType(StructType([
    StructField("no", IntegerType()), StructField("key", StringType()), StructField("value", StringType()),
]))
CALL_TYPE = ArrayType(StructType([
    StructField("no", IntegerType()), StructField("parent", IntegerType()), StructField("depth", IntegerType()),
    StructField("line", IntegerType()), StructField("name", StringType()),
    StructField("parser_function", BooleanType()), StructField("args", ARG_TYPE),
]))
_ARROW_CALLS = pa.list_(pa.struct({
    "no": pa.int32(), "parent": pa.int32(), "depth": pa.int32(), "line": pa.int32(), "name": pa.string(),
    "parser_function": pa.bool_(), "args": pa.list_(pa.struct({"no": pa.int32(), "key": pa.string(), "value": pa.string()})),
}))

#: Characters of text whose calls are held as Python objects at once; one longer page is held whole.
PARSED_CHARS = 1 << 19

_TOKEN = re.compile(r"\{\{\{|\}\}\}|\{\{|\}\}|\[\[|\]\]|\||=")

# Magic words that take their first argument after a colon, as {{lc:Text}}.
MAGIC_WORDS = {
    "defaultsort", "displaytitle", "lc", "uc", "lcfirst", "ucfirst", "urlencode", "anchorencode",
    "fullurl", "localurl", "canonicalurl", "filepath", "formatnum", "padleft", "padright", "plural",
    "grammar", "gender", "int", "ns", "nse", "subst", "safesubst", "msg", "msgnw", "raw", "tag",
    "pagesincategory", "pagesize", "protectionlevel", "language", "special", "speciale",
}


def _is_parser_function(name: str) -> bool:
    if name.startswith("#"):
        return True
    head = name.split(":", 1)[0].strip().lower()
    return ":" in name and head in MAGIC_WORDS


def parse_calls(text: str | None) -> list[dict]:
    """Every closed template call of ``text`` in document order.

    A call is ``{{name|arg|key=value…}}``; ``{{{param}}}`` references are
    text, ``|`` inside ``[[links]]`` or nested calls does not split, and the
    first top-level ``=`` of an argument separates key and value. Unclosed
    calls are left as text; calls nested in them keep their own place with
    the nearest closed call as parent. Parser functions (``{{#if:…}}``,
    ``{{lc:…}}``) are marked and their first argument follows the colon.
    """
    if not text:
        return []
    newlines = [m.start() for m in re.finditer("\n", text)]
    frames: list[dict] = []
    closed: list[dict] = []
    pos = 0
    n = len(text)
    while True:
        m = _TOKEN.search(text, pos)
        if m is None:
            break
        tok, start = m.group(0), m.start()
        pos = m.end()
        top = frames[-1] if frames else None
        if tok == "{{{":
            if text.startswith("{{{", start + 1):  # "{{{{": a call around a parameter
                frames.append({"kind": "tpl", "start": start, "bars": [], "eqs": {}, "up": top})
                pos = start + 2
            else:
                frames.append({"kind": "param", "start": start, "up": top})
        elif tok == "{{":
            frames.append({"kind": "tpl", "start": start, "bars": [], "eqs": {}, "up": top})
        elif tok == "[[":
            frames.append({"kind": "link", "start": start, "up": top})
        elif tok == "]]":
            if top is not None and top["kind"] == "link":
                frames.pop()
        elif tok == "}}}" and top is not None and top["kind"] == "param":
            frames.pop()
        elif tok in ("}}", "}}}"):
            if tok == "}}}":
                pos = start + 2
            while frames and frames[-1]["kind"] == "link":
                frames.pop()
            if frames and frames[-1]["kind"] == "tpl":
                frame = frames.pop()
                frame["end"] = start
                closed.append(frame)
            elif frames and frames[-1]["kind"] == "param":
                pass
        elif tok == "|":
            if top is not None and top["kind"] == "tpl":
                top["bars"].append(start)
        elif tok == "=":
            if top is not None and top["kind"] == "tpl" and top["bars"]:
                top["eqs"].setdefault(len(top["bars"]) - 1, start)
        if pos >= n:
            break
    closed.sort(key=lambda f: f["start"])
    number = {id(f): i + 1 for i, f in enumerate(closed)}
    out = []
    for f in closed:
        parent, depth, up = None, 0, f["up"]
        while up is not None:
            if id(up) in number:
                if parent is None:
                    parent = number[id(up)]
                depth += 1
            up = up["up"]
        cuts = [f["start"] + 2, *f["bars"], f["end"]]
        pieces = [text[a + (0 if i == 0 else 1):b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        name = " ".join(pieces[0].split())
        args = []
        positional = 0
        pf = _is_parser_function(name)
        if pf and ":" in name:
            head, first = pieces[0].split(":", 1)
            name = " ".join(head.split())
            positional += 1
            args.append({"no": 1, "key": "1", "value": first.strip()})
        for i, piece in enumerate(pieces[1:]):
            eq = f["eqs"].get(i)
            if eq is not None:
                key = " ".join(text[f["bars"][i] + 1:eq].split())
                value = text[eq + 1:cuts[i + 2]].strip()
            else:
                positional += 1
                key, value = str(positional), piece.strip()
            args.append({"no": len(args) + 1, "key": key, "value": value})
        out.append({
            "no": number[id(f)], "parent": parent, "depth": depth,
            "line": bisect.bisect_left(newlines, f["start"]) + 1,
            "name": name, "parser_function": pf, "args": args,
        })
    return out


def call_batches(texts: Iterator[pa.Array], most: int = PARSED_CHARS) -> Iterator[pa.Array]:
    """The calls of each text, handed on whenever ``most`` characters are parsed.

    Parsed calls take many times the memory of their text, so a worker's memory must not depend
    on how many pages Spark sends at a time.
    """
    for batch in texts:
        calls, chars = [], 0
        for text in batch:
            text = text.as_py()
            calls.append(parse_calls(text))
            chars += len(text or "")
            if chars >= most:
                yield pa.array(calls, _ARROW_CALLS)
                calls, chars = [], 0
        yield pa.array(calls, _ARROW_CALLS)


@arrow_udf(CALL_TYPE)
def template_calls(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: the template calls of each text (see :func:`parse_calls`)."""
    return call_batches(texts)


def template_name(name) -> Column:
    """Template names as the wiki compares them: spaces for underscores, first letter upper-case."""
    cleaned = F.trim(F.regexp_replace(name, "[ _]+", " "))
    return F.concat(F.upper(F.substring(cleaned, 1, 1)), F.substring(cleaned, 2, 1 << 30))
