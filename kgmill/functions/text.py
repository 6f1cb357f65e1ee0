"""Text normalisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, so a large expression is evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def collapse_spaces(c) -> Column:
    """Runs of spaces and underscores become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(col_(c), "[ _]+", " "))


def upper_first(c) -> Column:
    """Upper-case only the first character (``initcap`` would lower the rest)."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def first_letter_pattern(name: Column) -> Column:
    """A regex matching ``name`` with its first letter in either case."""
    first = F.substring(name, 1, 1)
    rest = F.substring(name, 2, 1 << 30)
    return F.concat(
        F.lit("["), F.upper(first), F.lower(first), F.lit("]"),
        F.concat(F.lit("\\Q"), rest, F.lit("\\E")),
    )


def newlines_of(c: Column) -> Column:
    """The newline characters of ``c`` only, so line numbers survive a cut."""
    return F.repeat(F.lit("\n"), F.length(c) - F.length(F.regexp_replace(c, "\n", "")))


def mask_comments(c) -> Column:
    """Remove ``<!-- -->`` comments but keep their line breaks.

    An unclosed comment runs to the end of the text, as in the wiki renderer.
    Line numbers computed on the result equal those of the original text.
    The input is evaluated once, and only text with a comment is taken apart.
    """
    return let(col_(c), lambda s: F.when(F.contains(s, F.lit("<!--")), _without_comments(s)).otherwise(s))


def _without_comments(c: Column) -> Column:
    parts = F.split(c, "<!--")

    def piece(p, i):
        close = F.instr(p, "-->")
        return F.when(i == 0, p).when(
            close > 0,
            F.concat(newlines_of(F.substring_index(p, "-->", 1)), F.substring(p, close + 3, 1 << 30)),
        ).otherwise(newlines_of(p))

    return F.array_join(F.transform(parts, piece), "")


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count twice."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("bigint")


# Named character references decoded by the wiki title and literal cleaners.
HTML_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
}


def _code_point_to_string(cp: Column) -> Column:
    # Integer code point -> one character, via its UTF-32 bytes.
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def decode_html_entities(c) -> Column:
    """Decode the named references above and numeric ``&#N;`` / ``&#xH;``.

    Unknown names stay as they are. The input is evaluated once, and only
    text with an ``&`` is taken apart.
    """
    return let(col_(c), lambda s: F.when(F.contains(s, F.lit("&")), _decoded_entities(s)).otherwise(s))


def _decoded_entities(c: Column) -> Column:
    tokens = F.regexp_extract_all(c, F.lit("(?s)&#[xX][0-9a-fA-F]{1,6};|&#[0-9]{1,7};|&[a-zA-Z]+;|[^&]+|&"), 0)

    def tok(t):
        named = F.lit(None).cast("string")
        for name, value in HTML_ENTITIES.items():
            named = F.when(t == f"&{name};", F.lit(value)).otherwise(named)
        hexnum = F.conv(F.regexp_extract(t, "^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).try_cast("int")
        decnum = F.regexp_extract(t, "^&#([0-9]+);$", 1).try_cast("int")
        num = F.coalesce(hexnum, decnum)
        valid = num.isNotNull() & (num <= 0x10FFFF) & ~num.between(0xD800, 0xDFFF)
        return (
            F.when(t.startswith("&#") & valid, _code_point_to_string(num))
            .when(named.isNotNull(), named)
            .otherwise(t)
        )

    return F.array_join(F.transform(tokens, tok), "")


def percent_decode(c) -> Column:
    """Decode ``%XX`` escapes as UTF-8, leaving ``+`` and stray ``%`` alone."""
    def decoded(s):
        return F.try_url_decode(F.regexp_replace(F.regexp_replace(s, "%(?![0-9a-fA-F]{2})", "%25"), "\\+", "%2B"))

    return let(col_(c), lambda s: F.when(F.contains(s, F.lit("%")), decoded(s)).otherwise(s))


def mask_spans(c, open_re: str, close_re: str) -> Column:
    """Remove spans from ``open_re`` to the next ``close_re``, keeping their line breaks.

    An unclosed span runs to the end of the text.
    """
    c = col_(c)
    parts = F.split(c, open_re)
    lazy_close = f"(?s)^(.*?)(?:{close_re})"

    def piece(p, i):
        closed = F.regexp_like(p, F.lit(lazy_close))
        inner = F.regexp_extract(p, lazy_close, 1)
        rest = F.regexp_replace(p, f"(?s)^.*?(?:{close_re})", "")
        return F.when(i == 0, p).when(closed, F.concat(newlines_of(inner), rest)).otherwise(newlines_of(p))

    return F.array_join(F.transform(parts, piece), "")


# Bodies dropped before looking for links, templates, sections and tables.
HIDDEN_TAGS = ("ref", "math", "code", "source", "nowiki", "pre")


def clean_markup(c, hidden=HIDDEN_TAGS) -> Column:
    """Mask comments and the bodies of the ``hidden`` tags, keeping line numbers."""
    tags = "|".join(hidden)
    return mask_spans(
        mask_comments(c), f"(?i)<(?:{tags})(?:\\s[^>]*[^/>])?\\s*>", f"(?i)</(?:{tags})\\s*>"
    )


def remove_templates(c, depth: int = 10) -> Column:
    """Drop ``{{ }}`` calls, innermost first, up to ``depth`` levels of nesting."""
    c = col_(c)
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), c, lambda acc, _: F.when(
        F.contains(acc, F.lit("{{")), F.regexp_replace(acc, "\\{\\{[^{}]*\\}\\}", "")).otherwise(acc))
