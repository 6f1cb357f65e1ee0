"""Parsing of infobox argument values as column expressions.

Dates, numbers, quantities, coordinates and plain text are recognised by
literal patterns, so every parser compiles once per task and runs inside
whole-stage code generation; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.text import col_, let, remove_templates

# Month names of the four corpus languages plus English abbreviations, to month number.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8, "sep": 9, "sept": 9,
    "oct": 10, "nov": 11, "dec": 12,
    "januar": 1, "februar": 2, "märz": 3, "mai": 5, "juni": 6, "juli": 7, "oktober": 10, "dezember": 12,
    "janvier": 1, "février": 2, "mars": 3, "avril": 4, "juin": 6, "juillet": 7, "août": 8,
    "septembre": 9, "octobre": 10, "novembre": 11, "décembre": 12,
    "januari": 1, "februari": 2, "maart": 3, "mei": 5, "augustus": 8,
}
# Era suffixes that make a year negative (before the common era).
ERA_BEFORE = "BC|BCE|B\\.C\\.|v\\.\\s?Chr\\.|av\\.\\s?J\\.-C\\.|v\\.\\s?C\\."

_YMD_TEMPLATE = (
    "^\\{\\{\\s*(?i:birth date and age|birth date|death date and age|death date|start date|end date|"
    "film date|release date)\\s*\\|\\s*(?:df=\\w+\\s*\\|\\s*)?(-?\\d{1,4})\\s*\\|\\s*(\\d{1,2})\\s*\\|\\s*(\\d{1,2})"
    "\\s*(?:\\|[^{}]*)?\\}\\}$"
)
_DMY_TEMPLATE = "^\\{\\{\\s*(?i:date)\\s*\\|\\s*(\\d{1,2})\\s*\\|\\s*(\\d{1,2})\\s*\\|\\s*(-?\\d{1,4})\\s*(?:\\|[^{}]*)?\\}\\}$"
_ISO = "^(-?\\d{1,4})-(\\d{1,2})-(\\d{1,2})$"
_NUMERIC_DMY = "^(\\d{1,2})[./](\\d{1,2})[./](\\d{3,4})$"
_DAY_MONTH_YEAR = "^(\\d{1,2})\\.?\\s+(\\p{L}+)\\.?\\s+(\\d{1,4})$"
_MONTH_DAY_YEAR = "^(\\p{L}+)\\.?\\s+(\\d{1,2}),?\\s+(\\d{1,4})$"
_MONTH_YEAR = "^(\\p{L}+)\\.?\\s+(\\d{3,4})$"
_YEAR = f"^(\\d{{1,4}})(?:\\s*({ERA_BEFORE}))?$"


def _month_number(name: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.try_element_at(table, F.lower(name))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _is_valid(y: Column, m: Column, d: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31).when(m.isin(4, 6, 9, 11), 30)
        .when(leap, 29).otherwise(28)
    )
    return m.between(1, 12) & (d.isNull() | d.between(F.lit(1), days))


def parse_date(raw) -> Column:
    """``struct<year, month, day, kind>`` of a date value, null when none parses.

    Recognised layouts: ISO ``y-m-d``; birth/start-date templates
    ``{{… |y|m|d}}``; ``{{Date|d|m|y}}``; ``d.m.y`` and ``d/m/y``;
    ``d Month y`` (with ``d.`` as in German); ``Month d, y``; ``Month y``
    (kind ``year_month``); a bare year, optionally before the common era
    (kind ``year``). Impossible dates (month 13, 30 February) give null.
    """
    return let(F.trim(col_(raw)), _parse_date_of)


def _parse_date_of(s: Column) -> Column:
    def struct(y, m, d, kind):
        return F.struct(y.alias("year"), m.alias("month"), d.alias("day"), F.lit(kind).alias("kind"))

    def g(p, i):
        return F.regexp_extract(s, p, i)

    none = F.lit(None).cast("int")
    year = _int(g(_YEAR, 1))
    candidates = [
        (_ISO, struct(_int(g(_ISO, 1)), _int(g(_ISO, 2)), _int(g(_ISO, 3)), "date")),
        (_YMD_TEMPLATE, struct(_int(g(_YMD_TEMPLATE, 1)), _int(g(_YMD_TEMPLATE, 2)), _int(g(_YMD_TEMPLATE, 3)), "date")),
        (_DMY_TEMPLATE, struct(_int(g(_DMY_TEMPLATE, 3)), _int(g(_DMY_TEMPLATE, 2)), _int(g(_DMY_TEMPLATE, 1)), "date")),
        (_NUMERIC_DMY, struct(_int(g(_NUMERIC_DMY, 3)), _int(g(_NUMERIC_DMY, 2)), _int(g(_NUMERIC_DMY, 1)), "date")),
        (_DAY_MONTH_YEAR, struct(_int(g(_DAY_MONTH_YEAR, 3)), _month_number(g(_DAY_MONTH_YEAR, 2)),
                                 _int(g(_DAY_MONTH_YEAR, 1)), "date")),
        (_MONTH_DAY_YEAR, struct(_int(g(_MONTH_DAY_YEAR, 3)), _month_number(g(_MONTH_DAY_YEAR, 1)),
                                 _int(g(_MONTH_DAY_YEAR, 2)), "date")),
        (_MONTH_YEAR, struct(_int(g(_MONTH_YEAR, 2)), _month_number(g(_MONTH_YEAR, 1)), none, "year_month")),
        (_YEAR, struct(F.when(F.length(g(_YEAR, 2)) > 0, -year).otherwise(year), none, none, "year")),
    ]
    out = F.lit(None)
    for pattern, value in reversed(candidates):
        out = F.when(s.rlike(pattern), value).otherwise(out)

    def checked(d):
        ok = d["year"].isNotNull() & ((d["kind"] == "year") | _is_valid(d["year"], d["month"], d["day"]))
        return F.when(ok, d)

    return let(out, checked)


def date_lexical(date: Column) -> Column:
    """``yyyy-mm-dd``, ``yyyy-mm`` or ``yyyy`` (``-`` for years before the era) of a parsed date."""
    y = F.when(date["year"] < 0, F.concat(F.lit("-"), F.lpad(F.abs(date["year"]).cast("string"), 4, "0"))).otherwise(
        F.lpad(date["year"].cast("string"), 4, "0")
    )
    m = F.lpad(date["month"].cast("string"), 2, "0")
    d = F.lpad(date["day"].cast("string"), 2, "0")
    return (
        F.when(date["kind"] == "date", F.concat_ws("-", y, m, d))
        .when(date["kind"] == "year_month", F.concat_ws("-", y, m))
        .when(date["kind"] == "year", y)
    )


# Group separators (besides the decimal mark) per wiki language.
GROUP_SEPARATORS = {"en": ",", "de": ".", "nl": ".", "fr": " \u00a0\u202f"}
DECIMAL_MARKS = {"en": ".", "de": ",", "nl": ",", "fr": ","}


def _per_wiki(wiki: Column, table: dict, default: str) -> Column:
    return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), wiki), F.lit(default))


def number_pattern(code: str) -> str:
    """A regex for one locale number of wiki ``code``: sign, grouped integer part, decimals."""
    group = "".join("\\" + ch if ch in ".," else ch for ch in GROUP_SEPARATORS.get(code, ","))
    dec = "\\" + DECIMAL_MARKS.get(code, ".")
    return f"([-\u2212]?)(\\d{{1,3}}(?:[{group}]\\d{{3}})+|\\d+)(?:{dec}(\\d+))?"


def _by_locale(wiki: Column, fn) -> Column:
    """``fn(code)`` for the wiki's locale, English rules for other wikis; patterns stay literal."""
    out = fn("en")
    for code in GROUP_SEPARATORS:
        if code != "en":
            out = F.when(wiki == code, fn(code)).otherwise(out)
    return out


def parse_locale_number(raw, wiki) -> Column:
    """The whole of ``raw`` as a locale number (double), else null."""
    w = col_(wiki)
    return let(F.trim(col_(raw)), lambda s: _by_locale(w, lambda code: _parse_number_of(s, code)))


def _parse_number_of(s: Column, code: str) -> Column:
    p = f"^{number_pattern(code)}$"
    whole = F.regexp_replace(F.regexp_extract(s, p, 2), "[^0-9]", "")
    frac = F.regexp_extract(s, p, 3)
    value = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac)).try_cast("double")
    return F.when(s.rlike(p), F.when(F.regexp_extract(s, p, 1) == "", value).otherwise(-value))


def camel_key(key) -> Column:
    """``birth_date`` / ``birth date`` → ``birthDate``; other punctuation is dropped."""
    words = F.filter(F.split(F.trim(col_(key)), "[\\s_\\-]+"), lambda w: F.length(w) > 0)
    parts = F.transform(words, lambda w, i: F.when(
        i == 0, F.concat(F.lower(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    ).otherwise(F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))))
    return F.regexp_replace(F.array_join(parts, ""), "[^\\p{L}\\p{N}]", "")


def plain_text(raw) -> Column:
    """Wikitext reduced to plain text.

    Link labels (or targets) are kept, external links keep their label,
    templates and tables are dropped, ``<small>`` becomes parentheses,
    other tags and bold/italic quotes go, white space collapses.
    """
    s = col_(raw)
    s = F.regexp_replace(s, "(?s)<!--.*?(?:-->|$)", "")
    s = F.regexp_replace(s, "(?is)<ref[^>/]*/>|<ref[^>]*>.*?(?:</ref\\s*>|$)", "")
    s = F.regexp_replace(s, "(?s)\\{\\|.*?(?:\\|\\}|$)", "")
    s = remove_templates(s)
    s = F.regexp_replace(s, "(?s)\\{\\{.*$", "")
    s = F.regexp_replace(s, "\\[\\[[^\\[\\]|]*\\|([^\\[\\]]*)\\]\\]", "$1")
    s = F.regexp_replace(s, "\\[\\[([^\\[\\]|]*)\\]\\]", "$1")
    s = F.regexp_replace(s, "\\[(?:https?|ftp)://[^\\s\\]]+\\s+([^\\]]*)\\]", "$1")
    s = F.regexp_replace(s, "\\[(?:https?|ftp)://[^\\s\\]]+\\]", "")
    s = F.regexp_replace(s, "(?is)<small[^>]*>(.*?)</small\\s*>", "($1)")
    s = F.regexp_replace(s, "(?i)<br\\s*/?>", " ")
    s = F.regexp_replace(s, "<[^>]*>", "")
    s = F.regexp_replace(s, "'{2,}", "")
    return F.trim(F.regexp_replace(s, "\\s+", " "))


_CONVERT = "^\\{\\{\\s*(?i:convert|cvt)\\s*\\|\\s*(-?[0-9.]+)\\s*\\|\\s*([^|{}]+?)\\s*(?:\\|[^{}]*)?\\}\\}$"
_COORD = "^\\{\\{\\s*(?i:coord|coordinate|coordinates)\\s*\\|"
_ORDINAL = "^\\d+(?:st|nd|rd|th|e|er|re|ème|de|ste|\\.)$"
_LINK = "\\[\\[[^\\[\\]]+\\]\\]"
_LINK_LIST = f"^\\s*{_LINK}(?:\\s*(?:,|;|<br\\s*/?>|\\band\\b|\\bund\\b|\\bet\\b|\\ben\\b)?\\s*{_LINK})*\\s*$"
_CURRENCY_FIRST = "^(\\p{Sc}|US\\$|[A-Z]{3})\\s*([-0-9.,\u00a0 ]*[0-9])\\s*(million|billion|Mio\\.|Mrd\\.)?$"
_NUMBER_FIRST = "^([-\u2212]?[0-9][0-9.,\u00a0 \u202f]*?)\\s*((?:million|billion|Mio\\.|Mrd\\.)\\s+)?([^\\d\\s]\\S*)$"
SCALE_WORDS = {"million": 1e6, "billion": 1e9, "Mio.": 1e6, "Mrd.": 1e9}


def _scale(word: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in SCALE_WORDS.items() for x in kv])
    return F.coalesce(F.try_element_at(table, F.trim(word)), F.lit(1.0))


def quantity_parts(raw, wiki) -> Column:
    """``struct<number double, label string>`` of a quantity value, else null.

    Forms: ``{{convert|n|unit…}}``, a locale number followed by a unit
    label (``42,5 km²``, ``13.0 million USD``), and a currency sign first
    (``US$52,403,617``, ``€0.18 billion``). The label is not yet checked
    against the unit table.
    """
    w = col_(wiki)

    def parts(s):
        conv = F.struct(F.regexp_extract(s, _CONVERT, 1).try_cast("double").alias("number"),
                        F.regexp_extract(s, _CONVERT, 2).alias("label"))
        cur_num = parse_locale_number(F.regexp_extract(s, _CURRENCY_FIRST, 2), w) * _scale(
            F.regexp_extract(s, _CURRENCY_FIRST, 3))
        currency = F.struct(cur_num.alias("number"), F.regexp_extract(s, _CURRENCY_FIRST, 1).alias("label"))
        num = parse_locale_number(F.regexp_extract(s, _NUMBER_FIRST, 1), w) * _scale(F.regexp_extract(s, _NUMBER_FIRST, 2))
        number_first = F.struct(num.alias("number"), F.regexp_extract(s, _NUMBER_FIRST, 3).alias("label"))
        return (
            F.when(s.rlike(_CONVERT), conv)
            .when(s.rlike(_CURRENCY_FIRST), currency)
            .when(s.rlike(_NUMBER_FIRST), number_first)
        )

    return let(let(F.trim(col_(raw)), parts), lambda q: F.when(q["number"].isNotNull(), q))


def value_kind(df: DataFrame, raw_col: str, wiki_col: str, unit_labels: DataFrame) -> DataFrame:
    """Add ``kind``, ``parsed`` (lexical form) and ``unit`` for the value in ``raw_col``.

    Kinds are tried in order: quantity (number and a known unit label),
    date, coordinate, integer, double, ordinal, link_list, text.
    ``unit_labels`` (``label, unit, dimension``) is a small dimension;
    a label shared by two units resolves to the one outside ``Time``.
    Each parser result is its own column, so no parser runs twice per row.
    """
    wiki = F.col(wiki_col)
    labels = unit_labels.groupBy("label").agg(
        F.min_by("unit", F.struct((F.col("dimension") == "Time").alias("t"), "unit")).alias("_unit")
    ).withColumnRenamed("label", "_label")
    q = df.withColumn("_raw", F.trim(F.col(raw_col))).withColumn("_q", quantity_parts(F.col("_raw"), wiki))
    q = q.join(F.broadcast(labels), F.col("_q.label") == F.col("_label"), "left")
    q = q.withColumn("_date", parse_date(F.col("_raw"))).withColumn("_num", parse_locale_number(F.col("_raw"), wiki))
    raw, date, number = F.col("_raw"), F.col("_date"), F.col("_num")
    is_int = number.isNotNull() & ~_by_locale(wiki, lambda code: raw.contains(DECIMAL_MARKS[code]))
    bare_number = (date["kind"] == "year") & raw.rlike("^[0-9]+$")
    kind = (
        F.when(F.col("_unit").isNotNull(), F.lit("quantity"))
        .when(date.isNotNull() & ~bare_number, F.lit("date"))
        .when(raw.rlike(_COORD), F.lit("coordinate"))
        .when(is_int, F.lit("integer"))
        .when(number.isNotNull(), F.lit("double"))
        .when(raw.rlike(_ORDINAL), F.lit("ordinal"))
        .when(raw.rlike(_LINK_LIST), F.lit("link_list"))
        .otherwise(F.lit("text"))
    )
    q = q.withColumn("kind", kind)
    k = F.col("kind")
    parsed = (
        F.when(k == "quantity", F.col("_q.number").cast("string"))
        .when(k == "date", date_lexical(date))
        .when(k == "integer", number.cast("bigint").cast("string"))
        .when(k == "double", number.cast("string"))
        .when(k == "ordinal", F.regexp_extract(raw, "^(\\d+)", 1))
    )
    out = q.withColumn("parsed", parsed).withColumn("unit", F.when(k == "quantity", F.col("_unit")))
    return out.drop("_raw", "_q", "_label", "_unit", "_date", "_num")


# Formatting templates whose content stands for itself (name, then what replaces the call).
INLINE_TEMPLATES = {
    "nowrap": "$1", "small": "$1", "big": "$1", "url": "$1", "code": "$1", "nobold": "$1", "noitalic": "$1",
    "lang": "$2", "abbr": "$1",
}
# Templates without arguments that stand for a character.
CHARACTER_TEMPLATES = {"ndash": "\u2013", "mdash": "\u2014", "snd": " \u2013 ", "spaced ndash": " \u2013 ", "br": "<br />",
                       "nbsp": "\u00a0", "middot": "\u00b7", "dot": " \u00b7 "}


def inline_templates(raw, depth: int = 3) -> Column:
    """Formatting templates replaced by their content, innermost first.

    ``{{nowrap|x}}``, ``{{small|x}}``, ``{{URL|x}}``, ``{{code|x}}`` give
    ``x``; ``{{lang|de|x}}`` gives ``x``; ``{{ndash}}`` and friends give
    their character; ``{{hlist|a|b}}`` and ``{{flatlist|a|b}}`` give
    ``a, b``. Other templates stay.
    """
    s = col_(raw)
    for name, char in CHARACTER_TEMPLATES.items():
        s = F.regexp_replace(s, f"(?i)\\{{\\{{\\s*{name}\\s*\\}}\\}}", char.replace("$", "\\$"))

    def one_level(acc):
        for name, repl in INLINE_TEMPLATES.items():
            if repl == "$1":
                acc = F.regexp_replace(acc, f"(?i)\\{{\\{{\\s*{name}\\s*\\|\\s*(?:1=)?([^{{}}|]*?)\\s*\\}}\\}}", "$1")
            else:
                acc = F.regexp_replace(acc, f"(?i)\\{{\\{{\\s*{name}\\s*\\|[^{{}}|]*\\|\\s*([^{{}}|]*?)\\s*\\}}\\}}", "$1")
        lists = "(?i)\\{\\{\\s*(?:hlist|flatlist|plainlist|ubl|unbulleted list)\\s*\\|([^{}]*)\\}\\}"
        return F.regexp_replace(acc, lists, "\u0001$1\u0002")

    for _ in range(depth):
        s = one_level(s)
    # List bodies: their separating bars (not those inside links) become commas.
    s = F.regexp_replace(s, "\\|(?![^\\[\\]]*\\]\\])(?=[^\u0001\u0002]*\u0002)", ", ")
    return F.regexp_replace(F.regexp_replace(s, "\u0001\\s*", ""), "\\s*\u0002", "")


# Separators between the values of a multi-valued argument, outside links.
VALUE_SEPARATORS = "\\s*(?:<br\\s*/?>|;|\\n|\\s+/\\s+|,(?![^\\[]*\\]\\]))\\s*"


def split_values(raw) -> Column:
    """The parts of a multi-valued argument value: split on breaks, semicolons, slashes and commas outside links."""
    return F.filter(F.transform(F.split(col_(raw), VALUE_SEPARATORS), lambda p: F.trim(p)), lambda p: F.length(p) > 0)
