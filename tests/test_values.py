"""Value parsers on hand-built rows, including odd ones (nulls, junk, impossible dates)."""

import datetime as dt

import pytest

from kgmill.functions.values import camel_key, date_lexical, parse_date, parse_locale_number, plain_text, value_kind


def one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def python_date(raw):
    """Brute-force reference for the day-month-year layouts used below."""
    try:
        return dt.date.fromisoformat(raw).isoformat()
    except ValueError:
        return None


DATES = [
    ("1970-08-18", "1970-08-18"),
    ("{{birth date|1983|10|13}}", "1983-10-13"),
    ("{{Date|6|10|1735}}", "1735-10-06"),
    ("18.03.1887", "1887-03-18"),
    ("17/12/2011", "2011-12-17"),
    ("19/15/1719", None),
    ("20. November 1962", "1962-11-20"),
    ("10 décembre 1766", "1766-12-10"),
    ("14 oktober 2006", "2006-10-14"),
    ("June 16, 1816", "1816-06-16"),
    ("March 1901", "1901-03"),
    ("1901", "1901"),
    ("44 BC", "-0044"),
    ("2023-02-29", None),
    ("2024-02-29", "2024-02-29"),
    ("1900-02-29", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("raw,want", DATES)
def test_parse_date(spark, raw, want):
    got = one(spark, [(raw,)], "raw string", date_lexical(parse_date("raw")))
    assert got == [want]


def test_full_dates_agree_with_calendar(spark):
    rows = [(f"{y:04d}-{m:02d}-{d:02d}",) for y in (1900, 2000, 2023, 2024) for m in (1, 2, 4, 12) for d in (28, 29, 30, 31)]
    got = one(spark, rows, "raw string", date_lexical(parse_date("raw")))
    assert got == [python_date(r[0]) for r in rows]


NUMBERS = [
    ("en", "4,272", 4272.0), ("en", "42.23", 42.23), ("de", "9.874", 9874.0), ("de", "1,94", 1.94),
    ("fr", "9 692", 9692.0), ("fr", "4 814", 4814.0), ("nl", "73.902", 73902.0), ("en", "-12", -12.0),
    ("en", "12 apples", None), ("en", None, None), ("xx", "1,000", 1000.0),
]


@pytest.mark.parametrize("wiki,raw,want", NUMBERS)
def test_parse_locale_number(spark, wiki, raw, want):
    assert one(spark, [(wiki, raw)], "wiki string, raw string", parse_locale_number("raw", "wiki")) == [want]


def test_camel_key_and_plain_text(spark):
    keys = one(spark, [("birth_date",), ("Birth place",), ("access-date",), ("name",)], "k string", camel_key("k"))
    assert keys == ["birthDate", "birthPlace", "accessDate", "name"]
    texts = one(
        spark,
        [("'''Bold''' [[Target|label]] and [[Plain]]{{ref|x}}<ref>cut</ref> <small>aside</small>",), (None,)],
        "t string", plain_text("t"),
    )
    assert texts == ["Bold label and Plain (aside)", None]


def test_value_kinds(spark):
    units = spark.createDataFrame(
        [("Length", "metre", "m"), ("Time", "minute", "m"), ("Area", "squareKilometre", "km²"), ("Currency", "usDollar", "US$")],
        "dimension string, unit string, label string",
    )
    rows = [
        ("en", "1.82 m"), ("en", "{{convert|1.68|m|ftin}}"), ("en", "US$52,403,617"), ("de", "39,26 km²"),
        ("en", "1970-08-18"), ("en", "{{coord|1|2}}"), ("en", "4,272"), ("de", "1,94"), ("en", "3rd"),
        ("en", "[[A]], [[B|b]]"), ("en", "some words"), ("en", "1901"),
    ]
    df = value_kind(spark.createDataFrame(rows, "wiki string, raw string"), "raw", "wiki", units)
    got = {(r.wiki, r.raw): (r.kind, r.parsed, r.unit) for r in df.collect()}
    assert got[("en", "1.82 m")] == ("quantity", "1.82", "metre")
    assert got[("en", "{{convert|1.68|m|ftin}}")] == ("quantity", "1.68", "metre")
    assert got[("en", "US$52,403,617")] == ("quantity", "5.2403617E7", "usDollar")
    assert got[("de", "39,26 km²")] == ("quantity", "39.26", "squareKilometre")
    assert got[("en", "1970-08-18")] == ("date", "1970-08-18", None)
    assert got[("en", "{{coord|1|2}}")][0] == "coordinate"
    assert got[("en", "4,272")] == ("integer", "4272", None)
    assert got[("de", "1,94")] == ("double", "1.94", None)
    assert got[("en", "3rd")] == ("ordinal", "3", None)
    assert got[("en", "[[A]], [[B|b]]")][0] == "link_list"
    assert got[("en", "some words")][0] == "text"
    assert got[("en", "1901")] == ("integer", "1901", None)


@pytest.mark.parametrize("raw,inlined,parts", [
    ("{{nowrap|{{small|an her but}}}}", "an her but", ["an her but"]),
    ("1990{{ndash}}2000", "1990–2000", ["1990–2000"]),
    ("{{hlist|A|[[B|b]]|C}}", "A, [[B|b]], C", ["A", "[[B|b]]", "C"]),
    ("{{URL|www.x.example}}", "www.x.example", ["www.x.example"]),
    ("[[A, B]], [[C]]<br/>D; E", "[[A, B]], [[C]]<br/>D; E", ["[[A, B]]", "[[C]]", "D", "E"]),
    ("{{lang|de|Wort}} {{other|x}}", "Wort {{other|x}}", ["Wort {{other|x}}"]),
    (None, None, None),
])
def test_inline_templates_and_split_values(spark, raw, inlined, parts):
    from kgmill.functions.values import inline_templates, split_values

    df = spark.createDataFrame([(raw,)], "r string").select(inline_templates("r").alias("i"))
    row = df.select("i", split_values("i").alias("p")).first()
    assert (row.i, row.p) == (inlined, parts)
