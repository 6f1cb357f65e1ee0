"""Coordinates, person data, homepages and gallery items on small pages built here."""

import datetime as dt

import pytest

from kgmill.functions.geo import parse_coordinates
from kgmill.operators import facts

WIKI_SITES = [
    ("en", "en", "http://kg.example/resource/", "http://kg.example/property/", "http://en.wiki.example/wiki/", True,
     ["#REDIRECT"], ["Disambiguation"]),
    ("fr", "fr", "http://fr.kg.example/resource/", "http://fr.kg.example/property/", "http://fr.wiki.example/wiki/", True,
     ["#REDIRECTION"], ["Homonymie"]),
]
WIKI_SCHEMA = (
    "wiki string, iso_code string, resource_prefix string, property_prefix string, page_prefix string, "
    "has_mappings boolean, redirect_words array<string>, disambiguation_templates array<string>"
)
NS_NAMES = [("en", 0, "", True), ("en", 6, "File", True), ("en", 10, "Template", True), ("en", 14, "Category", True),
            ("fr", 0, "", True), ("fr", 6, "Fichier", True), ("fr", 10, "Modèle", True), ("fr", 14, "Catégorie", True)]
REV_SCHEMA = (
    "revision_id bigint, wiki string, page_id bigint, ns int, title string, redirect_title string, ts timestamp, "
    "contributor_id bigint, contributor_name string, text string, format string, dump_file string, file_pos bigint"
)


def tables(spark, pages):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i + 1, w, pid, ns, title, None, ts, 1, "u", text, "text/x-wiki", "f", i) for i, (w, pid, ns, title, text) in enumerate(pages)]
    return (
        spark.createDataFrame(rows, REV_SCHEMA),
        spark.createDataFrame(WIKI_SITES, WIKI_SCHEMA),
        spark.createDataFrame(NS_NAMES, "wiki string, ns int, name string, is_canonical boolean"),
    )


COORDS = [
    ("en", "{{coord|52|31|N|13|24|E}}", (52 + 31 / 60, 13.4)),
    ("en", "{{coord|32|58|49|S|4|24|30|W}}", (-(32 + 58 / 60 + 49 / 3600), -(4 + 24 / 60 + 30 / 3600))),
    ("en", "{{coord|-11.7294|162.2077|display=inline,title}}", (-11.7294, 162.2077)),
    ("en", "52/31/N/13/24/E", (52 + 31 / 60, 13.4)),
    ("en", "42°10′54″S 61°34′7″E", (-(42 + 10 / 60 + 54 / 3600), 61 + 34 / 60 + 7 / 3600)),
    ("fr", "{{coord|10|0|N|5|30|O}}", (10.0, -5.5)),
    ("en", "{{coord|10|0|N|5|30|O}}", (10.0, 5.5)),
    ("en", "{{coord|95|0|N|5|0|E}}", None),
    ("en", "{{coord|10|75|N|5|0|E}}", None),
    ("en", "{{coord|200.5|10}}", None),
    ("en", "no coordinates here", None),
    ("en", None, None),
]


@pytest.mark.parametrize("wiki,raw,want", COORDS)
def test_parse_coordinates(spark, wiki, raw, want):
    df = spark.createDataFrame([(wiki, raw)], "wiki string, raw string")
    got = df.select(parse_coordinates("raw", "wiki").alias("c")).first().c
    if want is None:
        assert got is None
    else:
        assert got is not None and got.latitude == pytest.approx(want[0]) and got.longitude == pytest.approx(want[1])


def test_first_valid_coordinate_template_per_page(spark):
    pages = [
        ("en", 1, 0, "Place", "{{coord|95|0|N|5|0|E}}\ntext\n{{coord|1|0|N|2|0|E}}\n{{coord|3|0|N|4|0|E}}"),
        ("en", 2, 0, "Nowhere", "{{coord|x|y}}"),
    ]
    rev, ws, ns = tables(spark, pages)
    rows = {(r.subject, r.predicate): r.value for r in facts.page_coordinates(rev, ws, ns).collect()}
    assert rows[("http://kg.example/resource/Place", "http://www.georss.org/georss/point")] == "1.0 2.0"
    assert not any(s.endswith("Nowhere") for s, _ in rows)


def test_person_data_reorders_name_and_keeps_first_repeated_key(spark):
    # Made-up person records for the test.
    pages = [
        ("en", 1, 0, "Kalo Kakaka", "{{Persondata\n| NAME = Kakaka, Kalo\n| NAME = Other, Name\n| DATE OF BIRTH = {{birth date|1882|5|28}}"
         "\n| PLACE OF BIRTH = [[Town]]\n| DATE OF DEATH = 1950-02-30\n}}"),
        ("en", 2, 0, "Nameless", "{{Persondata\n| SHORT DESCRIPTION = nobody\n}}"),
    ]
    rev, ws, ns = tables(spark, pages)
    got = {(r.predicate.rsplit("/", 1)[-1], r.value) for r in facts.person_data(rev, ws, ns).collect()}
    assert ("name", "Kalo Kakaka") in got
    assert ("givenName", "Kalo") in got and ("surname", "Kakaka") in got
    assert ("birthDate", "1882-05-28") in got
    assert ("birthPlace", "http://kg.example/resource/Town") in got
    assert not any(p == "deathDate" for p, _ in got)
    assert not any(v == "nobody" for _, v in got)


def test_homepage_preference(spark):
    pages = [
        ("en", 1, 0, "A", "{{Infobox company\n| name = A\n| website = www.a.example\n}}\n{{Official website|b.example}}"),
        ("en", 2, 0, "B", "text\n{{Official website|b.example}}\n== External links ==\n* [http://c.example Official site]"),
        ("en", 3, 0, "C", "== External links ==\n* [http://other.example Fan site]\n* [https://c.example/ Official site]"),
        ("en", 4, 0, "D", "no homepage <ref>{{cite web|url=http://news.example|title=t}}</ref>"),
    ]
    rev, ws, ns = tables(spark, pages)
    got = {r.subject.rsplit("/", 1)[-1]: r.value for r in facts.homepages(rev, ws, ns).collect()}
    assert got == {"A": "http://www.a.example", "B": "http://b.example", "C": "https://c.example/"}


def test_gallery_items_keep_valid_file_lines(spark):
    pages = [("fr", 1, 0, "Lieu", "<gallery>\nFichier:Un.jpg|légende\npas un fichier\nFichier:Deux.png\n</gallery>")]
    rev, ws, ns = tables(spark, pages)
    got = sorted(r.value for r in facts.gallery_items(rev, ws, ns).collect())
    assert got == ["http://fr.kg.example/resource/Fichier:Deux.png", "http://fr.kg.example/resource/Fichier:Un.jpg"]


def test_attach_context_against_brute_force(spark):
    import random

    from kgmill.operators.pages import attach_context

    rng = random.Random(9)
    heads, elems = [], []
    for page in range(1, 6):
        for line in sorted(rng.sample(range(1, 60), 5)):
            heads.append(("en", page, line, f"h{page}-{line}", 2))
        for line in rng.sample(range(1, 60), 8):
            elems.append(("en", page, line, f"e{page}-{line}"))
    got = {(r.element): (r.heading, r.relative_line) for r in attach_context(
        spark.createDataFrame(elems, "wiki string, page_id bigint, line int, element string"),
        spark.createDataFrame(heads, "wiki string, page_id bigint, line int, name string, level int"),
    ).collect()}
    for _, page, line, name in elems:
        before = [h for h in heads if h[1] == page and h[2] <= line]
        want = (before[-1][3], line - before[-1][2]) if before else (None, line)
        assert got[name] == want
