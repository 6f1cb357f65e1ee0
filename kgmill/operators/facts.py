"""Facts from specific templates and sections: coordinates, person data, homepages,
main articles of categories and gallery files.

Each job starts from the parsed template calls (or the lines) of current
pages and ends in statements ``(wiki, page_id, subject, predicate, value,
datatype)``; choosing one value per page is a ``min_by`` aggregation, which
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.geo import parse_coordinates
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_TYPE, XSD
from kgmill.functions.values import date_lexical, parse_date, plain_text
from kgmill.operators.links import resolved_internal_links
from kgmill.operators.pages import disambiguation_flag
from kgmill.operators.templates import CITATION_TEMPLATE, template_calls_of
from kgmill.operators.titles import resolve_title_columns
from kgmill.sources.dump import current_revisions

ONTOLOGY = "http://kg.example/ontology/"
GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"
GEORSS_POINT = "http://www.georss.org/georss/point"
FOAF = "http://xmlns.com/foaf/0.1/"
DC_DESCRIPTION = "http://purl.org/dc/elements/1.1/description"
SKOS_CONCEPT = "http://www.w3.org/2004/02/skos/core#Concept"

COORD_TEMPLATE = "^(?i)(coord|coordinate|coordinates|koordinate)$"


def _positional_body(args) -> F.Column:
    """Positional arguments joined by ``|``, the form the coordinate parser reads."""
    return F.array_join(F.transform(F.filter(args, lambda a: a["key"].rlike("^[0-9]+$")), lambda a: a["value"]), "|")


def page_coordinates(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """The first valid outermost coordinate template of each current Main page.

    Gives four statements: a spatial-thing type, latitude, longitude and a
    ``lat lon`` point. Invalid templates (out of range, broken minutes) are
    skipped, so a later valid one is used instead.
    """
    pages = current_revisions(revisions).filter(F.col("ns") == 0)
    calls = template_calls_of(pages, ns_names).filter((F.col("depth") == 0) & F.col("template").rlike(COORD_TEMPLATE))
    parsed = calls.select("wiki", "page_id", "title", "no", parse_coordinates(_positional_body(F.col("args")), F.col("wiki")).alias("c"))
    first = parsed.filter(F.col("c").isNotNull()).groupBy("wiki", "page_id").agg(
        F.min_by(F.struct("title", "c"), "no").alias("f")
    )
    out = first.join(wiki_dim(wiki_sites), "wiki")
    lat, lon = F.col("f.c.latitude"), F.col("f.c.longitude")
    rows = F.array(
        F.struct(F.lit(RDF_TYPE).alias("predicate"), F.lit(GEO + "SpatialThing").alias("value"), F.lit(None).cast("string").alias("datatype")),
        F.struct(F.lit(GEO + "lat").alias("predicate"), lat.cast("string").alias("value"), F.lit(XSD + "float").alias("datatype")),
        F.struct(F.lit(GEO + "long").alias("predicate"), lon.cast("string").alias("value"), F.lit(XSD + "float").alias("datatype")),
        F.struct(F.lit(GEORSS_POINT).alias("predicate"), F.concat_ws(" ", lat.cast("string"), lon.cast("string")).alias("value"),
                 F.lit(None).cast("string").alias("datatype")),
    )
    return out.select("wiki", "page_id", title_iri("resource_prefix", "f.title").alias("subject"), F.inline(rows))


# Person-data keys, English then German, to the fact they state.
PERSON_KEYS = {
    "NAME": "name", "SHORT DESCRIPTION": "description", "DATE OF BIRTH": "birth_date",
    "PLACE OF BIRTH": "birth_place", "DATE OF DEATH": "death_date", "PLACE OF DEATH": "death_place",
    "KURZBESCHREIBUNG": "description", "GEBURTSDATUM": "birth_date", "GEBURTSORT": "birth_place",
    "STERBEDATUM": "death_date", "STERBEORT": "death_place",
}
PERSON_TEMPLATE = "^(?i)(persondata|personendaten)$"


def _field(entries, name: str):
    """The first value given for ``name``; a repeated key keeps its first value."""
    return F.try_element_at(F.filter(entries, lambda kv: kv["k"] == name), F.lit(1))["v"]


def person_data(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Name, description, birth and death facts from person-data templates.

    A ``Surname, Given`` name is reordered to ``Given Surname`` and also
    split into given name and surname. Dates must parse as full dates;
    places are linked when the value is a link, else kept as text. A
    template without a name states nothing.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    calls = template_calls_of(pages, ns_names).filter(F.col("template").rlike(PERSON_TEMPLATE))
    key_map = F.create_map(*[F.lit(x) for kv in PERSON_KEYS.items() for x in kv])
    fields = calls.select(
        "wiki", "page_id", "title", "no",
        F.filter(
            F.transform("args", lambda a: F.struct(F.try_element_at(key_map, F.upper(a["key"])).alias("k"), F.trim(a["value"]).alias("v"))),
            lambda kv: kv["k"].isNotNull() & (F.length(kv["v"]) > 0),
        ).alias("f"),
    )
    first = fields.filter(_field(F.col("f"), "name").isNotNull()).groupBy("wiki", "page_id").agg(
        F.min_by(F.struct("title", "f"), "no").alias("p")
    ).join(wiki_dim(wiki_sites), "wiki")
    f = F.col("p.f")
    name = plain_text(_field(f, ("name")))
    surname = F.when(F.instr(name, ",") > 0, F.trim(F.substring_index(name, ",", 1)))
    given = F.when(F.instr(name, ",") > 0, F.trim(name.substr(F.instr(name, ",") + 1, F.lit(1 << 30))))
    full = F.when(surname.isNotNull(), F.concat_ws(" ", given, surname)).otherwise(name)
    birth = date_lexical(parse_date(_field(f, ("birth_date"))))
    death = date_lexical(parse_date(_field(f, ("death_date"))))
    desc = plain_text(_field(f, ("description")))
    lang = F.col("iso_code")
    none = F.lit(None).cast("string")

    def row(p, v, dt, lg):
        return F.struct(F.lit(p).alias("predicate"), v.alias("value"), dt.alias("datatype"), lg.alias("language"))

    rows = F.array(
        row(RDF_TYPE, F.lit(FOAF + "Person"), none, none),
        row(FOAF + "name", full, none, lang),
        row(FOAF + "surname", surname, none, lang),
        row(FOAF + "givenName", given, none, lang),
        row(DC_DESCRIPTION, desc, none, lang),
        row(ONTOLOGY + "birthDate", F.when(F.length(birth) == 10, birth), F.lit(XSD + "date"), none),
        row(ONTOLOGY + "deathDate", F.when(F.length(death) == 10, death), F.lit(XSD + "date"), none),
    )
    base = first.select("wiki", "page_id", title_iri("resource_prefix", "p.title").alias("subject"), F.inline(rows)).filter(
        F.col("value").isNotNull() & (F.length("value") > 0)
    )
    places = first.select(
        "wiki", "page_id", title_iri("resource_prefix", "p.title").alias("subject"),
        F.inline(F.array(
            F.struct(F.lit(ONTOLOGY + "birthPlace").alias("predicate"), _field(f, ("birth_place")).alias("raw")),
            F.struct(F.lit(ONTOLOGY + "deathPlace").alias("predicate"), _field(f, ("death_place")).alias("raw")),
        )),
    ).filter(F.col("raw").isNotNull())
    link = F.regexp_extract("raw", "^\\s*\\[\\[([^\\[\\]|]+)(?:\\|[^\\[\\]]*)?\\]\\]\\s*$", 1)
    linked = resolve_title_columns(places.withColumn("_target", link).filter(F.length("_target") > 0), "_target", wiki_sites, ns_names)
    linked = linked.select("wiki", "page_id", "subject", "predicate", F.col("iri").alias("value"), none.alias("datatype"), none.alias("language"))
    texts = places.filter(F.length(link) == 0).join(wiki_dim(wiki_sites).select("wiki", "iso_code"), "wiki").select(
        "wiki", "page_id", "subject", "predicate", plain_text(F.col("raw")).alias("value"), none.alias("datatype"),
        F.col("iso_code").alias("language"),
    ).filter(F.length("value") > 0)
    return base.unionByName(linked).unionByName(texts)


WEBSITE_KEYS = ("website", "homepage", "url", "webseite", "site web", "site officiel", "officiële website")
OFFICIAL_TEMPLATE = "^(?i)(official website|official site|offizielle website|site officiel)$"
OFFICIAL_WORDS = "(?i)official|offizielle|officiel|officiële"
_URL_IN = "((?:https?|ftp)://[^\\s\\]|<>{}]+|(?:www\\.)?[\\w-]+(?:\\.[\\w-]+)+(?:/[^\\s\\]|<>{}]*)?)"


def _url_of(value) -> F.Column:
    """The first URL or bare domain in a value, with ``http://`` added when it has no scheme."""
    u = F.regexp_extract(value, _URL_IN, 1)
    return F.when(F.length(u) > 0, F.when(u.rlike("^[a-z]+://"), u).otherwise(F.concat(F.lit("http://"), u)))


def homepages(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One homepage per current Main page.

    Candidates in order of preference: a website argument of an outermost
    call, an official-website template anywhere, then a bullet line that
    says "official" and holds an external link. The first candidate by
    (preference, line) wins.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    calls = template_calls_of(pages, ns_names)
    from_args = calls.filter((F.col("depth") == 0) & ~F.col("template").rlike(CITATION_TEMPLATE)).select("wiki", "page_id", "title", "line", F.inline("args")).filter(
        F.lower("key").isin(list(WEBSITE_KEYS))
    ).select("wiki", "page_id", "title", F.lit(1).alias("rank"), "line", _url_of(F.col("value")).alias("url"))
    from_template = calls.filter(F.col("template").rlike(OFFICIAL_TEMPLATE)).select(
        "wiki", "page_id", "title", F.lit(2).alias("rank"), "line",
        _url_of(F.try_element_at(F.filter("args", lambda a: a["key"].isin("1", "url", "URL")), F.lit(1))["value"]).alias("url"),
    )
    lines = pages.select("wiki", "page_id", "title", F.posexplode(F.split("text", "\n")).alias("pos", "l")).filter(
        F.col("l").startswith("*") & F.col("l").rlike(OFFICIAL_WORDS) & F.col("l").rlike("\\[(?:https?|ftp)://")
    )
    from_bullets = lines.select(
        "wiki", "page_id", "title", F.lit(3).alias("rank"), (F.col("pos") + 1).alias("line"),
        F.regexp_extract("l", "\\[((?:https?|ftp)://[^\\s\\]]+)", 1).alias("url"),
    )
    candidates = from_args.unionByName(from_template).unionByName(from_bullets).filter(F.length("url") > 0)
    best = candidates.groupBy("wiki", "page_id").agg(F.min_by(F.struct("title", "url"), F.struct("rank", "line")).alias("b"))
    return best.join(wiki_dim(wiki_sites), "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "b.title").alias("subject"),
        F.lit(FOAF + "homepage").alias("predicate"), F.col("b.url").alias("value"),
    )


MAIN_ARTICLE_TEMPLATE = "^(?i)(main|cat main|category main|hauptartikel|article détaillé|article principal|hoofdartikel)$"


def topical_concepts(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Link each category page to the main article its main-article template names.

    The article (the template's first argument) is also typed as a concept.
    """
    cats = current_revisions(revisions).filter((F.col("ns") == 14) & F.col("redirect_title").isNull())
    calls = template_calls_of(cats, ns_names).filter(F.col("template").rlike(MAIN_ARTICLE_TEMPLATE))
    first = calls.select(
        "wiki", "page_id", "title", "no",
        F.try_element_at(F.filter("args", lambda a: a["key"] == "1"), F.lit(1))["value"].alias("_target"),
    ).filter(F.length(F.trim("_target")) > 0)
    resolved = resolve_title_columns(first, "_target", wiki_sites, ns_names).join(
        wiki_dim(wiki_sites).select("wiki", "resource_prefix"), "wiki"
    )
    cat = title_iri("resource_prefix", "title")
    rows = F.array(
        F.struct(cat.alias("subject"), F.lit(ONTOLOGY + "wikiPageMainArticle").alias("predicate"), F.col("iri").alias("value")),
        F.struct(F.col("iri").alias("subject"), F.lit(RDF_TYPE).alias("predicate"), F.lit(SKOS_CONCEPT).alias("value")),
    )
    return resolved.select("wiki", "page_id", F.inline(rows)).distinct()


GALLERY = "(?is)<gallery[^>]*>(.*?)</gallery\\s*>"


def gallery_items(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One edge from a page to each file named on a valid line of its galleries.

    A valid line starts with a name of the file namespace (any alias, any
    case) followed by a file name with an extension; other lines are text.
    """
    pages = current_revisions(revisions).filter(F.col("ns") == 0)
    blocks = pages.select("wiki", "page_id", "title", F.explode(F.regexp_extract_all("text", F.lit(GALLERY), 1)).alias("block"))
    lines = blocks.select("wiki", "page_id", "title", F.explode(F.split("block", "\n")).alias("l")).select(
        "wiki", "page_id", "title", F.trim(F.substring_index("l", "|", 1)).alias("file")
    ).filter(F.col("file").rlike("^[^:]+:.+\\.[A-Za-z0-9]{2,5}$"))
    resolved = resolve_title_columns(lines, "file", wiki_sites, ns_names).filter(F.col("target_ns") == 6)
    return resolved.join(wiki_dim(wiki_sites).select("wiki", "resource_prefix"), "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
        F.lit(ONTOLOGY + "galleryItem").alias("predicate"), F.col("iri").alias("value"),
    )


DISAMBIGUATES = ONTOLOGY + "wikiPageDisambiguates"


def _acronym(words) -> F.Column:
    """Upper-cased first letters of the words of a title."""
    parts = F.filter(F.split(words, "[\\s\\-_]+"), lambda w: F.length(w) > 0)
    return F.upper(F.array_join(F.transform(parts, lambda w: F.substring(w, 1, 1)), ""))


def disambiguation_links(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Links of disambiguation pages to the meanings they list.

    The base title is the page title without a parenthesised suffix. A link
    is kept when its target contains the base title, or when the target's
    initials spell the base title (an acronym), both ignoring case.
    """
    with_dim = current_revisions(revisions).filter(F.col("ns") == 0).join(wiki_dim(wiki_sites), "wiki")
    dab = with_dim.filter(disambiguation_flag(F.col("text"), F.col("disambiguation_templates"))).select(
        "wiki", "page_id", "ns", "title", "text"
    )
    links = resolved_internal_links(dab, wiki_sites, ns_names).filter(
        (F.col("target_wiki") == F.col("wiki")) & (F.col("target_ns") == 0)
    )
    base = F.lower(F.trim(F.regexp_replace("title", "\\s*\\([^()]*\\)\\s*$", "")))
    keep = F.lower("target").contains(base) | (_acronym(F.col("target")) == F.upper(base))
    prefixes = wiki_dim(wiki_sites).select("wiki", "resource_prefix")
    return links.filter(keep & (F.length(base) > 0)).join(prefixes, "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
        F.lit(DISAMBIGUATES).alias("predicate"), F.col("iri").alias("value"),
    ).distinct()
