"""Links of a page corpus and the statements made from them.

Links are found line by line in the cleaned text (comments and ref, math,
code, source bodies masked with their line breaks kept), so each link
carries its line number. Extraction is a generator inside one scan; the
only shuffles are the title-resolution joins to small dimensions and the
aggregations of the counting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, ns_aliases, wiki_dim, canonical_ns_names
from kgmill.functions.iri import title_iri
from kgmill.functions.text import clean_markup, collapse_spaces, let, mask_comments, remove_templates, upper_first
from kgmill.operators.graph import closed_map, resolve_chains
from kgmill.operators.titles import redirects_of, resolve_title_columns
from kgmill.sources.dump import current_revisions

ONTOLOGY = "http://kg.example/ontology/"
WIKI_LINK = ONTOLOGY + "wikiPageWikiLink"
WIKI_LINK_TEXT = ONTOLOGY + "wikiPageWikiLinkText"
EXTERNAL_LINK = ONTOLOGY + "wikiPageExternalLink"
DCT_SUBJECT = "http://purl.org/dc/terms/subject"

# [[target|label]]; the label may hold one level of nested links (file captions).
INTERNAL = "\\[\\[([^\\[\\]|]*)(?:\\|((?:[^\\[\\]]|\\[\\[[^\\[\\]]*\\]\\])*))?\\]\\]"
# [http://host/path label]
EXTERNAL = "(?<!\\[)\\[((?:https?|ftp)://[^\\s\\[\\]<>\"]+)(?:[ \\t]+([^\\]]*))?\\]"
# A URL in running text, not inside brackets or an attribute.
BARE = "(?<![\\[=\"'/\\w])(?:https?|ftp)://[^\\s\\[\\]<>\"|{}]+"
CONTENT_NAMESPACES = (0, 6, 10, 14)


def page_lines(pages: DataFrame) -> DataFrame:
    """``wiki, page_id, ns, title, line, text`` of lines that may hold links."""
    return pages.select(
        "wiki", "page_id", "ns", "title",
        F.posexplode(F.split(clean_markup(F.col("text")), "\n")).alias("_pos", "line_text"),
    ).select("wiki", "page_id", "ns", "title", (F.col("_pos") + 1).alias("line"), "line_text")


def _matches(text, pattern: str, kind: str, offset: int, nested: bool = False):
    """Link structs for every match of ``pattern`` in ``text``."""
    def one(m, i):
        if kind == "internal":
            target = F.regexp_extract(m, pattern, 1)
            label = F.when(m.rlike("^\\[\\[[^\\[\\]|]*\\|"), F.regexp_extract(m, pattern, 2))
        elif kind == "external":
            target = F.regexp_extract(m, pattern, 1)
            label = F.nullif(F.trim(F.regexp_extract(m, pattern, 2)), F.lit(""))
        else:
            target, label = m, F.lit(None).cast("string")
        return F.struct(
            (i + offset).alias("idx"), F.lit(kind).alias("kind"), target.alias("target_raw"),
            label.alias("label_raw"), F.lit(nested).alias("inside_link"),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), one)


def link_table(pages: DataFrame) -> DataFrame:
    """One row per link in every page: internal, bracketed external and bare URL.

    ``kind`` is ``internal`` for ``[[…]]`` (language and inter-wiki prefixes
    are resolved later), ``external`` or ``bare``. ``inside_link`` marks links
    nested in another link's caption; ``depth`` is 1 for them, else 0. All
    kinds come out of one generator over the lines, so the page text is
    scanned and cleaned once.
    """
    lines = page_lines(pages).filter(
        (F.instr("line_text", "[[") > 0) | (F.instr("line_text", "://") > 0)
    )
    internal = _matches(F.col("line_text"), INTERNAL, "internal", 0)
    none = F.array().cast("array<struct<idx:int,kind:string,target_raw:string,label_raw:string,inside_link:boolean>>")

    def nested(outer):
        return F.flatten(F.transform(
            outer, lambda l: F.coalesce(_matches(l["label_raw"], INTERNAL, "internal", 5000, nested=True), none)))

    external = _matches(F.col("line_text"), EXTERNAL, "external", 10000)
    bare = _matches(F.regexp_replace("line_text", EXTERNAL, " "), BARE, "bare", 20000)
    found = lines.select(
        "wiki", "page_id", "ns", "title", "line",
        F.inline(let(internal, lambda outer: F.concat(outer, nested(outer), external, bare))),
    )
    target = F.when(F.col("kind") == "internal", F.trim("target_raw")).otherwise(F.col("target_raw"))
    return found.select(
        "wiki", "page_id", "ns", "title", "line", "idx", "kind",
        target.alias("target_raw"),
        F.coalesce(F.col("label_raw"), target).alias("label"),
        ((F.col("kind") == "internal") & F.trim("target_raw").startswith(":")).alias("leading_colon"),
        "inside_link",
        F.when(F.col("inside_link"), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    )


def content_links(revisions: DataFrame) -> DataFrame:
    """The :func:`link_table` of current content pages, for the jobs that take it as ``found``."""
    return link_table(current_revisions(revisions).filter(F.col("ns").isin(list(CONTENT_NAMESPACES))))


def resolved_internal_links(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Outermost internal links of ``pages`` with resolved target wiki, namespace and IRI."""
    return _resolved_internal(link_table(pages), wiki_sites, ns_names)


def _resolved_internal(found: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    links = found.filter((F.col("kind") == "internal") & ~F.col("inside_link"))
    links = links.filter(F.length(F.trim(F.regexp_replace("target_raw", "#.*$", ""))) > 0)
    return resolve_title_columns(links, "target_raw", wiki_sites, ns_names)


def page_links(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """``wikiPageWikiLink`` statements: outermost internal links of content pages.

    File and category links and links inside templates count; links to other
    wikis (language and inter-wiki links) do not. ``found`` are the pages'
    :func:`content_links`, if they are at hand.
    """
    return _page_links(content_links(revisions) if found is None else found, wiki_sites, ns_names)


def page_links_of(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """:func:`page_links` for a table of current pages."""
    return _page_links(link_table(pages), wiki_sites, ns_names)


def _page_links(found: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    res = _resolved_internal(found, wiki_sites, ns_names).filter(F.col("target_wiki") == F.col("wiki"))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    return res.join(prefixes, "wiki").select(
        "wiki", "page_id", "line", title_iri("resource_prefix", "title").alias("subject"),
        F.lit(WIKI_LINK).alias("predicate"), F.col("iri").alias("object"), "target_ns", "target",
    )


def anchor_texts(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Link labels as literals about the link target; Main-namespace targets only."""
    pages = current_revisions(revisions).filter(F.col("ns").isin(list(CONTENT_NAMESPACES)))
    res = resolved_internal_links(pages, wiki_sites, ns_names).filter(
        (F.col("target_wiki") == F.col("wiki")) & (F.col("target_ns") == 0)
    )
    return res.select(
        "wiki", "page_id", "line", F.col("iri").alias("subject"), F.lit(WIKI_LINK_TEXT).alias("predicate"),
        F.trim(F.regexp_replace("label", "\\s+", " ")).alias("value"),
    ).filter(F.length("value") > 0)


def remove_dot_segments(url):
    """Remove ``.`` and ``..`` path segments of a URL (RFC 3986, section 5.2.4)."""
    scheme_host = F.regexp_extract(url, "^([a-z]+://[^/]*)", 1)
    path = F.substring(url, 1, 1 << 30).substr(F.length(scheme_host) + 1, F.lit(1 << 30))

    def step(acc, _):
        acc = F.regexp_replace(acc, "/\\.(?=/|$|\\?|#)", "")
        return F.regexp_replace(acc, "/(?!\\.\\.(?:/|$))[^/?#]+/\\.\\.(?=/|$|\\?|#)", "")

    cleaned = F.aggregate(F.sequence(F.lit(1), F.lit(8)), path, step)
    cleaned = F.regexp_replace(cleaned, "^(/\\.\\.)+(?=/|$)", "")
    return F.when(F.instr(url, "/.") > 0, F.concat(scheme_host, cleaned)).otherwise(url)


def external_links(revisions: DataFrame, wiki_sites: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """http, https and ftp links of content pages, with dot segments removed.

    ``found`` are the pages' :func:`content_links`, if they are at hand.
    """
    links = (content_links(revisions) if found is None else found).filter(F.col("kind").isin("external", "bare"))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    return links.join(prefixes, "wiki").select(
        "wiki", "page_id", "line", title_iri("resource_prefix", "title").alias("subject"),
        F.lit(EXTERNAL_LINK).alias("predicate"), remove_dot_segments(F.col("target_raw")).alias("object"),
    ).dropDuplicates(["wiki", "page_id", "object"])


LANGUAGE_LINK = "\\[\\[(:?)\\s*([A-Za-z][A-Za-z-]*)\\s*:([^\\[\\]]*)\\]\\]"


def language_links(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Top-level inter-language links of Main, Template and Category pages.

    Links inside templates are removed first (innermost calls out, up to ten
    levels), as are comments.
    """
    pages = current_revisions(revisions).filter(F.col("ns").isin(0, 10, 14))
    text = remove_templates(mask_comments(F.col("text")))
    found = pages.select(
        "wiki", "page_id", "title", F.explode(F.regexp_extract_all(text, F.lit(LANGUAGE_LINK), 0)).alias("m")
    ).select(
        "wiki", "page_id", "title",
        F.regexp_extract("m", LANGUAGE_LINK, 1).alias("colon"),
        F.lower(F.regexp_extract("m", LANGUAGE_LINK, 2)).alias("code"),
        F.regexp_extract("m", LANGUAGE_LINK, 3).alias("rest"),
    ).filter(F.col("colon") == "")
    wikis = wiki_dim(wiki_sites)
    targets = wikis.filter("has_mappings").select(
        F.col("wiki").alias("target_wiki"), F.col("resource_prefix").alias("target_prefix")
    )
    own = wikis.select("wiki", "resource_prefix")
    target = upper_first(collapse_spaces(F.regexp_extract("rest", "^([^|#]*)", 1)))
    out = (
        found.join(targets, (F.col("code") == F.col("target_wiki")) & (F.col("target_wiki") != F.col("wiki")))
        .join(own, "wiki")
        .select(
            "wiki", "page_id", "target_wiki", target.alias("target"),
            title_iri("resource_prefix", "title").alias("subject"), "target_prefix",
        )
        .filter(F.length("target") > 0)
    )
    return out.select(
        "wiki", "page_id", "target_wiki", "target", "subject", title_iri("target_prefix", "target").alias("object")
    ).dropDuplicates(["wiki", "page_id", "target_wiki", "target"])


CATEGORY_LINK = "\\[\\[(:?)\\s*([^\\[\\]|:]+?)\\s*:([^\\[\\]|]*)(?:\\|[^\\[\\]]*)?\\]\\]"


def category_links(pages: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Category links of ``pages`` (outside comments): ``wiki, page_id, title, colon, category``."""
    found = pages.select(
        "wiki", "page_id", "title",
        F.explode(F.regexp_extract_all(mask_comments(F.col("text")), F.lit(CATEGORY_LINK), 0)).alias("m"),
    ).select(
        "wiki", "page_id", "title",
        (F.regexp_extract("m", CATEGORY_LINK, 1) == ":").alias("colon"),
        F.lower(F.trim(F.regexp_extract("m", CATEGORY_LINK, 2))).alias("ns_key"),
        upper_first(collapse_spaces(F.regexp_extract("m", CATEGORY_LINK, 3))).alias("category"),
    )
    cats = ns_aliases(ns_names).filter(F.col("ns") == 14).select(
        F.col("wiki").alias("_w"), F.col("ns_key").alias("_k")
    )
    return found.join(cats, (F.col("wiki") == F.col("_w")) & (F.col("ns_key") == F.col("_k")), "left_semi").filter(
        F.length("category") > 0
    )


def _category_iri(prefix, ns_name, name):
    return F.concat(prefix, ns_name, F.lit(":"), F.regexp_replace(name, " ", "_"))


def article_categories(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """``dct:subject`` of Main pages for each category link without a leading colon."""
    pages = current_revisions(revisions).filter(F.col("ns") == 0)
    return article_categories_of(pages, wiki_sites, ns_names).drop("title", "resource_prefix").dropDuplicates(["wiki", "page_id", "category"])


def article_categories_of(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """One row per category link of ``pages``, repeats included, with the page's ``title`` and ``resource_prefix``."""
    links = category_links(pages, ns_names).filter(~F.col("colon"))
    canon = canonical_ns_names(ns_names).filter(F.col("ns") == 14).select("wiki", F.col("ns_name"))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    return links.join(canon, "wiki").join(prefixes, "wiki").select(
        "wiki", "page_id", "category", _category_iri(F.col("resource_prefix"), F.col("ns_name"), F.col("category")).alias("object"),
        "title", "resource_prefix")


def category_graph(revisions: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Category pages as concepts: ``broader`` links, and ``related`` for colon links."""
    pages = current_revisions(revisions).filter(F.col("ns") == 14)
    links = category_links(pages, ns_names)
    return links.select(
        "wiki", "page_id",
        F.col("title").substr(F.instr("title", ":") + 1, F.lit(1 << 30)).alias("category"),
        F.col("category").alias("related"),
        F.when(F.col("colon"), F.lit("related")).otherwise(F.lit("broader")).alias("relation"),
    ).dropDuplicates(["wiki", "page_id", "related", "relation"])


def out_degree(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Internal links per content page, repeats counted, pages without links as zero."""
    pages = current_revisions(revisions).filter(F.col("ns").isin(list(CONTENT_NAMESPACES)))
    links = page_links_of(pages, wiki_sites, ns_names).groupBy("wiki", "page_id").agg(F.count("*").alias("links"))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    return (
        pages.select("wiki", "page_id", "title")
        .join(links, ["wiki", "page_id"], "left")
        .join(prefixes, "wiki")
        .select("wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
                F.coalesce("links", F.lit(0)).cast("bigint").alias("out_degree"))
    )


def redirect_map(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Closed redirect map of current ``pages``: each redirect IRI to the end of its chain."""
    edges = redirects_of(pages, wiki_sites, ns_names).select(
        F.col("subject").alias("source"), F.col("object").alias("target")
    )
    return closed_map(resolve_chains(edges))


def link_counts(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """In-links and out-links per page once redirects are followed.

    Link targets are replaced by the end of their redirect chain. ``in``
    counts links to pages that exist (a current page of a content
    namespace), ``out`` counts links from pages that are not redirects.
    Counting aggregates before any join, so a page linked from a third of
    the corpus is combined map-side and never lands whole on one task.
    """
    pages = current_revisions(revisions).filter(F.col("ns").isin(list(CONTENT_NAMESPACES)))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    page_iris = pages.join(prefixes, "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("iri"),
        F.col("redirect_title").isNotNull().alias("is_redirect"),
    )
    links = page_links_of(pages, wiki_sites, ns_names).select("wiki", "page_id", "subject", "object")
    rmap = redirect_map(pages, wiki_sites, ns_names).select(
        F.col("source").alias("_src"), F.col("target").alias("_end")
    )
    # One aggregation with two grouping sets: in-links per written target (grouping id 3: page_id
    # and subject rolled up) and out-links per source page (id 4: object rolled up). Both branches
    # read the same shuffle, which the planner reuses.
    counted = links.groupingSets(
        [["wiki", "object"], ["wiki", "page_id", "subject"]], "wiki", "object", "page_id", "subject"
    ).agg(F.count("*").alias("links"), F.grouping_id().alias("_g"))
    resolved = counted.filter(F.col("_g") == 3).join(rmap, F.col("object") == F.col("_src"), "left").groupBy(
        "wiki", F.coalesce("_end", "object").alias("object")).agg(F.sum("links").alias("links"))
    inbound = resolved.join(
        page_iris.select("wiki", F.col("iri").alias("object")), ["wiki", "object"], "left_semi"
    ).select("wiki", F.col("object").alias("resource"), F.lit("in").alias("direction"), "links")
    outbound = counted.filter(F.col("_g") == 4).select("wiki", "page_id", "subject", "links").join(
        page_iris.filter(~F.col("is_redirect")).select("wiki", "page_id"), ["wiki", "page_id"], "left_semi"
    ).select("wiki", F.col("subject").alias("resource"), F.lit("out").alias("direction"), "links")
    return inbound.unionByName(outbound).orderBy("direction", F.desc("links"), "resource")
