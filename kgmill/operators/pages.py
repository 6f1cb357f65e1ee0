"""Facts about whole pages: labels, ids, lengths, revision metadata, files.

Every job here starts from the current revision of each page and is a
narrow transformation of it plus a broadcast join to the (bounded) wiki
dimension, so it costs one scan and no shuffle beyond finding current rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_TYPE, RDFS_LABEL, XSD
from kgmill.functions.text import mask_comments, utf16_length
from kgmill.sources.dump import current_revisions

ONTOLOGY = "http://kg.example/ontology/"
FOAF = "http://xmlns.com/foaf/0.1/"
DC_LANGUAGE = "http://purl.org/dc/elements/1.1/language"
PROV_DERIVED = "http://www.w3.org/ns/prov#wasDerivedFrom"
EXTRACTION_NAMESPACES = (0, 6, 10, 14)


def with_wiki(pages: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Attach the wiki's prefixes and codes to each page row."""
    return pages.join(wiki_dim(wiki_sites), "wiki")


def _pattern_of(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: F.concat(F.lit("\\Q"), w, F.lit("\\E"))), "|")


def redirect_flag(text: Column, redirect_words: Column) -> Column:
    """Text starts (after white space) with a redirect keyword and ``[[``."""
    pattern = F.concat(F.lit("^\\s*(?i:"), _pattern_of(redirect_words), F.lit(")\\s*\\[\\["))
    return F.coalesce(F.regexp_like(text, pattern), F.lit(False))


def disambiguation_flag(text: Column, templates: Column) -> Column:
    """Text calls one of the wiki's disambiguation templates.

    The first letter matches in either case, the rest exactly.
    """
    names = F.transform(
        templates,
        lambda t: F.concat(
            F.lit("["), F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 1, 1)), F.lit("]\\Q"),
            F.substring(t, 2, 1 << 30), F.lit("\\E"),
        ),
    )
    pattern = F.concat(F.lit("\\{\\{\\s*(?:"), F.array_join(names, "|"), F.lit(")\\s*(?:\\}\\}|\\|)"))
    return F.when(F.size(templates) > 0, F.coalesce(F.regexp_like(text, pattern), F.lit(False))).otherwise(F.lit(False))


def filter_pages(revisions: DataFrame, wiki_sites: DataFrame, namespaces=EXTRACTION_NAMESPACES) -> DataFrame:
    """Current pages of the extraction namespaces with redirect and disambiguation flags."""
    cur = current_revisions(revisions).filter(F.col("ns").isin(list(namespaces)))
    return with_wiki(cur, wiki_sites).select(
        "wiki", "page_id", "ns", "title",
        redirect_flag(F.col("text"), F.col("redirect_words")).alias("is_redirect"),
        disambiguation_flag(F.col("text"), F.col("disambiguation_templates")).alias("is_disambiguation"),
    )


def _after_first_colon(title: Column) -> Column:
    """Text after the first ``:``, or the whole title when there is none."""
    return title.substr(F.instr(title, ":") + 1, F.lit(1 << 30))


def page_labels(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """``rdfs:label`` of current Main pages and categories, language-tagged."""
    cur = current_revisions(revisions).filter(F.col("ns").isin(0, 14))
    return with_wiki(cur, wiki_sites).select(
        "wiki", "page_id",
        F.when(F.col("ns") == 0, F.lit("labels")).otherwise(F.lit("category_labels")).alias("dataset"),
        title_iri("resource_prefix", "title").alias("subject"),
        F.lit(RDFS_LABEL).alias("predicate"),
        F.when(F.col("ns") == 14, _after_first_colon(F.col("title"))).otherwise(F.col("title")).alias("value"),
        F.col("iso_code").alias("language"),
    )


def page_identity(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Page id, revision id and derived-from revision IRI of every current page."""
    cur = with_wiki(current_revisions(revisions), wiki_sites)
    subject = title_iri("resource_prefix", "title")
    rows = F.array(
        F.struct(F.lit(ONTOLOGY + "wikiPageID").alias("predicate"), F.col("page_id").cast("string").alias("value"),
                 F.lit(XSD + "integer").alias("datatype")),
        F.struct(F.lit(ONTOLOGY + "wikiPageRevisionID").alias("predicate"),
                 F.col("revision_id").cast("string").alias("value"), F.lit(XSD + "integer").alias("datatype")),
        F.struct(F.lit(PROV_DERIVED).alias("predicate"),
                 F.concat(title_iri("page_prefix", "title"), F.lit("?oldid="), F.col("revision_id").cast("string")).alias("value"),
                 F.lit(None).cast("string").alias("datatype")),
    )
    return cur.select("wiki", "page_id", subject.alias("subject"), F.inline(rows))


def page_length(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Source length of current Main pages in UTF-16 code units."""
    cur = with_wiki(current_revisions(revisions).filter(F.col("ns") == 0), wiki_sites)
    return cur.select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
        F.coalesce(utf16_length("text"), F.lit(0).cast("bigint")).alias("length"),
    )


def article_links(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Primary-topic links both ways, document language and type per Main page."""
    cur = with_wiki(current_revisions(revisions).filter(F.col("ns") == 0), wiki_sites)
    r = title_iri("resource_prefix", "title")
    d = title_iri("page_prefix", "title")
    rows = F.array(
        F.struct(r.alias("subject"), F.lit(FOAF + "isPrimaryTopicOf").alias("predicate"), d.alias("value")),
        F.struct(d.alias("subject"), F.lit(FOAF + "primaryTopic").alias("predicate"), r.alias("value")),
        F.struct(d.alias("subject"), F.lit(DC_LANGUAGE).alias("predicate"), F.col("iso_code").alias("value")),
        F.struct(d.alias("subject"), F.lit(RDF_TYPE).alias("predicate"), F.lit(FOAF + "Document").alias("value")),
    )
    return cur.select("wiki", "page_id", F.inline(rows))


def revision_meta(revisions: DataFrame, wiki_sites: DataFrame, run_ts) -> DataFrame:
    """Modified and extracted times and edit, revision and history URLs per Main page."""
    cur = with_wiki(current_revisions(revisions).filter(F.col("ns") == 0), wiki_sites)
    d = title_iri("page_prefix", "title")
    return cur.select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
        F.col("ts").alias("modified"),
        F.lit(run_ts).cast("timestamp").alias("extracted"),
        F.concat(d, F.lit("?action=edit")).alias("edit_url"),
        F.concat(d, F.lit("?oldid="), F.col("revision_id").cast("string")).alias("revision_url"),
        F.concat(d, F.lit("?action=history")).alias("history_url"),
    )


def contributors(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Last editor of each Main page; anonymous (0) and deleted (null) editors skipped."""
    cur = current_revisions(revisions).filter(
        (F.col("ns") == 0) & (F.col("contributor_id") > 0) & F.col("contributor_name").isNotNull()
    )
    return with_wiki(cur, wiki_sites).select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"),
        F.concat(F.col("page_prefix"), F.lit("User:"), F.regexp_replace("contributor_name", " ", "_")).alias("editor"),
        "contributor_id", "contributor_name",
    )


# File extension -> media type for describing file pages.
MEDIA_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "svg": "image/svg+xml",
    "tif": "image/tiff",
    "tiff": "image/tiff",
    "ogg": "audio/ogg",
    "pdf": "application/pdf",
}
DEFAULT_MEDIA_TYPE = "application/octet-stream"


def file_info(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """URL, extension and media type of current non-redirect file pages."""
    cur = current_revisions(revisions).filter((F.col("ns") == 6) & F.col("redirect_title").isNull())
    name = F.regexp_replace(_after_first_colon(F.col("title")), " ", "_")
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
    mime = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in MEDIA_TYPES.items() for x in kv]), ext),
        F.lit(DEFAULT_MEDIA_TYPE),
    )
    out = with_wiki(cur, wiki_sites).select(
        "wiki", "page_id", name.alias("name"), ext.alias("extension"), mime.alias("mime"), "page_prefix"
    )
    return out.select(
        "wiki", "page_id", "name", "extension", "mime", F.col("mime").startswith("image/").alias("is_image"),
        F.concat("page_prefix", F.lit("Special:FilePath/"), "name").alias("url"),
    )


def template_parameters(revisions: DataFrame) -> DataFrame:
    """Distinct ``{{{name}}}`` parameters declared by non-redirect template pages."""
    cur = current_revisions(revisions).filter((F.col("ns") == 10) & F.col("redirect_title").isNull())
    names = F.regexp_extract_all("text", F.lit("\\{\\{\\{([^{}|]*)(?=[|}])"), 1)
    return (
        cur.select("wiki", "page_id", "title", F.explode(names).alias("parameter"))
        .select("wiki", "page_id", "title", F.trim("parameter").alias("parameter"))
        .filter(F.length("parameter") > 0)
        .dropDuplicates(["wiki", "page_id", "parameter"])
    )


HEADING = "^(={2,6})(.+?)\\1$"


def section_table(revisions: DataFrame, namespaces=(0,)) -> DataFrame:
    """Section headings of current pages with level, name and 1-based line.

    Comments are masked first with their line breaks kept, so line numbers
    are those of the original text.
    """
    cur = current_revisions(revisions).filter(F.col("ns").isin(list(namespaces)))
    lines = cur.select(
        "wiki", "page_id", F.posexplode(F.split(mask_comments("text"), "\n")).alias("pos", "raw")
    ).filter(F.col("raw").startswith("=="))
    trimmed = F.regexp_replace("raw", "[ \\t]+$", "")
    return lines.select("wiki", "page_id", (F.col("pos") + 1).alias("line"), trimmed.alias("t")).filter(
        F.col("t").rlike(HEADING)
    ).select(
        "wiki", "page_id", "line",
        F.length(F.regexp_extract("t", HEADING, 1)).alias("level"),
        F.trim(F.regexp_extract("t", HEADING, 2)).alias("name"),
    )


def write_page_tables_page(revisions: DataFrame) -> DataFrame:
    """The relational ``page`` table of current pages, with UTF-8 byte lengths."""
    cur = current_revisions(revisions)
    title = F.when(F.col("ns") != 0, _after_first_colon(F.col("title"))).otherwise(F.col("title"))
    return cur.select(
        "wiki", "page_id", "ns", F.regexp_replace(title, " ", "_").alias("title"),
        F.col("redirect_title").isNotNull().alias("is_redirect"),
        F.col("revision_id").alias("latest_revision_id"),
        F.octet_length("text").cast("bigint").alias("len_bytes"),
        F.col("ts").alias("touched"),
    )


def write_revision_tables(revisions: DataFrame, path: str) -> None:
    """Write ``{path}/revision``, a row per revision, and ``{path}/text``, a row per distinct text, as Parquet.

    ``text_id``, the digest of a text, joins the two; revisions without a text have none.
    """
    text_id = F.sha2("text", 256).alias("text_id")
    revisions.select("wiki", "page_id", "revision_id", "ts", text_id).distinct().write.parquet(f"{path}/revision")
    revisions.filter(F.col("text").isNotNull()).select(text_id, "text").dropDuplicates(["text_id"]).write.parquet(f"{path}/text")


def attach_context(elements: DataFrame, headings: DataFrame) -> DataFrame:
    """Each element with the latest heading at or before its line and its line relative to that heading.

    ``elements`` and ``headings`` carry ``wiki, page_id, line``; headings
    also ``name`` and ``level``. Both are unioned and ordered by line within
    each page, and a running ``last(ignorenulls)`` carries the heading
    forward; a page's rows stay in one window partition, bounded by the page
    size. Elements before the first heading get a null heading and their
    line from the top.
    """
    h = headings.select("wiki", "page_id", "line", F.col("name").alias("_heading"), F.col("level").alias("_level"),
                        F.lit(0).alias("_order"))
    e = elements.withColumn("_order", F.lit(1))
    rows = e.unionByName(h, allowMissingColumns=True)
    w = Window.partitionBy("wiki", "page_id").orderBy("line", "_order").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.select(
        "*",
        F.last("_heading", ignorenulls=True).over(w).alias("heading"),
        F.last(F.when(F.col("_heading").isNotNull(), F.col("line")), ignorenulls=True).over(w).alias("_hline"),
    )
    return carried.filter(F.col("_order") == 1).withColumn(
        "relative_line", F.col("line") - F.coalesce(F.col("_hline"), F.lit(0))
    ).drop("_order", "_heading", "_level", "_hline")
