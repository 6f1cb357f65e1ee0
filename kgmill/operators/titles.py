"""Wiki title resolution: turn link or redirect text into a page key and IRI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, canonical_ns_names, ns_aliases, wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.text import collapse_spaces, decode_html_entities, percent_decode, upper_first
from kgmill.sources.dump import current_revisions


def normalise_link_text(c: Column) -> Column:
    """Decode entities then percent escapes, cut the fragment, clean spaces, drop one leading colon."""
    decoded = percent_decode(decode_html_entities(c))
    cut = F.substring_index(decoded, "#", 1)
    cleaned = collapse_spaces(cut)
    return F.trim(F.when(cleaned.startswith(":"), cleaned.substr(F.lit(2), F.lit(1 << 30))).otherwise(cleaned))


def _prefix(c: Column) -> Column:
    return F.when(F.instr(c, ":") > 0, F.lower(F.trim(F.substring_index(c, ":", 1))))


def _rest(c: Column) -> Column:
    return F.trim(c.substr(F.instr(c, ":") + 1, F.lit(1 << 30)))


def resolve_title_columns(
    df: DataFrame, text_col: str, wiki_sites: DataFrame, ns_names: DataFrame
) -> DataFrame:
    """Add ``target_wiki``, ``target_ns``, ``target`` and ``iri`` for link text ``text_col``.

    ``df`` must have a ``wiki`` column (the wiki the text was written on). A
    language prefix names another wiki; a namespace prefix is matched against
    that wiki's names and aliases, ignoring case.
    """
    wikis = wiki_dim(wiki_sites)
    codes = wikis.select(F.col("wiki").alias("_code"))
    t0 = df.withColumn("_t0", normalise_link_text(F.col(text_col))).withColumn("_p1", _prefix(F.col("_t0")))
    j1 = t0.join(codes, (F.col("_p1") == F.col("_code")) & (F.col("_code") != F.col("wiki")), "left")
    j1 = j1.withColumn("target_wiki", F.coalesce(F.col("_code"), F.col("wiki"))).withColumn(
        "_t1", F.when(F.col("_code").isNotNull(), _rest(F.col("_t0"))).otherwise(F.col("_t0"))
    ).withColumn("_p2", _prefix(F.col("_t1")))
    aliases = ns_aliases(ns_names).select(
        F.col("wiki").alias("_nw"), F.col("ns_key").alias("_nk"), F.col("ns").alias("_ns")
    )
    j2 = j1.join(aliases, (F.col("_nw") == F.col("target_wiki")) & (F.col("_nk") == F.col("_p2")), "left")
    j2 = j2.withColumn("target_ns", F.coalesce(F.col("_ns"), F.lit(0))).withColumn(
        "target", upper_first(F.when(F.col("_ns").isNotNull(), _rest(F.col("_t1"))).otherwise(F.col("_t1")))
    )
    canon = canonical_ns_names(ns_names).select(
        F.col("wiki").alias("_cw"), F.col("ns").alias("_cns"), F.col("ns_name").alias("_cname")
    )
    prefixes = wikis.select(F.col("wiki").alias("_rw"), F.col("resource_prefix").alias("_rp"))
    j3 = j2.join(canon, (F.col("_cw") == F.col("target_wiki")) & (F.col("_cns") == F.col("target_ns")), "left").join(
        prefixes, F.col("_rw") == F.col("target_wiki"), "left"
    )
    full = F.when(
        F.col("target_ns") != 0, F.concat(F.coalesce(F.col("_cname"), F.lit("")), F.lit(":"), F.col("target"))
    ).otherwise(F.col("target"))
    out = j3.withColumn("iri", title_iri(F.col("_rp"), full)).withColumn("target_full", full)
    return out.drop("_t0", "_p1", "_code", "_t1", "_p2", "_nw", "_nk", "_ns", "_cw", "_cns", "_cname", "_rw", "_rp")


def resolve_titles(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Resolve the redirect target of every current redirect page."""
    cur = current_revisions(revisions).filter(F.col("redirect_title").isNotNull()).select(
        "wiki", "page_id", "ns", "title", "redirect_title"
    )
    res = resolve_title_columns(cur, "redirect_title", wiki_sites, ns_names)
    return res.select("wiki", "page_id", "target_wiki", "target_ns", "target", "iri")


def redirects(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Redirect edges whose two ends are in the same wiki and namespace."""
    return redirects_of(current_revisions(revisions), wiki_sites, ns_names)


def redirects_of(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """:func:`redirects` for a table of current pages."""
    cur = pages.filter(F.col("redirect_title").isNotNull()).select(
        "wiki", "page_id", "ns", "title", "redirect_title"
    )
    res = resolve_title_columns(cur, "redirect_title", wiki_sites, ns_names)
    res = res.filter((F.col("target_wiki") == F.col("wiki")) & (F.col("target_ns") == F.col("ns")))
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    return res.join(prefixes, "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"), F.col("iri").alias("object")
    )
