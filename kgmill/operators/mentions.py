"""Links that pages imply without writing them: names in categories and unlinked argument values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.values import plain_text
from kgmill.operators.links import category_links, link_table
from kgmill.operators.templates import template_calls_of
from kgmill.operators.titles import resolve_title_columns
from kgmill.sources.dump import current_revisions

WORD = "[\\p{L}\\p{N}]+"
LINK = "\\[\\[([^\\[\\]|]+)(?:\\|[^\\[\\]]*)?\\]\\]"
#: Flag templates that name a country, as in ``{{flag|France}}``.
FLAG = "(?i)^\\{\\{\\s*(?:flag|flagcountry|flagicon|flagdeco)\\s*\\|\\s*([^|{}]+?)\\s*(?:\\|[^{}]*)?\\}\\}"
#: A code alone, or as a template of its own, as in ``{{FRA}}``.
CODE = "^(?:\\{\\{\\s*)?([A-Z]{3})(?:\\s*\\}\\})?$"
#: Country codes and the titles of their articles; callers pass the codes of their own wikis.
COUNTRIES = {"BEL": "Belgium", "CHE": "Switzerland", "DEU": "Germany", "FRA": "France", "GBR": "United Kingdom", "GER": "Germany",
             "NED": "Netherlands", "NLD": "Netherlands", "SUI": "Switzerland", "USA": "United States"}


def category_mentions(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Articles linked to the articles whose titles stand as whole words in one of their categories.

    Case does not matter. Where titles overlap, the longer one wins, then the one further left. Each
    distinct category is searched once: its runs of words are looked up among all titles in one join.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    words = lambda name: F.transform(F.regexp_extract_all(name, F.lit(WORD), 0), F.lower)
    labels = pages.select("wiki", F.array_join(words("title"), " ").alias("phrase"), F.col("title").alias("mentioned")).filter(
        "phrase <> ''").groupBy("wiki", "phrase").agg(F.min("mentioned").alias("mentioned"))
    used = category_links(pages, ns_names).filter(~F.col("colon")).select("wiki", "page_id", "title", "category").distinct()
    tokens = used.select("wiki", "category").distinct().withColumn("w", words("category"))
    starts = tokens.filter(F.size("w") > 0).select("*", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("start"))
    runs = starts.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("start") + 1)).alias("length")).select(
        "wiki", "category", "start", "length", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("phrase"))
    # A category name has few words, so its finds fit in one row.
    found = runs.join(labels, ["wiki", "phrase"]).groupBy("wiki", "category").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("length")).alias("order"), "start", (F.col("start") + F.col("length")).alias("end"), "mentioned"))).alias("finds"))
    kind = found.schema["finds"].dataType.simpleString()
    apart = lambda kept, f: F.forall(kept, lambda k: (f["start"] >= k["end"]) | (f["end"] <= k["start"]))
    chosen = F.aggregate("finds", F.array().cast(kind), lambda kept, f: F.when(apart(kept, f), F.array_append(kept, f)).otherwise(kept))
    mentions = found.select("wiki", "category", F.explode(chosen).alias("f")).select("wiki", "category", "f.mentioned")
    prefixes = wiki_dim(wiki_sites).select("wiki", "resource_prefix")
    return used.join(mentions, ["wiki", "category"]).filter(F.col("mentioned") != F.col("title")).join(prefixes, "wiki").select(
        "wiki", "page_id", "category", title_iri("resource_prefix", "title").alias("subject"), title_iri("resource_prefix", "mentioned").alias("object"))


def link_values(
    revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, countries: Mapping[str, str] | None = None
) -> DataFrame:
    """The resource that each argument value of outermost templates names, and how it was found (``via``).

    ``link``: the value's first link. ``flag`` and ``code``: the country of a flag template or a
    three-letter code. ``label``: the value is not linked, but the page links the same text
    elsewhere; its first such link counts. Other values have no row.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("redirect_title").isNull())
    calls = template_calls_of(pages.filter(F.col("text").contains("{{")), ns_names).filter("parent is null")
    args = calls.filter(~F.col("parser_function")).select(
        "wiki", "page_id", "template", F.col("no").alias("call_no"), F.inline(F.transform("args", lambda a: F.struct(
            a["key"].alias("key"), F.trim(a["value"]).alias("value"))))).filter("value <> ''")
    table = F.create_map(*(F.lit(x) for pair in (countries or COUNTRIES).items() for x in pair))
    written = F.nullif(F.regexp_extract("value", LINK, 1), F.lit(""))
    flag = F.nullif(F.regexp_extract("value", FLAG, 1), F.lit(""))
    flag = F.coalesce(F.try_element_at(table, flag), flag)
    code = F.try_element_at(table, F.regexp_extract("value", CODE, 1))
    direct = args.withColumns({"target_raw": F.coalesce(written, flag, code), "via": F.when(written.isNotNull(), "link").when(
        flag.isNotNull(), "flag").when(code.isNotNull(), "code").otherwise("label"), "label": F.lower(plain_text(F.col("value")))})
    linked = link_table(pages).filter("kind = 'internal' and not leading_colon").groupBy("wiki", "page_id", F.lower(F.trim("label")).alias("label")).agg(
        F.min_by("target_raw", F.struct("line", "idx")).alias("target_raw"))
    unlinked = direct.filter("via = 'label' and label <> ''").drop("target_raw").join(linked, ["wiki", "page_id", "label"])
    every = direct.filter("via <> 'label'").unionByName(unlinked).drop("label")
    return resolve_title_columns(every, "target_raw", wiki_sites, ns_names).filter(F.length("target") > 0).select(
        "wiki", "page_id", "template", "call_no", "key", "value", "via", "iri")
