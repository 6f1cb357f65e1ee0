"""Links from wiki resources to other graphs and collections.

Both jobs are a scan of current pages, a broadcast join to the wiki
dimension and, for page-id keys, one shuffle join on ``(wiki, page_id)``.
Redirects and disambiguation pages never get an outside link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import OWL_SAMEAS
from kgmill.operators.pages import disambiguation_flag, redirect_flag
from kgmill.sources.dump import current_revisions
from kgmill.sources.entities import ENTITY_BASE
from kgmill.sources.pageprops import page_property_values

SEE_ALSO = "http://www.w3.org/2000/01/rdf-schema#seeAlso"


def linkable_articles(revisions: DataFrame, wiki_sites: DataFrame, pageprops: DataFrame | None = None) -> DataFrame:
    """Current Main pages that are neither redirects nor disambiguations, with their resource IRI.

    A page is a disambiguation when it calls one of the wiki's
    disambiguation templates or, given page properties, has the
    ``disambiguation`` property.
    """
    pages = current_revisions(revisions).filter(F.col("ns") == 0).join(wiki_dim(wiki_sites), "wiki")
    pages = pages.filter(
        F.col("redirect_title").isNull()
        & ~redirect_flag(F.col("text"), F.col("redirect_words"))
        & ~disambiguation_flag(F.col("text"), F.col("disambiguation_templates"))
    )
    if pageprops is not None:
        dab = page_property_values(pageprops).filter(F.col("name") == "disambiguation").select("wiki", "page_id").distinct()
        pages = pages.join(dab, ["wiki", "page_id"], "left_anti")
    return pages.select("wiki", "page_id", "title", title_iri("resource_prefix", "title").alias("subject"))


def link_by_page_id(revisions: DataFrame, wiki_sites: DataFrame, pageprops: DataFrame) -> DataFrame:
    """Same-as links from articles to entities through the page's entity-id property.

    The key is the page id: the ``wikibase_item`` property of the page in the
    page-property dump names the entity.
    """
    items = page_property_values(pageprops).filter(
        (F.col("name") == "wikibase_item") & F.col("value").rlike("^Q[0-9]+$")
    ).select("wiki", "page_id", "value").dropDuplicates(["wiki", "page_id"])
    articles = linkable_articles(revisions, wiki_sites, pageprops)
    return articles.join(items, ["wiki", "page_id"]).select(
        "wiki", "page_id", "subject", F.lit(OWL_SAMEAS).alias("predicate"), F.concat(F.lit(ENTITY_BASE), "value").alias("value")
    )


def collection_links(revisions: DataFrame, wiki_sites: DataFrame, pageprops: DataFrame,
                     url_prefix: str = "http://collection.kg.example/", wikis=("en",)) -> DataFrame:
    """A see-also link from each article of ``wikis`` to the collection URL made from its title."""
    articles = linkable_articles(revisions, wiki_sites, pageprops).filter(F.col("wiki").isin(list(wikis)))
    return articles.select(
        "wiki", "page_id", "subject", F.lit(SEE_ALSO).alias("predicate"),
        F.concat(F.lit(url_prefix), F.url_encode(F.regexp_replace("title", " ", "_"))).alias("value"),
    )
