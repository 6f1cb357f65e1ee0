"""Abstracts: the plain-text lead of each article, long and short.

The lead is the text before the first section heading, reduced to plain
text by column expressions (links to their labels; templates, tables,
references, files and categories removed). The short abstract is cut from
the long one with an ``aggregate`` over its sentences, inside the row, so
neither needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.iri import title_iri
from kgmill.functions.values import plain_text
from kgmill.operators.pages import disambiguation_flag, redirect_flag, with_wiki
from kgmill.sources.dump import current_revisions

ABSTRACT = "http://kg.example/ontology/abstract"
COMMENT = "http://www.w3.org/2000/01/rdf-schema#comment"
SHORT_LIMIT = 500

# File and category namespace names of the corpus languages, and language-link prefixes.
MEDIA_AND_CATEGORY_LINK = (
    "\\[\\[\\s*(?i:file|image|datei|bild|fichier|bestand|afbeelding|category|kategorie|catégorie|categorie"
    "|[a-z]{2,3}(?:-[a-z]+)?)\\s*:(?:[^\\[\\]]|\\[\\[[^\\[\\]]*\\]\\])*\\]\\]"
)


def lead_text(text) -> F.Column:
    """Plain text of the lead section of ``text``."""
    lead = F.regexp_replace(text, "(?s)(?:^|\\n)=+[^\\n]*=+\\s*(?:\\n.*)?$", "")
    lead = F.regexp_replace(lead, MEDIA_AND_CATEGORY_LINK, "")
    return plain_text(lead)


def long_abstracts(revisions: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """The lead text of current Main pages that are neither redirects nor disambiguations.

    When the text starts in lower case and does not contain the title, the
    title is put in front. Pages with an empty lead get no abstract.
    """
    pages = with_wiki(current_revisions(revisions).filter(F.col("ns") == 0), wiki_sites)
    pages = pages.filter(
        F.col("redirect_title").isNull()
        & ~redirect_flag(F.col("text"), F.col("redirect_words"))
        & ~disambiguation_flag(F.col("text"), F.col("disambiguation_templates"))
    )
    # As a generator, the lead is made once, though a filter and the value look at it.
    lead = pages.select("wiki", "page_id", "title", "resource_prefix", "iso_code", F.explode(
        F.filter(F.array(lead_text(F.col("text"))), lambda t: F.length(t) > 0)).alias("_lead"))
    starts_lower = F.substring("_lead", 1, 1).rlike("^\\p{Ll}$")
    value = F.when(starts_lower & ~F.col("_lead").contains(F.col("title")), F.concat_ws(" ", "title", "_lead")).otherwise(F.col("_lead"))
    return lead.select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("subject"), F.lit(ABSTRACT).alias("predicate"),
        value.alias("value"), F.col("iso_code").alias("language"),
    )


def short_text(abstract, limit: int = SHORT_LIMIT) -> F.Column:
    """The longest prefix of whole sentences within ``limit`` characters.

    A sentence ends at a full stop followed by white space. The first
    sentence is kept whole even when it alone exceeds the limit.
    """
    sentences = F.split(abstract, "(?<=\\.)\\s+")
    start = F.struct(F.lit("").alias("text"), F.lit(False).alias("full"))

    def step(acc, s):
        joined = F.when(acc["text"] == "", s).otherwise(F.concat_ws(" ", acc["text"], s))
        fits = (acc["text"] == "") | (F.length(joined) <= limit)
        return F.when(acc["full"], acc).when(fits, F.struct(joined.alias("text"), F.lit(False).alias("full"))).otherwise(
            F.struct(acc["text"].alias("text"), F.lit(True).alias("full"))
        )

    return F.aggregate(sentences, start, step)["text"]


def short_abstracts(revisions: DataFrame, wiki_sites: DataFrame, limit: int = SHORT_LIMIT, longs: DataFrame | None = None) -> DataFrame:
    """Short abstracts (``rdfs:comment``) cut from the long ones (``longs``, if they are at hand)."""
    longs = long_abstracts(revisions, wiki_sites) if longs is None else longs
    return longs.select(
        "wiki", "page_id", "subject", F.lit(COMMENT).alias("predicate"), short_text(F.col("value"), limit).alias("value"), "language"
    )
