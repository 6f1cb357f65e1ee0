"""Comparing two extractions of the same pages: the previous and the current revision.

Both revisions of a page are found with aggregations (no per-page window),
so a page with millions of revisions is combined map-side. The diff itself
is one aggregation over the union of both sides, keyed by statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast
from kgmill.functions.iri import title_iri
from kgmill.operators.links import CONTENT_NAMESPACES, category_links, page_links_of
from kgmill.operators.pages import page_labels
from kgmill.functions.statements import RDFS_LABEL
from kgmill.session import reliable_checkpoint

DCT_SUBJECT = "http://purl.org/dc/terms/subject"
STATEMENT_KEY = ["wiki", "page_id", "extractor", "subject", "predicate", "value"]


def revision_pairs(revisions: DataFrame) -> DataFrame:
    """``wiki, page_id, cur_pos, prev_pos, same``: the last two revisions of every page that has two.

    ``same`` is true when both texts have the same SHA-256. The table holds
    keys and a flag only, far smaller than the pages, and is checkpointed so
    the jobs reading it twice do not repeat the aggregations.
    """
    last = revisions.groupBy("wiki", "page_id").agg(F.max("file_pos").alias("cur_pos"))
    earlier = revisions.select("wiki", "page_id", "file_pos").join(last, ["wiki", "page_id"]).filter(
        F.col("file_pos") < F.col("cur_pos")
    )
    pairs = earlier.groupBy("wiki", "page_id", "cur_pos").agg(F.max("file_pos").alias("prev_pos"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    hashed = revisions.select("wiki", "page_id", "file_pos", digest.alias("_h"))
    cur_h = hashed.select("wiki", "page_id", F.col("file_pos").alias("cur_pos"), F.col("_h").alias("_ch"))
    prev_h = hashed.select("wiki", "page_id", F.col("file_pos").alias("prev_pos"), F.col("_h").alias("_ph"))
    keyed = pairs.join(cur_h, ["wiki", "page_id", "cur_pos"]).join(prev_h, ["wiki", "page_id", "prev_pos"])
    flagged = keyed.groupBy("wiki", "page_id", "cur_pos", "prev_pos").agg(
        F.bool_and(F.col("_ch") == F.col("_ph")).alias("same")
    )
    return reliable_checkpoint(flagged)


def extract_for_diff(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Statements of three extractors over ``pages`` (one revision per page): labels, links, categories."""
    prefixes = bounded_broadcast(wiki_sites.select("wiki", "resource_prefix"))
    labels = pages.filter(F.col("ns") == 0).join(prefixes, "wiki").select(
        "wiki", "page_id", F.lit("labels").alias("extractor"), title_iri("resource_prefix", "title").alias("subject"),
        F.lit(RDFS_LABEL).alias("predicate"), F.col("title").alias("value"),
    )
    links = page_links_of(pages.filter(F.col("ns").isin(list(CONTENT_NAMESPACES))), wiki_sites, ns_names).select(
        "wiki", "page_id", F.lit("page_links").alias("extractor"), "subject", "predicate", F.col("object").alias("value")
    )
    cats = category_links(pages.filter(F.col("ns") == 0), ns_names).filter(~F.col("colon")).join(prefixes, "wiki").select(
        "wiki", "page_id", F.lit("article_categories").alias("extractor"), title_iri("resource_prefix", "title").alias("subject"),
        F.lit(DCT_SUBJECT).alias("predicate"), F.col("category").alias("value"),
    )
    return labels.unionByName(links).unionByName(cats)


def diff_statements(old: DataFrame, new: DataFrame) -> DataFrame:
    """``added``, ``removed`` or ``unchanged`` per distinct statement of two extractions."""
    both = old.select(*STATEMENT_KEY, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*STATEMENT_KEY, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    seen = both.groupBy(*STATEMENT_KEY).agg(F.max("_old").alias("_o"), F.max("_new").alias("_n"))
    status = F.when((F.col("_o") == 1) & (F.col("_n") == 1), "unchanged").when(F.col("_n") == 1, "added").otherwise("removed")
    return seen.select(*STATEMENT_KEY, status.alias("status"))


def diff_quads(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Per page and extractor, statements added, removed and unchanged since the previous revision.

    Pages whose two revisions have equal text (same content hash) are not
    extracted twice: all their current statements are unchanged.
    """
    pairs = revision_pairs(revisions)
    keys = ["wiki", "page_id", "file_pos"]
    current = revisions.join(pairs.select("wiki", "page_id", F.col("cur_pos").alias("file_pos"), "same"), keys).dropDuplicates(keys)
    changed = pairs.filter(~F.col("same")).select("wiki", "page_id", F.col("prev_pos").alias("file_pos"))
    previous = revisions.join(changed, keys, "left_semi").dropDuplicates(keys)
    new = extract_for_diff(current, wiki_sites, ns_names)
    old = extract_for_diff(previous, wiki_sites, ns_names)
    flags = pairs.select("wiki", "page_id", "same")
    both = old.select(*STATEMENT_KEY, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*STATEMENT_KEY, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    ).join(flags, ["wiki", "page_id"])
    seen = both.groupBy(*STATEMENT_KEY, "same").agg(F.max("_old").alias("_o"), F.max("_new").alias("_n"))
    status = (
        F.when(F.col("same") | ((F.col("_o") == 1) & (F.col("_n") == 1)), "unchanged")
        .when(F.col("_n") == 1, "added").otherwise("removed")
    )
    return seen.select(*STATEMENT_KEY, status.alias("status"))
