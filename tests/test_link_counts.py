"""In- and out-link counts from one grouping-sets aggregation agree with two plain aggregations."""

from pyspark.sql import functions as F

from kgmill.functions.iri import title_iri
from kgmill.operators import links
from kgmill.sources.dump import current_revisions
from kgmill.tables import read_table


def test_link_counts_match_separate_aggregations(spark, odd_folder):
    rev, ws, ns = [read_table(spark, odd_folder, n) for n in ("page_revisions", "wiki_sites", "ns_names")]
    pages = current_revisions(rev).filter(F.col("ns").isin(0, 6, 10, 14))
    page_iris = pages.join(ws.select("wiki", "resource_prefix"), "wiki").select(
        "wiki", "page_id", title_iri("resource_prefix", "title").alias("iri"), F.col("redirect_title").isNotNull().alias("r")
    )
    found = links.page_links_of(pages, ws, ns).select("wiki", "page_id", "subject", "object")
    rmap = links.redirect_map(pages, ws, ns).select(F.col("source").alias("_s"), F.col("target").alias("_e"))
    res = found.join(rmap, F.col("object") == F.col("_s"), "left").select(
        "wiki", "page_id", "subject", F.coalesce("_e", "object").alias("object")
    )
    inbound = res.groupBy("wiki", "object").agg(F.count("*").alias("links")).join(
        page_iris.select("wiki", F.col("iri").alias("object")), ["wiki", "object"], "left_semi"
    )
    outbound = res.groupBy("wiki", "page_id", "subject").agg(F.count("*").alias("links")).join(
        page_iris.filter(~F.col("r")).select("wiki", "page_id"), ["wiki", "page_id"], "left_semi"
    )
    want = {("in", r.wiki, r.object, r.links) for r in inbound.collect()} | {
        ("out", r.wiki, r.subject, r.links) for r in outbound.collect()}
    got = {(r.direction, r.wiki, r.resource, r.links) for r in links.link_counts(rev, ws, ns).collect()}
    assert got == want and len(got) > 0
