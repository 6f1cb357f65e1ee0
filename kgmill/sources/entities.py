"""Entity JSON documents (items and properties) as typed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAK = "struct<snaktype: string, property: string, datatype: string, datavalue: struct<type: string, value: variant>>"
TERM = "struct<language: string, value: string>"
ENTITY_SCHEMA = (
    "id string, type string, datatype string, redirect string, entity string, "
    f"labels map<string, {TERM}>, descriptions map<string, {TERM}>, "
    f"aliases map<string, array<{TERM}>>, "
    "sitelinks map<string, struct<site: string, title: string>>, "
    "claims map<string, array<struct<id: string, rank: string, "
    f"mainsnak: {SNAK}, qualifiers: map<string, array<{SNAK}>>, "
    f"references: array<struct<hash: string, snaks: map<string, array<{SNAK}>>>>>>>"
)
# Members that are maps but may be written as an empty list.
MAP_MEMBERS = ("labels", "descriptions", "aliases", "sitelinks", "claims", "qualifiers", "snaks")
ENTITY_BASE = "http://kg.example/entity/"


def repair_empty_maps(text):
    """Rewrite ``"labels": []`` (and the other map members) as ``{}``."""
    return F.regexp_replace(text, f"\"({'|'.join(MAP_MEMBERS)})\"\\s*:\\s*\\[\\s*\\]", "\"$1\":{}")


def latest_documents(docs: DataFrame) -> DataFrame:
    """The row with the greatest ``revision_id`` per title.

    The maximum is a map-side-combined aggregate; rows are then semi-joined
    on (title, revision_id), which is unique. Only these keys are held in
    memory; a sort would hold the documents.
    """
    latest = docs.groupBy("title").agg(F.max("revision_id").alias("revision_id"))
    return docs.join(latest.hint("shuffle_hash"), ["title", "revision_id"], "left_semi")


def parsed_entities(docs: DataFrame) -> DataFrame:
    """Latest documents decoded with the entity schema; redirects removed.

    Tables with a ``doc`` column hold such documents and are returned as they are.
    """
    if "doc" in docs.columns:
        return docs
    cur = latest_documents(docs)
    parsed = cur.select("revision_id", "page_id", "ns", "title",
                        F.from_json(repair_empty_maps(F.col("text")), ENTITY_SCHEMA).alias("doc"))
    return parsed.filter(F.col("doc.redirect").isNull() & F.col("doc.id").isNotNull())


def read_entities(docs: DataFrame) -> DataFrame:
    """One row per item or property: terms, aliases, site links and claimed properties.

    A map written as ``[]`` is an empty map; a member the document lacks
    (property documents have no site links) stays null.
    """
    ents = parsed_entities(docs)
    return ents.select(
        F.col("doc.id").alias("id"), "ns", "revision_id",
        F.transform_values("doc.labels", lambda k, v: v["value"]).alias("labels"),
        F.transform_values("doc.descriptions", lambda k, v: v["value"]).alias("descriptions"),
        F.transform_values("doc.aliases", lambda k, v: F.transform(v, lambda a: a["value"])).alias("aliases"),
        F.transform_values("doc.sitelinks", lambda k, v: v["title"]).alias("sitelinks"),
        F.array_sort(F.coalesce(
            F.map_keys(F.map_filter("doc.claims", lambda k, v: F.size(v) > 0)), F.array().cast("array<string>")
        )).alias("claim_properties"),
    )


def claims(docs: DataFrame) -> DataFrame:
    """One row per claim: item, property, claim id, rank, snak type, value and its type."""
    ents = parsed_entities(docs)
    per_prop = ents.select(F.col("doc.id").alias("id"), "ns", F.explode("doc.claims").alias("property", "list"))
    return per_prop.select("id", "ns", "property", F.explode("list").alias("c")).select(
        "id", "ns", "property",
        F.col("c.id").alias("claim_id"), F.col("c.rank").alias("rank"),
        F.col("c.mainsnak.snaktype").alias("snaktype"),
        F.col("c.mainsnak.datavalue.type").alias("value_type"),
        F.col("c.mainsnak.datavalue.value").alias("value"),
        F.col("c.qualifiers").alias("qualifiers"),
        F.col("c.references").alias("references"),
    )
