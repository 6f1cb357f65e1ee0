"""Page dumps: export XML files and their table form.

The table form has one row per revision with ``(dump_file, file_pos)`` giving
file order. The current state of a page is its last revision in file order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_COLUMNS = [
    "wiki", "page_id", "ns", "title", "redirect_title", "revision_id", "ts",
    "contributor_id", "contributor_name", "text", "format",
]

#: Column that marks a table as holding current revisions only.
CURRENT = "_current"

BAD_TITLE_CHARS = "[\\[\\]{}|<>]"


def current_revisions(revisions: DataFrame) -> DataFrame:
    """The last revision in file order of every page; exact repeats count once.

    The latest position per page is a hash aggregate with a map-side combine,
    so a page with millions of revisions costs one row per map task. The
    revisions are then semi-joined on (wiki, page_id, file_pos, ns): the
    position spreads a hot page over partitions, and ns lets a later namespace
    filter reach the Parquet scan. Deduplication reuses the join's partitioning.
    Tables with a ``_current`` column hold nothing else and are returned as they are.
    """
    if CURRENT in revisions.columns:
        return revisions
    keys = ["wiki", "page_id", "file_pos", "ns"]
    latest = revisions.groupBy("wiki", "page_id").agg(
        F.max("file_pos").alias("file_pos"), F.max_by("ns", "file_pos").alias("ns")
    )
    return revisions.join(latest, keys, "left_semi").dropDuplicates(keys)


def read_page_dump(revisions: DataFrame) -> DataFrame:
    """Current pages with valid titles, in the page-table layout.

    A title that is blank or holds one of ``[ ] { } | < >`` cannot be a wiki
    title; such pages are skipped. Anonymous (0) and deleted (null)
    contributors are kept as they are.
    """
    cur = current_revisions(revisions)
    ok = (F.length(F.trim(F.regexp_replace("title", "\\s", " "))) > 0) & ~F.col("title").rlike(BAD_TITLE_CHARS)
    return cur.filter(ok).select(*PAGE_COLUMNS)


# Export XML: <page><title/><ns/><id/><redirect title=""/><revision>...</revision>...</page>
PAGE_XML_SCHEMA = (
    "title STRING, ns INT, id BIGINT, redirect STRUCT<_title: STRING>, "
    "revision ARRAY<STRUCT<id: BIGINT, parentid: BIGINT, timestamp: STRING, "
    "contributor: STRUCT<username: STRING, id: BIGINT, ip: STRING, _deleted: STRING>, "
    "comment: STRING, model: STRING, format: STRING, text: STRING>>"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def parse_page_xml(xml) -> "F.Column":
    """Parse one ``<page>`` element into a struct (null fields when broken)."""
    return F.from_xml(xml, PAGE_XML_SCHEMA, XML_OPTIONS)


def page_xml() -> "F.Column":
    """One revision row as a ``<page>`` element that :func:`parse_page_xml` reads back."""
    contributor = F.struct(F.col("contributor_name").alias("username"), F.col("contributor_id").alias("id"), F.col("contributor_ip").alias("ip"))
    revision = F.struct(
        F.col("revision_id").alias("id"), F.col("parent_revision_id").cast("bigint").alias("parentid"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), contributor.alias("contributor"), "comment", "model", "format", "text")
    redirect = F.when(F.col("redirect_title").isNotNull(), F.struct(F.col("redirect_title").alias("_title")))
    return F.to_xml(F.struct("title", "ns", F.col("page_id").alias("id"), redirect.alias("redirect"), revision.alias("revision")), {"rowTag": "page"})


def write_export_files(pages: DataFrame, path: str, chunk_bytes: int = 64 << 20, compression: str = "gzip") -> DataFrame:
    """Write pages as export XML under ``{path}/wiki=…``; returns ``wiki, chunks, pages``.

    Every file is a whole document with the pages of one wiki: as many as fit into ``chunk_bytes``
    before compression, or one larger page. Each task packs the pages it holds as they pass by.
    """
    def pack(frames):
        wiki, held, size = None, [], 0

        def chunk():
            return pd.DataFrame({"wiki": [wiki], "value": ["\n".join([f'<mediawiki dbname="{wiki}wiki">', *held, "</mediawiki>"])]})

        for frame in frames:
            for of, xml, length in zip(frame["wiki"], frame["xml"], frame["length"]):
                if held and (of != wiki or size + length > chunk_bytes):
                    yield chunk()
                    held, size = [], 0
                wiki = of
                held.append(xml)
                size += length
        if held:
            yield chunk()

    rows = pages.select("wiki", "page_id", page_xml().alias("xml")).withColumn("length", F.octet_length("xml"))
    chunks = rows.repartition("wiki", "page_id").sortWithinPartitions("wiki", "page_id").mapInPandas(pack, "wiki string, value string")
    chunks.write.partitionBy("wiki").option("maxRecordsPerFile", 1).option("compression", compression).text(path)
    written = pages.sparkSession.read.schema("value string, wiki string").text(path)
    return written.groupBy("wiki").agg(
        F.count_if(F.col("value").startswith("<mediawiki")).alias("chunks"), F.count_if(F.trim("value") == "</page>").alias("pages"))


def revisions_from_page(page, wiki) -> list:
    """Columns of one revision row from a parsed page struct and its revision."""
    rev = F.col("rev")
    return [
        wiki.alias("wiki"),
        page["id"].alias("page_id"),
        page["ns"].alias("ns"),
        page["title"].alias("title"),
        page["redirect"]["_title"].alias("redirect_title"),
        rev["id"].alias("revision_id"),
        F.to_timestamp(rev["timestamp"]).alias("ts"),
        rev["contributor"]["id"].alias("contributor_id"),
        rev["contributor"]["username"].alias("contributor_name"),
        rev["contributor"]["ip"].alias("contributor_ip"),
        F.coalesce(rev["text"], F.lit("")).alias("text"),
        rev["format"].alias("format"),
        rev["model"].alias("model"),
    ]


def read_export_files(spark: SparkSession, paths, wiki: str | None = None) -> DataFrame:
    """Read export XML files (plain, gz or bz2; one or many) into revision rows.

    Records are cut at ``</page>`` so a large file splits across tasks (bz2
    and plain files are splittable). ``file_pos`` increases in file order: it
    is the split's byte offset plus the record's index within the split, and a
    record is longer than one byte. Without ``wiki`` the code is taken from
    file names like ``enwiki-…``.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "</page>").text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("dump_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    rec = raw.filter(F.instr("value", "<page>") > 0).select(
        "dump_file",
        (F.col("block_start") + (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))).alias("file_pos_base"),
        F.concat(F.substring_index("value", "<page>", -1), F.lit("</page>")).alias("xml"),
    )
    wiki_col = F.lit(wiki) if wiki else F.regexp_extract(F.element_at(F.split("dump_file", "/"), -1), "^([a-z_-]+?)wiki", 1)
    parsed = rec.select("dump_file", "file_pos_base", wiki_col.alias("wiki_code"), parse_page_xml(F.concat(F.lit("<page>"), F.col("xml"))).alias("page"))
    exploded = parsed.filter(F.col("page.id").isNotNull()).select(
        "*", F.posexplode_outer("page.revision").alias("rev_idx", "rev")
    )
    cols = revisions_from_page(F.col("page"), F.col("wiki_code"))
    return exploded.select(
        *cols,
        "dump_file",
        (F.col("file_pos_base") * 1024 + F.coalesce(F.col("rev_idx"), F.lit(0))).alias("file_pos"),
    )
